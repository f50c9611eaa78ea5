"""CSV round trip, keyed load laws, and exactly-once stream restarts."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from churnlens.plans import feature_jobs, store_jobs
from churnlens.sources import store
from churnlens.sources.schemas import ALL_TABLES, STORE_TABLES
from churnlens.sources.tables import read_table
from conftest import data_root


@pytest.fixture(scope="module")
def odd():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def test_csv_export_round_trips_every_row(spark, odd):
    target = tempfile.mkdtemp(prefix="export-") + "/out"
    tables = {t: read_table(spark, odd, t) for t in ALL_TABLES}
    counts = {r[0]: r[1] for r in store.export_csv(tables, target).collect()}
    for name, df in tables.items():
        back = store.read_csv_table(spark, f"{target}/{name}", name)
        assert counts[name] == df.count()
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0, name


def test_load_keeps_one_row_per_key(spark, odd):
    target = tempfile.mkdtemp(prefix="store-") + "/s"
    tables = {t: read_table(spark, odd, t) for t in STORE_TABLES}
    out = {r["table_name"]: r for r in store.load_store(spark, tables, target).collect()}
    keys = {"customers": "customer_id", "account_transactions": "transaction_id",
            "support_tickets": "ticket_id", "churn_labels": "customer_id"}
    for name, key in keys.items():
        distinct = tables[name].select(key).distinct().count()
        assert out[name]["rows_loaded"] + out[name]["rows_rejected"] == distinct
        stored = spark.read.parquet(f"{target}/{name}.parquet")
        assert stored.count() == stored.select(key).distinct().count()
    children = spark.read.parquet(f"{target}/account_transactions.parquet")
    parents = spark.read.parquet(f"{target}/customers.parquet")
    assert children.join(parents, "customer_id", "left_anti").count() == 0


def test_csv_quotes_every_field_with_a_special_character(spark):
    target = tempfile.mkdtemp(prefix="export-") + "/out"
    values = ["plain", "a\tb", "a,b", 'a"b', "a\nb", "", " x ", None]
    df = spark.createDataFrame([(v, 1) for v in values], "text string, n int").coalesce(1)
    store.export_csv({"t": df}, target).collect()
    written = "".join(open(f"{target}/t/{f}", newline="").read() for f in os.listdir(f"{target}/t") if f.startswith("part"))
    assert written == 'text,n\nplain,1\n"a\tb",1\n"a,b",1\n"a""b",1\n"a\nb",1\n"",1\n x ,1\n,1\n'


def test_published_store_holds_no_erased_customer(spark, odd):
    store_jobs.load_source_tables(spark, odd).collect()
    loaded = store_jobs.published_store(spark, odd)
    gone = store_jobs.closed_customers(spark, odd).collect()
    assert gone and feature_jobs.features_core(spark, loaded).count() > 0
    store_jobs.delete_customers(spark, odd).collect()
    current = store_jobs.published_store(spark, odd)
    assert current != loaded
    ids = spark.createDataFrame(gone)
    for name in STORE_TABLES:
        before, left = (read_table(spark, version, name) for version in (loaded, current))
        assert left.count() == before.join(ids, "customer_id", "left_anti").count()
        assert left.join(ids, "customer_id", "left_semi").count() == 0


def test_a_damaged_write_is_reported():
    with pytest.raises(RuntimeError, match="holds 9 rows instead of 10"):
        store.verify_count("t", 10, 9)


def _split_into_files(spark, df, folder, parts):
    """Write a table as several files in arrival (ingested_at) order, as a log grows."""
    edges = df.select(F.percentile(F.unix_micros("ingested_at"), [i / parts for i in range(1, parts)])
                      .alias("e")).first()["e"]
    part = F.lit(0)
    for i, e in enumerate(edges, start=1):
        part = F.when(F.unix_micros("ingested_at") > e, F.lit(i)).otherwise(part)
    rows = df.withColumn("_part", part)
    for p in range(parts):
        rows.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")


def test_csv_tables_are_conformed_with_defaults(spark, odd):
    """A CSV export without audit times or fees reads back typed, with defaults."""
    from churnlens.sources.tables import read_table as read

    folder = tempfile.mkdtemp(prefix="csv-")
    raw = read(spark, odd, "account_transactions").drop("created_at", "processing_fee", "currency")
    raw.coalesce(1).write.option("header", "true").option("escape", '"').csv(f"{folder}/account_transactions.csv")
    back = read(spark, folder, "account_transactions", fmt="csv")
    declared = read(spark, odd, "account_transactions").schema
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in declared]
    assert back.count() == raw.count()
    row = back.select("processing_fee", "currency").distinct().collect()
    assert [(float(r[0]), r[1]) for r in row] == [(0.0, "CAD")]


def test_parameterised_sql_over_views(spark, odd):
    from churnlens.sources.tables import run_sql

    n = run_sql(spark, odd, "SELECT count(*) AS n FROM account_transactions WHERE status = :s",
                {"s": "Failed"}).first()["n"]
    assert n == read_table(spark, odd, "account_transactions").filter(F.col("status") == "Failed").count()
