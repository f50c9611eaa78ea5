"""Store jobs: load, describe, export and erase, plus keyed lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import DEFAULT_AS_OF
from churnlens.operators.features import rfm_scores
from churnlens.session import kind_dir, new_run_dir
from churnlens.sources import store
from churnlens.sources.schemas import ALL_TABLES, STORE_TABLES
from churnlens.sources.tables import customers_latest, read_table, transactions_distinct


def describe_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return store.describe({t: read_table(spark, source_dir, t) for t in ALL_TABLES})


def load_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the four source tables into a new store version and publish it; counts per table."""
    target = new_run_dir(spark, "store", source_dir)
    tables = {t: read_table(spark, source_dir, t) for t in STORE_TABLES}
    counts = store.load_store(spark, tables, target)
    store.publish(spark, kind_dir(spark, "store", source_dir), target)
    return counts


def published_store(spark: SparkSession, source_dir: str) -> str | None:
    """The current version of the store loaded from a source folder.

    Every job on the four store tables takes it in place of a source folder.
    """
    return store.current_store(spark, kind_dir(spark, "store", source_dir))


def export_tables_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every table as it stands to a new folder of headed CSV files."""
    target = new_run_dir(spark, "export", source_dir)
    return store.export_csv({t: read_table(spark, source_dir, t) for t in ALL_TABLES}, target)


def closed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids whose latest customers row has account_status exactly Closed."""
    return (customers_latest(spark, source_dir)
            .filter(F.col("account_status") == "Closed").select("customer_id"))


def erase_published(spark: SparkSession, source_dir: str, ids: DataFrame) -> DataFrame | None:
    """Publish the current store without some customers; counts per table, None where no store is published."""
    current = published_store(spark, source_dir)
    if current is None:
        return None
    target = new_run_dir(spark, "store", source_dir)
    counts = store.erase_customers({t: read_table(spark, current, t) for t in STORE_TABLES}, ids, target)
    store.publish(spark, kind_dir(spark, "store", source_dir), target)
    return counts


def delete_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase the closed accounts and every row that refers to them, from the source tables and from the published store.

    The source tables are written anew to a folder of their own. The store loses the
    same customers and nothing else, so rows that a load turned away stay out.
    """
    ids = closed_customers(spark, source_dir)
    erase_published(spark, source_dir, ids)
    tables = {t: read_table(spark, source_dir, t) for t in STORE_TABLES}
    return store.erase_customers(tables, ids, new_run_dir(spark, "erased", source_dir))


def refresh_retention_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and publish the store, erase the accounts closed in it, and count what every later job reads.

    A load or an erasure whose counts don't agree raises before it publishes,
    so the version before it stays current.
    """
    loaded = {r["table_name"]: r["rows_loaded"] for r in load_source_tables(spark, source_dir).collect()}
    closed = closed_customers(spark, published_store(spark, source_dir))
    erased = {r["table_name"]: r["rows_deleted"] for r in erase_published(spark, source_dir, closed).collect()}
    current = published_store(spark, source_dir)
    counts = [read_table(spark, current, t).agg(F.count(F.lit(1)), F.count_distinct("customer_id")).first() for t in STORE_TABLES]
    return spark.createDataFrame(
        [(t, loaded[t], erased[t], *n) for t, n in zip(STORE_TABLES, counts, strict=True)],
        "table_name string, rows_loaded bigint, rows_erased bigint, rows_current bigint, customers_current bigint")


def lookup_customers(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """RFM rows (ranked over all customers first) for the customers named in requests."""
    ids = (read_table(spark, source_dir, "score_requests")
           .filter(F.col("customer_id").isNotNull()).select("customer_id").distinct())
    ranked = rfm_scores(transactions_distinct(spark, source_dir), as_of)
    return ranked.join(ids, "customer_id", "left_semi")
