"""The retention store: loading, describing, exporting and erasing tables.

Writes go to a fresh folder under the shared directory for every run
(``churnlens.session.new_run_dir``); nothing existing is overwritten or
removed. A version becomes the current one once its stored counts are
verified: ``publish`` records it and ``current_store`` names it. Its folder
is laid out like a source folder, so every job can read it.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from churnlens.session import list_children, path_exists
from churnlens.sources.schemas import KEYS, NOT_NULL, SCHEMAS, STORE_TABLES
from churnlens.sources.tables import table_path

VERSION_COLUMN = {"customers": "updated_at", "account_transactions": None,
                  "support_tickets": "updated_at", "churn_labels": "updated_at"}


def describe(tables: dict[str, DataFrame]) -> DataFrame:
    """Every column in order with its type, whether it holds nulls, and the row count.

    One aggregate per table computes the row count and every column's null
    flag in the same pass.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        cells = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                                   F.lit(f.dataType.simpleString()).alias("data_type"),
                                   (F.count(F.lit(1)) > F.count(F.col(f.name))).alias("has_nulls"))
                          for i, f in enumerate(fields)])
        row = df.agg(cells.alias("_cols"), F.count(F.lit(1)).alias("row_count"))
        parts.append(row.select(F.lit(name).alias("table_name"), F.inline("_cols"), "row_count"))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", F.col("position").cast("int").alias("position"), "column_name", "data_type",
        "has_nulls", F.col("row_count").cast("bigint").alias("row_count"))


def latest_per_key(df: DataFrame, key: str, version: str | None) -> DataFrame:
    """One row per key: identical repeats collapse, the latest version wins (null earliest).

    Without a version column, rows equal in the key are whole-row copies.
    """
    if version is None:
        return df.distinct()
    w = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn("_v", F.row_number().over(w)).filter(F.col("_v") == 1).drop("_v")


def _failed_rule(table: str, loaded_ids: DataFrame | None, df: DataFrame) -> tuple[DataFrame, Column]:
    """Attach the first failed store rule (null when the row loads)."""
    checks = [(f"not_null:{c}", F.col(c).isNull()) for c in NOT_NULL[table]]
    if loaded_ids is not None:
        df = df.join(loaded_ids.select("customer_id", F.lit(True).alias("_known")),
                     "customer_id", "left")
        checks.append(("orphan:customer_id", F.col("_known").isNull()))
    rule = F.lit(None).cast("string")
    for name, cond in reversed(checks):
        rule = F.when(cond, F.lit(name)).otherwise(rule)
    return df, rule


def store_ready(table: str, df: DataFrame) -> DataFrame:
    """Columns as the store keeps them (lifetime months as a rounded int)."""
    if table == "churn_labels":
        return df.withColumn("customer_lifetime_months",
                             F.round("customer_lifetime_months").cast("int"))
    return df


def write_counted(df: DataFrame, path: str) -> int:
    """Write the rows and check that as many are stored as were handed over."""
    # A count of its own reads few columns. An Observation would spare it, but a session
    # that has used one can't run Spark ML models any more.
    expected = df.count()
    df.write.parquet(path)
    stored = df.sparkSession.read.parquet(path).count()
    verify_count(path, expected, stored)
    return stored


def verify_count(path: str, handed_over: int, stored: int) -> None:
    if stored != handed_over:
        raise RuntimeError(f"{path} holds {stored} rows instead of {handed_over}")


def publish(spark: SparkSession, versions: str, target: str) -> None:
    """Record ``target`` as the current version among ``versions``."""
    record = spark.createDataFrame([(target,)], "value string").coalesce(1)
    record.write.text(f"{versions}/published-{time.time_ns():020d}")


def current_store(spark: SparkSession, versions: str) -> str | None:
    """Folder of the version published last; None before the first."""
    records = [n for n in list_children(spark, versions)
               if n.startswith("published-") and path_exists(spark, f"{versions}/{n}/_SUCCESS")]
    return spark.read.text(f"{versions}/{records[-1]}").first()["value"] if records else None


def load_store(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Upsert the latest version of each key into ``target``, parents first.

    A winning row that breaks a NOT NULL rule, or whose customer was not
    loaded, goes to ``target/quarantine/<table>`` with the rule it failed.
    Rows are counted as they are handed to the writer and again in the
    stored table; a difference fails the load.
    """
    loaded_customers: DataFrame | None = None
    results = []
    for table in STORE_TABLES:
        raw = tables[table]
        winners = latest_per_key(raw, KEYS[table], VERSION_COLUMN[table])
        parents = None if table == "customers" else loaded_customers
        checked, rule = _failed_rule(table, parents, winners)
        checked = checked.withColumn("_rule", rule)
        good = store_ready(table, checked.filter(F.col("_rule").isNull())
                           .select(*[c for c in raw.columns]))
        bad = checked.filter(F.col("_rule").isNotNull()).select(
            *[c for c in raw.columns], F.col("_rule").alias("failed_rule"))
        loaded = write_counted(good, table_path(target, table))
        rejected = write_counted(bad, f"{target}/quarantine/{table}")
        if table == "customers":
            loaded_customers = spark.read.parquet(table_path(target, table)).select("customer_id")
        results.append((table, raw.count(), loaded, rejected))
    return spark.createDataFrame(
        results, "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint")


CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "multiLine": "true",
}


def _csv_lines(df: DataFrame) -> DataFrame:
    """Each row as one CSV record, the first of every partition below a header line.

    Spark's CSV writer leaves a field unquoted whose only special character is a tab.
    """
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
            text = F.when((c == "") | c.rlike('[,"\\t\\r\\n]'), quoted).otherwise(c)
        elif isinstance(f.dataType, TimestampType):
            text = F.date_format(c, CSV_OPTIONS["timestampFormat"])
        elif isinstance(f.dataType, TimestampNTZType):
            text = F.date_format(c, CSV_OPTIONS["timestampNTZFormat"])
        else:
            text = c.cast("string")
        fields.append(F.coalesce(text, F.lit("")))
    # The lower 33 bits of the id count the rows of a partition.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    header = F.when(first, F.lit(",".join(df.columns) + "\n")).otherwise(F.lit(""))
    return df.select(F.concat(header, F.concat_ws(",", *fields)).alias("value"))


def export_csv(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each table whole as a folder of headed CSV files; return row counts.

    Fields with commas, quotes, tabs or line breaks are quoted (quotes
    doubled), null is an empty field and an empty string a quoted empty
    field, blanks and tabs are kept, so reading back with
    ``read_csv_table`` returns the same rows.
    """
    parts = []
    for name, df in tables.items():
        if df.isEmpty():
            df.write.options(**CSV_OPTIONS).csv(f"{target}/{name}")  # the header alone
        else:
            _csv_lines(df).write.option("lineSep", "\n").text(f"{target}/{name}")
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_written"))
                       .select(F.lit(name).alias("table_name"), "rows_written"))
    return reduce(DataFrame.unionByName, parts)


EMPTY_MARK = "\u0001"


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an exported table back with its declared schema.

    An unquoted empty field is null and a quoted one the empty string: the
    reader marks quoted empties with a control character that is mapped
    back to "" in string columns.
    """
    schema = SCHEMAS[name]
    df = spark.read.options(**CSV_OPTIONS).option("emptyValue", EMPTY_MARK).schema(schema).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.simpleString() == "string" else F.col(f.name)
        for f in schema.fields])


def erase_customers(tables: dict[str, DataFrame], ids: DataFrame, target: str) -> DataFrame:
    """Rewrite the four store tables without the given customers; return counts.

    Every row whose customer_id is among ``ids`` is removed (all versions,
    children included); orphans and other rows stay as they are.
    """
    ids = ids.select("customer_id").distinct()
    parts = []
    for table in STORE_TABLES:
        df = tables[table]
        kept = df.join(ids, "customer_id", "left_anti").select(*df.columns)
        after = write_counted(kept, table_path(target, table))
        before = df.count()
        parts.append((table, before, before - after, after))
    return ids.sparkSession.createDataFrame(
        parts, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")

