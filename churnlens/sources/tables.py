"""Reading the source tables and resolving repeated rows and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.sources.schemas import SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema, from Parquet or from headed CSV.

    A CSV table may lack columns (older exports omit the audit times); it is
    read as text and conformed, so absent columns take their defaults.
    """
    if fmt == "parquet":
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))
    if fmt == "csv":
        raw = (spark.read.option("header", "true").option("multiLine", "true")
               .option("escape", '"').csv(f"{source_dir.rstrip('/')}/{name}.csv"))
        return conform(raw, name)
    raise ValueError(f"unknown format {fmt}")


# Values the store gives a column a source leaves out.
DEFAULTS = {
    "monthly_charges": 0, "total_charges": 0, "processing_fee": 0, "contract_length": 12,
    "account_status": "Active", "currency": "CAD", "paperless_billing": False, "auto_pay": False,
    "is_recurring": False, "escalated": False, "win_back_eligible": True,
}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast to the declared types; an absent column gets its default.

    Unparseable values become null (``try_cast``), so a bad field is caught
    by the constraint checks instead of failing the read. Audit times
    default to the load time; other absent columns are null.
    """
    present = set(df.columns)
    cols = []
    for f in SCHEMAS[name].fields:
        if f.name in present:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        elif f.name in ("created_at", "updated_at"):
            cols.append(F.localtimestamp().cast(f.dataType).alias(f.name))
        else:
            default = DEFAULTS.get(f.name)
            cols.append((F.lit(default) if default is not None else F.lit(None))
                        .cast(f.dataType).alias(f.name))
    return df.select(*cols)


def register_views(spark: SparkSession, source_dir: str, names: list[str] | None = None) -> None:
    """Register every table as a temporary view under its own name."""
    for name in names or list(SCHEMAS):
        read_table(spark, source_dir, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, source_dir: str, query: str, args: dict | None = None) -> DataFrame:
    """Parameterised SQL over the tables, e.g. ``WHERE customer_id = :id``."""
    register_views(spark, source_dir)
    return spark.sql(query, args=args or {})


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, n) for n in names]


def latest_version(df: DataFrame, key: str | list[str], version: str = "updated_at") -> DataFrame:
    """Keep, per key, the row with the latest ``version`` (null counts as earliest).

    Rows equal in key and version are copies, so any of them may win.
    The shuffle is on the key, whose versions are few per value.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last())
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .filter(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def distinct_by(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key for tables whose rows equal in the key are whole-row copies.

    A hash ``distinct`` over the row is then the same as keeping one row per
    key, and it plans as a map-side combined hash aggregate instead of the
    sort that ``dropDuplicates(key)`` needs for string columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the frame")
    return df.distinct()


def customers_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_version(read_table(spark, source_dir, "customers"), "customer_id")


# The transaction columns every feature, report and model reads.
TRANSACTION_COLUMNS = ["transaction_id", "customer_id", "transaction_date", "transaction_type",
                       "amount", "payment_method", "status"]


def transactions_distinct(spark: SparkSession, source_dir: str,
                          columns: list[str] = TRANSACTION_COLUMNS) -> DataFrame:
    """One row per transaction_id over the given columns.

    Repeated transactions are whole-row copies, so a hash ``distinct`` over
    a projection that includes the key keeps exactly one row per id, reads
    only those columns (not the long descriptions) and avoids the sort that
    ``dropDuplicates`` on a key plans for string columns.
    """
    if "transaction_id" not in columns:
        raise ValueError("the projection must keep transaction_id")
    return read_table(spark, source_dir, "account_transactions").select(*columns).distinct()


def tickets_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_version(read_table(spark, source_dir, "support_tickets"), "ticket_id")


# The label columns the features and reports read.
LABEL_COLUMNS = ["customer_id", "is_churned", "churn_reason"]


def labels_distinct(spark: SparkSession, source_dir: str,
                    columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """One label row per customer_id (repeats are whole-row copies) over the given columns."""
    return distinct_by(read_table(spark, source_dir, "churn_labels").select(*columns), "customer_id")


def requests_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, source_dir, "score_requests"), "request_id")
