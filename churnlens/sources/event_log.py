"""The service's one mixed JSON event log, split into typed tables by each record's own type."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from churnlens.sources.schemas import SCHEMAS

# Which field names the type of a record, the type's value, and the table it belongs to.
RECORD_TYPES = {"prediction_log": ("event_type", "prediction_request"), "feedback_log": ("event_type", "feedback_received"),
                "request_log": ("metric_type", "request_timing")}
QUARANTINE = "quarantine"
BROKEN = "_broken"

RECORDS = ("record_type string, logged_at timestamp, request_id string, customer_id string, churn_probability double, "
           "will_churn boolean, model_version string, predicted_churn boolean, actual_churn boolean, feedback_type string, "
           "endpoint string, http_method string, status_code int, duration_ms double")


def record_schema() -> StructType:
    """The fields of all record types together; a field that several share has one type."""
    fields = {f.name: f for name in RECORD_TYPES for f in SCHEMAS[name].fields}
    return StructType([*fields.values(), *[StructField(n, StringType()) for n in ("event_type", "metric_type", BROKEN)]])


def split_events(lines: DataFrame, target: str, column: str = "value") -> dict[str, DataFrame]:
    """Write every line to the table of its type under ``target``, in one pass, and return the tables.

    Only the type decides, never which fields a record has. Lines that are no
    whole JSON record, hold a value of the wrong type, or have another type go to
    the table ``quarantine`` as they came, with the reason.
    """
    parsed = lines.select(F.col(column).alias("line"), F.from_json(column, record_schema(), {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN}).alias("r"))
    broken = F.col("r").isNull() | F.col(f"r.{BROKEN}").isNotNull()
    kind: Column = reduce(lambda rest, t: F.when(F.col(f"r.{t[1][0]}") == t[1][1], t[0]).otherwise(rest), RECORD_TYPES.items(),
                          F.lit(QUARANTINE))
    table = F.when(broken, QUARANTINE).otherwise(kind)
    fields = [f.name for f in record_schema().fields if f.name not in ("event_type", "metric_type", BROKEN)]
    apart = F.col("table") == QUARANTINE
    placed = parsed.withColumn("table", table).select(
        "table", *[F.when(~apart, F.col(f"r.{f}")).alias(f) for f in fields], F.when(apart, F.col("line")).alias("line"),
        F.when(apart, F.when(broken, "broken").otherwise("other type")).alias("reason"))
    placed.write.partitionBy("table").parquet(target)
    read = lines.sparkSession.read
    written = read.parquet(target)
    tables = {name: written.filter(F.col("table") == name).select(*SCHEMAS[name].names) for name in RECORD_TYPES}
    return tables | {QUARANTINE: written.filter(F.col("table") == QUARANTINE).select("line", "reason")}


def typed_records(tables: dict[str, DataFrame]) -> DataFrame:
    """The records of all types as one table; columns that a type lacks are null."""
    shape = StructType.fromDDL(RECORDS)
    parts = [tables[name].select(*[
        F.lit(kind).alias(f.name) if f.name == "record_type" else F.col(f.name) if f.name in SCHEMAS[name].names
        else F.lit(None).cast(f.dataType).alias(f.name) for f in shape]) for name, (_, kind) in RECORD_TYPES.items()]
    return reduce(DataFrame.unionByName, parts)
