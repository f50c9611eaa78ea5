"""Matching every row with the latest earlier event of the same key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.ranking import running_totals


def latest_before(rows: DataFrame, events: DataFrame, key: str, time: str, tie: str, values: list[str],
                  out: str = "matched") -> DataFrame:
    """Rows with a struct of ``values`` from the latest event of their key at or before their time.

    Events at equal times are told apart by ``tie``, the greatest wins. A row
    without such an event gets a null struct. Rows and events are laid on one
    line by key and time, and each row takes the greatest event before it. So
    no pair of rows is ever built, and a key with very many rows is spread
    over several tasks.
    """
    found = F.struct(F.col(key).alias("_key"), F.col(time).alias("_time"), F.col(tie).alias("_tie"),
                     F.struct(*values).alias("_values"))
    line = events.filter(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(0).alias("_kind"), F.xxhash64(tie).alias("_last"),
        found.alias("_event")).unionByName(
        rows.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(1).alias("_kind"),
                    F.xxhash64(*rows.columns).alias("_last"), F.struct(*rows.columns).alias("_row")), allowMissingColumns=True)
    placed = running_totals(line, ["_key", "_time", "_kind", "_last"], maxes_before={"_latest": F.col("_event")})
    same: Column = F.col("_latest._key") == F.col("_key")
    return placed.filter(F.col("_kind") == 1).select("_row.*", F.when(same, F.col("_latest._values")).alias(out))
