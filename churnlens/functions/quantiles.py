"""Exact quantiles of any number of rows, without holding a group's values in one buffer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.ranking import running_totals


def exact_quantiles(df: DataFrame, group: str, value: str, quantiles: list[float], out: str) -> DataFrame:
    """One row per group with an array of its interpolated quantiles.

    The q-quantile of n sorted values lies at position (n - 1) q, counted from 0,
    between its two neighbours. Equal values are first folded to a count, then every
    distinct value gets the range of positions it covers from a distributed running
    total. Nulls take no part; a group without values gives no row.
    """
    folded = (df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v"))
                .filter(F.col("_v").isNotNull()).groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_n")))
    placed = running_totals(folded, ["_g", "_v"], sums={"_end": F.col("_n")}).select("_g", "_v", "_n", "_end")
    groups = placed.groupBy("_g").agg(F.sum("_n").alias("_size"), F.min(F.col("_end") - F.col("_n")).alias("_start"))
    spans = placed.join(groups.withColumnRenamed("_g", "_of"), F.col("_g").eqNullSafe(F.col("_of")))
    last = F.col("_end") - F.col("_start")

    def at(position):
        return F.max(F.when((position < last) & (position >= last - F.col("_n")), F.col("_v")))

    places = [(F.col("_size") - 1) * F.lit(float(q)) for q in quantiles]
    found = spans.groupBy("_g").agg(
        F.first("_size").alias("_size"),
        *[at(F.floor(p)).alias(f"_low{i}") for i, p in enumerate(places)],
        *[at(F.ceil(p)).alias(f"_high{i}") for i, p in enumerate(places)])
    values = [F.when(F.col(f"_low{i}") == F.col(f"_high{i}"), F.col(f"_low{i}"))
              .otherwise((F.ceil(p) - p) * F.col(f"_low{i}") + (p - F.floor(p)) * F.col(f"_high{i}"))
              for i, p in enumerate(places)]
    return found.select(F.col("_g").alias(group), F.array(*values).alias(out))


def column_quantiles(df: DataFrame, columns: list[str], quantiles: list[float]) -> dict[str, list[float] | None]:
    """The exact quantiles of each whole column; None for a column without values."""
    long = df.select(F.posexplode(F.array(*[F.col(c).cast("double") for c in columns])).alias("_column", "_value"))
    found = {r["_column"]: r["_q"] for r in exact_quantiles(long, "_column", "_value", quantiles, "_q").collect()}
    return {c: found.get(i) for i, c in enumerate(columns)}
