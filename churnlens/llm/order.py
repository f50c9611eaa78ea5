"""Places in a total order, without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.scratch import Scratch


def number_rows(scratch: Scratch, rows: DataFrame, order: list[Column], name: str, place: str = "_place") -> DataFrame:
    """The rows with their place, from 0, in `order`; rows that tie in all of it follow each other in any order.

    Each task sorts one range and numbers its rows; the only table that every
    task gets holds one row per range.
    """
    laid = scratch.save(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("_at", F.monotonically_increasing_id()), name)
    ranges = laid.groupBy(F.shiftright("_at", 33).alias("_range")).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.select("_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (laid.withColumn("_range", F.shiftright("_at", 33)).join(F.broadcast(shifts), "_range")
            .withColumn(place, F.col("_at") + F.col("_shift")).drop("_range", "_at", "_shift"))
