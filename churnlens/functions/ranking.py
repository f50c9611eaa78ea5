"""Global order without a single-partition window.

``Window.orderBy`` with no partition, or one partitioned by a hot key, runs
in a single task. These helpers range-partition the rows on a total order
(so a hot key is spread over many partitions), freeze that layout with a
reliable checkpoint, total each partition, and add the totals of the
partitions before it. The totals table has one row per partition, so its
size is bounded by the partition count, never by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import shared_dir

_PART = "_range_part"


def _order_cols(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def running_totals(df: DataFrame, order: list[str | Column],
                   sums: dict[str, Column] | None = None,
                   partitions: int | None = None,
                   position: str = "_pos", total: str | None = None,
                   totals: bool = False,
                   maxes_before: dict[str, Column] | None = None) -> DataFrame:
    """Add a 0-based global ``position`` and inclusive running sums.

    ``order`` must be a total order (end with a unique column). ``sums`` maps
    an output name to a numeric column expression; the output holds, for
    each row, the sum of that expression over this row and every row
    before it in the order. With ``totals`` each sum also gets a
    ``<name>_total`` column holding its grand total; ``total`` names a
    column for the overall row count. ``maxes_before`` maps an output name
    to an expression whose maximum over the rows strictly before each row
    is returned (null for the first row).
    """
    sums = sums or {}
    maxes = maxes_before or {}
    spark = df.sparkSession
    shared_dir(spark)  # fails early when no reliable checkpoint folder is set
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    cols = _order_cols(order)
    staged = df.select("*", *[expr.alias(f"_v_{name}") for name, expr in sums.items()],
                       *[expr.alias(f"_x_{name}") for name, expr in maxes.items()])
    ranged = (staged.repartitionByRange(n, *cols)
                    .sortWithinPartitions(*cols)
                    .withColumn(_PART, F.spark_partition_id()))
    # Freeze the sampled range bounds: the per-partition totals and the rows
    # they are added to must come from the same layout.
    ranged = ranged.checkpoint(eager=True)

    part_totals = ranged.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(F.col(f"_v_{name}")).alias(f"_t_{name}") for name in sums],
        *[F.max(F.col(f"_x_{name}")).alias(f"_m_{name}") for name in maxes])
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = part_totals.select(
        _PART,
        F.sum("_n").over(everything).alias("_total_n"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_off_{name}")
          for name in sums],
        *[F.coalesce(F.sum(f"_t_{name}").over(everything), F.lit(0)).alias(f"_all_{name}")
          for name in sums],
        *[F.max(f"_m_{name}").over(before).alias(f"_mo_{name}") for name in maxes])

    inside = Window.partitionBy(_PART).orderBy(*cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), _PART)
    out = out.withColumn(position, F.col("_off_n") + F.row_number().over(
        Window.partitionBy(_PART).orderBy(*cols)) - 1)
    for name in sums:
        out = out.withColumn(name, F.col(f"_off_{name}") + F.sum(f"_v_{name}").over(inside))
    earlier = Window.partitionBy(_PART).orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    for name in maxes:
        out = out.withColumn(name, F.greatest(F.col(f"_mo_{name}"), F.max(f"_x_{name}").over(earlier)))
    if total:
        out = out.withColumn(total, F.col("_total_n"))
    if totals:
        out = out.withColumns({f"{name}_total": F.col(f"_all_{name}") for name in sums})
    drop = [_PART, "_off_n", "_total_n", *[f"_off_{n}" for n in sums],
            *[f"_v_{n}" for n in sums], *[f"_all_{n}" for n in sums],
            *[f"_x_{n}" for n in maxes], *[f"_mo_{n}" for n in maxes]]
    return out.drop(*drop)


def ntile_from_position(position: Column, total: Column, tiles: int) -> Column:
    """1-based NTILE of a 0-based position among ``total`` rows.

    The first ``total mod tiles`` tiles hold one extra row, as SQL NTILE does.
    """
    q = F.floor(total / tiles)
    r = total - q * tiles
    big = r * (q + 1)
    return (F.when(position < big, F.floor(position / (q + 1)))
             .otherwise(r + F.floor((position - big) / q)) + 1).cast("int")


def global_ntile(df: DataFrame, order: list[str | Column], tiles: int, out: str,
                 partitions: int | None = None) -> DataFrame:
    """NTILE(tiles) over the whole frame in ``order``, without one-task windows."""
    ranked = running_totals(df, order, partitions=partitions, position="_ntile_pos",
                            total="_ntile_n")
    return (ranked.withColumn(out, ntile_from_position(F.col("_ntile_pos"), F.col("_ntile_n"), tiles))
                  .drop("_ntile_pos", "_ntile_n"))
