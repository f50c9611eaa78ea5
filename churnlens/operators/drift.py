"""How far the values in scoring requests have moved from the profile a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import ratio
from churnlens.functions.ranking import running_totals

TENTHS = range(1, 10)


def feature_drift(reference: DataFrame, current: DataFrame, numbers: list[str], texts: list[str], floor: float = 1e-4) -> DataFrame:
    """Per feature: values in ``current``, their null share, and the population stability index.

    Numbers fall into ten bins cut at the tenths of the reference values; every
    text is a bin. Values are folded to counts first, so the order that gives the
    cut points is laid over distinct values only.
    """
    def counted(rows: DataFrame, side: str) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), 6).alias("number"), F.lit(None).cast("string").alias("text"))
                 for c in numbers]
        cells += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text")) for c in texts]
        return rows.select(F.inline(F.array(*cells))).groupBy("feature", "number", "text").agg(F.count(F.lit(1)).alias(side))

    both = counted(reference, "r").unionByName(counted(current, "c"), allowMissingColumns=True).groupBy("feature", "number", "text").agg(
        F.coalesce(F.sum("r"), F.lit(0)).alias("r"), F.coalesce(F.sum("c"), F.lit(0)).alias("c")).checkpoint()
    placed = running_totals(both.filter(F.col("number").isNotNull() & (F.col("r") > 0)).select("feature", "number", "r"),
                            ["feature", "number"], sums={"through": F.col("r")})
    sizes = placed.groupBy("feature").agg(F.sum("r").alias("n"), F.min(F.col("through") - F.col("r")).alias("start"))
    last = F.col("through") - F.col("start")
    cut = [F.max(F.when((F.ceil(F.col("n") * k / 10) <= last) & (F.ceil(F.col("n") * k / 10) > last - F.col("r")), F.col("number")))
           for k in TENTHS]
    # One row per feature.
    cuts = placed.join(F.broadcast(sizes), "feature").groupBy("feature").agg(F.array(*cut).alias("cuts"))
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    bin_ = F.when(F.col("number").isNotNull(), F.size(F.filter("cuts", lambda c: c < F.col("number"))).cast("string")).otherwise(F.col("text"))
    bins = both.join(F.broadcast(cuts), "feature", "left").groupBy("feature", known.alias("known"), bin_.alias("bin")).agg(
        F.sum("r").alias("r"), F.sum("c").alias("c"))
    of_feature = Window.partitionBy("feature", "known")
    share = {s: F.greatest(F.coalesce(ratio(F.col(s), F.sum(s).over(of_feature)), F.lit(0.0)), F.lit(floor)) for s in "rc"}
    terms = bins.withColumn("term", F.when(F.col("known"), (share["c"] - share["r"]) * F.log(share["c"] / share["r"])))
    values = F.sum(F.when(F.col("known"), F.col("c")).otherwise(0))
    return terms.groupBy("feature").agg(
        values.alias("current_values"), ratio(F.sum("c") - values, F.sum("c")).alias("null_share"),
        F.coalesce(F.sum("term"), F.lit(0.0)).alias("psi"))
