"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """node and root for every node that has a link to another; root is the component's smallest node.

    `links` has two integer columns. Each round hangs every node's larger
    neighbours, then its smaller ones, under the smallest node it knows, until
    all hang under their root. Rounds grow with the logarithm of the size, and
    no neighbourhood is ever collected.
    """
    a, b = (F.col(c) for c in links.columns)
    links = scratch.save(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        up = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        up = scratch.save(up, "up")
        least = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = scratch.save(down.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "down")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
