"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target number of words; every document of it then has the
same expected number of copies. The fractional parts are settled in duels: of
two documents one passes expected words to the other until one of them has a
whole number of copies. The words expected of a source never change, so what the
mix takes differs from the target by less than one document. Duels run inside
bounded groups, and what each group leaves open meets in the next level.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.ranking import running_totals
from churnlens.llm.scratch import Scratch, with_keys

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between spaces and line breaks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: list[float], budget: float, most: float) -> DataFrame:
    """Columns source, source_size, target for a table of source and source_size.

    Sources in code-point order, null last, take the weights in turn and share
    `budget` times all sizes. No target exceeds `most` times its source's size;
    the excess goes to the others by weight. That is the level L at which
    sum(min(cap, L * weight)) reaches the budget, and L is the largest of
    (budget - caps of the first k) / (weights of the rest) over all k, with
    sources ordered by cap / weight.
    """
    known = F.col("source").isNotNull()
    placed = running_totals(sizes, [F.when(known, 0).otherwise(1), F.col("source")], position="_place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_place") % len(weights) + 1).cast("int"))
    capped = placed.withColumns({"_weight": weight, "_cap": F.col("source_size") * float(most)})
    summed = running_totals(capped, [F.col("_cap") / F.col("_weight"), F.col("_place")], position="_order", totals=True,
                            sums={"_caps": F.col("_cap"), "_weights": F.col("_weight"), "_words": F.col("source_size").cast("double")})
    before = (F.lit(float(budget)) * F.col("_words_total") - (F.col("_caps") - F.col("_cap"))) / (
        F.col("_weights_total") - (F.col("_weights") - F.col("_weight")))
    level = summed.agg(F.max(before).alias("_level"))
    return summed.join(F.broadcast(level)).select(
        "source", "source_size", F.least(F.col("_cap"), F.col("_level") * F.col("_weight")).alias("target"))


def settle(size: np.ndarray, part: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int]:
    """Round fractional copies to 0 or 1, keeping sum(size * part); returns them and the one left open (or -1).

    The document left open so far meets the next in the given order, largest
    first, so that what stays open at the end is small.
    """
    out = part.copy()
    chance = rng.random(len(size))
    held = -1
    for i in np.flatnonzero((part > 1e-9) & (part < 1 - 1e-9)):
        if held < 0:
            held = i
            continue
        a, b = out[held] * size[held], out[i] * size[i]
        up, down = min(size[held] - a, b), min(a, size[i] - b)
        moved = up if chance[i] * (up + down) < down else -down
        out[held], out[i] = (a + moved) / size[held], (b - moved) / size[i]
        if 1e-9 < out[i] < 1 - 1e-9:
            held = i
        elif not 1e-9 < out[held] < 1 - 1e-9:
            held = -1
    out = np.where(np.arange(len(out)) == held, out, np.round(out))
    return out, held


def duels(seed: int, level: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Settles one group of a source; the last level also draws for the document left open."""

    def play(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("id", "ascending")])
        name = table["source"][0].as_py()
        rng = np.random.default_rng([seed, level, table["bucket"][0].as_py(), *(name.encode() if name is not None else (256,))])
        part, held = settle(table["size"].to_numpy().astype(float), table["part"].to_numpy(), rng)
        if last and held >= 0:
            part[held] = float(rng.random() < part[held])
            held = -1
        table = table.set_column(table.schema.get_field_index("part"), "part", pa.array(part))
        return table.append_column("settled", pa.array(np.arange(len(part)) != held))

    return play


def mix(docs: DataFrame, weights: list[float], budget: float = 1.0, most: float = 2.0, seed: int = 0,
        group: int = 5_000, id_col: str = "doc_id", source_col: str = "source", size: Column | None = None) -> DataFrame:
    """One row per input row: id, source, size, source_size, target (both of its source), copies and taken (copies * size).

    `size` defaults to the words of column text. Documents without words get no
    copies. A null source is a source of its own. The draw depends only on ids,
    sizes and `seed`, so reruns agree however the rows are spread.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    size = word_count(F.col("text")) if size is None else size
    rows = scratch.save(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                                    size.cast("bigint").alias("size")), "sizes")
    sources = scratch.save(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_n")),
                           "sources")
    targets = source_targets(sources.select("source", "source_size"), weights, budget, most)
    targets = scratch.save(targets.join(sources.select(F.col("source").alias("_s"), "_n"), F.col("source").eqNullSafe(F.col("_s")))
                           .drop("_s").withColumn("_groups", F.ceil(F.col("_n") / group)), "targets")

    expected = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = targets.withColumnRenamed("source", "_s")
    open_ = (rows.join(known, F.col("source").eqNullSafe(F.col("_s"))).drop("_s", "_n")
             .withColumns({"part": expected, "whole": F.floor(expected), "bucket": F.pmod(F.xxhash64("id", F.lit(seed)), "_groups")})
             .withColumn("part", F.col("part") - F.col("whole")))
    groups = targets.agg(F.max("_groups")).first()[0] or 0
    schema = open_.withColumn("settled", F.lit(True)).schema
    done, level = [], 0
    while groups:
        last = groups == 1
        played = scratch.save(open_.groupBy("source", "bucket").applyInArrow(duels(seed, level, last), schema), f"level{level}")
        done.append(played.where("settled"))
        open_ = played.where("not settled").drop("settled").withColumn("bucket", F.floor(F.col("bucket") / group))
        groups, level = (0 if last else -(-groups // group)), level + 1
    out = done[0] if done else open_.limit(0)
    for more in done[1:]:
        out = out.unionByName(more)
    copies = (F.col("whole") + F.col("part")).cast("bigint")
    return out.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", copies.alias("copies"),
                      (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: list[float], budget: float = 1.0, most: float = 2.0, seed: int = 0,
                    id_col: str = "doc_id") -> DataFrame:
    """The documents of the mix with all their columns, each as often as it has copies; rows that share an id share a decision."""
    copies = (mix(docs, weights, budget, most, seed, id_col=id_col).where("copies > 0")
              .groupBy(F.col(id_col).alias("_mix_id")).agg(F.max("copies").cast("int").alias("_copies")))
    taken = with_keys(docs, {"_id": F.col(id_col)}).join(copies, F.col("_id").eqNullSafe(F.col("_mix_id")))
    return taken.select("_row", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*")
