"""Exact duplicates by progressive refinement, in DataFrame operations only.

Rows are grouped by text length, then by a hash of the text's beginning; the
whole text is hashed only for rows that still share both with another row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.scratch import Scratch, with_keys


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = 256,
                     extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, and the `extra` expressions over the input's columns.

    Texts are equal when their bytes are; null counts as empty. Of equal texts
    the row with the largest id stays (a null id counts as smallest); rows that
    also share that id are all marked kept. Columns of the input other than the
    two named are read only by `extra`.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    extra = extra or {}
    body = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sized = docs.select(F.col(id_col).alias("_id"), body.alias("_text"), F.octet_length(body).alias("_length"),
                        *[e.alias(f"_x_{name}") for name, e in extra.items()])
    head = F.xxhash64(F.substring("_text", 1, prefix_chars))

    lengths = sized.groupBy("_length").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_length")
    # Counted per beginning before lengths meet, so that a very common text weighs one row per task.
    # Saved, so that Spark knows how few they are and sends them to the texts instead of moving every text.
    heads = scratch.save(
        sized.select("_length", head.alias("_head")).groupBy("_length", "_head").agg(F.count(F.lit(1)).alias("_n"))
        .join(lengths, "_length", "left_semi").where("_n > 1").select("_length", "_head", F.lit(True).alias("_shared")), "heads")
    hashed = scratch.save(
        sized.withColumn("_head", head).join(heads, ["_length", "_head"], "left")
        .select("_id", F.when(F.col("_shared"), F.unhex(F.sha2("_text", 256))).alias("_full"),
                *[f"_x_{name}" for name in extra]), "hashed")

    shared = hashed.where(F.col("_full").isNotNull())
    # Saved, so that both sides of the join are plain tables and Spark can split a very common text.
    groups = scratch.save(shared.groupBy("_full").agg(F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_size")), "groups")
    alone = hashed.where(F.col("_full").isNull()).withColumns({"_keep": F.col("_id"), "_size": F.lit(1).cast("bigint")})
    return shared.join(groups, "_full").unionByName(alone).select(
        F.col("_id").alias(id_col), F.col("_keep").alias("keep_id"), F.col("_size").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"), *[F.col(f"_x_{name}").alias(name) for name in extra])


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that stay, with all their columns; of rows equal in id and text, one."""
    mark = {"_key": F.coalesce(F.col(id_col).cast("string"), F.lit("")),
            "_hash": F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))}
    kept = duplicate_groups(docs, id_col, text_col, extra=mark).where("kept").select("_key", "_hash")
    return (with_keys(docs, mark).join(kept, ["_key", "_hash"], "left_semi").dropDuplicates(["_key", "_hash"])
            .select("_row.*"))
