"""From raw documents to packed training sequences.

Toxic documents go first, then exact copies, then near-duplicates; what is left is
mixed to the sources' target weights and packed. Every stage is written to the
shared folder before the next one reads it, so a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnlens.llm import exact_dedup, mixing, packing, simhash, toxicity
from churnlens.llm.queries import MIX_BUDGET, MOST_BITS, MOST_COPIES, SHINGLE_WORDS, SOURCE_WEIGHTS, table
from churnlens.llm.scratch import Scratch


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that score below 0.5; the model learns from all that `labels` marks."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, table(spark, source_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest doc_id."""
    return exact_dedup.drop_duplicates(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest doc_id."""
    return simhash.drop_near_duplicates(docs, length=SHINGLE_WORDS, most_bits=MOST_BITS)


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: a row for each copy."""
    return mixing.mixed_documents(docs, SOURCE_WEIGHTS, MIX_BUDGET, MOST_COPIES)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of documents laid into sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("toxicity", without_toxic), ("exact dedup", without_copies), ("near-duplicates", without_near_duplicates),
          ("mixing", mixed), ("packing", packed)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a source folder."""
    scratch = Scratch(spark, "pipeline")
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
