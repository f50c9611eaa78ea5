"""The operators applied to the text, vector and web tables of a source folder."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (exact_dedup, importance, language, manifest, mixing, packing, repeats, sharding, simhash, topk, toxicity,
                           url_filter, warc)
from churnlens.llm.scratch import fold_bucket

SHINGLE_WORDS, MOST_BITS = 4, 4
SOURCE_WEIGHTS, MIX_BUDGET, MOST_COPIES = [3, 1, 2], 1.5, 2.0
URL_RULES = [url_filter.Rule("allow", "org"), url_filter.Rule("block", "example.org", "/es/"),
             url_filter.Rule("block", "example.org", "/en/1"), url_filter.Rule("allow", "com", "/fr/"),
             url_filter.Rule("block", "com", "/de/")]

# What exact_duplicates returns, for DuckDB.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

# What nearest_vectors returns, for DuckDB: every query against every other row.
NEAREST_VECTORS_SQL = """
WITH whole AS (
  SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v
  FROM embeddings
  WHERE embedding IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0),
scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
  FROM whole q JOIN whole c ON q.vec_id <> c.vec_id
  WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score
FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out fold."""
    docs = table(spark, source_dir, "documents")
    held_out = fold_bucket(F.col("doc_id")) == 0
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every web page written to WARC archives, repeated pages as revisits, and what the archives hold."""
    return warc.archive_pages(table(spark, source_dir, "pages"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    vectors = table(spark, source_dir, "embeddings")
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, source_dir, "documents"), length=SHINGLE_WORDS, most_bits=MOST_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document repeat runs of 20 words seen earlier, and a digest of what is left."""
    found = repeats.drop_repeats(table(spark, source_dir, "documents"), length=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = fold_bucket(F.col("doc_id")) == 0
    model = toxicity.fit_toxicity(docs, table(spark, source_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and whether it is the one to keep."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return exact_dedup.duplicate_groups(table(spark, source_dir, "documents"), extra={"text_sha256": digest})


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every tokenized document lies in sequences of 1024 tokens.

    The vocabulary comes from the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(table(spark, source_dir, "documents"), tokenizer, window=1024)


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to crawl every page's URL, by rule or by how its spelling compares with URLs under the rules."""
    return url_filter.filter_urls(table(spark, source_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often every document enters a mix that gives its source the words it is meant to have."""
    mixed = mixing.mix(table(spark, source_dir, "documents"), SOURCE_WEIGHTS, MIX_BUDGET, MOST_COPIES)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, checked against a copy in which a third of the texts lost their capitals."""
    docs = table(spark, source_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0,
                     manifest.row_digest([*map(F.col, columns[:-1]), small]))
    made = manifest.build_manifest(docs, columns, "doc_id", "lang", extra={"altered": altered})
    return manifest.check_rows(made, F.coalesce("altered", F.unhex("leaf"))).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents dealt to 40 shards of nearly equal size in bytes, copies of a text together."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), F.xxhash64(text).alias("copies"))
    dealt = sharding.shard_rows(rows, 40, F.col("size"), F.col("copies"))
    return dealt.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of all documents of 20 words or more, drawn by how much their words resemble the benchmark's."""
    drawn = importance.resample(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"),
                                percent=10, least_words=20, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
