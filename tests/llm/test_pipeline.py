"""The whole way from documents to packed sequences; the texts are made up for the test."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

import corpus_pipeline
from churnlens.llm import exact_dedup, mixing, simhash
from churnlens.llm.scratch import with_keys

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def written(spark):
    """Saves documents and labels the way a source folder holds them."""

    def make(docs: list, labels: list) -> str:
        folder = tempfile.mkdtemp(prefix="corpus-")
        spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        return folder

    return make


def test_each_stage_takes_effect(spark, written):
    os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    draw = random.Random(21)
    words = ["".join(draw.choices("aeioulnrst", k=6)) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=40) + ["scum", "moron"] * 3 * (i % 4 == 0)) for i in range(200)]
    texts += [texts[1], texts[1], texts[2] + " end", "", None]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    folder = written(rows, [(i, 1, int(i % 4 == 0)) for i in range(150)])
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
        kept.append({r.doc_id for r in docs.collect()})
    toxic, exact, near, mixed = kept
    assert len({i for i in toxic if i < 200 and i % 4 == 0}) <= 5 and len({i for i in toxic if i % 4}) >= 145
    assert exact & {1, 200, 201} == {201} and len(exact & {203, 204}) == 1 and near <= exact and mixed <= near
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} <= near and pieces
    assert corpus_pipeline.run(spark, written([], [])).count() == 0


def test_columns_may_be_named_like_keys(docs_of):
    docs = docs_of((1, "a b c"), (2, "a b c"), (3, "d e f g")).withColumnsRenamed({"lang": "_key", "kept": "_hash", "score": "_copies"})
    for one in (docs, docs.withColumnRenamed("_key", "_row"), docs.withColumnRenamed("_key", "_copy")):
        for found in (exact_dedup.drop_duplicates(one), simhash.drop_near_duplicates(one), mixing.mixed_documents(one, [1.0])):
            assert found.columns == one.columns and {r["_hash"] for r in found.collect()} == {"extra"}
    assert with_keys(docs, {"_key": docs["doc_id"]}).select("_row.*").columns == docs.columns
