"""Small frames for the text operators; all rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

DOCS = "doc_id bigint, text string, lang string, source string, kept string, score double"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from (doc_id, text[, lang[, source]]), with extra columns whose names operators also use."""

    def make(*rows: tuple) -> DataFrame:
        return spark.createDataFrame([(*r, *[None] * (4 - len(r)), "extra", 1.5) for r in rows], DOCS).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_docs(docs_of):
    """Null and blank texts, repeated rows, a null id, a very long text and characters of several bytes."""
    return docs_of((1, None), (2, ""), (3, " \n\t"), (4, "one two"), (4, "one two"), (None, "one two"), (5, "word " * 60_000),
                   (6, "ünïcode \u00a0 日本語 😀"), (7, "<|endoftext|> x"))
