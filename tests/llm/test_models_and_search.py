"""Language, toxicity, URL, archive and search operators."""

from __future__ import annotations

import gzip
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import language, queries, toxicity, url_filter, warc
from churnlens.llm.scratch import Scratch, fold_bucket
from conftest import data_root


def test_language_of_held_out_texts(spark, sf001, odd_docs):
    rows = queries.document_languages(spark, sf001).join(queries.table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    right = rows.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    model = language.fit_languages(odd_docs.withColumn("lang", F.lit("xx")))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(odd_docs, model).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0) and found[6][0] == "xx"
    assert language.fit_languages(odd_docs.limit(0)).predict("word") == ("und", 0.0)


def test_only_letters_have_a_language():
    assert len(language.grams("\U0001F600\U0001F680 \U0001F600")) == 0
    assert len(language.grams("\U00010437\U00010438")) > 0
    model = language.LanguageFilter.build(["xx"], language.grams("some words"), np.zeros(len(language.grams("some words")), int))
    assert model.predict("\U0001F600\U0001F680") == ("und", 0.0)


def test_many_languages_use_more_than_one_slice():
    gram = np.arange(1, 1401, dtype=np.uint64)
    model = language.LanguageFilter.build([f"l{i}" for i in range(70)], gram, np.arange(1400) // 20)
    assert all(model.counts(gram[20 * i:20 * i + 20]).argmax() == i for i in range(70))


def test_toxicity_of_held_out_texts(spark, sf001):
    rows = queries.document_toxicity(spark, sf001).join(queries.table(spark, sf001, "labels"), "doc_id").where("held_out")
    assert rows.where("toxic = 0 AND predicted = 1").count() == 0
    assert rows.where("toxic = 1 AND predicted = 1").count() >= rows.where("toxic = 1").count() / 2


def test_toxicity_of_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(4, 1), (5, 0), (6, None), (1, 0)], "doc_id bigint, toxic int")
    for given in (labels, labels.limit(0)):
        model = toxicity.fit_toxicity(odd_docs, given)
        rows = toxicity.score_toxicity(odd_docs, model).collect()
        assert len(rows) == 9 and all(0 <= r.score <= 1 for r in rows)
        assert toxicity.drop_toxic(odd_docs, model).columns == odd_docs.columns


def test_pruned_neighbours_equal_a_full_scan():
    """Texts of five languages that share a few words; many ties."""
    draw = np.random.default_rng(6)
    made = []
    for i in range(1500):
        ids = np.unique(np.concatenate([draw.integers(0, 4, 2), 4 + 60 * (i % 5) + draw.integers(0, 60, draw.integers(1, 6))]))
        w = draw.integers(1, 4, len(ids)).astype(float)
        made.append((ids, w / np.sqrt((w**2).sum())))
    dense = np.zeros((1500, 304))
    for i, (ids, w) in enumerate(made):
        dense[i, ids] = w
    index = toxicity.BlockMaxIndex(made, 304, block=16)
    assert 0 < len(index.every) < 304
    queries_at = range(0, 1500, 9)
    for i in queries_at:
        rows, found = index.nearest(made[i], 10)
        cosines = np.round(dense @ dense[i], 12)
        assert found == pytest.approx(np.sort(cosines)[::-1][:10])
        assert rows.tolist() == np.lexsort((np.arange(1500), -cosines))[:10].tolist()
    assert index.blocks_read < 0.5 * index.n_blocks * len(queries_at)


def test_toxicity_scores_equal_a_plain_computation(spark, docs_of):
    """Score, evidence and calibration from dense TF-IDF vectors of every word; the texts are made up for the test."""
    draw = random.Random(13)
    words = ["".join(draw.choices("aeioulnrst", k=5)) for _ in range(30)]
    texts = [" ".join(draw.choices(words, k=12) + ["scum"] * (i % 3 == 0)) for i in range(90)]
    docs = docs_of(*enumerate(texts))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, labels, voters=(5,))
    counts = np.array([[t.split().count(w) for w in [*words, "scum"]] for t in texts], float)
    used = (counts[:60] > 0).sum(0)
    vectors = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * np.log(1 + 60 / used)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    toxic = np.arange(60) % 3 == 0

    def vote(i, leave=False):
        cosines = np.round(vectors[:60] @ vectors[i], 12)
        near = [j for j in np.lexsort((np.arange(60), -cosines)) if not (leave and j == i)][:5]
        weights = cosines[near]**2 + 1e-6
        return (weights * toxic[near]).sum() / weights.sum(), near[:3]

    steps, levels = toxicity.isotonic(np.array([vote(i, leave=True)[0] for i in range(60)]), toxic.astype(float))
    for r in toxicity.score_toxicity(docs, model).collect():
        raw, near = vote(r.doc_id)
        assert r.score == pytest.approx(np.interp(raw, steps, levels)) and r.evidence == near


def test_examples_may_have_text_ids(spark):
    docs = spark.createDataFrame([(f"d{i}", "some words here" if i % 2 else "other words there") for i in range(20)], "doc_id string, text string")
    labels = spark.createDataFrame([(f"d{i}", i % 2) for i in range(20)], "doc_id string, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, voters=(3,))).collect()
    assert len(rows) == 20 and all(e.startswith("d") for r in rows for e in r.evidence)


def test_toxicity_where_most_examples_are_toxic(spark, docs_of):
    """The texts and their insults are made up for the test."""
    draw = random.Random(9)
    words = ["".join(draw.choices("aeioulnrst", k=6)) for _ in range(200)]
    insults = ["idiot", "moron", "scum"]
    texts = [" ".join(draw.choices(words, k=30) + ([insults[i % 3]] * 2 if i % 5 < 3 else [])) for i in range(400)]
    docs = docs_of(*enumerate(texts))
    labels = spark.createDataFrame([(i, int(i % 5 < 3)) for i in range(300)], "doc_id bigint, toxic int")
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels)).collect() if r.doc_id >= 300}
    assert len(kept & {i for i in range(300, 400) if i % 5 >= 3}) >= 36
    assert len(kept & {i for i in range(300, 400) if i % 5 < 3}) <= 6


def test_insults_with_many_endings_are_found(spark, docs_of):
    """Each form is rare, only their beginning is not; texts and insults are made up for the test."""
    draw = random.Random(4)
    ending = lambda: "".join(draw.choices("aeioulnrst", k=2))
    words = ["".join(draw.choices("aeioulnrst", k=6)) for _ in range(150)]
    texts = [" ".join(draw.choices(words, k=25) + [f"zwurg{ending()}" for _ in range(3 * (i % 3 == 0))]) for i in range(600)]
    docs = docs_of(*enumerate(texts))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(450)], "doc_id bigint, toxic int")
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels)).collect() if r.doc_id >= 450}
    assert len(kept & {i for i in range(450, 600) if i % 3}) >= 90
    assert len(kept & {i for i in range(450, 600) if i % 3 == 0}) <= 5


def test_every_word_of_the_examples_counts(spark, docs_of):
    """Words that one example uses share an entry; all others have their own, whatever the labels say of them."""
    texts = [f"common {'even' if i % 2 == 0 else 'odd'} only{'abcdefghijklmnopqrst'[i]}" for i in range(20)]
    labels = spark.createDataFrame([(i, int(i < 10)) for i in range(20)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs_of(*enumerate(texts)), labels, least_examples=2)
    assert set(model.vocabulary) == {"common", "even", "odd"}
    assert toxicity.vector("odd onlya onlyb", model.vocabulary, model.idf)[0].tolist() == [toxicity.RARE, model.vocabulary["odd"]]


def test_url_parts_and_rules(spark):
    urls = ["HTTP://A.Example.ORG/en/12?x=/", "http://example.org/es/1", "https://notexample.org/es/", "x.com/fr/", None, "s://B.com/de/#/a",
            "s://com/fr/", "s://net?u=http://a.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, queries.URL_RULES).collect()}
    assert rows[0] == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert rows[1] == ("example.org", "/es/1", "example.org/es/", "block")
    assert rows[2] == ("notexample.org", "/es/", "org/", "allow")
    assert rows[3][:3] == rows[4][:3] == ("", "", None)
    assert rows[5] == ("b.com", "/de/", "com/de/", "block") and rows[6][2:] == ("com/fr/", "allow")
    assert rows[7][:3] == ("net", "", None) and {r[3] for r in rows.values()} <= {"allow", "block"}
    assert url_filter.filter_urls(pages.limit(0), queries.URL_RULES).count() == 0


def test_url_models_tell_spellings_apart(spark):
    draw = random.Random(8)
    word = lambda letters: "".join(draw.choices(letters, k=10))
    rows = [(i, f"http://{word('abcde')}.org/x") for i in range(300)] + [(i, f"http://{word('vwxyz')}.com/de/x") for i in range(300, 600)]
    rows += [(i, f"http://{word('abcde')}.net/x") for i in range(600, 650)] + [(i, f"http://{word('vwxyz')}.net/x") for i in range(650, 700)]
    found = url_filter.filter_urls(spark.createDataFrame(rows, "page_id bigint, url string"), queries.URL_RULES).where("rule IS NULL")
    assert {(r.page_id < 650, r.verdict) for r in found.collect()} == {(True, "allow"), (False, "block")}


def test_url_models_see_queries_and_urls_without_scheme(spark):
    draw = random.Random(12)
    word = lambda letters: "".join(draw.choices(letters, k=12))
    rows = [(i, f"http://a.org/?{word('abcde')}") for i in range(200)] + [(i, f"http://a.com/de/?{word('vwxyz')}") for i in range(200, 400)]
    rows += [(400, f"http://a.net/?{word('abcde')}"), (401, f"http://a.net/?{word('vwxyz')}"), (402, word("abcde")), (403, word("vwxyz"))]
    found = url_filter.filter_urls(spark.createDataFrame(rows, "page_id bigint, url string"), queries.URL_RULES).where("rule IS NULL")
    ratio = {r.page_id: r.ratio for r in found.collect()}
    assert ratio[400] > ratio[401] and ratio[402] > ratio[403]


def test_url_models_keep_rare_spellings(spark):
    draw = random.Random(11)
    texts = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=30)) for _ in range(3000)]
    urls = spark.createDataFrame([(t, i % 2 == 0) for i, t in enumerate(texts)], "text string, accepted boolean")
    model = url_filter.url_model(urls)
    padded = ["\u0002" * 4 + t + "\u0003" for t in texts]
    assert model.count() == len({p[end - n:end] for p in padded for end in range(5, len(p) + 1) for n in range(1, 6)}) > 100_000
    few, all_ = ({r.text: r.ratio for r in url_filter.url_scores(urls, model, frequent=n).collect()} for n in (50, 1_000_000))
    assert len(few) == 3000 and few == pytest.approx(all_)


def test_archives_give_back_every_page(spark):
    inner = gzip.compress(b"WARX/1.1 not a record")
    html = ["a" * 1000, "a" * 1000, "a" * 999, "a" * 999, None, "", "é" * 500, "é" * 500, inner.decode("latin1") * 40, "b\r\n\r\nWARC/1.1\r\n" * 90]
    pages = spark.createDataFrame([(i, f"http://h/{i} \r\nX: y", h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    for split in (50, 1 << 20):
        rows = {r.page_id: r for r in warc.archive_pages(pages.repartition(2), split_bytes=split).collect()}
        assert len(rows) == len(html)
        for i, h in enumerate(html):
            body = (h or "").encode()
            assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {0: 1, 6: 7}
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_archives_are_plain_gzip(spark):
    scratch = Scratch(spark, "test")
    records = spark.createDataFrame([("urn:a", None, bytearray(b"hi"), "x", None)],
                                    "record_id string, target_uri string, payload binary, payload_digest string, refers_to string")
    files = scratch.save(warc.write_warc(records.coalesce(1), scratch.path("archives")), "files")
    assert gzip.open(files.first().path.removeprefix("file:")).read().startswith(b"WARC/1.1\r\nWARC-Type: response")
    assert bytes(warc.read_warc(files).first().payload) == b"hi"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(("query", "sql", "names"), [
    (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL, "embeddings"),
    (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL, "documents")])
def test_queries_equal_their_sql(spark, folder, query, sql, names):
    import os

    import duckdb

    path = os.path.join(data_root(), folder)
    if not os.path.exists(f"{path}/{names}.parquet"):
        pytest.skip(f"no {names} there")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {names} AS SELECT * FROM read_parquet('{path}/{names}.parquet')")
    assert sorted(map(tuple, query(spark, path).collect())) == sorted(con.execute(sql).fetchall())


def test_search_leaves_out_unusable_vectors(spark):
    from churnlens.llm.topk import top_k

    rows = [(0, [1.0, 0.0]), (1, [1.0, None]), (2, [float("nan"), 1.0]), (3, None), (4, [0.5, 9.0]), (5, [0.5, 2.0]), (6, [2.0]), (None, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = top_k(vectors, vectors.where("vec_id = 0"), k=2, shard=1).collect()
    assert [tuple(r) for r in sorted(found)] == [(0, 1, 6, 8192), (0, 2, 4, 2048)]
    assert top_k(vectors.limit(0), vectors).count() == 0


def test_folds_follow_the_checksum(spark):
    import zlib
    rows = spark.range(50).select("id", fold_bucket(F.col("id")).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.id).encode()) % 5 for r in rows)
