"""Exact duplicates, near-duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from churnlens.llm import exact_dedup, repeats, simhash
from churnlens.llm.components import components
from churnlens.llm.scratch import Scratch


def made_up_texts(seed: int, n: int) -> list[tuple[int, str]]:
    """Random words with exact copies, near-copies and shared passages."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    passage = draw.choices(words, k=60)
    texts = []
    for i in range(n):
        kind = draw.random()
        own = draw.choices(words, k=draw.randint(0, 120))
        if texts and kind < 0.2:
            own = draw.choice(texts)[1].split()
        elif texts and kind < 0.4:
            own = draw.choice(texts)[1].split()
            if own:
                own[draw.randrange(len(own))] = "changed"
        elif kind < 0.6:
            at, start = draw.randint(0, len(own)), draw.randint(0, 30)
            own[at:at] = passage[start:start + draw.randint(15, 30)] * draw.randint(1, 2)
        texts.append((i * 7 % 1009, " ".join(own)))
    return texts


def test_exact_groups(odd_docs):
    rows = exact_dedup.duplicate_groups(odd_docs, extra={"n": F.length("text")}).collect()
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows}
    assert len(rows) == 9
    assert {(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 3, True), (None, 4, 3, False)} <= found


def test_texts_that_differ_after_their_beginning_stay(docs_of):
    docs = docs_of((1, "a" * 300 + "x"), (2, "a" * 300 + "y"), (3, "a" * 300 + "x"))
    assert {(r.doc_id, r.keep_id) for r in exact_dedup.duplicate_groups(docs).collect()} == {(1, 3), (2, 2), (3, 3)}


def test_dropping_copies_keeps_columns_and_one_row_each(odd_docs):
    kept = exact_dedup.drop_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5, 6, 7]
    assert exact_dedup.drop_duplicates(odd_docs.limit(0)).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs_of):
    texts = made_up_texts(1, 250)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs_of(*texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts}
    group = {i: i for i in prints}
    for _ in range(20):
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == group


def test_close_fingerprints_share_a_key():
    draw = np.random.default_rng(5)
    one = draw.integers(-2**63, 2**63 - 1, 2000)
    other = one.copy()
    for i in range(len(other)):
        for bit in draw.choice(64, i % 5, replace=False):
            other[i] ^= np.uint64(1 << int(bit)).astype(np.int64)
    keys = [set(zip(*(x.tolist() for x in simhash.keys(p)), strict=True)) for p in (one, other)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(2000))


def test_crowded_keys_are_split_without_losing_links(spark):
    start = np.int64(0x0123456789ABCDEF)
    near = sorted({int(start ^ np.int64(1 << a) ^ np.int64(1 << b)) for a in range(30) for b in range(30)})
    scratch = Scratch(spark, "test")
    links = simhash.near_links(spark.createDataFrame([(p,) for p in near], "fingerprint bigint").repartition(4), scratch, group=50)
    found = components(links, scratch).collect()
    assert {r.root for r in found} == {near[0]} and len(found) == len(near) - 1


def test_near_duplicates_of_odd_rows(odd_docs):
    found = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    assert {(1, 0, 1), (2, 0, 1), (3, 0, 1)} <= found
    assert all(c == 4 for i, _, c in found if i in (4, None))
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7]
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def plain_repeats(texts: list[tuple[int, str | None]], length: int) -> dict:
    seen, out = set(), {}
    for i, text in sorted(texts):
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for at in range(len(words) - length + 1):
            run = tuple(words[at:at + length])
            if run in seen:
                keep[at:at + length] = [False] * length
            seen.add(run)
        left = [w for w, k in zip(words, keep, strict=True) if k]
        out[i] = len(words), len(words) - len(left), hashlib.sha256(b" ".join(left)).hexdigest()
    return out


def test_repeated_passages_equal_brute_force(docs_of):
    texts = made_up_texts(2, 200) + [(2000, None), (2001, ""), (2002, "same " * 500), (2003, "x\u00a0y " * 30)]
    for length in (7, 20):
        found = repeats.drop_repeats(docs_of(*texts), length=length, group_bytes=4096)
        assert {r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest()) for r in found.collect()} == \
            plain_repeats(texts, length)
    assert repeats.drop_repeats(docs_of((1, "a")).limit(0)).count() == 0
