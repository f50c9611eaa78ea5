"""The manifest against a tree built level by level, shards against their targets, draws against a full sort."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnlens.llm import importance, manifest, sharding

COLUMNS = ["doc_id", "source", "lang", "text"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, lower: bool = False) -> str:
    values = [row[c] for c in COLUMNS]
    if lower and values[-1]:
        values[-1] = re.sub("[A-Z]", lambda m: m[0].lower(), values[-1])
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of the nodes and the siblings of each, from the bottom up."""
    siblings, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    siblings[leaf] += [nodes[j] for j in run if j != i]
        members = [list(itertools.chain(*(members[i] for i in run))) for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 9, "a": 1, "b": 8, "é": 64}, {"a": 1100, "B": 513, "c": 65, **{f"g{i}": 1 for i in range(9)}}])
def test_manifest_equals_a_tree_built_level_by_level(docs_of, sizes):
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    random.Random(1).shuffle(langs)
    docs = docs_of(*[(i * 7 % 5003, None if i % 50 == 3 else f"Text {i}" if i % 3 else f"text {i}", lang, None) for i, lang in enumerate(langs)])
    altered = manifest.row_digest([*map(F.col, COLUMNS[:-1]), F.translate("text", "T", "t")])
    made = manifest.build_manifest(docs, COLUMNS, extra={"altered": altered})
    found = {r.doc_id: r for r in manifest.check_rows(made, F.col("altered")).collect()}
    rows = docs.collect()
    assert len(found) == len(rows)
    groups = {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        groups.setdefault(r.lang, []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf_of(r) for r in groups[g]]) for g in order}
    root, above = tree([trees[g][0] for g in order])
    for g, more in zip(order, above, strict=True):
        subroot, siblings = trees[g]
        for r, own in zip(groups[g], siblings, strict=True):
            got = found[r.doc_id]
            assert (got.leaf, got.subroot, got.root) == (leaf_of(r), subroot, root)
            assert got.proof_sha256 == sha("".join(own + more))
            assert got.verified == (got.folded_root == root) == (leaf_of(r, lower=True) == got.leaf)


def test_manifest_of_odd_rows(odd_docs):
    rows = manifest.build_manifest(odd_docs, ["doc_id", "text"]).collect()
    assert len(rows) == 9 and len({r.root for r in rows}) == 1
    again = manifest.build_manifest(odd_docs.repartition(5), ["doc_id", "text"]).first()
    assert again.root == rows[0].root
    assert manifest.build_manifest(odd_docs.limit(0), ["doc_id", "text"]).count() == 0


def shard_sizes(rows) -> list[int]:
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.score
    return [sizes[i] for i in range(max(slots) + 1)]


def test_shards_are_near_equal_and_hold_small_groups_whole(docs_of):
    draw = random.Random(2)
    texts = ["common"] * 3000 + [f"pair {i // 2}" for i in range(6000)]
    docs = docs_of(*[(i, t) for i, t in enumerate(texts)]).withColumns({"score": F.lit(10.0), "shard": F.lit("clash"), "_group": F.lit("clash")})
    dealt = sharding.shard_rows(docs, 8, F.col("score"), F.col("text"), part_bytes=4000)
    assert sorted(dealt.columns) == sorted([*docs.columns, "slot"])
    rows = dealt.collect()
    assert len(rows) == len(texts) and {r["_group"] for r in rows} == {"clash"}
    sizes = shard_sizes(rows)
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 8 + 20
    pairs = {}
    for r in rows:
        if r.text != "common":
            pairs.setdefault(r.text, set()).add(r.shard)
    assert all(len(s) == 1 for s in pairs.values())
    assert {r.doc_id: r.shard for r in rows} == {r.doc_id: r.shard for r in sharding.shard_rows(
        docs.repartition(draw.randint(5, 9)), 8, F.col("score"), F.col("text")).collect()}


def test_large_rows_go_to_the_nearest_boundary(docs_of):
    docs = docs_of(*[(i, str(i)) for i in range(300)]).withColumn("score", F.when(F.col("doc_id") == 7, 4000.0).otherwise(10.0))
    sizes = shard_sizes(sharding.shard_rows(docs, 5, F.col("score"), F.col("text")).collect())
    assert sum(sizes) == 6990 and max(sizes) <= 4000 + 6990 / 5


def test_shards_of_odd_rows(odd_docs):
    rows = sharding.shard_rows(odd_docs, 4, F.octet_length("text"), F.col("text")).collect()
    assert len(rows) == 9 and all(0 <= r.shard < 4 for r in rows)
    assert len({r.shard for r in rows if r.text == "one two"}) == 1
    assert sharding.shard_rows(odd_docs.limit(0), 4, F.octet_length("text"), F.col("text")).count() == 0
    assert sharding.shard_rows(odd_docs, 4, F.lit(None), F.col("text")).count() == 9


def full_draw(docs: list, target: list, percent: int, least: int, longest: int, buckets: int, seed: int) -> dict:
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    def bucket(run):
        return zlib.crc32(run.encode()) % buckets

    s, t = (Counter(bucket(f) for text in texts for f in runs(text)[1]) for texts in ([d.text for d in docs], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    out = {}
    for d in docs:
        n, found = runs(d.text)
        weight = sum(gain[bucket(f)] for f in found) // max(len(found), 1)
        h = int(sha(f"{seed}:{'' if d.doc_id is None else d.doc_id}")[:8], 16)
        out[d.doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n >= least]
    able = sorted((k for k in out if out[k][4]), key=lambda k: (-out[k][2], k is not None, k))
    for rank, k in enumerate(able[:len(able) * percent // 100]):
        out[k][3] = rank + 1
    return {k: tuple(v[:4]) for k, v in out.items()}


@pytest.mark.parametrize(("percent", "longest"), [(10, 1), (50, 2), (100, 1), (0, 1)])
def test_draw_equals_a_full_sort(spark, docs_of, percent, longest):
    draw = random.Random(3)
    words = [*"abcdefgh", "Été", "X1", "日本", "it's", "\x1f", "-"]
    docs = docs_of(*[(i, None if i % 97 == 0 else " ".join(draw.choices(words, k=draw.randint(0, 30)))) for i in range(900)])
    target = spark.createDataFrame([("a b a b été",), ("X1 a",), (None,)], "text string")
    found = importance.resample(docs, target, percent, least_words=10, longest=longest, n_buckets=50, seed=7).collect()
    expected = full_draw(docs.collect(), [r.text for r in target.collect()], percent, 10, longest, 50, 7)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found} == expected and len(found) == 900


def test_bracket_widens_until_it_holds_the_cutoff(spark):
    scored = spark.range(20_000).select((F.col("id") % 7).alias("score"))
    for wanted in (1, 5000, 19_999, 20_000):
        low, high, above = importance.bracket(scored, wanted, 20_000, accuracy=8)
        scores = sorted((i % 7 for i in range(20_000)), reverse=True)
        assert low <= scores[wanted - 1] <= high and above == sum(s > high for s in scores)


def test_draw_from_odd_rows(odd_docs):
    rows = importance.resample(odd_docs, odd_docs, 50).collect()
    assert len(rows) == 9 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    assert importance.resample(odd_docs.limit(0), odd_docs, 50).count() == 0
