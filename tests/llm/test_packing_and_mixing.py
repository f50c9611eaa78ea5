"""Packing loses no token and pads nothing; mixing meets its targets."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from churnlens.llm import mixing, packing


@pytest.fixture(scope="module")
def tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_pieces_rebuild_every_document(odd_docs, tokenizer):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(tokenizer)
    rows = packing.pack_documents(odd_docs, tokenizer, window=64, with_ids=True, round_tokens=1000).collect()
    documents, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) and len(r.ids) == r.length
        documents.setdefault(r.doc_id, []).extend(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for row in odd_docs.distinct().collect():
        ids = [*reference.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert sorted(documents[row.doc_id]) == sorted(ids * (2 if row.doc_id == 4 else 1))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == 64 or end & (end - 1) == 0
    assert packing.pack_documents(odd_docs.limit(0), tokenizer).count() == 0


def test_ids_equal_the_tokenizers_library(tokenizer):
    tokenizers = pytest.importorskip("tokenizers")
    reference, encode = tokenizers.Tokenizer.from_file(tokenizer), packing.byte_bpe(tokenizer)
    for text in ("a<|endoftext|>b", "a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "a  b\n\n c " * 20_000):
        assert encode(text) == reference.encode(text, add_special_tokens=False).ids
    assert encode("<|endoftext|>") == [50256]


def test_choice_comes_closest_to_the_room():
    draw = random.Random(3)
    for _ in range(200):
        counts = {draw.randint(1, 40): draw.randint(1, 3) for _ in range(4)}
        room, sums = draw.randint(1, 100), {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.fill(counts, room)
        assert all(n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)


def test_mix_meets_targets_and_repeats_itself(docs_of):
    draw = random.Random(4)
    docs = docs_of(*[(i, "w " * draw.randint(0, 60), None, draw.choice(["a", "a", "a", "b", "c", None])) for i in range(600)])
    one = mixing.mix(docs, [3, 1, 2], 1.5, group=40).collect()
    again = mixing.mix(docs.repartition(7), [3, 1, 2], 1.5, group=40).collect()
    assert sorted(map(str, one)) == sorted(map(str, again)) and len(one) == 600
    sizes = {}
    for r in one:
        sizes.setdefault(r.source, []).append(r)
        assert r.taken == r.copies * r.size <= 2 * r.size
    weights = dict(zip(["a", "b", "c", None], [3, 1, 2, 3], strict=True))
    caps = {s: 2 * sum(r.size for r in rows) for s, rows in sizes.items()}
    budget, targets = 1.5 * sum(caps.values()) / 2, {}
    while len(targets) < len(caps):  # share by weight; whoever exceeds its cap gets it, and the rest share again
        free = [s for s in caps if s not in targets]
        share = (budget - sum(targets.values())) / sum(weights[s] for s in free)
        over = [s for s in free if share * weights[s] > caps[s]]
        targets |= {s: caps[s] for s in over} if over else {s: share * weights[s] for s in free}
    for source, rows in sizes.items():
        assert rows[0].target == pytest.approx(targets[source])
        assert abs(sum(r.taken for r in rows) - targets[source]) <= 60


def test_mix_of_odd_rows(odd_docs):
    mixed = mixing.mixed_documents(odd_docs, [3, 1, 2], 1.5)
    assert mixed.columns == odd_docs.columns
    assert {r.doc_id for r in mixed.collect()} <= {None, 4, 5, 6, 7}
    assert mixing.mix(odd_docs.limit(0), [1]).count() == 0
