"""Near-duplicate documents by SimHash, found through Golay-code keys.

A fingerprint is cut into three segments of at most 23 bits. The perfect binary
Golay code assigns every 23-bit word its nearest codeword, so words that differ
in few bits often share one. Of two fingerprints within four bits, two segments
differ in at most two bits together. For each pair of segments a fingerprint
therefore gets the pair of nearest codeword indices, and those reached by one
flipped bit in either segment: whatever way the two bits fall, both fingerprints
share such a key. Fingerprints meet by key and are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import components
from churnlens.llm.scratch import Scratch, with_keys

SEGMENTS = ((0, 21), (21, 21), (42, 22))
MOST_BITS = 4
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def shingle_hashes(text: bytes | None, length: int) -> np.ndarray:
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    stops = ends[min(length, len(words)) - 1:].tolist()
    cuts = map(joined.__getitem__, map(slice, starts, stops))
    return np.fromiter(map(xxhash.xxh64_intdigest, cuts, repeat(42)), np.uint64, len(stops))


def fingerprint(text: bytes | None, length: int = 4) -> int:
    """Bit i is 1 if over half the shingles' XXH64 hashes (seed 42) have it; without words, 0."""
    hashes = shingle_hashes(text, length)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 4) -> DataFrame:
    """id and fingerprint (as a signed 64-bit number) per row.

    Letters A-Z are lowered; words are what stands between ASCII white space;
    shingles are `length` words joined by a space, repeats included. A shorter
    text is one shingle. Null and blank texts have fingerprint 0.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.fromiter((fingerprint(t.as_py(), length) for t in batch[1]), np.int64, len(batch))
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(made)], [id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.col(text_col).cast("string").cast("binary").alias("text"))
            .mapInArrow(hashed, f"`{id_col}` {kind}, fingerprint bigint"))


def golay_index(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword nearest to each 23-bit word."""

    def syndrome(x: np.ndarray) -> np.ndarray:
        for bit in range(22, 10, -1):
            x = np.where(x >> bit & 1, x ^ (GENERATOR << (bit - 11)), x)
        return x

    bits = 1 << np.arange(23)
    errors = np.unique(np.concatenate([[0], (bits[:, None, None] | bits[:, None] | bits).ravel()]))  # one to three bits
    error_of = np.zeros(2048, np.int64)
    error_of[syndrome(errors)] = errors
    return (words ^ error_of[syndrome(words)]) >> 11


@lru_cache(maxsize=1)
def all_indices() -> np.ndarray:
    return np.concatenate([golay_index(np.arange(at, at + (1 << 20))) for at in range(0, 1 << 22, 1 << 20)]).astype(np.int16)


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of each fingerprint: positions in `prints`, and keys."""
    index, words, near = all_indices(), [], []
    for start, size in SEGMENTS:
        word = (prints.view(np.uint64) >> np.uint64(start)).astype(np.int64) & ((1 << size) - 1)
        words.append(index[word].astype(np.int64))
        near.append(index[word[:, None] ^ (1 << np.arange(size))].astype(np.int64))
    found = []
    for number, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        own = (words[a] << 12 | words[b])[:, None]
        found += [k | number << 24 for k in (own, near[a] << 12 | words[b][:, None], words[a][:, None] << 12 | near[b])]
    every = np.sort(np.concatenate(found, axis=1), axis=1)
    new = np.concatenate([np.ones((len(prints), 1), bool), every[:, 1:] != every[:, :-1]], axis=1)
    return np.nonzero(new)[0], every[new]


def forest(key: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints within `most_bits` under one key, as few as connect them. Rows are sorted by key."""
    root = np.arange(len(key))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    left, right = [], []
    rows, gap = np.arange(len(key)), 0
    while True:
        gap += 1
        rows = rows[rows + gap < len(key)]
        rows = rows[key[rows] == key[rows + gap]]
        if not len(rows):
            return np.array(left, np.int64), np.array(right, np.int64)
        close = rows[np.bitwise_count((prints[rows] ^ prints[rows + gap]).view(np.uint64)) <= most_bits]
        for i in close[root[close] != root[close + gap]].tolist():
            a, b = find(i), find(i + gap)
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(prints[i])
                right.append(prints[i + gap])


def near_links(prints: DataFrame, scratch: Scratch, most_bits: int = MOST_BITS, group: int = 4_000) -> DataFrame:
    """Links a, b that connect all fingerprints within `most_bits` bits (4 at most). `prints` holds distinct fingerprints.

    A key with more than `group` fingerprints is split: they are dealt to parts,
    and each two parts are compared in a group of their own.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"keys are complete up to {MOST_BITS} bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch[0].to_numpy()
            for at in range(0, len(own), 5_000):
                row, key = keys(own[at:at + 5_000])
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(own[at:at + 5_000][row])], ["key", "print"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        key, own = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def links(n: int) -> pa.RecordBatch:
            a, b = forest(key[:n], own[:n], most_bits)
            new = {*zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist(), strict=True)} - seen
            if len(seen) < 1_000_000:
                seen.update(new)
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in new], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:  # sorted by cell; the last cell may go on in the next batch
            key, own = np.concatenate([key, batch[0].to_numpy()]), np.concatenate([own, batch[1].to_numpy()])
            if len(key) and (whole := int(np.searchsorted(key, key[-1]))):
                yield links(whole)
                key, own = key[whole:], own[whole:]
        yield links(len(key))

    rows = scratch.save(prints.mapInArrow(keyed, "key bigint, print bigint"), "keys")
    large = (rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > group)
             .select("key", F.ceil(F.col("n") / group).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = (rows.join(large, "key", "left").withColumn("part", F.coalesce(part, F.lit(0))).withColumn("other", other)
             .withColumn("cell", F.when(F.col("parts").isNull(), F.col("key")).otherwise(
                 F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")))))
    return (cells.select("cell", "print").repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(linked, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 4,
                    most_bits: int = MOST_BITS) -> DataFrame:
    """id, fingerprint and component_id per row: the smallest id reachable over links of at most `most_bits` bits.

    Rows with equal fingerprints are linked too, blank texts among themselves.
    Null ids are never a component's id unless it has no other.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    rows = scratch.save(fingerprints(docs, id_col, text_col, length), "fingerprints")
    distinct = scratch.save(rows.groupBy("fingerprint").agg(F.min(id_col).alias("_first")), "distinct")
    links = near_links(distinct.select("fingerprint"), scratch, most_bits)
    roots = components(links, scratch)
    placed = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "_first", F.coalesce("root", "fingerprint").alias("root")))
    first = placed.groupBy("root").agg(F.min("_first").alias("component_id"))
    # Saved, so that both sides of the last join are plain tables and Spark can split a very common fingerprint.
    found = scratch.save(placed.join(first, "root").select("fingerprint", "component_id"), "found")
    return rows.join(found, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 4,
                         most_bits: int = MOST_BITS) -> DataFrame:
    """One row of every component, that with its smallest id, with all its columns; of rows that share an id, one."""
    key = F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("_key")
    found = near_duplicates(docs, id_col, text_col, length, most_bits)
    kept = found.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(key)
    return with_keys(docs, {"_key": key}).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select("_row.*")
