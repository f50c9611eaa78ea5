"""Repeated passages: every word that lies in a run of words seen earlier is removed.

Fixed-block anchors find the candidates. Every text is cut into blocks of half a
run that do not overlap; whatever run of words repeats, each copy holds a whole
block of the other. So the blocks are the index, all rolling block-length windows
probe it, and only around hits are full runs compared. Hits extend run by run to
the maximal repeat, whose words all go except in the earliest copy.

The texts are written once to the shared folder in row groups of bounded size. A
row group is the unit of work: tasks read it there, send hashes sorted into
buckets, and get back one bit for each. Within a unit every hash is sent once, so
a passage that fills the corpus weighs no more than one row group per task.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from churnlens.llm.scratch import Scratch, open_folder
from churnlens.llm.word_hash import run_hashes, word_hashes

MESSAGE = "unit bigint, bucket int, kind int, body binary"
UNIT, HITS, LOCAL, SENT, EARLIER = range(5)


def planes(x: np.ndarray) -> bytes:
    """Numbers as differences, byte by byte: the many zero bytes lie together and compress away."""
    return np.ascontiguousarray(np.diff(x, prepend=x.dtype.type(0)).view(np.uint8).reshape(-1, 8).T).tobytes()


def unplanes(body: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(body, np.uint8).reshape(8, -1).T).view(kind).ravel(), dtype=kind)


def read_unit(body: bytes) -> tuple[np.ndarray, pa.Array]:
    """ids and texts of a row group in order of id."""
    place = json.loads(body)
    system, path = open_folder(place["path"])
    with system.open_input_file(path) as file:
        table = pq.ParquetFile(file).read_row_group(place["group"]).sort_by("id").combine_chunks()
    return table["id"].to_numpy(), table["text"].combine_chunks().cast(pa.binary())


class Runs:
    """Hashes of a unit's texts and where runs may start without crossing into the next text."""

    def __init__(self, texts: pa.Array):
        self.words, self.counts = word_hashes(texts)
        self.ends = np.cumsum(self.counts)
        self.left = np.repeat(self.ends, self.counts) - np.arange(len(self.words))
        self.place = np.arange(len(self.words)) - np.repeat(self.ends - self.counts, self.counts)

    def starts(self, length: int) -> np.ndarray:
        return np.flatnonzero(self.left >= length)

    def anchors(self, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Window starts, their hash's number, the distinct hashes (46 bits), which of them open a block, which repeat."""
        at = self.starts(block)
        hashes, number, times = np.unique(run_hashes(self.words, block)[at] >> np.uint64(18), return_inverse=True, return_counts=True)
        opens = np.zeros(len(hashes), bool)
        opens[number[self.place[at] % block == 0]] = True
        return at, number, hashes, opens, times > 1


def message(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                      ["unit", "bucket", "kind", "body"])


def probes(buckets: int, block: int) -> Callable:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unit in batch.to_pylist():
                _, _, hashes, opens, repeats = Runs(read_unit(unit["body"])[1]).anchors(block)
                cuts = np.searchsorted(hashes, bounds(buckets)).tolist()
                for bucket, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    if b > a:
                        flags = np.packbits(opens[a:b]).tobytes() + np.packbits(repeats[a:b]).tobytes()
                        yield message([(unit["unit"], bucket, SENT, planes(hashes[a:b]) + flags + (b - a).to_bytes(8, "little"))])

    return send


def bounds(buckets: int, bits: int = 46) -> np.ndarray:
    return np.array([min((1 << bits) - 1, -(-(i << bits) // buckets)) for i in range(buckets)] + [1 << bits], np.uint64)


def matches(table: pa.Table) -> pa.Table:
    """For every hash sent to a bucket: does it occur more than once, and open a block somewhere?"""
    units, parts = table["unit"].to_pylist(), []
    for body in table["body"]:
        body = body.as_py()
        n = int.from_bytes(body[-8:], "little")
        flags = np.frombuffer(body, np.uint8, 2 * -(-n // 8), 8 * n)
        parts.append((unplanes(body[:8 * n]), *(np.unpackbits(f, count=n).view(bool) for f in np.split(flags, 2))))
    hashes, opens, repeats = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(hashes, kind="stable")
    first = np.flatnonzero(np.diff(hashes[order], prepend=hashes[order[:1]] + np.uint64(1)))
    size = np.diff(first, append=len(order))
    hit = np.logical_or.reduceat(opens[order], first) & ((size > 1) | np.logical_or.reduceat(repeats[order], first))
    out = np.zeros(len(order), bool)
    out[order] = np.repeat(hit, size)
    cuts = np.cumsum([len(p[0]) for p in parts])[:-1]
    bucket = table["bucket"][0].as_py()
    return pa.Table.from_batches([message([(u, bucket, HITS, np.packbits(x).tobytes())
                                           for u, x in zip(units, np.split(out, cuts), strict=True)])])


def candidates(buckets: int, block: int, length: int) -> Callable:
    """Compares full runs around the hits of one unit, and sends those not yet settled to the other units."""

    def compare(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["kind"], r["bucket"]))
        unit = rows[0]
        ids, texts = read_unit(unit["body"])
        runs = Runs(texts)
        at, number, hashes, _, _ = runs.anchors(block)
        cuts = np.searchsorted(hashes, bounds(buckets))
        hit = np.zeros(len(hashes), bool)
        for row in rows[1:]:
            a, b = cuts[row["bucket"]], cuts[row["bucket"] + 1]
            hit[a:b] = np.unpackbits(np.frombuffer(row["body"], np.uint8), count=b - a)
        before = np.zeros(len(runs.words) + 1, np.int64)
        before[at + 1] = hit[number]
        before = np.cumsum(before)
        start = runs.starts(length)
        start = start[before[start + length - block + 1] > before[start]]
        full, check = run_hashes(runs.words, length)[start], run_hashes(runs.words, length, 1)[start] >> np.uint64(32)
        order = np.lexsort((start, check, full))
        same = (np.diff(full[order], prepend=full[order[:1]] + np.uint64(1)) == 0) & (np.diff(check[order], prepend=check[order[:1]]) == 0)
        later = np.zeros(len(start), bool)
        later[order[same]] = True
        out = [(unit["unit"], -1, LOCAL, planes(start[later]))]
        start, full, check = start[~later], full[~later], check[~later]
        owner = ids[np.searchsorted(runs.ends, start, "right")]
        bucket = (full >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for i in np.flatnonzero(np.diff(edges)).tolist():
            own = order[edges[i]:edges[i + 1]]
            out.append((unit["unit"], i, SENT, planes(owner[own]) + planes(start[own]) + full[own].tobytes()
                        + check[own].astype(np.uint32).tobytes()))
        return pa.Table.from_batches([message(out)])

    return compare


def earlier(table: pa.Table) -> pa.Table:
    """Starts of the runs in a bucket that another unit has earlier: under a smaller id, or the same id in an earlier unit."""
    parts, units = [], table["unit"].to_numpy()
    for body in table["body"]:
        body = body.as_py()
        n = len(body) // 28
        parts.append((unplanes(body[:8 * n], np.int64), unplanes(body[8 * n:16 * n], np.int64),
                      np.frombuffer(body, np.uint64, n, 16 * n), np.frombuffer(body, np.uint32, n, 24 * n)))
    unit = np.repeat(units, [len(p[0]) for p in parts])
    owner, start, full, check = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((unit, owner, check, full))
    same = (full[order][1:] == full[order][:-1]) & (check[order][1:] == check[order][:-1])
    gone = order[1:][same]
    bucket = table["bucket"][0].as_py()
    return pa.Table.from_batches([message([(int(u), bucket, EARLIER, planes(np.sort(start[gone[unit[gone] == u]])))
                                           for u in np.unique(unit[gone])])])


def strip(length: int, id_col: str) -> Callable:
    """Removes the words that the runs found cover from one unit's texts."""

    def clean(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        ids, texts = read_unit(next(r["body"] for r in rows if r["kind"] == UNIT))
        split = [(t.as_py() or b"").split() for t in texts]
        ends = np.cumsum([len(w) for w in split])
        change = np.zeros((int(ends[-1]) if len(ends) else 0) + 1, np.int64)
        for row in rows:
            if row["kind"] != UNIT:
                start = unplanes(row["body"], np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + length, -1)
        keep = np.cumsum(change)[:-1] == 0
        sizes, removed, kept = [], [], []
        for words, end in zip(split, ends.tolist(), strict=True):
            own = keep[end - len(words):end]
            left = int(own.sum())
            sizes.append(len(words))
            removed.append(len(words) - left)
            kept.append(b" ".join(words if left == len(words) else compress(words, own.tolist())))
        return pa.table({id_col: pa.array(ids), "n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return clean


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20,
                 group_bytes: int = 2 << 20) -> DataFrame:
    """id, n_words, n_removed and kept (the words left, joined by one space) per row.

    A word goes if a run of `length` words over it also starts earlier: in a row
    with a smaller id, or earlier in its own. Runs are judged on the input, not on
    what is left of it. Words are what stands between ASCII white space, case and
    all; a null text has none. The id is an integer; a null id counts as -1. Of
    rows that share an id, either may count as the earlier one.
    """
    block = (length + 1) // 2
    scratch = Scratch(docs.sparkSession, "repeats")
    texts = scratch.save(docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(-1)).alias("id"),
                                     F.col(text_col).cast("string").cast("binary").alias("text")),
                         "texts", **{"parquet.block.size": str(group_bytes), "compression": "zstd"})

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, uri in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                system, path = open_folder(uri)
                with system.open_input_file(path) as file:
                    n = pq.ParquetFile(file).num_row_groups
                yield message([((number << 20) + i, -1, UNIT, json.dumps({"path": uri, "group": i}).encode()) for i in range(n)])

    files = docs.sparkSession.createDataFrame(list(enumerate(sorted(texts.inputFiles()))), "number bigint, path string")
    units = scratch.save(files.repartition("number").mapInArrow(groups, MESSAGE), "units")
    count = max(1, units.count())
    buckets, tasks = -(-count // 2), min(count, 50_000)

    def together(frame: DataFrame, key: str) -> GroupedData:
        """Groups by key over a fixed number of tasks: messages are small, what they set off isn't."""
        return frame.repartition(tasks, key).groupBy(key)

    sent = units.repartition(tasks, "unit").mapInArrow(probes(buckets, block), MESSAGE)
    hits = together(sent, "bucket").applyInArrow(matches, MESSAGE)
    found = scratch.save(together(units.unionByName(hits), "unit").applyInArrow(candidates(buckets, block, length), MESSAGE), "runs")
    others = together(found.where(F.col("kind") == SENT), "bucket").applyInArrow(earlier, MESSAGE)
    gone = units.unionByName(found.where(F.col("kind") == LOCAL)).unionByName(others)
    return together(gone, "unit").applyInArrow(strip(length, id_col), f"`{id_col}` bigint, n_words bigint, n_removed bigint, kept string")
