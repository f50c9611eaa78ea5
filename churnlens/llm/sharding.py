"""Shards of nearly equal size by histogram sort.

Rows are ordered by a hash of what groups them, then by a hash of their id. The bytes
below candidate boundaries are counted exactly over all rows, and new candidates
narrow the ranges in which the boundaries must lie, until each is near enough to its
target. Only then do the rows move, once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.scratch import Scratch, with_keys

KEY_BYTES = 16
GROUP = 1 << 64  # keys of one group differ only below this
PROBES = 4096


@dataclass
class Bracket:
    """Keys between which a boundary lies, with the bytes of all rows below each."""

    target: float
    low: int
    below_low: int
    high: int
    below_high: int

    def nearest(self) -> tuple[float, int]:
        """How far the nearer end is off the target, and the end."""
        return min((abs(self.below_low - self.target), self.low), (abs(self.below_high - self.target), self.high))


def packed_keys(groups: pa.Array, ids: pa.Array) -> np.ndarray:
    """Both hashes as one key of 16 bytes, in the order of their bytes."""
    halves = np.stack([half.to_numpy(zero_copy_only=False).view(np.uint64) for half in (groups, ids)], 1)
    return np.ascontiguousarray(halves.astype(">u8")).view(f"S{KEY_BYTES}").ravel()


def as_keys(values: list[int]) -> np.ndarray:
    return np.array([v.to_bytes(KEY_BYTES, "big") for v in values], f"S{KEY_BYTES}")


def count_between(rows: DataFrame, probes: list[int]) -> dict[int, tuple[int, int, int]]:
    """Bytes, least and greatest key of the rows between neighbouring probes; a probe belongs to the range it begins."""
    edges = as_keys(probes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = packed_keys(batch["_group"], batch["_tie"])
            order = np.argsort(keys, kind="stable")
            keys, sizes = keys[order], batch["_size"].to_numpy()[order]
            ranges = np.searchsorted(edges, keys, "right")
            first = np.flatnonzero(np.diff(ranges, prepend=-1))
            last = np.append(first[1:], len(keys)) - 1
            ends = [pa.array([k.ljust(KEY_BYTES, b"\0") for k in keys[i].tolist()], pa.binary()) for i in (first, last)]
            yield pa.RecordBatch.from_arrays([pa.array(ranges[first], pa.int64()), pa.array(np.add.reduceat(sizes, first), pa.int64()), *ends],
                                             ["range", "bytes", "least", "most"])

    counted = rows.mapInArrow(count, "range bigint, bytes bigint, least binary, most binary").groupBy("range").agg(
        F.sum("bytes"), F.min("least"), F.max("most"))
    return {r[0]: (r[1], int.from_bytes(r[2], "big"), int.from_bytes(r[3], "big")) for r in counted.collect()}


def narrow(rows: DataFrame, brackets: list[Bracket], step: int, tolerance: float) -> None:
    """Narrow brackets until one end is near enough, or both enclose keys that differ only below `step`."""
    while True:
        wide = [b for b in brackets if b.nearest()[0] > tolerance and b.low // step < (b.high - 1) // step]
        if not wide:
            return
        each = max(2, PROBES // len(wide))
        probes = sorted({at for b in wide for i in range(1, each)
                         if b.low < (at := (b.low + (b.high - b.low) * i // each) // step * step) < b.high}
                        | {(b.high - 1) // step * step for b in wide})
        found = count_between(rows, probes)
        below, ranges = 0, []
        for i in range(len(probes) + 1):
            if i in found:
                size, least, most = found[i]
                ranges.append((below, below + size, least, most + 1))
                below += size
        for b in wide:
            below_low, below_high, low, high = next(r for r in ranges if r[1] >= b.target)
            # A range between probes may reach beyond what is known already.
            b.low, b.below_low = max((b.low, b.below_low), (low, below_low))
            b.high, b.below_high = min((b.high, b.below_high), (high, below_high))


def boundaries(rows: DataFrame, total: int, shards: int, tolerance: float) -> list[int]:
    """The least keys of all shards but the first; `tolerance` is a share of a shard's mean size.

    A boundary lies between two groups where one is near enough to its target,
    else inside the group that covers the target.
    """
    brackets = [Bracket(total * i / shards, 0, 0, GROUP * GROUP, total) for i in range(1, shards)]
    for step in (GROUP, 1):
        narrow(rows, brackets, step, tolerance * total / shards)
    return sorted(b.nearest()[1] for b in brackets)


def shard_rows(rows: DataFrame, shards: int, size: Column, group: Column, id_col: str = "doc_id",
               tolerance: float = 0.01, part_bytes: int = 256 << 20) -> DataFrame:
    """The rows with all their columns, and `shard` (from 0) and `slot`, their place in it (gapless from 0).

    `size` is what a row weighs (null: nothing); the sum is near equal in all shards, as
    far as single rows allow. Rows with equal `group` share a shard unless a
    boundary has to divide them. Null groups and ids count as values of their own. Rows
    of equal group and id stay together. `shard` and `slot` replace input columns of
    those names. Within a shard, rows lie in parts of about `part_bytes`, each the
    work of one task.
    """
    scratch = Scratch(rows.sparkSession, "shards")
    keys = {"_group": F.xxhash64(group), "_tie": F.xxhash64(F.col(id_col)), "_size": F.coalesce(size.cast("bigint"), F.lit(0))}
    keyed = with_keys(rows, keys)
    weighed = scratch.save(keyed.select(*keys), "sizes")
    total = weighed.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    edges = as_keys(boundaries(weighed, total, shards, tolerance) if total else [])

    @F.arrow_udf("int")
    def shard_of(groups: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, packed_keys(groups, ids), "right"), pa.int32())

    parts = max(1, -(-total // (shards * part_bytes)))
    laid = scratch.save(
        keyed.withColumns({"_shard": shard_of("_group", "_tie"), "_part": F.pmod(F.col("_tie"), F.lit(parts)).cast("int")})
        .repartitionById(shards * parts, F.col("_shard") * parts + F.col("_part")).sortWithinPartitions("_shard", "_part", "_group", "_tie")
        .select("_row", "_shard", "_part", F.monotonically_increasing_id().alias("_at")), "shards")
    counts = laid.groupBy("_shard", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    before = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("_shard", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    kept = [F.col("_row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return laid.join(F.broadcast(shifts), ["_shard", "_part"]).select(
        *kept, F.col("_shard").alias("shard"), (F.col("_at") + F.col("_shift")).alias("slot"))
