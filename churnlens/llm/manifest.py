"""Merkle manifest of a data set: one root digest, and for every row a witness that it belongs to it.

The rows of a group are the leaves of a tree, in order of their ids; up to eight
neighbouring nodes make one node of the next level. The roots of the groups are the
leaves of one more tree, whose root stands for the whole data set.

Trees grow by appending. Each open subtree keeps the partial witnesses of its leaves,
and every completed run of siblings extends them. A task appends the leaves of one
aligned block. The roots of the blocks are appended in the same way to the tree above,
and what they gain there extends the witnesses of their leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.order import number_rows
from churnlens.llm.scratch import Scratch

BRANCHES = 8
LEVELS = 3
BLOCK = BRANCHES**LEVELS
DIGEST = 32


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of the values as text, each with its length before it; null is told from empty text."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def joined_digest(digests: list[bytes]) -> bytes:
    return hashlib.sha256(b"".join(digests).hex().encode()).digest()


class GrowingTree:
    """Open subtrees by level, and a witness for every leaf: the siblings met so far, from the bottom up."""

    def __init__(self, height: int):
        self.height = height
        self.open: list[list[tuple[bytes, int]]] = [[] for _ in range(height + 1)]
        self.witnesses: list[bytes] = []

    def append(self, leaf: bytes) -> None:
        self.witnesses.append(b"")
        self._add(0, leaf, len(self.witnesses) - 1)

    def _add(self, level: int, digest: bytes, first_leaf: int) -> None:
        self.open[level].append((digest, first_leaf))
        if level < self.height and len(self.open[level]) == BRANCHES:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        for i, ((_, first), end) in enumerate(zip(run, ends, strict=True)):
            siblings = b"".join(digests[:i] + digests[i + 1:])
            for leaf in range(first, end):
                self.witnesses[leaf] += siblings
        self._add(level + 1, joined_digest(digests), run[0][1])

    def close(self) -> bytes:
        """Complete the last runs, however short, and return the root."""
        for level in range(self.height):
            if self.open[level]:
                self._complete(level)
        return self.open[self.height][0][0]


def height_of(size: int) -> int:
    """Levels that a block adds to a tree of `size` nodes: up to its root, or all that a block has."""
    return next((h for h in range(LEVELS) if BRANCHES**h >= size), LEVELS)


def append_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds witness and block root to sorted nodes (_tree, _place, _size, _node, ...); blocks may span batches."""

    def grown(rows: pa.Table) -> pa.RecordBatch:
        witnesses, roots = [], []
        trees, places, sizes, nodes = (rows[c].to_pylist() for c in ("_tree", "_place", "_size", "_node"))
        keys = [(t, p // BLOCK) for t, p in zip(trees, places, strict=True)]
        first = 0
        while first < len(keys):
            end = first + 1
            while end < len(keys) and keys[end] == keys[first]:
                end += 1
            tree = GrowingTree(height_of(sizes[first]))
            for node in nodes[first:end]:
                tree.append(node)
            roots += [tree.close()] * (end - first)
            witnesses += tree.witnesses
            first = end
        made = rows.append_column("_witness", pa.array(witnesses, pa.binary())).append_column("_root", pa.array(roots, pa.binary()))
        return made.combine_chunks().to_batches()[0]

    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if held is not None:
            rows = pa.concat_tables([held, rows])
        trees, places = rows["_tree"], rows["_place"]
        last = (trees[-1].as_py(), places[-1].as_py() // BLOCK)
        cut = rows.num_rows - 1
        while cut and (trees[cut - 1].as_py(), places[cut - 1].as_py() // BLOCK) == last:
            cut -= 1
        if cut:
            yield grown(rows.slice(0, cut))
        held = rows.slice(cut)
    if held is not None:
        yield grown(held)


def grow(scratch: Scratch, nodes: DataFrame, longest: int, name: str) -> DataFrame:
    """Nodes (_tree, _place, _size, _node, ...) with their whole witness and the root of their tree.

    `longest` is the largest `_size`, the number of nodes in a tree.
    """
    block = F.floor(F.col("_place") / BLOCK)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    grown = scratch.save(
        nodes.repartition("_tree", block).sortWithinPartitions("_tree", "_place")
        .mapInArrow(append_blocks, f"{kinds}, _witness binary, _root binary"), name)
    if longest <= BLOCK:
        return grown
    roots = grown.where(F.col("_place") % BLOCK == 0).select(
        "_tree", block.alias("_place"), F.ceil(F.col("_size") / BLOCK).alias("_size"), F.col("_root").alias("_node"))
    above = grow(scratch, roots, -(-longest // BLOCK), name).select(
        "_tree", F.col("_place").alias("_block"), F.col("_witness").alias("_more"), F.col("_root").alias("_top"))
    return (grown.withColumn("_block", block).join(above, ["_tree", "_block"])
            .withColumns({"_witness": F.concat("_witness", "_more"), "_root": F.col("_top")}).drop("_block", "_more", "_top"))


def build_manifest(rows: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "lang",
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per input row: its id, `leaf`, `subroot` and `root` digests, and its witness.

    The digest of a row covers `columns`. Groups are ordered bytewise, null first;
    rows of a group by id, null first, and rows that share an id by their digests.
    `place` and `size` say where the leaf lies in its group and how many the group
    has, `group_place` and `groups` the same of the group; `witness` holds the
    digests of all siblings on the way to the root. `extra` expressions over the
    input's columns come along; no other column is read. An empty table gives no row.
    """
    scratch, extra = Scratch(rows.sparkSession, "manifest"), extra or {}
    leaves = scratch.save(rows.select(
        F.col(id_col).alias("_id"), F.col(group_col).alias("_group"), row_digest([F.col(c) for c in columns]).alias("_node"),
        *[e.alias(f"_x_{name}") for name, e in extra.items()]), "leaves")
    placed = number_rows(scratch, leaves, [F.col("_group").asc_nulls_first(), F.col("_id").asc_nulls_first(), F.col("_node")], "in-order")
    groups = placed.groupBy("_group").agg(F.min("_place").alias("_start"), F.count(F.lit(1)).alias("_size"))
    groups = scratch.save(number_rows(scratch, groups, [F.col("_group").asc_nulls_first()], "group-order", "_tree"), "groups")
    n_groups, longest = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("_size"), F.lit(0))).first()

    nodes = (placed.withColumnRenamed("_group", "_of").join(groups, F.col("_of").eqNullSafe(F.col("_group")))
             .withColumn("_place", F.col("_place") - F.col("_start")).drop("_of", "_group", "_start"))
    grown = grow(scratch, nodes, longest, "leaf-nodes")
    subroots = grown.where(F.col("_place") == 0).select(
        F.lit(0).cast("bigint").alias("_tree"), F.col("_tree").alias("_place"), F.lit(n_groups).cast("bigint").alias("_size"),
        F.col("_root").alias("_node"))
    top = grow(scratch, subroots, n_groups, "group-nodes").select(
        F.col("_place").alias("_tree"), F.col("_witness").alias("_more"), F.col("_root").alias("_top"))

    def text(digest: str) -> Column:
        return F.lower(F.hex(digest))

    return grown.join(top, "_tree").select(
        F.col("_id").alias(id_col), text("_node").alias("leaf"), text("_root").alias("subroot"), text("_top").alias("root"),
        F.col("_place").alias("place"), F.col("_size").alias("size"), F.col("_tree").alias("group_place"),
        F.lit(n_groups).cast("bigint").alias("groups"), F.concat("_witness", "_more").alias("witness"),
        *[F.col(f"_x_{name}").alias(name) for name in extra])


def fold(leaf: bytes, places: list[tuple[int, int]], witness: bytes) -> bytes:
    """The root that a leaf and its witness lead to; `places` has place and size for each tree, from the leaf up."""
    at, digest = 0, leaf
    for place, size in places:
        while size > 1:
            mine = place % BRANCHES
            siblings = min(BRANCHES, size - place + mine) - 1
            before, end = at + mine * DIGEST, at + siblings * DIGEST
            digest = joined_digest([witness[at:before], digest, witness[before:end]])
            at, place, size = end, place // BRANCHES, -(-size // BRANCHES)
    return digest


def check_rows(manifest: DataFrame, found: Column) -> DataFrame:
    """The manifest with three more columns that judge rows as they are now.

    `found` is the digest of a row today. `proof_sha256` names the witness,
    `folded_root` is the root that digest and witness lead to, and `verified` says
    whether that is the manifest's root.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("_found", "place", "size", "group_place", "groups", "witness")]
            roots = [fold(leaf, [(p, n), (g, m)], w).hex() for leaf, p, n, g, m, w in zip(*columns, strict=True)]
            proofs = [hashlib.sha256(w.hex().encode()).hexdigest() for w in columns[-1]]
            yield (batch.append_column("proof_sha256", pa.array(proofs, pa.string()))
                   .append_column("folded_root", pa.array(roots, pa.string())))

    rows = manifest.withColumn("_found", found)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return (rows.mapInArrow(check, f"{kinds}, proof_sha256 string, folded_root string")
            .withColumn("verified", F.col("folded_root") == F.col("root")).drop("_found"))
