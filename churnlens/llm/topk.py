"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors that lie near the same pivot are stored together, in blocks that keep the
largest and smallest value of every component. For a query, the sum over its
components of the better of the two bounds every score in the block. A query
reads its blocks best bound first and stops where bounds fall below its k-th
best score, so the result equals a full scan.

Blocks form shards. Every query first searches its own shard; it then goes to the
others with the k-th score found there, and only what can still enter its top k
comes back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.scratch import Scratch

FOUND = "query_id bigint, vec_id bigint, score bigint"


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of integer lists as a matrix; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows: in floating point where no sum can leave its exact range."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def search(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
           block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of queries, ids and scores: each query's k best with a score of at least `floor`, itself left out."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, vectors))
    starts = np.arange(0, len(ids), block)
    most, least = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = product(np.maximum(queries, 0), most) + product(np.minimum(queries, 0), least)
    order = np.argsort(-bounds, axis=1, kind="stable")
    floor, row, own, score = floor.copy(), *(np.zeros(0, np.int64) for _ in range(3))
    for step in range(len(starts)):
        at = order[:, step]
        active = np.flatnonzero(bounds[np.arange(len(queries)), at] >= floor)
        if not len(active):
            break
        new = []
        for b in np.unique(at[active]):
            asked = active[at[active] == b]
            here = slice(starts[b], starts[b] + block)
            scores = product(queries[asked], vectors[here])
            i, j = np.nonzero((scores >= floor[asked, None]) & (query_ids[asked, None] != ids[here]))
            new.append((asked[i], ids[here][j], scores[i, j]))
        row, own, score = (np.concatenate([x, *(n[i] for n in new)]) for i, x in enumerate((row, own, score)))
        best = np.lexsort((own, -score, row))
        row, own, score = row[best], own[best], score[best]
        first = np.searchsorted(row, np.arange(len(queries)))
        place = np.arange(len(row)) - first[row]
        full = place == k - 1
        floor[row[full]] = np.maximum(floor[row[full]], score[full])
        row, own, score = row[place < k], own[place < k], score[place < k]
    return row, own, score


def searcher(k: int, block: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(asked: pa.Table, stored: pa.Table) -> pa.Table:
        if not asked.num_rows or not stored.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        stored = stored.sort_by([("pivot", "ascending"), ("id", "ascending")])
        queries = asked["id"].to_numpy()
        row, own, score = search(matrix(asked["vector"]), queries, asked["floor"].to_numpy(), matrix(stored["vector"]),
                                 stored["id"].to_numpy(), k, block)
        return pa.table({"query_id": queries[row], "vec_id": own, "score": score})

    return find


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, id_col: str = "vec_id",
          vector_col: str = "embedding", pivots: int = 64, block: int = 256, shard: int = 16_384,
          batch: int = 16_384) -> DataFrame:
    """query_id, rank, vec_id, score: each query's k highest integer inner products, ties to the smaller id.

    Components become floor(scale * x). `queries` holds rows like `vectors`; rows
    with a query's own id are no candidates for it. Rows whose id or vector is
    null, or whose vector holds a null or non-finite component, take no part; of
    vectors of different length the shorter count as ending in zeros. `shard` and
    `batch` bound the vectors and queries that one task holds at a time.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "topk")

    def whole(rows: DataFrame) -> DataFrame:
        real = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)
        return (rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", real))
                .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("bigint"))))

    stored = scratch.save(whole(vectors), "vectors")
    sample = stored.orderBy(F.xxhash64("id"), "id").limit(pivots).toArrow()
    centres = spark.sparkContext.broadcast(matrix(sample["vector"]).astype(float))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            own, near = matrix(rows["vector"]).astype(float), centres.value
            width = min(own.shape[1], near.shape[1])
            pivot = np.argmax(own[:, :width] @ near[:, :width].T - (near**2).sum(1) / 2, axis=1) if len(near) else np.zeros(len(own))
            yield pa.RecordBatch.from_arrays([rows["id"], rows["vector"], pa.array(pivot.astype(np.int64))], ["id", "vector", "pivot"])

    schema = "id bigint, vector array<bigint>, pivot bigint"
    stored = scratch.save(stored.mapInArrow(place, schema), "placed")
    asked = whole(queries).mapInArrow(place, schema)
    # Shards take whole pivots in turn; a pivot with more vectors than fit is dealt to several shards.
    sizes, first, shards = {r.pivot: r.n for r in stored.groupBy("pivot").agg(F.count(F.lit(1)).alias("n")).collect()}, [], 0
    room = 0
    for pivot in sorted(sizes):
        parts = -(-sizes[pivot] // shard)
        if parts > 1 or sizes[pivot] > room:
            first.append((pivot, shards, parts))
            shards, room = shards + parts, (shard - sizes[pivot] if parts == 1 else 0)
        else:
            first.append((pivot, shards - 1, 1))
            room -= sizes[pivot]
    if not shards:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    homes = F.broadcast(spark.createDataFrame(first, "pivot bigint, first int, parts int"))
    home = (F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))).cast("int")
    stored = scratch.save(stored.join(homes, "pivot").select("id", "vector", "pivot", home.alias("shard")), "shards")
    asked = asked.join(homes, "pivot", "left").select("id", "vector", F.coalesce(home, F.lit(0)).alias("home"))
    asked = scratch.save(asked.dropDuplicates(["id"]), "queries")
    batches = max(1, -(-asked.count() // batch))
    asked = asked.withColumn("batch", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(batches)).cast("int"))
    copies = stored.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))

    def visit(rows: DataFrame) -> DataFrame:
        tasks = min(shards * batches, 50_000)
        left, right = (x.repartition(tasks, "shard", "batch").groupBy("shard", "batch") for x in (rows, copies))
        return left.cogroup(right).applyInArrow(searcher(k, block), FOUND)

    lowest = F.lit(-(1 << 62)).cast("bigint")
    near = scratch.save(visit(asked.withColumns({"shard": F.col("home"), "floor": lowest})), "near")
    floors = near.groupBy("query_id").agg(F.min("score").alias("low"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    others = (asked.join(floors, F.col("id") == F.col("query_id"), "left")
              .withColumns({"floor": F.coalesce("low", lowest), "shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))})
              .where(F.col("shard") != F.col("home")).select("id", "vector", "batch", "shard", "floor"))
    found = near.unionByName(visit(others)) if shards > 1 else near
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
