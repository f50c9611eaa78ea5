"""Toxicity scores from the nearest labelled examples.

A text becomes a plain TF-IDF vector over the words of the labelled examples. Words that
few examples use can't tell neighbours apart, so they share one entry. But inflected
languages spread an insult over many forms, each of them rare: where it judges the examples
better, words that aren't frequent go by their first letters instead. The score is a vote
of the nearest labelled examples by exact cosine, weighted by closeness and calibrated on
the examples themselves, each judged by the others; the nearest ones are the evidence.

An inverted index finds the neighbours. Similar examples lie together in blocks, and for
every word each block has the highest weight. Their sum bounds the cosines of a block, so
after the most promising blocks, those that can't hold a nearer example are left out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.scratch import Scratch

WORD = re.compile(r"[^\W\d_]+")
RARE = 0
STEM_LETTERS = 4
BLOCK = 64
# More than the order of additions can change in a cosine.
ROUNDING = 1e-9

Vector = tuple[np.ndarray, np.ndarray]


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def stem(word: str) -> str:
    """The entry of all rare words that begin alike; no word is written so."""
    return f"{word[:STEM_LETTERS]}*"


def vector(text: str | None, vocabulary: dict[str, int], idf: np.ndarray) -> Vector:
    """Sorted entries and their weights, of length 1; a text without words has none."""
    counts: dict[int, int] = {}
    for word, n in Counter(words_of(text)).items():
        at = vocabulary.get(word) or vocabulary.get(stem(word), RARE)
        counts[at] = counts.get(at, 0) + n
    ids = np.array(sorted(counts), np.int64)
    weights = (1 + np.log([counts[i] for i in ids.tolist()])) * idf[ids]
    return ids, weights / (np.sqrt((weights**2).sum()) or 1.0)


def spans(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several runs, one after the other."""
    return np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def similar_together(vectors: list[Vector], n_terms: int) -> np.ndarray:
    """An order in which similar vectors lie close: halves by their cosine to one of them, and so on."""
    order, parts = np.arange(len(vectors)), [(0, len(vectors))]
    while parts:
        start, end = parts.pop()
        if end - start <= BLOCK:
            continue
        pivot = np.zeros(n_terms)
        ids, weights = vectors[order[start]]
        pivot[ids] = weights
        near = np.array([pivot[vectors[i][0]] @ vectors[i][1] for i in order[start:end]])
        order[start:end] = order[start:end][np.argsort(-near, kind="stable")]
        # Halves end where blocks do.
        middle = start + -(-(end - start) // (2 * BLOCK)) * BLOCK
        parts += [(start, middle), (middle, end)]
    return order


class BlockMaxIndex:
    """Postings by word and block of examples, with the highest weight of each word in each block.

    A word that more than `common` of the examples use has a weight for every
    example instead, since nearly every block would have to be read for it.
    """

    def __init__(self, vectors: list[Vector], n_terms: int, block: int = BLOCK, common: float = 1 / 8):
        self.n, self.n_blocks, self.block = len(vectors), -(-len(vectors) // block), block
        self.order = similar_together(vectors, n_terms)
        rows = np.repeat(np.arange(self.n), [len(vectors[i][0]) for i in self.order])
        terms = np.concatenate([vectors[i][0] for i in self.order]) if self.n else np.zeros(0, np.int64)
        weights = np.concatenate([vectors[i][1] for i in self.order]) if self.n else np.zeros(0)

        often = np.flatnonzero(np.bincount(terms, minlength=n_terms) > common * self.n)
        self.whole = np.full(n_terms, -1)
        self.whole[often] = np.arange(len(often))
        at = self.whole[terms]
        self.every = np.zeros((len(often), self.n))
        self.every[at[at >= 0], rows[at >= 0]] = weights[at >= 0]

        listed = np.flatnonzero(at < 0)
        listed = listed[np.argsort(terms[listed], kind="stable")]
        self.rows, self.weights = rows[listed], weights[listed]
        cells = terms[listed] * self.n_blocks + self.rows // block
        self.starts = np.searchsorted(cells, np.arange(n_terms * self.n_blocks + 1))
        self.highest = np.zeros(n_terms * self.n_blocks)
        np.maximum.at(self.highest, cells, self.weights)
        self.highest = self.highest.reshape(n_terms, self.n_blocks)
        self.blocks_read = 0

    def add(self, scores: np.ndarray, ids: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> None:
        """Add what the listed words give the examples in `blocks` to their scores."""
        self.blocks_read += len(blocks)
        cells = (ids[:, None] * self.n_blocks + blocks).ravel()
        first = self.starts[cells]
        sizes = self.starts[cells + 1] - first
        at = spans(first, sizes)
        scores += np.bincount(self.rows[at], self.weights[at] * np.repeat(np.repeat(weights, len(blocks)), sizes), self.n)

    def nearest(self, query: Vector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Examples with the k highest cosines, and these; ties go to the example given first."""
        if not self.n:
            return np.zeros(0, np.int64), np.zeros(0)
        whole = self.whole[query[0]]
        scores = query[1][whole >= 0] @ self.every[whole[whole >= 0]]
        ids, weights = query[0][whole < 0], query[1][whole < 0]
        bounds = np.maximum.reduceat(scores, np.arange(0, self.n, self.block)) + weights @ self.highest[ids]
        best_first = np.argsort(-bounds, kind="stable")
        head = -(-2 * k // self.block)
        self.add(scores, ids, weights, best_first[:head])
        least = np.partition(scores, -k)[-k] if self.n > k else 0.0
        rest = best_first[head:]
        self.add(scores, ids, weights, rest[bounds[rest] >= least - ROUNDING])
        scores = np.round(scores, 12)
        chosen = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if self.n > k else np.arange(self.n)
        rows = self.order[chosen]
        top = np.lexsort((rows, -scores[chosen]))[:k]
        return rows[top], scores[chosen][top]


@dataclass
class ToxicityModel:
    """Everything a task needs to score texts; its size is bounded by the number of examples."""

    vocabulary: dict[str, int]
    idf: np.ndarray
    index: BlockMaxIndex
    share: np.ndarray      # toxic share of the labels of each example's text
    count: np.ndarray      # how many different labels it has
    example_ids: list
    k: int
    steps: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))   # raw votes and
    levels: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))  # the calibrated scores there

    def vote(self, rows: np.ndarray, cosines: np.ndarray, k: int, leave: int | None = None, label: float = 0.0) -> float:
        """Closeness-weighted toxic share of the first k neighbours; `leave` sets one label of an example aside."""
        share = self.share[rows]
        if leave is not None and (own := np.flatnonzero(rows == leave)).size:
            if self.count[leave] > 1:
                share[own] = share[own] * 2 - label
            else:
                share, cosines = np.delete(share, own), np.delete(cosines, own)
        w = cosines[:k]**2 + 1e-6
        return float((w * share[:k]).sum() / w.sum()) if len(w) else 0.0

    def judge(self, text: str | None) -> tuple[float, list]:
        """Score and nearest examples of a text."""
        rows, cosines = self.index.nearest(vector(text, self.vocabulary, self.idf), self.k)
        return float(np.interp(self.vote(rows, cosines, self.k), self.steps, self.levels)), [self.example_ids[i] for i in rows[:3]]


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing fit of y on x: points to interpolate between."""
    pools: list[list[float]] = []
    for i in np.argsort(x, kind="stable"):
        pools.append([x[i], y[i], 1])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.array([p[0] / p[2] for p in pools]), np.array([p[1] / p[2] for p in pools])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 max_examples: int = 3_000, voters: tuple[int, ...] = (10, 15, 25, 40, 60), least_share: float = 0.01,
                 least_examples: int = 8, frequent_share: float = 0.05) -> ToxicityModel:
    """Fit on the documents that `labels` marks 0 or 1; other labels are left out.

    `max_examples` bounds the labels used: beyond it, they are taken by a hash of
    their id, about that many. Equal texts are one example, with all labels they
    have. A word has an entry of its own if at least `least_share` of the examples
    and `least_examples` use it. Or else only words that `frequent_share` of them use have
    one, and others that more than one example uses form an entry with those that begin
    alike, if `least_examples` use any of them. Of these two vocabularies and the numbers of
    neighbours in `voters`, those that judge the examples best are taken.
    """
    spark = docs.sparkSession
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & F.col("id").isNotNull()))
    share = min(1.0, max_examples / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < math.ceil(share * 1_000_003))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where(F.col("text").isNotNull())
    examples = Scratch(spark, "toxicity").save(
        texts.join(F.broadcast(known), "id").groupBy(F.xxhash64("text").alias("h")).agg(
            F.min("id").alias("id"), F.first("text").alias("text"),
            F.min("label").alias("least"), F.max("label").alias("most")).drop("h"), "examples")
    n = examples.count()

    id_type = docs.schema[id_col].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["text"].to_pylist()):
                found = pa.array(set(words_of(text)), pa.string())
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array([i] * len(found), pa.int32())), found], ["id", "word"])

    words = examples.select("id", "text").mapInArrow(split, f"id {id_type}, word string")
    counted = words.groupBy("word").agg(F.count("*").alias("n"))
    frequent = F.col("n") >= max(least_examples, frequent_share * n)
    stems = (words.join(counted.where(~frequent & (F.col("n") > 1)), "word")
             .groupBy(F.concat(F.substring("word", 1, STEM_LETTERS), F.lit("*")).alias("word"))
             .agg(F.count_distinct("id").alias("n")).where(F.col("n") >= least_examples))
    found = [_fit_entries(examples, used.toArrow().sort_by("word"), n, id_type, voters) for used in (
        counted.where(F.col("n") >= max(least_examples, least_share * n)), counted.where(frequent).unionByName(stems))]
    return min(found, key=lambda f: f[0])[1]


def _fit_entries(examples: DataFrame, used: pa.Table, n: int, id_type: str, voters: tuple[int, ...]) -> tuple[float, ToxicityModel]:
    """The model with the entries in `used` (word, n) and its mean squared error on the examples, each judged by the others."""
    vocabulary = {word: i + 1 for i, word in enumerate(used["word"].to_pylist())}
    # Nearly every text has words without an entry.
    idf = np.log(1 + n / np.concatenate([[max(n, 1)], used["n"].to_numpy()]))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [vector(t, vocabulary, idf) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["least"], batch["most"], pa.array([i for i, _ in made], pa.list_(pa.int64())),
                 pa.array([w for _, w in made], pa.list_(pa.float64()))], ["id", "least", "most", "ids", "weights"])

    table = (examples.mapInArrow(vectors, f"id {id_type}, least int, most int, ids array<bigint>, weights array<double>")
             .toArrow().sort_by("id").combine_chunks())
    ends = np.cumsum(pc.list_value_length(table["ids"]).to_numpy())[:-1]
    made = list(zip(*(np.split(pc.list_flatten(table[c]).to_numpy(), ends) for c in ("ids", "weights")), strict=True))[:table.num_rows]
    least, most = table["least"].to_numpy(), table["most"].to_numpy()
    model = ToxicityModel(vocabulary, idf, BlockMaxIndex(made, len(idf)), (least + most) / 2, 1 + (most - least),
                          table["id"].to_pylist(), min(voters))
    votes, truth = [], []
    for i, own in enumerate(made):
        rows, cosines = model.index.nearest(own, max(voters) + 1)
        for label in {least[i], most[i]}:
            votes.append([model.vote(rows, cosines, k, leave=i, label=label) for k in voters])
            truth.append(float(label))
    error = math.inf
    for k, raw in zip(voters, np.array(votes).T, strict=False):
        steps, levels = isotonic(raw, np.array(truth))
        missed = ((np.interp(raw, steps, levels) - truth)**2).mean()
        if missed < error:
            error, model.k, model.steps, model.levels = missed, k, steps, levels
    return error, model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, score (0 to 1), predicted (1 from 0.5) and the ids of the nearest examples.

    Null and empty texts get the score of a text without words. Other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)
    # Of the examples' ids, which the model holds; they may be of another type than these documents'.
    example_type = pa.array(model.value.example_ids).type if model.value.example_ids else pa.int64()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.judge(text) for text in batch[1].to_pylist()]
            scores = np.array([s for s, _ in found], float)
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)),
                 pa.array([e for _, e in found], pa.list_(example_type))], [id_col, "score", "predicted", "evidence"])

    kind = docs.schema[id_col].dataType.simpleString()
    evidence = "string" if pa.types.is_string(example_type) else "bigint"
    return (docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(score, f"`{id_col}` {kind}, score double, predicted int, evidence array<{evidence}>"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows whose text scores below 0.5, with all their columns as they were."""
    model = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.value.judge(t)[0] < 0.5 for t in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
