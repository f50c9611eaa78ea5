"""Draw the documents that look most like a target collection, without replacement.

Texts become counts of hashed word runs. What a bucket says for the target is one entry
of an array that every task holds, so a text is weighed by adding up entries. A random
amount with the Gumbel distribution, fixed by the document's id, makes the highest scores
a sample by weight. The score of the last document drawn is not found by sorting
everything: a quantile sketch gives a range around it, exact counts outside the range
confirm or widen it, and only what lies inside is sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.order import number_rows
from churnlens.llm.scratch import Scratch

# ASCII letters become small; every other ASCII character but digits ends a word.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
TOGETHER = 1 << 22


class Buckets(dict):
    """The bucket of a word run, remembered."""

    def __init__(self, n: int):
        super().__init__()
        self.n = n

    def __missing__(self, run: bytes) -> int:
        self[run] = found = crc32(run) % self.n
        return found


def features(texts: pa.Array, longest: int, n_buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all runs of up to `longest` words, how many runs each text has, and how many words.

    Comes in portions of texts, so that what is held at once does not grow with the batch.
    """
    found, runs, words, held = [], [], [], 0
    buckets = Buckets(n_buckets)
    for text in texts.cast(pa.binary()):
        one = (text.as_py() or b"").translate(LETTERS).split()
        every = one + [b" ".join(one[i:i + n]) for n in range(2, longest + 1) for i in range(len(one) - n + 1)]
        found.append(np.fromiter(map(buckets.__getitem__, every), np.int32, len(every)))
        runs.append(len(every))
        words.append(len(one))
        held += len(every)
        if held > TOGETHER:
            yield np.concatenate(found), np.array(runs), np.array(words)
            found, runs, words, held, buckets = [], [], [], 0, Buckets(n_buckets)
    if runs:
        yield np.concatenate(found), np.array(runs), np.array(words)


def bucket_counts(rows: DataFrame, text_col: str, longest: int, n_buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for found, _, _ in features(batch[0], longest, n_buckets):
                counts += np.bincount(found, minlength=n_buckets)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(counts[at])], ["bucket", "n"])

    counted = (rows.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket int, n bigint")
               .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(n_buckets, np.int64)
    counts[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of how much likelier a bucket is in the target; one is added to each count."""
    n = len(corpus)
    likelier = (target + 1.0) * (corpus.sum() + n) / ((corpus + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(likelier)).astype(np.int64)


def chance(seed: int, key: object) -> int:
    """Thousand times a Gumbel-distributed number that only seed and key decide."""
    h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = 0, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_words, n_features, weight (floored mean gain; 0 without features) and score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for found, runs, words in features(batch[1], longest, len(gains)):
                sums = np.diff(np.concatenate([[0], np.cumsum(gains[found])])[np.concatenate([[0], np.cumsum(runs)])])
                weights = sums // np.maximum(runs, 1)
                ids = batch[0].slice(at, len(runs))
                luck = np.array([chance(seed, "" if i is None else i) for i in ids.to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (words, runs, weights, weights + luck))],
                                                 ["id", "n_words", "n_features", "weight", "score"])
                at += len(runs)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        score, f"id {kind}, n_words bigint, n_features bigint, weight bigint, score bigint")


def bracket(scored: DataFrame, wanted: int, total: int, accuracy: int = 4000) -> tuple[int, int, int]:
    """Scores `low` and `high` between which the `wanted`-th highest lies, and how many rows lie above `high`."""
    sketch = scored.agg(F.kll_sketch_agg_bigint("score", F.lit(accuracy)).alias("s"), F.min("score").alias("min"), F.max("score").alias("max"))
    spread, share = 4 / accuracy, 1 - wanted / total
    while True:
        ends = [F.col("min") if rank <= 0 else F.col("max") if rank >= 1 else F.kll_sketch_get_quantile_bigint("s", F.lit(rank))
                for rank in (share - spread, share + spread)]
        low, high = sketch.select(*ends).first()
        above, inside = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            return low, high, above
        spread *= 4


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 1, longest: int = 1, n_buckets: int = 10_000,
             seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_features, weight, score and rank among those drawn (from 1; null: not drawn).

    Of the documents with at least `least_words` words, `percent` of a hundred are
    drawn, rounded down: those with the highest scores, ties to smaller ids (null
    first). `target` needs a column named like `text_col`; null texts count as empty.
    Other columns are not read. Rows that repeat an id are drawn one by one.
    """
    scratch = Scratch(docs.sparkSession, "importance")
    gains = bucket_gains(*(bucket_counts(rows, text_col, longest, n_buckets) for rows in (docs, target)))
    scored = scratch.save(score_documents(docs, gains, longest, seed, id_col, text_col), "scores")
    shown = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("bigint").alias("rank")
    enough = F.col("n_words") >= least_words
    total = scored.where(enough).count()
    wanted = total * percent // 100
    if not wanted:
        return scored.select(*shown, undrawn)

    low, high, above = bracket(scored.where(enough), wanted, total)
    order = [F.col("score").desc(), F.col("id").asc_nulls_first()]
    near = number_rows(scratch, scored.where(enough & F.col("score").between(low, high)), order, "bracket", "place")
    drawn = scored.where(enough & (F.col("score") > high)).unionByName(near.where(F.col("place") < wanted - above).drop("place"))
    ranked = number_rows(scratch, drawn, order, "drawn", "place").select(*shown, (F.col("place") + 1).alias("rank"))
    rest = scored.where(~enough | (F.col("score") < low)).unionByName(near.where(F.col("place") >= wanted - above).drop("place"))
    return ranked.unionByName(rest.select(*shown, undrawn))
