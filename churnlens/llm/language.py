"""Language identification with a bit-sliced Bloom filter of letter n-grams.

Every slot of the filter holds a bit mask of languages. The masks at an n-gram's
slots, combined with AND, name all languages that the n-gram is typical of in
one lookup. A text goes to the language with the most such n-grams, after the
hits that the filter's filling makes by chance are taken off.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
SLICE = 64


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Code point -> itself for letters of the basic plane, 0 for all else there."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(1 << 16)], np.uint64)


def grams(text: str | None) -> np.ndarray:
    """All runs of four characters with at least two letters, other characters being equal; packed into 64 bits each.

    The text is lowered and padded, so that even one letter has n-grams.
    """
    if not text:
        return np.zeros(0, np.uint64)
    codes = np.frombuffer(f"  {text.lower()}  ".encode("utf-32-le", "surrogatepass"), np.uint32)
    high = codes >= 1 << 16
    known = letters()[codes & 0xFFFF]
    if high.any():
        found, at = np.unique(codes[high], return_inverse=True)
        known[high] = np.array([c & 0xFFFF | 1 if chr(c).isalpha() else 0 for c in found.tolist()], np.uint64)[at]
    codes = known
    if not codes.any():
        return np.zeros(0, np.uint64)
    packed = codes[:-3] << np.uint64(48) | codes[1:-2] << np.uint64(32) | codes[2:-1] << np.uint64(16) | codes[3:]
    is_letter = (codes > 0).astype(np.int8)
    count = is_letter[:-3] + is_letter[1:-2] + is_letter[2:-1] + is_letter[3:]
    found = packed[count >= 2]
    return found if len(found) else packed[count >= 1]


@dataclass
class LanguageFilter:
    """`slots` has a row of 64-bit masks for every 64 languages; `chance` is each language's false-positive rate."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray
    common: int

    @classmethod
    def build(cls, languages: list[str], gram: np.ndarray, language: np.ndarray, common: int = 0,
              slots_per_gram: int = 12) -> LanguageFilter:
        size = 1 << max(10, math.ceil(math.log2(max(1, len(gram) * slots_per_gram))))
        slots = np.zeros((-(-max(1, len(languages)) // SLICE), size), np.uint64)
        for at in cls.places(gram, size):
            np.bitwise_or.at(slots, (language // SLICE, at), np.uint64(1) << (language % SLICE).astype(np.uint64))
        filled = np.array([(slots[i // SLICE] >> np.uint64(i % SLICE) & np.uint64(1)).mean() for i in range(len(languages))])
        return cls(languages, slots, filled ** len(MIX), common)

    @staticmethod
    def places(gram: np.ndarray, size: int) -> list[np.ndarray]:
        shift = np.uint64(64 - int(math.log2(size)))
        mixed = gram ^ gram >> np.uint64(29)
        return [(mixed * np.uint64(m)) >> shift for m in MIX]

    def counts(self, gram: np.ndarray) -> np.ndarray:
        """Per language, the n-grams it is known to have, less those expected by chance."""
        places = self.places(gram, self.slots.shape[1])
        found = []
        for i in range(len(self.languages)):
            if i % SLICE == 0:
                masks = np.bitwise_and.reduce([self.slots[i // SLICE][at] for at in places])
            found.append(np.count_nonzero(masks & (np.uint64(1) << np.uint64(i % SLICE))))
        return np.maximum(0, (np.array(found) - len(gram) * self.chance) / (1 - np.minimum(self.chance, 0.99)))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its share of all languages' counts; texts without letters are `und`, with score 0."""
        gram = grams(text)
        if not len(gram) or not self.languages:
            return UNKNOWN, 0.0
        counts = self.counts(gram)
        best = int(counts.argmax()) if counts.any() else self.common
        return self.languages[best], float(counts[best] / counts.sum()) if counts.any() else 0.0


def fit_languages(examples: DataFrame, text_col: str = "text", lang_col: str = "lang", max_examples: int = 20_000,
                  share: float = 0.25) -> LanguageFilter:
    """Learn from rows with a text and a language.

    `max_examples` bounds the rows read (beyond it, about so many, by a hash of
    their text), and with them the size of the model. A language keeps every n-gram
    that is at least `share` times as frequent in it as in any other. Of languages
    with equal counts the first by name is taken.
    """
    rows = (examples.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
            .where(F.col("text").isNotNull() & F.col("lang").isNotNull()))
    total = rows.count()
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < math.ceil(min(1.0, max_examples / max(total, 1)) * 1_000_003))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = batch[0].to_pylist(), np.array(batch[1].to_pylist(), object)
            for lang in set(langs.tolist()):
                own = np.flatnonzero(langs == lang)
                for at in range(0, len(own), 500):
                    gram, n = np.unique(np.concatenate([grams(texts[i]) for i in own[at:at + 500]]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram.view(np.int64)),
                                                      pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    counted = rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counted = counted.where("n > 1").persist()
    sizes = {r.lang: r.n for r in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(sizes)
    totals = examples.sparkSession.createDataFrame([(lang, float(sizes[lang])) for lang in languages], "lang string, total double")
    rate = counted.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
    typical = rate.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).where(F.col("rate") >= share * F.col("most"))
    kept = typical.select("gram", "lang").toArrow()
    counted.unpersist()
    code = {lang: i for i, lang in enumerate(languages)}
    return LanguageFilter.build(languages, kept["gram"].to_numpy().view(np.uint64),
                                np.array([code[x] for x in kept["lang"].to_pylist()], np.int64),
                                max(code.values(), key=lambda i: sizes[languages[i]], default=0))


def identify_languages(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, lang_pred and score (0 to 1) per row, judged by the whole text alone."""
    model = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.predict(t.as_py()) for t in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], [id_col, "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(judge, f"`{id_col}` {kind}, lang_pred string, score double"))
