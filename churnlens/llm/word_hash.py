"""Words of many texts at once: where they lie and 64-bit hashes of them, without a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_DRAW = np.random.default_rng(20_240_101)
_BYTES = _DRAW.integers(0, 1 << 63, 256, np.uint64) << np.uint64(1) | np.uint64(1)
_PLACES = _DRAW.integers(0, 1 << 63, 4096, np.uint64) << np.uint64(1) | np.uint64(1)
_RUN = _DRAW.integers(0, 1 << 63, (2, 64), np.uint64) << np.uint64(1) | np.uint64(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xA0761D6478BD642F)
    return x ^ x >> np.uint64(32)


def word_hashes(texts: pa.Array, chunk: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a binary array, in order, and the number of words of each text; null has none."""
    hashes, counts, at = [], [], 0
    texts = texts.fill_null(b"")
    ends = np.cumsum(texts.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)) if hasattr(
        texts, "value_lengths") else np.cumsum([len(t.as_py()) for t in texts])
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + chunk, "right")))
        part = [t.as_py() for t in texts[at:upto]]
        data = np.frombuffer(b" ".join(part) + b" ", np.uint8)
        stops = np.cumsum([len(t) + 1 for t in part])
        blank = _SPACE[data]
        edges = np.diff(blank.view(np.int8), prepend=1)
        first, last = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        if len(first):
            last = last[-len(first):] if len(last) > len(first) else last
            sizes = last - first
            starts = np.cumsum(sizes) - sizes
            place = np.arange(sizes.sum(), dtype=np.int32) - np.repeat(starts.astype(np.int32), sizes)
            factor = _PLACES.take(place, mode="wrap") if sizes.max() <= 4096 else _PLACES[place & 4095] + (place >> 12).astype(np.uint64)
            terms = _BYTES.take(data[~blank]) * factor
            hashes.append(mix(np.add.reduceat(terms, starts) + sizes.astype(np.uint64)))
        counts.append(np.diff(np.searchsorted(first, stops), prepend=0))
        at = upto
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
            np.concatenate(counts) if counts else np.zeros(0, np.int64))


def run_hashes(words: np.ndarray, length: int, lane: int = 0) -> np.ndarray:
    """Hash of the `length` words from each position on; positions without so many are missing at the end."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length if n else 0):
        out += words[i:i + n] * _RUN[lane, i % 64] if i < 64 else mix(words[i:i + n] + np.uint64(i))
    return mix(out)
