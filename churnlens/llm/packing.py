"""Packing tokenized documents into training sequences by minimum bin slack.

Documents are cut into full windows, and what remains of each joins a pool. For
every window a subset-sum over the pool's lengths (a bitset of reachable sums,
counts traced back through it) finds the pieces that come closest to filling
it, and that choice repeats while the pool has such pieces. A gap that no
choice closes is filled by cutting another piece. Each task packs its own part
of the documents in bounded rounds and carries the remainder on; its last few
tokens go to sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# How byte-level BPE vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# tiktoken fails on runs of white space from somewhere above 600,000 characters.
LONG_BLANK = 100_000

PIECES = ("`{id}` {type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> Callable[[str], list[int]]:
    """Encoder for a byte-level BPE vocabulary in the tokenizers library's JSON format, with that library's ids.

    tiktoken encodes most texts, as it is several times faster. Texts that hold a
    special token or a very long run of white space go to the tokenizers library.

    Such files spell bytes as characters: printable ones stand for themselves,
    the others follow from code point 256 in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    whole = Tokenizer.from_file(path)
    blank = re.compile(rf"(?<!\s)\s{{{LONG_BLANK}}}")

    def encode(text: str) -> list[int]:
        if any(t in text for t in special) or len(text) >= LONG_BLANK and blank.search(text):
            return whole.encode(text, add_special_tokens=False).ids
        return fast(text)

    return encode


class Piece(NamedTuple):
    doc: int
    start: int
    length: int


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths and their numbers whose sum is the largest one up to `room`."""
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        left, times = min(counts[length], room // length), 1
        while left > 0 and not reach >> room:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= (reach << (times * length)) & mask
            left, times = left - times, times * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + times
            total -= times * length
    return chosen


class Packer:
    """Deals pieces out to sequences; `place` is called with a piece, its sequence and its offset there."""

    def __init__(self, window: int, first: int, place: Callable[[Piece, int, int], None]):
        self.window, self.next, self.place = window, first, place
        self.pool: dict[int, deque[Piece]] = {}
        self.tokens = 0

    def add(self, doc: int, length: int) -> None:
        start = 0
        while length - start >= self.window:
            self.place(Piece(doc, start, self.window), self.next, 0)
            self.next += 1
            start += self.window
        if start < length:
            self.put(Piece(doc, start, length - start))

    def put(self, piece: Piece) -> None:
        self.pool.setdefault(piece.length, deque()).append(piece)
        self.tokens += piece.length

    def take(self, length: int) -> Piece:
        kept = self.pool[length]
        piece = kept.popleft()
        if not kept:
            del self.pool[length]
        self.tokens -= length
        return piece

    def lay(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            self.place(piece, self.next, offset)
            offset += piece.length
        self.next += 1

    def cut(self, length: int) -> Piece:
        """A piece of this length from the longest one there is; the rest goes back."""
        piece = self.take(max(self.pool))
        if piece.length > length:
            self.put(Piece(piece.doc, piece.start + length, piece.length - length))
        return Piece(piece.doc, piece.start, min(length, piece.length))

    def pack(self) -> None:
        """Fill whole windows until less than one window of tokens is left."""
        while self.tokens >= self.window:
            longest = max(self.pool)
            counts = {n: len(p) for n, p in self.pool.items()}
            counts[longest] -= 1
            choice = fill({n: c for n, c in counts.items() if c}, self.window - longest)
            choice[longest] = choice.get(longest, 0) + 1
            gap = self.window - sum(n * c for n, c in choice.items())
            for _ in range(min(len(self.pool[n]) // c for n, c in choice.items())):
                if self.tokens < self.window:
                    break
                pieces = [self.take(n) for n, c in choice.items() for _ in range(c)]
                missing = gap
                while missing:
                    pieces.append(self.cut(missing))
                    missing -= pieces[-1].length
                self.lay(pieces)
                if gap:  # the cut changed the pool
                    break

    def finish(self) -> None:
        """Deal the rest out to sequences whose lengths are powers of two."""
        self.pack()
        while self.tokens:
            missing, pieces = 1 << (self.tokens.bit_length() - 1), []
            while missing:
                pieces.append(self.cut(missing))
                missing -= pieces[-1].length
            self.lay(pieces)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = False, round_tokens: int = 4_000_000) -> DataFrame:
    """One row per piece: id, start and length in the document's tokens, CRC-32 of the ids, doc_tokens, sequence_id, offset.

    `tokenizer` names a byte-level BPE file that every executor can open. Each
    document's ids end with `end_id`; a null text is empty and yields only that
    id. Every row is packed, repeated ones too, and no sequence but each task's
    last few is shorter than `window`. `with_ids` adds the ids as array `ids`.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = PIECES.format(id=id_col, type=kind) + (", ids array<int>" if with_ids else "")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(tokenizer)
        names, ids, rows = {}, {}, []
        id_type = None

        def place(piece: Piece, sequence: int, offset: int) -> None:
            own = ids[piece.doc]
            part = own[piece.start:piece.start + piece.length]
            rows.append((names[piece.doc], piece.start, piece.length, zlib.crc32(part), len(own), sequence, offset,
                         *([part.tolist()] if with_ids else [])))

        def out() -> pa.RecordBatch:
            types = [id_type, *[pa.int64()] * 6, *[pa.list_(pa.int32())] * with_ids]
            columns = zip(*rows, strict=True) if rows else [[] for _ in types]
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                               [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
                                                *["ids"] * with_ids])
            rows.clear()
            return batch

        packer = Packer(window, TaskContext.get().partitionId() << 33, place)
        doc = since = 0
        for batch in batches:
            id_type = batch[0].type
            for name, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                tokens = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                names[doc], ids[doc] = name, tokens
                packer.add(doc, len(tokens))
                doc += 1
                since += len(tokens)
                if since >= round_tokens:
                    packer.pack()
                    yield out()
                    open_ = {p.doc for pieces in packer.pool.values() for p in pieces}
                    names, ids = {d: names[d] for d in open_}, {d: ids[d] for d in open_}
                    since = 0
        if id_type is not None:
            packer.finish()
            yield out()

    return docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text")).mapInArrow(pack, schema)
