"""Web archives: writing pages as WARC records and reading archives in splits.

Every record is a gzip member of its own. A task of the reader gets a byte range
of a file, looks for gzip's magic bytes, takes a place as a record's start only
if what follows decodes to a WARC header, and from there reads on member by
member. It owns the records that start inside its range, so ranges can be cut
anywhere and no index is needed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.scratch import Scratch, open_folder

MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20

RECORDS = ("record_id string, record_type string, refers_to string, target_uri string, payload_bytes bigint, "
           "payload_digest string, payload binary")


def record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record (HTTP header only) if it refers to another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if uri is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri))
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_warc(records: DataFrame, folder: str, file_bytes: int = 1 << 30, level: int = 3) -> DataFrame:
    """Write rows of record_id, target_uri, payload, payload_digest, refers_to; returns path and length of every file (lazily).

    A file appears under its name only when complete, and every attempt at a task has
    names of its own, so one that ends late can't replace files already listed.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        out, size, number, rows = None, 0, 0, []

        def close() -> None:
            out.close()
            name = f"part-{context.partitionId():06d}-{context.taskAttemptId()}-{number:04d}.warc.gz"
            system.move(part, f"{root}/{name}")
            rows.append((f"{folder}/{name}", size))

        for batch in batches:
            for row in range(len(batch)):
                id_, uri, payload, digest, refers = (batch[c][row].as_py() for c in (
                    "record_id", "target_uri", "payload", "payload_digest", "refers_to"))
                if out is None:
                    part = f"{root}/.{context.taskAttemptId()}-{number}.tmp"
                    out, size = system.open_output_stream(part), 0
                packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                member = packer.compress(record(id_, uri, payload, digest, refers, date)) + packer.flush()
                out.write(member)
                size += len(member)
                if size >= file_bytes:
                    close()
                    out, number = None, number + 1
        if out is not None:
            close()
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in ((0, pa.string()), (1, pa.int64()))],
                                         ["path", "length"])

    return records.mapInArrow(write, "path string, length bigint")


class Window:
    """Bytes of a file from `start` on, fetched as they are needed."""

    def __init__(self, file: pa.NativeFile, start: int):
        self.file, self.start, self.data = file, start, bytearray()
        file.seek(start)

    def more(self) -> bool:
        new = self.file.read(CHUNK)
        self.data += new
        return bool(new)

    def skip(self, to: int) -> None:
        del self.data[:to - self.start]
        self.start = to


def member_at(window: Window, at: int) -> tuple[bytes, int] | None:
    """The WARC record whose gzip member starts at `at`, and where the member ends; None if there is none."""
    unpack, parts, done = zlib.decompressobj(31), [], at - window.start
    try:
        while not unpack.eof:
            if done == len(window.data) and not window.more():
                return None
            parts.append(unpack.decompress(window.data[done:]))
            done = len(window.data) - len(unpack.unused_data)
            if len(head := b"".join(parts[:2])[:5]) == 5 and head != b"WARC/":
                return None
    except zlib.error:
        return None
    data = b"".join(parts)
    return (data, window.start + done) if data.startswith(b"WARC/") else None


def records_in(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Records whose member starts in [start, end)."""
    window, at = Window(file, start), start
    while at < end:
        while (found := window.data.find(MAGIC, at - window.start)) < 0:
            window.skip(max(window.start, at, window.start + len(window.data) - 2))
            at = window.start
            if at >= end or not window.more():
                return
        at = window.start + found
        if at >= end:
            return
        if member := member_at(window, at):
            yield member[0]
            at = member[1]
            window.skip(at)
        else:
            at += 1


def parse(data: bytes) -> tuple:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[:int(fields.get("content-length", 0))]
    kind, payload, size = fields.get("warc-type"), block, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    name = lambda key: fields[key].strip("<>") if key in fields else None
    if kind == "revisit":
        payload = None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        length = int(size[1]) if size else None
    else:
        digest, length = hashlib.sha1(payload).hexdigest(), len(payload)
    return name("warc-record-id"), kind, name("warc-refers-to"), fields.get("warc-target-uri"), length, digest, payload


def read_warc(files: DataFrame, split_bytes: int = 64 << 20, with_payload: bool = True) -> DataFrame:
    """Records of gzipped archives, given path and length of each file.

    Length and SHA-1 are those of the payload read; a revisit record has no
    payload and states those of the response it refers to. Without
    `with_payload` column payload is null.
    """
    splits = (files.where("length > 0").select("path", "length", F.explode(F.sequence(
        F.lit(0), F.col("length") - 1, F.lit(split_bytes).cast("bigint"))).alias("start"))
        .select("path", "start", F.least("length", F.col("start") + split_bytes).alias("end")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
        names = [c.split()[0] for c in RECORDS.split(", ")]

        def out(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

        for batch in batches:
            for split in batch.to_pylist():
                system, path = open_folder(split["path"])
                rows, size = [], 0
                with system.open_input_file(path) as file:
                    for data in records_in(file, split["start"], split["end"]):
                        row = parse(data)
                        rows.append(row if with_payload else (*row[:-1], None))
                        size += len(data) if with_payload else 200
                        if size > 8 << 20:
                            yield out(rows)
                            rows, size = [], 0
                yield out(rows)

    return splits.repartition(max(1, min(splits.count(), 50_000))).mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame, least_bytes: int = 1000, split_bytes: int = 64 << 20, id_col: str = "page_id",
                  url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one record per page to the shared folder and read the archives back.

    Returns id, payload_bytes, payload_digest, record_type and refers_to. Of pages
    with equal payloads of at least `least_bytes` bytes that with the largest id
    is a response and the others revisit it; rows that also share its id are
    responses too. A null page has an empty payload; a null id counts as smallest.
    """
    scratch = Scratch(pages.sparkSession, "warc")
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("_id"), F.col(url_col).cast("string").alias("target_uri"), payload.alias("payload"),
                        F.sha1(payload).alias("payload_digest"))
    long_ = F.octet_length("payload") >= least_bytes
    # Saved, so that Spark knows its size: small, it goes to the pages; else both sides are plain tables and a very common page is split.
    first = scratch.save(rows.where(long_).groupBy("payload_digest").agg(F.max("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
                         .where("_n > 1").drop("_n"), "repeated")
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    known = rows.join(first, "payload_digest", "left")
    records = known.select(name("_id").alias("record_id"), "target_uri", "payload", "payload_digest", F.when(
        long_ & F.col("_first").isNotNull() & ~F.col("_id").eqNullSafe(F.col("_first")), name("_first")).alias("refers_to"))
    files = scratch.save(write_warc(records, scratch.path("archives")), "files")
    kind = pages.schema[id_col].dataType
    id_of = lambda c: F.nullif(F.regexp_replace(c, "^urn:page:", ""), F.lit("")).cast(kind)
    return read_warc(files, split_bytes, with_payload=False).select(
        id_of("record_id").alias(id_col), "payload_bytes", "payload_digest", "record_type", id_of("refers_to").alias("refers_to"))
