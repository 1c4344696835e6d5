"""Web pages in WARC archives that can be read from any record.

Records are grouped into Zstandard frames that decompress on their own.  Each
file ends with a seek table, a frame that decoders skip, so ordinary tools
still read the whole file.  An index maps every record to its file, frame and
place inside the decompressed frame.  A page whose payload was already stored
becomes a revisit record that refers to the first one.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitkit.llm.files import create, opened
from transitkit.llm.rows import NULL_ID, shown_id
from transitkit.session import run_folder, store

#: Payloads of fewer bytes are always stored: a reference would not be shorter.
LEAST_REVISIT_BYTES = 100
FRAME_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Numbers of the public seekable Zstandard format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

_INDEX = "_id bigint, path string, frame int, frame_start bigint, frame_bytes bigint, record_start bigint, record_bytes bigint"


class SeekableWriter:
    """Frames of whole records, then their seek table."""

    def __init__(self, file: BinaryIO, frame_bytes: int = FRAME_BYTES):
        self.file, self.limit = file, frame_bytes
        self.frames, self.at, self.held, self.size = [], 0, [], 0
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, record: bytes) -> tuple[int, int]:
        """The record's frame and its place there."""
        if self.size and self.size + len(record) > self.limit:
            self.flush()
        place = len(self.frames), self.size
        self.held.append(record)
        self.size += len(record)
        return place

    def flush(self) -> None:
        if self.held:
            packed = self.packer.compress(b"".join(self.held))
            self.file.write(packed)
            self.frames.append((self.at, len(packed), self.size))
            self.at += len(packed)
            self.held, self.size = [], 0

    def finish(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", packed, size) for _, packed, size in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


def frames_of(file: BinaryIO) -> list[tuple[int, int, int]]:
    """Start, packed and unpacked size of each frame, from the seek table."""
    end = file.seek(0, 2) or file.tell()
    file.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file has no seek table")
    file.seek(end - 9 - 8 * count)
    sizes = list(struct.iter_unpack("<II", file.read(8 * count)))
    starts = [0]
    for packed, _ in sizes:
        starts.append(starts[-1] + packed)
    return [(start, *size) for start, size in zip(starts, sizes)]


def read_frame(file: BinaryIO, start: int, packed: int) -> bytes:
    file.seek(start)
    return zstandard.ZstdDecompressor().decompress(file.read(packed))


def record_id(page: int, digest: str) -> str:
    """A URN that holds the start of the payload's digest and the page's id."""
    return f"<urn:uuid:{uuid.UUID(int=int(digest[:16], 16) << 64 | page & (1 << 64) - 1)}>"


def page_of(urn: str) -> int:
    low = uuid.UUID(urn.strip("<>").removeprefix("urn:uuid:")).int & (1 << 64) - 1
    return low - (1 << 64) if low >> 63 else low


def warc_record(page: int, url: str, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """A response record, or a revisit of page ``first`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if first is not None else http + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if first is not None:
        fields |= {"WARC-Refers-To": record_id(first, digest), "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def records(frame: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC fields, HTTP fields and payload of each record in a frame."""
    at = 0
    while at < len(frame):
        head = frame.index(b"\r\n\r\n", at)
        fields = _fields(frame[at:head])
        body = frame[head + 4:head + 4 + int(fields["Content-Length"])]
        http, _, payload = body.partition(b"\r\n\r\n")
        yield fields, _fields(http), payload
        at = head + 8 + len(body)


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.zst"  # of this attempt; the index says which files count
        writer, places = None, []
        for batch in batches:
            for r in batch.to_pylist():
                if writer is None:
                    writer = SeekableWriter(create(path))
                record = warc_record(r["_id"], r["url"], r["payload"], r["digest"], r["first"], date)
                places.append((r["_id"], *writer.add(record), len(record)))
        if writer is None:
            return
        writer.finish()
        writer.file.close()
        for k in range(0, len(places), 20_000):
            yield pa.RecordBatch.from_pylist([
                {"_id": page, "path": path, "frame": frame, "frame_start": writer.frames[frame][0], "frame_bytes": writer.frames[frame][1],
                 "record_start": start, "record_bytes": size} for page, frame, start, size in places[k:k + 20_000]],
                schema=pa.schema([("_id", pa.int64()), ("path", pa.string()), ("frame", pa.int32()), ("frame_start", pa.int64()),
                                  ("frame_bytes", pa.int64()), ("record_start", pa.int64()), ("record_bytes", pa.int64())]))
    return write


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives in ``folder``
    and return their index, one row per record.

    Of pages with equal payloads of at least 100 bytes, that of the smallest
    id is stored and the others revisit it.  NULL html is an empty payload, a
    NULL id counts as the smallest, and a page delivered twice is stored or
    revisits as often.  An empty table writes no archive.
    """
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.coalesce(F.col("page_id").cast("bigint"), F.lit(NULL_ID)).alias("_id"), F.coalesce("url", F.lit("")).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    firsts = rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("_id").alias("first"), F.count("*").alias("copies")) \
        .where("copies > 1").select("digest", "first")
    known = rows.join(firsts, "digest", "left").select(
        "_id", "url", "digest", F.when(F.col("first") != F.col("_id"), F.col("first")).alias("first"),
        "payload")
    return store(known.mapInArrow(_write(folder, when), _INDEX), "archive_index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            with opened(path) as file:
                for start, packed, _ in frames_of(file):
                    rows = []
                    for fields, http, payload in records(read_frame(file, start, packed)):
                        stored = fields["WARC-Type"] == "response"
                        first = fields.get("WARC-Refers-To")
                        rows.append({
                            "_id": page_of(fields["WARC-Record-ID"]),
                            "payload_bytes": len(payload) if stored else int(http["Content-Length"]),
                            "payload_digest": hashlib.sha256(payload).hexdigest() if stored else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                            "record_type": fields["WARC-Type"], "refers_to": page_of(first) if first else None})
                    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                        ("_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())]))


def read_archives(index: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of
    every record in the indexed archives."""
    paths = index.select("path").distinct()
    found = paths.repartition(max(1, paths.count())).mapInArrow(
        _read, "_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
    return found.select(shown_id().alias("page_id"), "payload_bytes", "payload_digest", "record_type", shown_id("refers_to").alias("refers_to"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages table in a run folder and report every record as the archives hold it."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return read_archives(write_archives(pages, run_folder(spark, "archives")))
