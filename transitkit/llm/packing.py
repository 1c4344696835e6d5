"""Packing of tokenised documents into training windows.

Each task keeps a fixed number of open windows.  A document goes, whole, into
the fullest window with room for it.  When none has room, the fullest is
completed with the document's head and emitted, and the rest is placed anew.
Leftover windows are merged: within the task first, then in groups of tasks,
until the corpus ends in a single short window.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitkit.llm.rows import NULL_ID, read_documents, shown_id
from transitkit.llm.tokens import token_ids, tokenizer_file
from transitkit.session import store

WINDOW = 4096
OPEN_WINDOWS = 32
END_ID = 2

#: Tasks whose leftovers, of less than a window each, are merged at a time.
MERGED_TASKS = 256

_COLUMNS = ("_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids")
_PIECES = ("_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
           "sequence_id bigint, offset bigint, ids binary")


class Piece(NamedTuple):
    """Consecutive ids of one document, 4 bytes each."""
    doc: int
    start: int
    doc_tokens: int
    ids: memoryview

    def cut(self, count: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:4 * count]),
                self._replace(ids=self.ids[4 * count:], start=self.start + count))


class Window:
    """A training window that is being filled."""

    def __init__(self, size: int):
        self.free, self.pieces = size, []

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.free -= len(piece.ids) // 4


class Packer:
    """Online best fit with at most ``open_windows`` unfinished windows.

    ``first_id`` numbers the windows; full ones are handed over as rows."""

    def __init__(self, size: int, open_windows: int, first_id: int):
        self.size, self.most, self.next_id = size, open_windows, first_id
        self.open: list[Window] = []

    def rows(self, window: Window, leftover: bool = False) -> Iterator[tuple]:
        offset = 0
        for p in window.pieces:
            n = len(p.ids) // 4
            yield (p.doc, p.start, n, zlib.crc32(p.ids), p.doc_tokens, self.next_id, offset, bytes(p.ids) if leftover else None)
            offset += n
        self.next_id += 1

    def add(self, piece: Piece) -> Iterator[tuple]:
        while len(piece.ids):
            n = len(piece.ids) // 4
            fitting = [w for w in self.open if w.free >= n]
            if fitting:
                best = min(fitting, key=lambda w: w.free)
            elif len(self.open) < self.most and n <= self.size:
                self.open.append(best := Window(self.size))
            elif n >= self.size:
                best = Window(self.size)          # a long document fills windows of its own
            else:
                best = min(self.open, key=lambda w: w.free)
            head, piece = piece.cut(min(n, best.free))
            best.add(head)
            if not best.free:
                if best in self.open:
                    self.open.remove(best)
                yield from self.rows(best)

    def close(self, last: bool) -> Iterator[tuple]:
        """Merge the open windows: the emptiest fill up the fullest.  What is
        left, less than a window, keeps its ids unless this is the ``last`` merge."""
        waiting = sorted(self.open, key=lambda w: w.free)
        self.open = waiting[:1]
        self.most = 1
        for window in reversed(waiting[1:]):
            for piece in window.pieces:
                yield from self.add(piece)
        for window in self.open:
            yield from self.rows(window, leftover=not last)
        self.open = []


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 7 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=list(_COLUMNS))


def _batches(rows: Iterator[tuple], size: int = 20_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held)
            held = []
    if held:
        yield _batch(held)


def _pack_documents(tokenizer: str, size: int, open_windows: int, end_id: int):
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, open_windows, TaskContext.get().partitionId() << 32)
        encode = token_ids(tokenizer)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = encode(text.as_py()) + end
                    yield from packer.add(Piece(doc, 0, len(ids) // 4, memoryview(ids)))
            yield from packer.close(last=False)
        return _batches(rows())
    return pack


def _merge_leftovers(size: int, open_windows: int, level: int, last: bool):
    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, open_windows, level << 56 | key[0].as_py() << 32)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for r in batch.select(["_id", "start", "doc_tokens", "ids"]).to_pylist():
                    yield from packer.add(Piece(r["_id"], r["start"], r["doc_tokens"], memoryview(r["ids"])))
            yield from packer.close(last)
        return _batches(rows())
    return merge


def pack_documents(docs: DataFrame, tokenizer: str, size: int = WINDOW, open_windows: int = OPEN_WINDOWS,
                   end_id: int = END_ID, merged_tasks: int = MERGED_TASKS) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    document is its text's ids by the ``tokenizer`` file, then ``end_id``; a
    NULL or empty text is the end id alone.  Windows hold ``size`` tokens and
    are full but for the last of all, so padding stays under one window.
    Every row of ``docs`` is packed, also one delivered twice or without an
    id.  An empty table gives an empty result.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID)).alias("_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    pieces = store(rows.mapInArrow(_pack_documents(tokenizer, size, open_windows, end_id), _PIECES), "packed")
    done, level = [pieces.where("ids IS NULL")], 0
    task = F.shiftrightunsigned(F.col("sequence_id").bitwiseAND((1 << 56) - 1), 32)
    left = pieces.where("ids IS NOT NULL")
    while True:
        level += 1
        last = (left.agg(F.max(task)).first()[0] or 0) < merged_tasks
        merged = left.groupBy(F.floor(task / merged_tasks).alias("group")) \
            .applyInArrow(_merge_leftovers(size, open_windows, level, last), _PIECES)
        merged = store(merged, "packed_leftovers")
        done.append(merged.where("ids IS NULL"))
        if last:
            break
        left = merged.where("ids IS NOT NULL")
    whole = done[0]
    for more in done[1:]:
        whole = whole.union(more)
    return whole.select(shown_id().alias("doc_id"), *_COLUMNS[1:-1])


def training_windows(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into windows of 4,096 tokens; ``tokenizer`` is by
    default ``word_bpe_49k.json`` of the tokenizer folder."""
    return pack_documents(read_documents(spark, folder), tokenizer or tokenizer_file("word_bpe_49k.json"))
