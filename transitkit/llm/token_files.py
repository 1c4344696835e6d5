"""Token ids in packed binary files with random access.

A file holds blocks of ids, each id in as few bits as the vocabulary needs,
then an index: every block's place, and every document's id and first token.
All of a file is written and read with numpy.

Layout, integers little-endian: ``TOKB``, then the blocks; each block packs up
to ``BLOCK`` ids, highest bit first, padded to a whole byte.  The index is the
block offsets, document ids and document starts (one more than documents) as
64-bit integers.  The last 40 bytes are the index's offset, the numbers of
blocks, documents and ids, the bits of an id and the ids of a block (32 bits
each for the last two).
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitkit.llm.files import create, opened
from transitkit.llm.rows import read_documents, shown_id, with_key
from transitkit.llm.tokens import token_ids, tokenizer_file
from transitkit.session import run_folder, store

BLOCK = 1 << 16
END_ID = 0
MAGIC = b"TOKB"
_FOOTER = struct.Struct("<QQQQII")


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, highest first."""
    if bits in (8, 16, 32):
        return ids.astype(f">u{bits // 8}").tobytes()
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(wide[:, 32 - bits:]).tobytes()


def unpack_ids(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of :func:`pack_ids`."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, dtype=f">u{bits // 8}", count=count).astype("<u4")
    wide = np.zeros((count, 32), dtype=np.uint8)
    wide[:, 32 - bits:] = np.unpackbits(np.frombuffer(packed, dtype=np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(wide, axis=1).view(">u4").ravel().astype("<u4")


class TokenWriter:
    """Writes documents' ids to a new file, one block in memory at a time."""

    def __init__(self, file: BinaryIO, vocabulary: int, block: int = BLOCK):
        self.file, self.block = file, block
        self.bits = max(1, (vocabulary - 1).bit_length())
        self.at = file.write(MAGIC) or len(MAGIC)
        self.blocks, self.docs, self.starts, self.held = [], [], [0], b""

    def add(self, doc: int, ids: bytes) -> None:
        self.docs.append(doc)
        self.starts.append(self.starts[-1] + len(ids) // 4)
        waiting, size = memoryview(self.held + ids), 4 * self.block
        whole = len(waiting) - len(waiting) % size
        for k in range(0, whole, size):
            self._write(waiting[k:k + size])
        self.held = bytes(waiting[whole:])

    def _write(self, ids: bytes | memoryview) -> None:
        packed = pack_ids(np.frombuffer(ids, dtype="<u4"), self.bits)
        self.blocks.append(self.at)
        self.file.write(packed)
        self.at += len(packed)

    def finish(self) -> None:
        if self.held:
            self._write(self.held)
        for part in (self.blocks, self.docs, self.starts):
            self.file.write(np.array(part, dtype="<i8").tobytes())
        self.file.write(_FOOTER.pack(self.at, len(self.blocks), len(self.docs), self.starts[-1], self.bits, self.block))


class TokenReader:
    """Random access to the documents of a file."""

    def __init__(self, file: BinaryIO):
        self.file = file
        end = file.seek(0, 2) or file.tell()
        file.seek(end - _FOOTER.size)
        index, blocks, docs, self.count, self.bits, self.block = _FOOTER.unpack(file.read(_FOOTER.size))
        file.seek(index)
        table = np.frombuffer(file.read(end - _FOOTER.size - index), dtype="<i8")
        self.blocks = np.append(table[:blocks], index)
        self.docs, self.starts = table[blocks:blocks + docs], table[blocks + docs:]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only their blocks are read."""
        if stop <= start:
            return np.empty(0, dtype="<u4")
        first, last = start // self.block, (stop - 1) // self.block
        parts = []
        for b in range(first, last + 1):
            self.file.seek(int(self.blocks[b]))
            packed = self.file.read(int(self.blocks[b + 1] - self.blocks[b]))
            parts.append(unpack_ids(packed, self.bits, min(self.block, self.count - b * self.block)))
        return np.concatenate(parts)[start - first * self.block:stop - first * self.block]


def _write_files(folder: str, tokenizer: str, end_id: int):
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer)
        writer, part = None, TaskContext.get().partitionId()
        # a name of its own for every attempt: the manifest says which one counts
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tok"
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    writer = TokenWriter(create(path), encode.tokenizer.get_vocab_size())
                writer.add(doc, encode(text.as_py()) + end)
        if writer is not None:
            writer.finish()
            writer.file.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_docs": len(writer.docs), "n_tokens": writer.starts[-1]}])
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text``) to token files in ``folder``, in
    ascending ``doc_id`` order within and across files.

    Returns the manifest, one row per file: ``part, path, n_docs, n_tokens,
    first_token``, the last being the number of ids in the files before it.
    Every document ends with ``end_id``; a NULL or empty text is that id
    alone.  A NULL id comes first, and rows that share an id are ordered by a
    checksum of their text.  An empty table writes no file.
    """
    ordered = with_key(docs).repartitionByRange("_id", "_tag").sortWithinPartitions("_id", "_tag").select("_id", "text")
    files = store(ordered.mapInArrow(_write_files(folder, tokenizer, end_id), "part bigint, path string, n_docs bigint, n_tokens bigint"),
                  "token_manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with opened(row["path"]) as file:
                tokens = TokenReader(file)
                starts, k = tokens.starts, 0
                while k < len(tokens.docs):  # about a million ids at a time, one document at least
                    stop = max(k + 1, int(np.searchsorted(starts, starts[k] + (1 << 20), side="right")) - 1)
                    ids = tokens.ids(int(starts[k]), int(starts[stop])).tobytes()
                    cuts = (starts[k:stop + 1] - starts[k]) * 4
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(tokens.docs[k:stop]), pa.array(starts[k:stop] + row["first_token"]), pa.array(np.diff(starts[k:stop + 1])),
                         pa.array([zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64())],
                        names=["_id", "start", "n_tokens", "ids_crc32"])
                    k = stop


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files."""
    files = manifest.select("path", "first_token")
    spread = files.repartition(max(1, manifest.count()), "path")
    return spread.mapInArrow(_read_files, "_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint") \
        .select(shown_id().alias("doc_id"), "start", "n_tokens", "ids_crc32")


def token_file_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files in a run folder and report every
    document as the files hold it.  ``tokenizer`` is by default
    ``byte_bpe_50k.json`` of the tokenizer folder."""
    manifest = write_token_files(read_documents(spark, folder), run_folder(spark, "token_files"),
                                 tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(manifest)
