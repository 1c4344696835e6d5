"""What the operators share: reading their tables and naming their rows.

A document is named by its id and a checksum of its text.  Rows equal in both
are one document that was delivered more than once; rows that share only the
id are different documents.  A NULL id sorts before all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_ID = -(1 << 63)

KEY = ("_id", "_tag")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``text`` of the documents table in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select("doc_id", "text")


def with_key(docs: DataFrame) -> DataFrame:
    """``_id`` (bigint), ``_tag`` (31-bit text checksum) and ``text``, never NULL."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID)).alias("_id"),
                       F.crc32(text).bitwiseAND(0x7FFFFFFF).cast("int").alias("_tag"), text.alias("text"))


def shown_id(column: str = "_id") -> Column:
    """The id as delivered: NULL again where it was NULL."""
    return F.nullif(F.col(column), F.lit(NULL_ID))


def _matching(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` joined to ``keys`` (columns of :data:`KEY`) without a
    clash of names: the rows travel as one column."""
    text = F.coalesce(docs["text"], F.lit(""))
    packed = docs.select(F.coalesce(docs["doc_id"].cast("bigint"), F.lit(NULL_ID)).alias("_id"),
                         F.crc32(text).bitwiseAND(0x7FFFFFFF).cast("int").alias("_tag"), F.struct("*").alias("row"))
    return packed.join(keys.select(*KEY).distinct(), list(KEY), how)


def without_documents(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key isn't in ``found``."""
    return _matching(docs, found, "left_anti").select("row.*")


def one_row_each(docs: DataFrame, found: DataFrame) -> DataFrame:
    """One row of ``docs`` for each key in ``found``."""
    return _matching(docs, found, "left_semi").dropDuplicates(list(KEY)).select("row.*")


def text_slices(batch: pa.RecordBatch, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``max_bytes`` of text, so that work arrays
    stay small; one longer text is a slice of its own."""
    sizes = [len(x) for x in text_bytes(batch)]
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > max_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if len(sizes) > start:
        yield batch.slice(start)


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts in UTF-8; NULL is empty."""
    return [x or b"" for x in batch.column(batch.schema.get_field_index(column)).cast(pa.binary()).to_pylist()]


_kept: dict[str, Any] = {}


def kept_in_process(name: str, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, kept for later tasks of this Python process until
    something of another name is needed: operators run one after another, and
    only the running one's memory should be taken."""
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]
