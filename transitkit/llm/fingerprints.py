"""Document fingerprints that stay close when a text is edited.

Terms are runs of three words.  Each term's hash votes on 128 signed bits with
the term's weight, which grows with the logarithm of its count, and the signs
are the fingerprint.  Likeness is the share of equal bits.

All fingerprints within a Hamming radius are found with permuted block tables:
of two that differ in few bits, one half differs in at most half as many, and
that half meets its partner in a table keyed by some of its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitkit.llm.hamming import key_blocks, table_keys, table_masks
from transitkit.llm.windows import WordHashes, mixed, window_hashes

TERM_WORDS = 3
_CHUNK = 1 << 16


def fingerprint(text: bytes, hashes: WordHashes) -> bytes:
    """16 bytes; zeros for a text without words."""
    words = text.lower().split()
    if not words:
        return bytes(16)
    terms, count = np.unique(window_hashes(hashes.of(words, len(words)), min(TERM_WORDS, len(words))), return_counts=True)
    weight = (1 + np.log2(count)).astype(np.float32)
    votes = np.zeros(128, dtype=np.float64)
    for k in range(0, len(terms), _CHUNK):
        part = terms[k:k + _CHUNK]
        both = np.column_stack([part, mixed(part, part)])
        votes += weight[k:k + _CHUNK] @ np.unpackbits(both.view(np.uint8), axis=1).astype(np.float32)
    return np.packbits(2 * votes > weight.sum(dtype=np.float64)).tobytes()


def add_fingerprints(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """``df`` with a fingerprint column (32 hex digits) for each text column:
    ``columns`` maps text columns to the names of the new ones, and the texts
    are left out.  A NULL text counts as empty."""
    kept = [c for c in df.columns if c not in columns]
    types = dict(df.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in kept), *(f"`{new}` string" for new in columns.values())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            at = batch.schema.get_field_index
            prints = [pa.array([fingerprint(t or b"", hashes).hex() for t in batch.column(at(c)).cast(pa.binary()).to_pylist()], pa.string())
                      for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(at(c)) for c in kept), *prints], names=[*kept, *columns.values()])
    return df.mapInArrow(run, schema)


def _half(fingerprint: Column, half: int) -> Column:
    """64 of the bits as a bigint."""
    digits = F.substring(fingerprint, 1 + 16 * half, 16)
    return F.conv(digits, 16, -10).cast("bigint")


def _distance(a: Column, b: Column) -> Column:
    return sum(F.bit_count(_half(a, h).bitwiseXOR(_half(b, h))) for h in (0, 1))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - _distance(a, b) / 128


def within_radius(fingerprints: DataFrame, queries: DataFrame, radius: int) -> DataFrame:
    """``query, fingerprint, distance``: for each distinct fingerprint of
    ``queries``, all distinct ones in ``fingerprints`` that differ in at most
    ``radius`` bits.  Both need a column ``fingerprint``; NULL matches nothing."""
    known = fingerprints.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
    asked = queries.select(F.col("fingerprint").alias("query")).where("query IS NOT NULL").distinct()
    masks = table_masks(radius // 2, key_blocks(known.count()))

    def keyed(df: DataFrame, column: str) -> DataFrame:
        halves = F.concat(*[F.transform(table_keys(_half(F.col(column), h), masks), lambda k, h=h: F.struct(F.lit(h).alias("half"), k["table"], k["key"]))
                            for h in (0, 1)])
        return df.select(column, F.explode(halves).alias("k"))
    distance = _distance(F.col("query"), F.col("fingerprint"))
    return keyed(known, "fingerprint").join(keyed(asked, "query"), "k").where(distance <= radius) \
        .select("query", "fingerprint", distance.alias("distance")).distinct()


def neighbour_counts(fingerprints: DataFrame, queries: DataFrame, radius: int) -> DataFrame:
    """``fingerprint, n_near``: for each distinct fingerprint of ``queries``, how
    many rows of ``fingerprints`` have one within ``radius`` bits.  Rows of equal
    fingerprint are counted before the search, so copies add no work."""
    copies = fingerprints.groupBy("fingerprint").agg(F.count("*").alias("n"))
    return within_radius(fingerprints, queries, radius).join(copies, "fingerprint").groupBy("query") \
        .agg(F.sum("n").alias("n_near")).withColumnRenamed("query", "fingerprint")
