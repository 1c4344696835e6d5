"""Near-duplicate documents by SimHash, compared on bit planes.

Documents become 64-bit fingerprints, and equal fingerprints one node.  Nodes
that share a key of a block table are candidates.  A task holds many candidate
groups side by side as 64 bit planes: plane k has bit k of every fingerprint.
Shifting all planes by d lines up each fingerprint with the one d places on,
so a few word operations add one bit's difference to the distances of
thousands of pairs at once, in carry-save counters.  A block of pairs is left
as soon as all of its distances exceed the radius.

A group contributes at most one link per member, towards its smallest linked
member, never its pairs.  Groups larger than a block are split, and each pair
of parts is compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitkit.llm.components import connected_components
from transitkit.llm.hamming import key_blocks, table_keys, table_masks
from transitkit.llm.rows import KEY, one_row_each, read_documents, shown_id, text_bytes, with_key
from transitkit.session import store

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42

#: Members of a candidate group that one task compares with each other.
GROUP_PART = 8192

_CHUNK = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased words' shingles: a bit is set where over half
    of the shingle hashes have it.  Fewer words than a shingle count as one
    shingle; no words give zero."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, n: a + n + 1))
    width = min(shingle_words, len(words))
    starts = [0, *(e + 1 for e in ends[:len(ends) - width])]
    votes = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_digest
    for k in range(0, len(starts), _CHUNK):
        part = b"".join([digest(line[a:b], SEED) for a, b in zip(starts[k:k + _CHUNK], ends[width - 1 + k:width - 1 + k + _CHUNK])])
        votes += np.unpackbits(np.frombuffer(part, dtype=np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                                             names=[*KEY, "fingerprint"])
    return run


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows of 64-bit words: row k holds bit k of every value, in order."""
    padded = np.zeros(-(-len(values) // 64) * 64, dtype="<u8")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def _shifted(planes: np.ndarray, distance: int) -> np.ndarray:
    """Each value replaced by that ``distance`` places on; zeros follow the last."""
    words, bits = divmod(distance, 64)
    out = np.zeros_like(planes)
    width = planes.shape[-1] - words
    out[..., :width] = planes[..., words:] >> np.uint64(bits)
    if bits:
        out[..., :width - 1] |= planes[..., words + 1:] << np.uint64(64 - bits)
    return out


def within_radius(planes: np.ndarray, distance: int, lanes: np.ndarray, radius: int) -> np.ndarray:
    """Of the bits set in ``lanes``, those whose value differs from the value
    ``distance`` places on in at most ``radius`` bits."""
    counters = [np.zeros_like(lanes) for _ in range(max(1, radius.bit_length()))]
    close = lanes.copy()
    for k in range(0, 64, 4):
        different = planes[k:k + 4] ^ _shifted(planes[k:k + 4], distance)
        for carry in different:
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            close &= ~carry                   # beyond what the counters hold
        equal, beyond = ~np.zeros_like(lanes), np.zeros_like(lanes)
        for i in reversed(range(len(counters))):
            if radius >> i & 1:
                equal &= counters[i]
            else:
                beyond |= equal & counters[i]
                equal &= ~counters[i]
        close &= ~beyond
        if not close.any():
            break
    return close


def _set_bits(words: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little"))


def linked(values: np.ndarray, group: np.ndarray, side: np.ndarray, radius: int) -> np.ndarray:
    """For each value, the index of the first value linked to it, directly or
    through others of its group; groups are contiguous.  In a group with two
    sides only pairs across them count."""
    root = np.arange(len(values))
    begin = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    size = np.diff(np.append(begin, len(group)))
    two_sided = np.repeat(np.add.reduceat(side, begin) > 0, size)
    after = np.repeat(begin + size, size) - np.arange(len(group)) - 1  # members that follow
    planes = bit_planes(values)
    for distance in range(1, int(size.max())):
        valid = after >= distance
        valid[:len(side) - distance] &= ~two_sided[:len(side) - distance] | (side[:len(side) - distance] != side[distance:])
        if not valid.any():
            continue
        lanes = np.zeros(planes.shape[1] * 64, dtype=bool)
        lanes[:len(valid)] = valid
        a = _set_bits(within_radius(planes, distance, np.packbits(lanes, bitorder="little").view("<u8"), radius))
        b = a + distance
        while len(a):
            x, y = root[a], root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    return root


def _links(radius: int):
    """Candidates sorted by group to links (a, b) between fingerprints."""
    def links_of(rows: pa.Table) -> pa.RecordBatch | None:
        columns = [rows[c].to_numpy() for c in ("table", "key", "part", "other")]
        new = np.ones(rows.num_rows, dtype=bool)
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        group = np.cumsum(new)
        size = np.bincount(group)[group]
        many = size > 1
        values, group, size = rows["node"].to_numpy()[many], group[many], size[many]
        side = rows["side"].to_numpy()[many].astype(np.int64)
        order = np.argsort(size, kind="stable")  # groups of a size together: few idle lanes
        values, group, side, size = values[order], group[order], side[order], size[order]
        a, b = [], []
        cut = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else []
        start = 0
        for edge in [*cut[1:], len(group)] if len(group) else []:
            if edge - start >= 16384 or edge == len(group) or size[edge] > 2 * size[start]:
                root = linked(values[start:edge].view(np.uint64), group[start:edge], side[start:edge], radius)
                moved = np.flatnonzero(root != np.arange(edge - start))
                a.append(values[start:edge][moved])
                b.append(values[start:edge][root[moved]])
                start = edge
        if not a:
            return None
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            last = np.logical_and.reduce([rows[c].to_numpy() == rows[c][-1].as_py() for c in ("table", "key", "part", "other")])
            whole = rows.num_rows - int(last.sum())  # the last group may go on
            if whole > 100_000 or whole and last.sum() > 4096:
                found = links_of(rows.slice(0, whole))
                rows = rows.slice(whole)
                if found is not None:
                    yield found
            held = rows
        if held is not None and (found := links_of(held)) is not None:
            yield found
    return run


def near_links(nodes: DataFrame, radius: int = RADIUS, count: int | None = None, part: int = GROUP_PART) -> DataFrame:
    """``a, b``: links that connect all fingerprints within ``radius`` bits of
    each other, given the distinct ones in column ``node``."""
    count = nodes.count() if count is None else count
    masks = table_masks(radius, key_blocks(count))
    keys = nodes.select("node", F.explode(table_keys(F.col("node"), masks)).alias("k")).select("k.table", "k.key", "node")
    large = keys.groupBy("table", "key").count().where(F.col("count") > part) \
        .select("table", "key", F.ceil(F.col("count") / part).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1))).cast("int")
    places = F.transform(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1),
                         lambda p: F.struct(F.least(p, own).alias("part"), F.greatest(p, own).alias("other"),
                                            (own > p).cast("int").alias("side")))
    spread = keys.join(large, ["table", "key"], "left").select("table", "key", "node", F.explode(places).alias("p")) \
        .select("table", "key", "p.part", "p.other", "p.side", "node")
    by = ["table", "key", "part", "other"]
    return spread.repartition(*by).sortWithinPartitions(*by).mapInArrow(_links(radius), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``_id, _tag, fingerprint, component_id, is_first`` per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    and linked documents form components named by their smallest ``doc_id``;
    ``is_first`` marks the document that names it.  NULL and texts without
    words have fingerprint zero and are linked like any other.  A NULL id
    counts as the smallest and shows as NULL.  Rows delivered twice come back
    twice, both first or neither.  An empty table gives an empty result.
    """
    prints = store(with_key(docs).select(*KEY, "text").mapInArrow(
        _fingerprints(shingle_words), "_id bigint, _tag int, fingerprint bigint"), "fingerprints")
    nodes = store(prints.groupBy(F.col("fingerprint").alias("node")).agg(F.min(F.struct(*KEY)).alias("first")), "nodes")
    roots = connected_components(near_links(nodes.select("node"), radius))
    placed = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = placed.groupBy("root").agg(F.min("first").alias("first"))
    named = placed.select("node", "root").join(firsts, "root").select(F.col("node").alias("fingerprint"), "first")
    return prints.join(named, "fingerprint").select(
        *KEY, "fingerprint", F.col("first._id").alias("component_id"),
        (F.struct(*KEY) == F.col("first")).alias("is_first"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles,
    at most 4 differing bits."""
    found = near_duplicates(read_documents(spark, folder))
    return found.select(shown_id().alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        shown_id("component_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one of
    smallest id.  All columns are kept.  NULL and empty texts are one group; a
    row delivered twice stays once."""
    return one_row_each(docs, near_duplicates(docs).where("is_first"))
