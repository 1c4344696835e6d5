"""Removal of passages that repeat anywhere in a corpus.

Windows grow by doubling, and each level goes on only with what the one before
left open:

1. Half windows.  Only anchors are counted: in every full window the half window
   with the smallest hash.  Equal full windows have equal anchors, so an anchor
   that occurs once rules out all windows around it.
2. Runs, the full windows around one repeated anchor, up to three halves long.
   Of equal runs the first stays, and all windows of the others repeat.
3. Single full windows, of the runs left whose anchor is in several different
   ones.  There the search ends: longer repeats are made of those.

Skew: a task settles among its own documents what it can.  Of an anchor that it
finds twice it passes on a single note that it repeats, and of equal runs and
windows only the first.  A phrase or passage held by a third of all documents
thus meets once per slice of 4 MB of text, and windows that share a phrase but
differ go to different tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitkit.llm.rows import KEY, read_documents, shown_id, text_bytes, text_slices, with_key
from transitkit.llm.windows import WordHashes, mixed, window_hashes

WINDOW = 20

# columns that differ from row to row stand together, which compresses best in a shuffle
_ANCHORS = "anchor bigint, run bigint, _id bigint, _tag int"
_RUNS = "one bigint, two bigint, anchor bigint, start int, n int, _id bigint, _tag int"
_PIECE = 4 << 20
_BLANK = re.compile(rb"\s")


def _starts_of_runs(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before in any column."""
    new = np.ones(len(columns[0]), dtype=bool)
    if len(new):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _word_hashes(text: bytes, hashes: WordHashes) -> np.ndarray:
    """One hash per word; a long text is split piece by piece."""
    found, at = [], 0
    while at < len(text):
        blank = _BLANK.search(text, at + _PIECE)
        end = blank.start() if blank else len(text)
        words = text[at:end].split()
        found.append(hashes.of(words, len(words)))
        at = end
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def _smallest_half(halves: np.ndarray, inside: int) -> np.ndarray:
    """For each full window, the place of the smallest of its ``inside`` half windows."""
    views = np.lib.stride_tricks.sliding_window_view(halves, inside)
    parts = [views[k:k + 65_536].argmin(axis=1) for k in range(0, len(views), 65_536)]
    return np.arange(len(views)) + np.concatenate(parts)


class _Slice:
    """The different documents of one slice, by id, with their words hashed."""

    def __init__(self, part: pa.RecordBatch, hashes: WordHashes):
        ids, tags = (part.column(part.schema.get_field_index(k)).to_numpy() for k in KEY)
        order = np.lexsort((tags, ids))
        first = _starts_of_runs(ids[order], tags[order])  # a row delivered twice is one document
        self.rows = order[first]
        self.ids, self.tags = ids[self.rows], tags[self.rows]
        texts = text_bytes(part)
        self.words = [_word_hashes(texts[i], hashes) for i in self.rows]


def _batch(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64 if k == "bigint" else np.int32)) for c, k in zip(columns, kinds)], names=names)


def _by_slice(one_slice):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for part in text_slices(batch):
                found = one_slice(part, _Slice(part, hashes))
                if found is not None:
                    yield found
    return run


def _anchor_runs(window: int):
    """Documents to runs of ``n`` neighbouring windows that share an anchor,
    ``run`` being ``(start * window + n - 1) * 2``.

    An anchor found twice in the slice is repeated for sure: its runs get keys
    of their own and an odd ``run``, and one row of ``run`` -1 tells the other tasks."""
    half = (window + 1) // 2

    def one_slice(_: pa.RecordBatch, docs: _Slice) -> pa.RecordBatch | None:
        found = []
        for doc, items in enumerate(docs.words):
            if len(items) >= window:
                halves = window_hashes(items, half)
                place = _smallest_half(halves, window - half + 1)
                start = _starts_of_runs(place)
                found.append((halves[place[start]], np.full(len(start), doc), start, np.diff(np.append(start, len(place)))))
        if not found:
            return None
        anchor, doc, start, n = (np.concatenate(c) for c in zip(*found))
        values, at, count = np.unique(anchor, return_inverse=True, return_counts=True)
        twice = count[at] > 1
        key = np.where(twice, mixed(anchor, (doc.astype(np.uint64) << np.uint64(32)) | start.astype(np.uint64)), anchor)
        told = values[count > 1]
        none = np.zeros(len(told), dtype=np.int64)
        run = (start * window + n - 1) * 2 + twice
        return _batch(_ANCHORS, np.append(key, told).view(np.int64), np.append(run, none - 1), np.append(docs.ids[doc], none), np.append(docs.tags[doc], none))
    return _by_slice(one_slice)


def _hashed_runs(window: int, single: bool):
    """Documents with runs of windows to one 128-bit hash of each run, or of
    each window alone if ``single``.

    Of equal ones in a slice the first is sent to be compared; the others start
    later for sure and get keys of their own and negative ``n``."""
    half = (window + 1) // 2

    def one_slice(part: pa.RecordBatch, docs: _Slice) -> pa.RecordBatch | None:
        runs = part.column(part.schema.get_field_index("runs"))
        found = []
        for doc, (row, items) in enumerate(zip(docs.rows, docs.words)):
            start, n = (runs[int(row)].values.field(c).to_numpy() for c in ("start", "n"))
            if single:
                start = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                n = np.ones(len(start), dtype=np.int64)
            order = np.argsort(start)
            start, n = start[order], n[order]
            # a run is shorter than two windows, so its first and last window hold all its words
            ends = [(w[start], w[start + n - 1]) for w in (window_hashes(items, window), window_hashes(mixed(items, items), window))]
            halves = np.lib.stride_tricks.sliding_window_view(window_hashes(items, half), window - half + 1)
            found.append((*(mixed(first + n.astype(np.uint64), last) for first, last in ends), halves[start].min(axis=1),
                          np.full(len(start), doc), start, n))
        if not found:
            return None
        one, two, anchor, doc, start, n = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((two, one))  # stable: equal ones stay by document and place
        later = np.ones(len(one), dtype=bool)
        later[order[_starts_of_runs(one[order], two[order])]] = False
        key = np.where(later, mixed(one, (doc.astype(np.uint64) << np.uint64(32)) | start.astype(np.uint64)), one)
        return _batch(_RUNS, key.view(np.int64), two.view(np.int64), anchor.view(np.int64), start, np.where(later, -n, n), docs.ids[doc], docs.tags[doc])
    return _by_slice(one_slice)


def _compared(docs: DataFrame, runs: DataFrame, window: int, single: bool) -> DataFrame:
    """``runs`` by hash, with ``later``: whether an equal one starts earlier."""
    by_document = runs.groupBy(*KEY).agg(F.collect_set(F.struct("start", "n")).alias("runs"))
    hashed = docs.join(by_document, list(KEY)).select(*KEY, "text", "runs").mapInArrow(_hashed_runs(window, single), _RUNS)
    place = F.struct("_id", "_tag", "start")
    first = F.min(place).over(Window.partitionBy("one", "two"))
    return hashed.withColumn("first", first).select("one", "two", "anchor", *KEY, "start", F.abs("n").alias("n"), ((F.col("n") < 0) | (place > F.col("first"))).alias("later"))


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``_id, _tag, start, n``: in the document of that key, the ``n`` windows
    from word ``start`` on also start earlier, in a document of smaller id or
    further up in the same one.  ``docs`` comes from :func:`rows.with_key`."""
    if window < 2:
        raise ValueError("a window has two words or more")
    span = (*KEY, "start", "n")
    anchors = docs.select(*KEY, "text").mapInArrow(_anchor_runs(window), _ANCHORS)
    known = F.sum(F.when(F.col("run") % 2 == 0, 1).otherwise(2)).over(Window.partitionBy("anchor"))
    runs = (anchors.withColumn("times", known).where("times > 1 AND run >= 0")
            .select(*KEY, F.expr(f"int(run div {2 * window})").alias("start"), F.expr(f"int(run div 2 % {window} + 1)").alias("n")))
    whole = _compared(docs, runs, window, single=False)
    firsts = whole.where("NOT later")
    varied = firsts.groupBy("anchor").agg(*[f(c).alias(f"{name}_{c}") for c in ("one", "two") for name, f in (("least", F.min), ("most", F.max))]) \
        .where("least_one < most_one OR least_two < most_two").select("anchor")
    windows = _compared(docs, firsts.join(varied, "anchor", "left_semi").select(*span), window, single=True)
    # naming the anchor keeps the columns of both uses alike, so that the runs are shuffled once
    return whole.where("later AND anchor IS NOT NULL").select(*span).union(windows.where("later").select(*span))


def _without_spans(window: int):
    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(batch.schema.get_field_index("spans")).to_pylist()
            total, removed, digest, kept = [], [], [], []
            for text, found in zip(text_bytes(batch), spans):
                words = text.split()
                total.append(len(words))
                if found:
                    edge = np.zeros(len(words) + 1, dtype=np.int32)
                    start = np.array([x["start"] for x in found])
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + np.array([x["n"] for x in found]) + window - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
                digest.append(hashlib.sha256(kept[-1]).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index("_id")), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(digest, pa.string()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["_id", "n_words", "n_removed", "kept_sha256", "kept_text"])
    return rest


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept_text`` per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    are runs of characters other than ASCII white space.  Every word covered
    by a window of ``window`` words that also starts earlier goes; windows are
    judged on the input.  NULL and empty texts have no words.  A row delivered
    twice counts once as evidence and comes back twice; a NULL id counts as
    the smallest.  An empty table gives an empty result.
    """
    keyed = with_key(docs)
    spans = (repeated_spans(keyed, window).groupBy(*KEY)
             .agg(F.collect_list(F.struct("start", "n")).alias("spans")))
    joined = keyed.join(spans, list(KEY), "left").select("_id", "text", "spans")
    kept = joined.mapInArrow(_without_spans(window), "_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string")
    return kept.select(shown_id().alias("doc_id"), "n_words", "n_removed", "kept_sha256", "kept_text")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of 20 words or more that
    occur earlier in the corpus are removed: counts and the kept words' digest."""
    return remove_repeats(read_documents(spark, folder)).drop("kept_text")
