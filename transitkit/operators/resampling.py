"""ROC area under resampling: how much a model's area depends on its rows.

Each resample counts every row k times, k being drawn from a Poisson
distribution by a hash of the row's key, so a key has the same count in all
models and on every run.  All resamples are evaluated in one pass: scores are
range-partitioned, and each task sums vectors with one entry per resample.
A score shared by rows of several tasks is put together again from the tasks'
first and last scores, so one very common score is no hot task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitkit.operators.metrics import labelled


def poisson_limits() -> np.ndarray:
    """P(X <= k) * 2^32 for k = 0, 1, ... and X Poisson with mean 1."""
    terms = [math.exp(-1) / math.factorial(k) for k in range(20)]
    return np.cumsum(terms) * 2.0 ** 32


def resample_counts(keys: np.ndarray, resamples: int) -> np.ndarray:
    """How often each key counts: one row per key, and one column for all rows
    counted once, then one for each resample."""
    distinct, at = np.unique(keys, return_inverse=True)
    md5 = hashlib.md5
    drawn = b"".join([md5(f"{b}:{k}".encode()).digest()[:4] for k in distinct.tolist() for b in range(1, resamples + 1)])
    counts = np.searchsorted(poisson_limits(), np.frombuffer(drawn, dtype=">u4").astype(np.float64), side="right")
    return np.concatenate([np.ones((len(distinct), 1)), counts.reshape(-1, resamples)], axis=1)[at]


def _segments(n_by: int, resamples: int):
    """Rows by group and score to three segments per group: its first score,
    those between, and its last score.  ``wins`` counts the pairs inside a
    segment that are ordered rightly, ties half."""
    zero = np.zeros(resamples + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = score = None           # the current group and its latest score
        positive = negative = zero     # of that score
        middle = [zero, zero, zero]    # wins, positives and negatives between the first and the latest score
        first = True
        place = 0
        out: list[tuple] = []

        def close_score(last: bool) -> None:
            nonlocal first, middle, place
            if first or last:
                if last and not first:
                    out.append((*group, place, None, *middle))
                    place += 1
                out.append((*group, place, score, zero, positive, negative))
                place += 1
                first, middle = False, [zero, zero, zero]
            else:
                middle = [middle[0] + positive * (middle[2] + negative / 2), middle[1] + positive, middle[2] + negative]

        for batch in batches:
            by = list(zip(*(batch.column(i).to_pylist() for i in range(n_by))))
            scores = (batch.column(n_by).to_numpy(zero_copy_only=False).astype(np.float64) + 0.0).view(np.int64)  # NaN equals NaN
            keys, label = batch.column(n_by + 1).to_numpy(zero_copy_only=False), batch.column(n_by + 2).to_numpy(zero_copy_only=False)
            if not len(by):
                continue
            counts = resample_counts(keys, resamples)
            new = [i for i in range(len(by)) if not i or scores[i] != scores[i - 1] or by[i] != by[i - 1]]
            pos = np.add.reduceat(counts * (label == 1)[:, None], new, axis=0)
            neg = np.add.reduceat(counts * (label == 0)[:, None], new, axis=0)
            for row, p, n in zip(new, pos, neg):
                if group != by[row] or score != scores[row]:
                    if group is not None:
                        close_score(last=group != by[row])
                    if group != by[row]:
                        group, first = by[row], True
                    score, positive, negative = int(scores[row]), zero, zero
                positive, negative = positive + p, negative + n
            if out:
                yield _batch(out, batch, n_by)
                out.clear()
        if group is not None:
            close_score(last=True)
            yield _batch(out, batch, n_by)
    return run


def _batch(rows: list[tuple], like: pa.RecordBatch, n_by: int) -> pa.RecordBatch:
    columns = list(zip(*rows))
    arrays = [pa.array(c, like.column(i).type) for i, c in enumerate(columns[:n_by])]
    arrays += [pa.array(columns[n_by], pa.int64()), pa.array(columns[n_by + 1], pa.int64())]
    arrays += [pa.array(c, pa.list_(pa.float64())) for c in columns[n_by + 2:]]
    return pa.RecordBatch.from_arrays(arrays, names=[*like.schema.names[:n_by], "place", "score", "wins", "pos", "neg"])


def _areas(n_by: int):
    """A group's segments, three per task at most, to its areas."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("range", "ascending"), ("place", "ascending")]).to_pylist()
        wins = below = positives = 0.0
        i = 0
        while i < len(rows):
            won, pos, neg = (np.array(rows[i][c]) for c in ("wins", "pos", "neg"))
            score = rows[i]["score"]
            i += 1
            while score is not None and i < len(rows) and rows[i]["score"] == score:  # the same score in the next task
                pos, neg = pos + rows[i]["pos"], neg + rows[i]["neg"]
                i += 1
            if score is not None:
                won = pos * neg / 2
            wins, below, positives = wins + won + pos * below, below + neg, positives + pos
        pairs = positives * below
        areas = [w / n if n else None for w, n in zip(wins, pairs)]
        return pa.table({**{c: table[c][:1] for c in table.column_names[:n_by]}, "aucs": pa.array([areas], pa.list_(pa.float64()))})
    return run


def resampled_roc_auc(df: DataFrame, key: str, score: str, by: Sequence[str], label: str = "label", resamples: int = 100) -> DataFrame:
    """Per group: ``aucs``, the ROC area over all rows and then that of each
    resample; NULL where a class is missing.  Every row counts, repeats too."""
    types = dict(df.dtypes)
    schema = ", ".join(f"`{c}` {types[c]}" for c in by)
    rows = labelled(df, label).select(*by, F.col(score).cast("double").alias("_score"), F.col(key).alias("_key"), label)
    segments = rows.repartitionByRange(*by, "_score", "_key").sortWithinPartitions(*by, "_score") \
        .mapInArrow(_segments(len(by), resamples), schema + ", place bigint, score bigint, wins array<double>, pos array<double>, neg array<double>")
    return segments.withColumn("range", F.spark_partition_id()).groupBy(*by).applyInArrow(_areas(len(by)), schema + ", aucs array<double>")


def interval(values: str, low_per_mille: int = 25, high_per_mille: int = 975) -> tuple:
    """Columns for the bounds of an array column's values: the smallest value
    that at least so many per mille of the values do not exceed."""
    known = F.array_sort(F.filter(values, lambda v: v.isNotNull()))
    return tuple(F.get(known, (F.ceil(F.size(known) * p / 1000) - 1).cast("int")) for p in (low_per_mille, high_per_mille))
