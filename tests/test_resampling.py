import hashlib
import math
import random

import pytest

from transitkit.operators.resampling import resample_counts, resampled_roc_auc

SCHEMA = "model string, key bigint, score double, label double"


def plain_count(b, key):
    h = int(hashlib.md5(f"{b}:{key}".encode()).hexdigest()[:8], 16) / 2 ** 32
    k, below = 0, math.exp(-1)
    while below <= h:
        k += 1
        below += math.exp(-1) / math.factorial(k)
    return k


def plain_areas(rows, resamples):
    out = []
    for b in range(resamples + 1):
        counted = [(s, y, plain_count(b, k) if b else 1) for _, k, s, y in rows if y is not None]
        pos, neg = ([(s, n) for s, y, n in counted if y == label] for label in (1.0, 0.0))
        pairs = sum(n for _, n in pos) * sum(n for _, n in neg)
        wins = sum(n * m * ((s > t) + (s == t) / 2) for s, n in pos for t, m in neg)
        out.append(wins / pairs if pairs else None)
    return out


def test_areas_match_all_pairs(spark):
    rng = random.Random(9)
    rows = [(m, rng.randrange(90), rng.choice([0.5, rng.gauss(0, 1), 1.0]) if m != "flat" else 3.0, rng.choice([0.0, 1.0, 1.0, None]))
            for m in ("a", "b", "flat") for _ in range(200)] + [("one class", 1, 0.1, 1.0)]
    got = {r.model: r.aucs for r in resampled_roc_auc(spark.createDataFrame(rows, SCHEMA).repartition(6), "key", "score", ["model"], resamples=7).collect()}
    assert set(got) == {"a", "b", "flat", "one class"}
    for model, areas in got.items():
        assert areas == pytest.approx(plain_areas([r for r in rows if r[0] == model], 7))
    assert set(got["flat"]) == {0.5} and set(got["one class"]) == {None}


def test_counts_average_one():
    counts = resample_counts(list(range(500)), 100)[:, 1:]
    assert abs(counts.mean() - 1) < 0.02 and abs(counts.var() - 1) < 0.05
