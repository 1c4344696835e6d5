import math
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from transitkit.operators import metrics

PAIRS = [(0.0, 0.0)] * 4 + [(0.0, 1.0)] + [(1.0, 0.0)] * 2 + [(1.0, 1.0)]


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1.0]
    neg = [s for y, s in rows if y == 0.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_outcome_cells_and_rates(spark):
    df = spark.createDataFrame(PAIRS + [(None, 1.0)], "label double, prediction double")
    c = metrics.outcome_counts(df).first()
    assert (c.total, c.correct, c.wrong, c.tn, c.fn, c.fp, c.tp) == (8, 5, 3, 4, 2, 1, 1)
    r = metrics.outcome_rates(df).first()
    assert r.accuracy == 0.625 and r.error_rate == 0.375
    assert round(metrics.hard_label_auc(df).first().hard_label_auc, 6) == 0.566667
    cells = {(x.label, x.prediction): x.n_rows for x in metrics.confusion_matrix(df).collect()}
    assert cells == {(0.0, 0.0): 4, (0.0, 1.0): 1, (1.0, 0.0): 2, (1.0, 1.0): 1}


def test_regression_metrics_example(spark):
    df = spark.createDataFrame(PAIRS, "label double, prediction double")
    m = metrics.regression_metrics(df).first()
    assert m.mse == 0.375 and m.mae == 0.375
    assert round(m.rmse, 6) == 0.612372 and round(m.r2, 6) == -0.6
    assert round(m.explained_variance, 6) == 0.203125


def test_r2_null_for_constant_label(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0)], "label double, prediction double")
    assert metrics.regression_metrics(df).first().r2 is None
    assert metrics.hard_label_auc(df).first().hard_label_auc is None


def test_exact_auc_matches_brute_force_with_ties(spark):
    rng = random.Random(3)
    data = []
    for g in ("a", "b", "hot"):
        n = 3000 if g == "hot" else 200
        for _ in range(n):
            y = float(rng.random() < 0.4)
            s = round(rng.gauss(y, 1.0), 1)
            data.append((g, y, s))
    data += [("const", float(i % 2), 2.0) for i in range(50)] + [("one_class", 1.0, 0.3)]
    df = spark.createDataFrame(data, "g string, label double, score double")
    got = {r.g: r.auc for r in metrics.roc_auc(df, "score", ["g"]).collect()}
    for g in ("a", "b", "hot"):
        assert got[g] == pytest.approx(brute_auc([(y, s) for gg, y, s in data if gg == g]), abs=1e-12)
    assert got["const"] == 0.5
    assert got["one_class"] is None
    rescaled = df.withColumn("score", F.exp(F.col("score") * 3))
    again = {r.g: r.auc for r in metrics.roc_auc(rescaled, "score", ["g"]).collect()}
    assert again["hot"] == pytest.approx(got["hot"], abs=1e-12)
    whole = metrics.roc_auc(df.where(F.col("g") == "a"), "score").first().auc
    assert whole == pytest.approx(got["a"], abs=1e-12)


def test_exact_auc_matches_mllib(spark):
    rng = random.Random(11)
    rows = [(float(y), Vectors.dense([-s, s]), s) for y, s in
            ((rng.random() < 0.5, round(rng.random(), 2)) for _ in range(2000))]
    df = spark.createDataFrame(rows, ["label", "rawPrediction", "score"])
    mllib = BinaryClassificationEvaluator(numBins=0).evaluate(df)
    ours = metrics.roc_auc(df, "score").first().auc
    assert ours == pytest.approx(mllib, abs=1e-9)


def test_approx_auc_within_error(spark):
    rng = random.Random(5)
    data = [(g, float(y), rng.gauss(2.0 * y, 1.5 if g == "wide" else 0.3))
            for g in ("wide", "narrow") for y in (rng.random() < 0.3 for _ in range(5000))]
    data += [("const", float(i % 2), 1.0) for i in range(40)]
    df = spark.createDataFrame(data, "g string, label double, score double")
    exact = {r.g: r.auc for r in metrics.roc_auc(df, "score", ["g"]).collect()}
    approx = {r.g: r.auc_approx for r in metrics.approx_roc_auc(df, "score", ["g"]).collect()}
    for g in ("wide", "narrow"):
        assert abs(approx[g] - exact[g]) <= 0.01
    assert approx["const"] == 0.5


def test_approx_auc_with_one_far_score(spark):
    rows = [(float(i >= 500), i / 1000) for i in range(1000)] + [(1.0, 1e12)]
    df = spark.createDataFrame(rows, "label double, score double")
    assert abs(metrics.approx_roc_auc(df, "score").first().auc_approx - 1.0) <= 0.01


def test_best_first_max_prefers_smallest_penalty(spark):
    df = spark.createDataFrame([(0.1, 0.91234), (0.01, 0.91236), (1.0, 0.5)], "reg double, auc double")
    best = [r.reg for r in metrics.best_first_max(df, "auc", "reg").collect() if r.best]
    assert best == [0.01]
    assert math.isclose(metrics.evaluation_summary(
        spark.createDataFrame([(1.0, 1.0, 0.9), (0.0, 0.0, 0.1)], "label double, prediction double, m double"),
        (), score="m").first().auc, 1.0)
