import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from transitkit.operators import cleaning, features, modeling
from transitkit.sources.models import load_model, save_model


def logit(p):
    return math.log(p / (1 - p))


def test_single_binary_feature_closed_form(spark):
    # made-up counts: x = 1 for 300 rows (180 positive), x = 0 for 700 rows (210 positive)
    rows = ([(1.0, 1.0)] * 180 + [(1.0, 0.0)] * 120 + [(0.0, 1.0)] * 210 + [(0.0, 0.0)] * 490)
    df = spark.createDataFrame([(Vectors.dense([x]), y) for x, y in rows], ["features", "label"])
    n1, n0, k1, k0 = 300, 700, 180, 210
    n = n1 + n0
    mean = n1 / n
    sigma = math.sqrt((n1 * (1 - mean) ** 2 + n0 * mean ** 2) / (n - 1))
    for lam in (0.01, 0.05, 0.5):
        d = k1 - n1 * (k1 + k0) / n
        t = max(-n * lam * sigma, min(n * lam * sigma, d))
        p1, p0 = (k1 - t) / n1, (k0 + t) / n0
        model = modeling.fit_lasso(df, lam, tol=1e-12)
        assert model.intercept == pytest.approx(logit(p0), abs=1e-6)
        assert model.coefficients[0] == pytest.approx(logit(p1) - logit(p0), abs=1e-6)


def _cleaned_train(spark, folder):
    raw = spark.read.parquet(f"{folder}/koi_cumulative.parquet")
    deliveries = spark.read.parquet(f"{folder}/koi_deliveries.parquet")
    cleaned = cleaning.clean_catalogue(raw, deliveries)
    names = features.feature_columns(cleaned)
    _, rows = modeling.prepare(cleaned, names)
    split = features.keyed_split(rows)
    return names, split.where(F.col("part") == "train").cache()


def test_optimality_laws_and_lambda_max(spark, sf001):
    names, train = _cleaned_train(spark, sf001)
    lam = 0.01
    model = modeling.fit_lasso(train, lam)
    scored = modeling.score(model, train)
    cols = [F.col(c) for c in names]
    stats = scored.agg(
        F.avg(F.col("p1") - F.col("label")).alias("bias"),
        *[F.avg(c * (F.col("p1") - F.col("label"))).alias(f"g{i}") for i, c in enumerate(cols)],
        *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    assert abs(stats["bias"]) <= 1e-4
    for i, beta in enumerate(model.coefficients.toArray()):
        if stats[f"s{i}"] == 0:
            continue
        g = stats[f"g{i}"] / stats[f"s{i}"]
        if beta != 0:
            assert abs(g + lam * math.copysign(1, beta)) <= 1e-3
        else:
            assert abs(g) <= lam + 1e-3
    top = modeling.lambda_max(train, names).first()
    assert top.n_rows == train.count()
    above = modeling.fit_lasso(train, top.lambda_max * 1.02)
    assert all(b == 0.0 for b in above.coefficients.toArray())
    below = modeling.fit_lasso(train, top.lambda_max * 0.9)
    nonzero = [names[i] for i, b in enumerate(below.coefficients.toArray()) if b != 0.0]
    assert top.feature in nonzero
    train.unpersist()


def test_pipeline_save_twice_and_reload(spark, scratch):
    rows = [(i, float(i % 7), float(i % 3), "CONFIRMED" if i % 4 == 0 else "FALSE POSITIVE") for i in range(200)]
    df = spark.createDataFrame(rows, "rowid long, a double, b double, koi_disposition string")
    prepared, data = modeling.prepare(df, ["a", "b"])
    pipeline = modeling.full_pipeline(prepared, modeling.fit_lasso(data, 0.001))
    assert modeling.class_names(pipeline) == ["FALSE POSITIVE", "CONFIRMED"]
    path = f"{scratch}/model"
    save_model(pipeline, path)
    save_model(pipeline, path)
    again = load_model(path)
    before = {r.rowid: r.p1 for r in modeling.score(pipeline, df).collect()}
    after = {r.rowid: r.p1 for r in modeling.score(again, df).collect()}
    assert before == after
    params = dict(modeling.model_params(again.stages[-1]))
    assert params["elasticNetParam"] == "1.0" and float(params["tol"]) == 1e-5 and params["maxIter"] == "300"


def test_penalty_grid():
    grid = modeling.penalty_grid()
    assert len(grid) == 13 and grid[0] == pytest.approx(1e-6) and grid[-1] == pytest.approx(1.0)
