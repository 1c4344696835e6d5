"""One training run over the smallest tables, checked against what its stored
outputs imply."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from transitkit.operators import modeling
from transitkit.plans import training
from transitkit.plans.cleaning import cleaned_catalogue
from transitkit.session import store
from transitkit.sources.models import load_model

GRID = modeling.penalty_grid()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def short_grid():
    """Three strong penalties, which fit in few steps, for tests of whole jobs."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(modeling, "penalty_grid", lambda: [0.01, 0.1, 1.0])
        yield


@pytest.fixture(scope="module")
def job(spark, folder, short_grid, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("training"))
    cleaned_catalogue(spark, folder).write.parquet(f"{out}/cleaned")
    return out, training.training_job(spark, f"{out}/cleaned", f"{out}/model", out).first()


@pytest.fixture(scope="module")
def run(spark, folder):
    return training.train_classifier(store(cleaned_catalogue(spark, folder), "cleaned_catalogue"), GRID)


def law_violation(rows, features, coefficients, reg_param):
    """How far an L1 fit is from its optimality conditions on ``rows`` (feature
    lists with labels): the largest excess over all features."""
    n = len(rows)
    intercept, betas = coefficients["intercept"], [coefficients[c] for c in features]
    errors = [1 / (1 + math.exp(-(intercept + sum(b * x for b, x in zip(betas, r.x))))) - r.label for r in rows]
    worst = 0.0
    for j, beta in enumerate(betas):
        values = [r.x[j] for r in rows]
        mean = sum(values) / n
        sigma = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
        if sigma == 0:
            continue
        g = sum(v * e for v, e in zip(values, errors)) / n / sigma
        worst = max(worst, abs(g + math.copysign(reg_param, beta)) if beta else abs(g) - reg_param)
    return worst


def training_rows(run_rows):
    from pyspark.ml.functions import vector_to_array
    return run_rows.where(F.col("part") == "train").select(vector_to_array("features").alias("x"), "label").collect()


def test_validation_curve(run):
    curve = run.curve.collect()
    assert len(curve) == 13 and sum(r.best for r in curve) == 1
    assert all(r.validation_auc == 0.5 for r in curve if r.n_nonzero == 0)
    best = next(r for r in curve if r.best)
    assert run.reg_param == best.reg_param
    assert all((round(r.validation_auc, 4), -r.reg_param) <= (round(best.validation_auc, 4), -best.reg_param)
               for r in curve)


def test_validation_auc_equals_that_of_mllib(run):
    fit, validate = (run.rows.where(F.col("inner") == part) for part in ("fit", "validate"))
    evaluator = BinaryClassificationEvaluator(numBins=0)
    aucs = {r.reg_param: r.validation_auc for r in run.curve.collect()}
    for reg_param in (run.reg_param, GRID[8]):
        model = modeling.fit_lasso(fit, reg_param)
        assert aucs[reg_param] == pytest.approx(evaluator.evaluate(model.transform(validate)), abs=1e-9)


def test_refit_uses_all_training_rows(run):
    assert dict(modeling.model_params(run.classifier))["tol"] == "1E-5"
    intercept = modeling.best_intercept(run.classifier, run.rows.where(F.col("part") == "train"))
    found = dict(modeling.coefficients(run.classifier, run.features, intercept))
    assert law_violation(training_rows(run.rows), run.features, found, run.reg_param) <= 1e-3


def test_path_meets_the_optimality_law_at_every_penalty(spark, sf001):
    path = {}
    for r in training.regularization_path(spark, sf001).collect():
        path.setdefault(r.reg_param, {})[r.term] = r.coefficient
    assert len(path) == 13
    names, rows = training._prepared_train(spark, sf001)
    rows = training_rows(rows)
    for reg_param, found in path.items():
        assert law_violation(rows, names, found, reg_param) <= 1e-3, reg_param


def test_job_summary_follows_from_stored_scores(spark, job, run):
    out, summary = job
    scores = spark.read.parquet(f"{out}/test_scores").collect()
    pos = [r.raw_margin for r in scores if r.label == 1.0]
    neg = [r.raw_margin for r in scores if r.label == 0.0]
    wins = sum((p > n) + (p == n) / 2 for p in pos for n in neg)
    assert summary.n_test == len(scores)
    assert summary.test_auc == pytest.approx(wins / (len(pos) * len(neg)))
    assert summary.accuracy == pytest.approx(sum(r.label == r.prediction for r in scores) / len(scores))
    expected = {r.rowid for r in run.rows.where(F.col("part") == "test").select("rowid").collect()}
    assert {r.rowid for r in scores} == expected and len(scores) == len(expected)
    assert load_model(f"{out}/model").stages[-1].getRegParam() == summary.reg_param


def test_predict_scores_returns_the_test_rows(spark, folder, job):
    out, _ = job
    stored = {r.rowid: r.prediction for r in spark.read.parquet(f"{out}/test_scores").collect()}
    assert {r.rowid: r.prediction for r in training.predict_scores(spark, folder).collect()} == stored


def test_saved_model_scores_like_the_one_in_memory(spark, folder, short_grid):
    rows = training.model_save_reload(spark, folder).collect()
    assert rows and all(r.p_saved == r.p_loaded for r in rows)


def test_random_split_job_saves_a_model_that_loads(spark, folder, short_grid, scratch):
    summary = training.random_split_training_job(spark, folder, scratch).first()
    assert load_model(f"{scratch}/model").stages[-1].getRegParam() == summary.reg_param
    assert 0 <= summary.accuracy <= 1 and summary.n_test > 0


def test_lambda_max_does_not_deal_rows_by_class(spark, monkeypatch):
    rows = spark.createDataFrame([(i, float(i % 5), "CONFIRMED" if i % 3 else "FALSE POSITIVE") for i in range(40)],
                                 "rowid bigint, size double, koi_disposition string")
    monkeypatch.setattr(training, "cleaned_catalogue", lambda *_: rows)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large table
    try:
        plan = training.lasso_lambda_max(spark, "")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin [koi_disposition" in plan and "SortMergeJoin [koi_disposition" not in plan
