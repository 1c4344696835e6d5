"""L1-penalised logistic regression: fit, tune over penalties, regularisation
path, the smallest all-zero penalty, and scoring.

The model minimises mean log-loss + λ·Σ σ_j·|β_j| with an unpenalised
intercept, σ_j being the sample standard deviation of feature j.  That is
MLlib's ``LogisticRegression`` with ``elasticNetParam=1`` and
``standardization=True``: gradients are summed over partitions with a tree
aggregate, so the fit scales with the cluster; only coefficients travel
between iterations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitkit.operators.metrics import best_first_max, roc_auc
from transitkit.sources.tables import LABEL

TOL, MAX_ITER, THRESHOLD = 1e-5, 300, 0.5
# Stricter stop for fits whose coefficients are reported.
REPORT_TOL = 1e-6


def penalty_grid(low: float = -6.0, high: float = 0.0, step: float = 0.5) -> list[float]:
    """Penalties 10^low, 10^(low+step), ..., 10^high: 13 values by default."""
    n = int(round((high - low) / step))
    return [math.pow(10, low + i * step) for i in range(n + 1)]


def lasso(reg_param: float = 0.0, tol: float = TOL, max_iter: int = MAX_ITER) -> LogisticRegression:
    """The L1 logistic estimator on ``features`` and ``label``."""
    return LogisticRegression(featuresCol="features", labelCol="label", predictionCol="prediction",
                              probabilityCol="probability", rawPredictionCol="rawPrediction",
                              elasticNetParam=1.0, regParam=reg_param, standardization=True,
                              fitIntercept=True, tol=tol, maxIter=max_iter, threshold=THRESHOLD)


def preparation(features: Sequence[str], label: str = LABEL) -> Pipeline:
    """Feature assembly and label indexing (most frequent class 0.0, ties in
    ascending string order)."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error"),
        StringIndexer(inputCol=label, outputCol="label", stringOrderType="frequencyDesc"),
    ])


def prepare(df: DataFrame, features: Sequence[str], label: str = LABEL) -> tuple[PipelineModel, DataFrame]:
    """Fit assembly and label index on all of ``df`` (before any split) and
    return the fitted stages with the transformed rows."""
    model = preparation(features, label).fit(df)
    return model, model.transform(df)


def fit_lasso(train: DataFrame, reg_param: float, tol: float = TOL, max_iter: int = MAX_ITER) -> LogisticRegressionModel:
    """Fit on prepared rows (``features``, ``label``)."""
    return lasso(reg_param, tol, max_iter).fit(train)


def fit_path(train: DataFrame, grid: Sequence[float], parallelism: int | None = None, tol: float = TOL,
             max_iter: int = MAX_ITER) -> list[LogisticRegressionModel]:
    """One fit per penalty, by default all running at once.  Each fit is a
    sequence of distributed Spark jobs (one gradient aggregate per step); the
    thread pool only overlaps them, so the per-job scheduling latency of one
    fit hides behind the others."""
    parallelism = parallelism or len(grid)
    estimator = lasso(0.0, tol, max_iter)
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(grid)))) as pool:
        return list(pool.map(lambda r: estimator.copy({estimator.regParam: r}).fit(train), grid))


def best_intercept(model: LogisticRegressionModel, train: DataFrame, steps: int = 20) -> float:
    """The intercept that fits ``train`` best with the model's coefficients.

    The optimiser stops while the mean error is still about 1e-4.  A feature whose
    mean is many times its deviation, such as a sky position, multiplies that
    error in its own optimality condition.  The intercept has no penalty, so
    a few Newton steps, each one aggregate, bring the mean error to zero."""
    shift = 0.0
    margins = score(model, train).select("label", "raw_margin")
    for _ in range(steps):
        p = 1 / (1 + F.exp(-(F.col("raw_margin") + F.lit(shift))))
        error, slope = margins.agg(F.avg(p - F.col("label")), F.avg(p * (1 - p))).first()
        if not slope or abs(error) < 1e-10:
            break
        # at most one unit a step, so that a flat start cannot overshoot
        shift -= max(-1.0, min(1.0, error / slope))
    return float(model.intercept) + shift


def coefficients(model: LogisticRegressionModel, features: Sequence[str],
                 intercept: float | None = None) -> list[tuple[str, float]]:
    """``(term, coefficient)`` pairs on the original feature scale, intercept
    first: the model's own, or the one given."""
    return [("intercept", float(model.intercept if intercept is None else intercept))] + [
        (name, float(b)) for name, b in zip(features, model.coefficients.toArray())]


def margin_columns(scored: DataFrame) -> DataFrame:
    """Expose MLlib's vectors as doubles: ``raw_margin`` (log-odds of 1.0) and
    ``p1`` (probability of 1.0)."""
    return scored.withColumns({
        "raw_margin": vector_to_array("rawPrediction")[1],
        "p1": vector_to_array("probability")[1],
    })


def score(model, df: DataFrame) -> DataFrame:
    """Apply a fitted classifier or pipeline and add ``raw_margin`` and ``p1``."""
    return margin_columns(model.transform(df))


def tune(fit_rows: DataFrame, validate_rows: DataFrame, grid: Sequence[float], features: Sequence[str],
         parallelism: int | None = None, places: int = 4) -> tuple[DataFrame, list[LogisticRegressionModel]]:
    """Fit every penalty on ``fit_rows`` and measure ROC area on ``validate_rows``.

    Returns the curve ``reg_param, validation_auc, n_nonzero, best`` and the
    fitted models.  All validation scorings are one union scored in a single
    job; ``best`` is the first maximum of the AUC rounded to ``places``
    digits, i.e. the smallest such penalty.
    """
    models = fit_path(fit_rows, grid, parallelism)
    spark = fit_rows.sparkSession
    scored = None
    for reg, model in zip(grid, models):
        part = score(model, validate_rows).select(F.lit(float(reg)).alias("reg_param"), "label", "raw_margin")
        scored = part if scored is None else scored.unionByName(part)
    aucs = roc_auc(scored, "raw_margin", by=["reg_param"]).select("reg_param", F.col("auc").alias("validation_auc"))
    nonzero = spark.createDataFrame(
        [(float(reg), int(sum(1 for b in m.coefficients.toArray() if b != 0.0))) for reg, m in zip(grid, models)],
        "reg_param double, n_nonzero bigint")
    curve = aucs.join(nonzero, on="reg_param", how="right")
    return best_first_max(curve, "validation_auc", "reg_param", places), models


def lambda_max(train: DataFrame, features: Sequence[str], label: str = "label") -> DataFrame:
    """The smallest penalty at which every coefficient is zero: one row
    ``lambda_max, feature, n_rows``.

    At β = 0 the intercept makes p equal the label mean, and feature j stays
    at zero while |cov_pop(x_j, y)| / σ_j ≤ λ.  One aggregate pass gives all
    features; ties go to the earliest feature.  Constant features are skipped.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(features):
        sd = F.stddev_samp(F.col(c))
        aggs.append(F.try_divide(F.abs(F.covar_pop(F.col(c), F.col(label))), F.when(sd > 0, sd)).alias(f"c{i}"))
    row = train.agg(*aggs)
    items = F.explode(F.array(*[
        F.struct(F.col(f"c{i}").alias("lambda_max"), F.lit(c).alias("feature"), F.lit(i).alias("position"))
        for i, c in enumerate(features)]))
    cand = row.select("n_rows", items.alias("t")).select("t.*", "n_rows").where(F.col("lambda_max").isNotNull())
    return (cand.orderBy(F.col("lambda_max").desc(), F.col("position").asc()).limit(1)
            .select("lambda_max", "feature", F.col("n_rows").cast("bigint")))


def model_params(model: LogisticRegressionModel) -> list[tuple[str, str]]:
    """The fitted classifier's parameters as ``(param, value)`` text pairs."""
    names = ["regParam", "elasticNetParam", "tol", "maxIter", "fitIntercept", "standardization",
             "threshold", "featuresCol", "labelCol", "predictionCol", "probabilityCol", "rawPredictionCol"]
    out = []
    for name in names:
        value = model.getOrDefault(model.getParam(name))
        if isinstance(value, bool):
            text = "true" if value else "false"
        elif isinstance(value, float):
            text = repr(value).replace("e-0", "E-").replace("e-", "E-")
        else:
            text = str(value)
        out.append((name, text))
    return out


def full_pipeline(prepared: PipelineModel, classifier: LogisticRegressionModel) -> PipelineModel:
    """One saveable model: feature assembly, label mapping and classifier."""
    return PipelineModel(stages=[*prepared.stages, classifier])


def class_names(pipeline: PipelineModel) -> list[str]:
    """Class strings by label index (index 0.0 first)."""
    for stage in pipeline.stages:
        if isinstance(stage, StringIndexerModel):
            return list(stage.labels)
    raise ValueError("the pipeline has no label mapping")


def feature_names(pipeline: PipelineModel) -> list[str]:
    """The assembler's input columns: the features the model was trained on."""
    for stage in pipeline.stages:
        if isinstance(stage, VectorAssembler):
            return list(stage.getInputCols())
    raise ValueError("the pipeline has no feature assembler")

