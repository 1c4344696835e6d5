"""Evaluation of the stored model scores, per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitkit.operators import metrics
from transitkit.operators.filtering import filter_outcome
from transitkit.operators.versions import latest_by_key, latest_versions
from transitkit.session import run_folder
from transitkit.sources.tables import CATALOGUE, DELIVERIES, KEY, LABEL, SCORES, SETTLED_CLASSES, read_table

MODEL = "model_name"


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stored scores that carry a label; every row counts, repeats included."""
    return metrics.labelled(read_table(spark, folder, SCORES), "label")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Stored score rows per model, true label and predicted label; empty cells are absent."""
    return metrics.confusion_matrix(_scores(spark, folder), [MODEL])


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: total, correct and wrong predictions and the four confusion cells."""
    return metrics.outcome_counts(_scores(spark, folder), [MODEL])


def outcome_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: share of correct (accuracy) and wrong (error rate) predictions."""
    return metrics.outcome_rates(_scores(spark, folder), [MODEL])


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: mse, mae, rmse, r2 and explained variance of prediction against label."""
    return metrics.regression_metrics(_scores(spark, folder), [MODEL])


def hard_label_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: ROC area of the 0/1 predictions, i.e. balanced accuracy."""
    return metrics.hard_label_auc(_scores(spark, folder), [MODEL])


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: positives, negatives and the exact ROC area of the stored margin."""
    return metrics.roc_auc(_scores(spark, folder), "raw_margin", [MODEL])


def approx_roc_auc(spark: SparkSession, folder: str, bins: int = 1000) -> DataFrame:
    """Per model: ROC area of the stored margin over at most ``bins`` thresholds."""
    return metrics.approx_roc_auc(_scores(spark, folder), "raw_margin", [MODEL], bins=bins)


def validation_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area per penalty strength and the winning strength (highest AUC
    rounded to 4 places, ties to the smallest penalty)."""
    aucs = metrics.roc_auc(_scores(spark, folder), "raw_margin", ["reg_param", MODEL])
    return metrics.best_first_max(aucs.select("reg_param", MODEL, "auc"), "auc", "reg_param")


def misclassified_rows(spark: SparkSession, folder: str, predicted: float | None = None) -> DataFrame:
    """Stored score rows whose prediction is wrong, optionally only those
    predicted as ``predicted``."""
    return filter_outcome(_scores(spark, folder), correct=False, predicted=predicted)


def misclassified_candidates(spark: SparkSession, folder: str, model: str = "lasso_g05") -> DataFrame:
    """Candidates ``model`` got wrong, with their current catalogue entry.

    Per candidate the wrong row with the latest ``scored_at`` (then
    ``score_id``) is kept.  The catalogue is semi-joined to those candidates
    before its versions are reduced, and both sides are one row per key
    before the final join.
    """
    wrong = filter_outcome(_scores(spark, folder).where(F.col(MODEL) == model), correct=False)
    per_key = latest_by_key(wrong.select(KEY, "scored_at", "score_id", "label", "prediction", "probability"),
                            KEY, ["scored_at", "score_id"])
    raw = read_table(spark, folder, CATALOGUE).select(KEY, "kepoi_name", LABEL, "koi_score", "koi_ror",
                                                      "koi_tce_delivname", "updated_at")
    # only the misclassified candidates' rows are reduced to their current version
    wanted = raw.join(per_key.select(KEY), on=KEY, how="left_semi")
    current = latest_versions(wanted, read_table(spark, folder, DELIVERIES))
    return per_key.join(current, on=KEY, how="inner").select(
        KEY, "kepoi_name", LABEL, "label", "prediction", "probability", "koi_score", "koi_ror")


def model_calibration_table(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Per model and probability decile: rows, mean stored probability and the
    observed share of confirmed labels."""
    return metrics.calibration_table(_scores(spark, folder), [MODEL], "probability", "label", bins)


def score_drift_by_release(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and release of each candidate's current version: stored score
    rows of candidates that are now settled, how many predictions disagree
    with the current class (CONFIRMED is 1.0), and that share.  Shows which
    stored models the latest deliveries have overtaken.

    Only catalogue rows of scored candidates are reduced to current versions
    (a semi-join first); the scores are then joined on the key."""
    scores = read_table(spark, folder, SCORES).select(MODEL, KEY, "prediction")
    raw = read_table(spark, folder, CATALOGUE).select(KEY, LABEL, "koi_tce_delivname", "updated_at")
    scored_raw = raw.join(scores.select(KEY).distinct(), on=KEY, how="left_semi")
    current = (latest_versions(scored_raw, read_table(spark, folder, DELIVERIES))
               .where(F.col(LABEL).isin(*SETTLED_CLASSES))
               .select(KEY, F.col("koi_tce_delivname").alias("release"),
                       F.when(F.col(LABEL) == "CONFIRMED", 1.0).otherwise(0.0).alias("_now")))
    joined = scores.join(current, on=KEY, how="inner")
    return joined.groupBy(MODEL, "release").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("prediction") != F.col("_now")).alias("n_disagree")).withColumn(
        "disagree_share", F.col("n_disagree") / F.col("n_rows"))


def model_evaluation_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every stored model's confusion cells, ROC area, balanced accuracy,
    accuracy and regression-style errors, written to ``out`` as one table
    (replacing earlier output) and returned as written."""
    out = out or run_folder(spark, "model_evaluation_job")
    scores = _scores(spark, folder)
    summary = metrics.evaluation_summary(scores, [MODEL])
    params = scores.groupBy(MODEL).agg(F.max("reg_param").alias("reg_param"))
    table = summary.join(params, on=MODEL, how="inner").select(
        MODEL, "reg_param", "n", "tn", "fp", "fn", "tp", "auc", "balanced", "accuracy",
        "mse", "mae", "rmse", "r2", "explained_variance")
    table.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB) stating what each report returns; tests compare.
_LABELLED = "(SELECT * FROM koi_scores WHERE label IS NOT NULL)"
_CELLS = """
count(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS tn,
count(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT AS fn,
count(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS fp,
count(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS tp"""
CONFUSION_MATRIX_SQL = f"""
SELECT model_name, label, prediction, count(*)::BIGINT AS n_rows FROM {_LABELLED} s
GROUP BY model_name, label, prediction"""
OUTCOME_COUNTS_SQL = f"""
SELECT model_name, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE prediction = label)::BIGINT AS correct,
       count(*) FILTER (WHERE prediction <> label)::BIGINT AS wrong, {_CELLS}
FROM {_LABELLED} s GROUP BY model_name"""
OUTCOME_RATES_SQL = f"""
SELECT model_name, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN prediction <> label THEN 1.0 ELSE 0.0 END) AS error_rate
FROM {_LABELLED} s GROUP BY model_name"""
REGRESSION_METRICS_SQL = f"""
SELECT s.model_name, avg((prediction - label) ^ 2) AS mse, avg(abs(prediction - label)) AS mae,
       sqrt(avg((prediction - label) ^ 2)) AS rmse,
       1 - avg((prediction - label) ^ 2) / nullif(var_pop(label), 0) AS r2,
       avg((prediction - m.mean_label) ^ 2) AS explained_variance
FROM {_LABELLED} s JOIN (SELECT model_name, avg(label) AS mean_label FROM {_LABELLED} x GROUP BY model_name) m
  USING (model_name)
GROUP BY s.model_name"""
HARD_LABEL_AUC_SQL = f"""
SELECT model_name, (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS hard_label_auc
FROM (SELECT model_name, {_CELLS} FROM {_LABELLED} s GROUP BY model_name)"""
ROC_AUC_SQL = f"""
WITH s AS (
  SELECT model_name, raw_margin, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM {_LABELLED} x GROUP BY model_name, raw_margin),
c AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name ORDER BY raw_margin
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM s)
SELECT model_name, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
       sum(pos * (below + neg / 2.0)) / nullif(sum(pos) * sum(neg), 0) AS auc
FROM c GROUP BY model_name"""
VALIDATION_CURVE_SQL = f"""
WITH a AS (
  SELECT r.reg_param, r.model_name, auc
  FROM ({ROC_AUC_SQL}) JOIN (SELECT DISTINCT model_name, reg_param FROM {_LABELLED} y) r USING (model_name))
SELECT reg_param, model_name, auc,
       row_number() OVER (ORDER BY round(auc, 4) DESC NULLS LAST, reg_param ASC) = 1 AS best
FROM a"""
MISCLASSIFIED_ROWS_SQL = f"SELECT * FROM {_LABELLED} s WHERE prediction <> label"
MISCLASSIFIED_CANDIDATES_SQL = f"""
WITH w AS (
  SELECT * FROM (
    SELECT rowid, label, prediction, probability,
           row_number() OVER (PARTITION BY rowid ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM {_LABELLED} s WHERE model_name = 'lasso_g05' AND prediction <> label)
  WHERE rn = 1),
cur AS (
  SELECT * FROM (
    SELECT k.rowid, k.kepoi_name, k.koi_disposition, k.koi_score, k.koi_ror,
           row_number() OVER (PARTITION BY k.rowid ORDER BY k.updated_at DESC, d.released DESC NULLS LAST) AS rn
    FROM koi_cumulative k LEFT JOIN koi_deliveries d ON d.delivname = k.koi_tce_delivname)
  WHERE rn = 1)
SELECT w.rowid, cur.kepoi_name, cur.koi_disposition, w.label, w.prediction, w.probability, cur.koi_score, cur.koi_ror
FROM w JOIN cur USING (rowid)"""
MODEL_EVALUATION_JOB_SQL = f"""
SELECT c.model_name, c.reg_param, c.n, c.tn, c.fp, c.fn, c.tp, r.auc,
       (c.tp / nullif(c.tp + c.fn, 0) + c.tn / nullif(c.tn + c.fp, 0)) / 2 AS balanced,
       (c.tn + c.tp) / c.n AS accuracy, e.mse, e.mae, e.rmse, e.r2, e.explained_variance
FROM (SELECT model_name, max(reg_param) AS reg_param, count(*)::BIGINT AS n, {_CELLS}
      FROM {_LABELLED} s GROUP BY model_name) c
JOIN ({ROC_AUC_SQL}) r USING (model_name)
JOIN ({REGRESSION_METRICS_SQL}) e USING (model_name)"""

MODEL_CALIBRATION_TABLE_SQL = f"""
SELECT model_name, least(floor(probability * 10), 9)::INTEGER AS bin, count(*)::BIGINT AS n_rows,
       avg(probability) AS mean_probability, avg(label) AS observed_rate
FROM {_LABELLED} s GROUP BY model_name, least(floor(probability * 10), 9)"""

SCORE_DRIFT_BY_RELEASE_SQL = """
WITH cur AS (
  SELECT rowid, koi_tce_delivname AS release, CASE WHEN koi_disposition = 'CONFIRMED' THEN 1.0 ELSE 0.0 END AS now
  FROM (SELECT k.*, row_number() OVER (PARTITION BY k.rowid
                                       ORDER BY k.updated_at DESC, d.released DESC NULLS LAST) AS rn
        FROM koi_cumulative k LEFT JOIN koi_deliveries d ON d.delivname = k.koi_tce_delivname)
  WHERE rn = 1 AND koi_disposition IN ('CONFIRMED', 'FALSE POSITIVE'))
SELECT s.model_name, c.release, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE s.prediction <> c.now)::BIGINT AS n_disagree,
       count(*) FILTER (WHERE s.prediction <> c.now) / count(*) AS disagree_share
FROM koi_scores s JOIN cur c USING (rowid)
GROUP BY s.model_name, c.release"""

REFERENCE_SQL = {
    "score_drift_by_release": SCORE_DRIFT_BY_RELEASE_SQL,
    "model_calibration_table": MODEL_CALIBRATION_TABLE_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "outcome_counts": OUTCOME_COUNTS_SQL,
    "outcome_rates": OUTCOME_RATES_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "hard_label_auc": HARD_LABEL_AUC_SQL,
    "roc_auc": ROC_AUC_SQL,
    "validation_curve": VALIDATION_CURVE_SQL,
    "misclassified_rows": MISCLASSIFIED_ROWS_SQL,
    "misclassified_candidates": MISCLASSIFIED_CANDIDATES_SQL,
    "model_evaluation_job": MODEL_EVALUATION_JOB_SQL,
}
