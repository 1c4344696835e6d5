"""Training, tuning, testing, saving and serving the L1 logistic classifier."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitkit.operators import cleaning, features, metrics, modeling
from transitkit.operators.versions import latest_versions
from transitkit.plans.cleaning import cleaned_catalogue
from transitkit.session import run_folder, store
from transitkit.sources.models import load_model, save_model
from transitkit.sources.tables import CATALOGUE, DELIVERIES, KEY, LABEL, OPEN_CLASS, read_table


@dataclass
class TrainingRun:
    """What one training run produces."""
    features: list[str]
    rows: DataFrame                # key, features vector, label, bucket, part, inner (persisted)
    curve: DataFrame               # reg_param, validation_auc, n_nonzero, best
    reg_param: float               # the chosen penalty
    classifier: LogisticRegressionModel
    pipeline: PipelineModel        # assembly, label mapping and classifier

    def release(self) -> None:
        self.rows.unpersist()


def train_classifier(cleaned: DataFrame, grid: list[float] | None = None, parallelism: int | None = None,
                     key: str = KEY, label: str = LABEL) -> TrainingRun:
    """Tune the L1 logistic classifier on the keyed fit/validation split and
    refit the chosen penalty on all training rows.

    The label mapping is fitted on all rows before the split.  The prepared
    rows are persisted (memory, spilling to disk) because every fit scans
    them many times; lost blocks are recomputed from the cleaned input.
    """
    grid = grid or modeling.penalty_grid()
    names = features.feature_columns(cleaned, (key, label))
    prepared, rows = modeling.prepare(cleaned, names, label)
    rows = features.keyed_split(rows.select(key, "features", "label"), key) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    rows.count()  # materialise once, before the concurrent fits read it
    fit_rows = rows.where(F.col("inner") == "fit")
    validate_rows = rows.where(F.col("inner") == "validate")
    train_rows = rows.where(F.col("part") == "train")
    curve, _ = modeling.tune(fit_rows, validate_rows, grid, names, parallelism)
    curve = curve.cache()
    best = curve.where(F.col("best")).select("reg_param").first()
    reg = float(best["reg_param"]) if best is not None else float(grid[0])
    classifier = modeling.fit_lasso(train_rows, reg)
    return TrainingRun(names, rows, curve, reg, classifier, modeling.full_pipeline(prepared, classifier))


def _coefficients_frame(spark: SparkSession, pairs: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame(pairs, "term string, coefficient double")


def _prepared_train(spark: SparkSession, folder: str):
    cleaned = cleaned_catalogue(spark, folder)
    names = features.feature_columns(cleaned, (KEY, LABEL))
    _, rows = modeling.prepare(cleaned, names, LABEL)
    rows = features.keyed_split(rows.select(KEY, "features", "label"), KEY)
    return names, rows


def fit_lasso_logistic(spark: SparkSession, folder: str, reg_param: float = 0.01) -> DataFrame:
    """Coefficients (intercept first) of the L1 fit with penalty ``reg_param``
    on the training rows of the keyed split."""
    names, rows = _prepared_train(spark, folder)
    train = rows.where(F.col("part") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    model = modeling.fit_lasso(train, reg_param, modeling.REPORT_TOL)
    found = modeling.coefficients(model, names, modeling.best_intercept(model, train))
    train.unpersist()
    return _coefficients_frame(spark, found)


def regularization_path(spark: SparkSession, folder: str) -> DataFrame:
    """Every coefficient of the fit on all training rows for each penalty."""
    names, rows = _prepared_train(spark, folder)
    train = rows.where(F.col("part") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    train.count()  # materialise once, before the concurrent fits read it
    grid = modeling.penalty_grid()
    models = modeling.fit_path(train, grid, tol=modeling.REPORT_TOL)
    data = [(float(reg), term, coef) for reg, m in zip(grid, models)
            for term, coef in modeling.coefficients(m, names, modeling.best_intercept(m, train))]
    train.unpersist()
    return spark.createDataFrame(data, "reg_param double, term string, coefficient double")


def lasso_lambda_max(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest penalty that zeroes every coefficient, on the training rows."""
    cleaned = cleaned_catalogue(spark, folder)
    names = features.feature_columns(cleaned, (KEY, LABEL))
    # one row per class, sent to every task: dealt by class, all rows would meet in two
    mapping = F.broadcast(features.label_index(cleaned.select(LABEL), LABEL).select(LABEL, F.col("label")))
    split = features.keyed_split(cleaned, KEY)
    train = split.where(F.col("part") == "train").join(mapping, on=LABEL, how="inner")
    return modeling.lambda_max(train, names, "label")


def tune_regularization(spark: SparkSession, folder: str) -> DataFrame:
    """Validation ROC area, non-zero coefficients and the winner for each penalty."""
    run = train_classifier(cleaned_catalogue(spark, folder))
    run.release()
    return run.curve


def best_model_params(spark: SparkSession, folder: str) -> DataFrame:
    """Parameters of the refitted best model as text."""
    run = train_classifier(cleaned_catalogue(spark, folder))
    run.release()
    return spark.createDataFrame(modeling.model_params(run.classifier), "param string, value string")


def best_model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero coefficients of the refitted best model, intercept always listed."""
    run = train_classifier(cleaned_catalogue(spark, folder))
    intercept = modeling.best_intercept(run.classifier, run.rows.where(F.col("part") == "train"))
    run.release()
    pairs = [(t, c) for t, c in modeling.coefficients(run.classifier, run.features, intercept) if t == "intercept" or c != 0.0]
    return _coefficients_frame(spark, pairs)


def predict_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Margin, probability and predicted class of every test row under the best model."""
    run = train_classifier(cleaned_catalogue(spark, folder))
    test = run.rows.where(F.col("part") == "test")
    scored = modeling.score(run.classifier, test)
    scores = store(scored.select(KEY, "label", "raw_margin", F.col("p1").alias("probability"), "prediction"), "test_scores")
    run.release()
    return scores


def _test_report(run: TrainingRun, out: str) -> DataFrame:
    """Score the test rows, write confusion cells and error metrics, and
    return the one-row summary ``reg_param, n_test, test_auc, accuracy``."""
    test = run.rows.where(F.col("part") == "test")
    scored = modeling.score(run.classifier, test).select(KEY, "label", "raw_margin", "prediction")
    scored.write.mode("overwrite").parquet(f"{out}/test_scores")
    scored = scored.sparkSession.read.parquet(f"{out}/test_scores")
    metrics.confusion_matrix(scored).write.mode("overwrite").parquet(f"{out}/confusion")
    metrics.regression_metrics(scored).write.mode("overwrite").parquet(f"{out}/regression_metrics")
    summary = metrics.evaluation_summary(scored, ())
    summary.write.mode("overwrite").parquet(f"{out}/test_metrics")
    return scored.sparkSession.read.parquet(f"{out}/test_metrics").select(
        F.lit(run.reg_param).alias("reg_param"), F.col("n").cast("bigint").alias("n_test"),
        F.col("auc").alias("test_auc"), "accuracy")


def training_job(spark: SparkSession, cleaned_path: str, model_path: str, out: str,
                 parallelism: int | None = None) -> DataFrame:
    """Train, tune, test and save the classifier from a cleaned Parquet table.

    Writes the validation curve to ``out/validation_curve``, test scores,
    confusion cells and metrics under ``out``, and saves one model holding
    feature assembly, label mapping and classifier at ``model_path``
    (replacing earlier output).  Returns the one-row test summary.
    """
    cleaned = spark.read.parquet(cleaned_path)
    run = train_classifier(cleaned, parallelism=parallelism)
    run.curve.write.mode("overwrite").parquet(f"{out}/validation_curve")
    save_model(run.pipeline, model_path)
    summary = _test_report(run, out)
    run.release()
    return summary


def classifier_training_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """:func:`training_job` on the cleaned table of a catalogue folder; the
    cleaned table is first stored as Parquet, which the job reads."""
    out = out or run_folder(spark, "classifier_training_job")
    cleaned_catalogue(spark, folder).write.mode("overwrite").parquet(f"{out}/cleaned")
    return training_job(spark, f"{out}/cleaned", f"{out}/model", out)


def catalogue_to_model_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean and train in one run: the cleaned table is kept as Parquet at
    ``out/cleaned``, the model at ``out/model``, and curve and test metrics
    under ``out``.  Every output is replaced on rerun."""
    out = out or run_folder(spark, "catalogue_to_model_job")
    cleaned = cleaning.clean_catalogue(read_table(spark, folder, CATALOGUE), read_table(spark, folder, DELIVERIES))
    cleaned.write.mode("overwrite").parquet(f"{out}/cleaned")
    return training_job(spark, f"{out}/cleaned", f"{out}/model", out)


def random_split_training_job(spark: SparkSession, folder: str, out: str | None = None,
                              seed: int = 5043, tuning_seed: int = 5044) -> DataFrame:
    """The training job with unkeyed random splits: 90/10 with ``seed``, then
    a 70/30 tuning hold-out inside training with ``tuning_seed``, tuned by
    ``TrainValidationSplit`` on exact (unbinned) ROC area.  Random splits
    depend on partitioning and row order, so the prepared rows are
    stored first."""
    out = out or run_folder(spark, "random_split_training_job")
    cleaned = cleaned_catalogue(spark, folder)
    names = features.feature_columns(cleaned, (KEY, LABEL))
    prepared, rows = modeling.prepare(cleaned, names, LABEL)
    # stored, not cached: a recomputed partition must sample
    # exactly as before, or training and test rows could overlap
    rows = store(rows.select(KEY, "features", "label"), "random_split_rows")
    train, test = rows.randomSplit([0.9, 0.1], seed)
    estimator = modeling.lasso()
    grid = ParamGridBuilder().addGrid(estimator.regParam, modeling.penalty_grid()).build()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    tvs = TrainValidationSplit(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator,
                               trainRatio=0.7, seed=tuning_seed, parallelism=len(grid))
    tuned = tvs.fit(train)
    classifier = tuned.bestModel
    curve = spark.createDataFrame([(float(pm[estimator.regParam]), float(m)) for pm, m in zip(grid, tuned.validationMetrics)],
                                  "reg_param double, validation_auc double")
    curve.write.mode("overwrite").parquet(f"{out}/validation_curve")
    save_model(modeling.full_pipeline(prepared, classifier), f"{out}/model")
    scored = modeling.score(classifier, test).select(KEY, "label", "raw_margin", "prediction")
    summary = metrics.evaluation_summary(scored, ())
    summary.write.mode("overwrite").parquet(f"{out}/test_metrics")
    return spark.read.parquet(f"{out}/test_metrics").select(
        F.lit(float(classifier.getRegParam())).alias("reg_param"), F.col("n").cast("bigint").alias("n_test"),
        F.col("auc").alias("test_auc"), "accuracy")


def model_save_reload(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train the model, save it twice to one path, load it back, and score
    every cleaned row with the model in memory and the loaded one:
    ``rowid, p_saved, p_loaded``."""
    out = out or run_folder(spark, "model_save_reload")
    cleaned = store(cleaned_catalogue(spark, folder), "cleaned_catalogue")
    run = train_classifier(cleaned)
    run.release()
    save_model(run.pipeline, f"{out}/saved")
    save_model(run.pipeline, f"{out}/saved")
    reloaded = load_model(f"{out}/saved")
    # both models score the same rows in one pass, no join on the key
    before = modeling.score(run.pipeline, cleaned).select(*cleaned.columns, F.col("p1").alias("p_saved"))
    return modeling.score(reloaded, before).select(KEY, "p_saved", F.col("p1").alias("p_loaded"))


def scoring_model(pipeline: PipelineModel) -> PipelineModel:
    """The saved pipeline without its label mapping, for rows that have no
    settled label yet."""
    return PipelineModel(stages=[s for s in pipeline.stages if not isinstance(s, StringIndexerModel)])


def model_features(latest: DataFrame, pipeline: PipelineModel, key: str = KEY, label: str = LABEL,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned feature rows with the model's fixed column list."""
    measured = [c for c in modeling.feature_names(pipeline) if c not in (cleaning.RATIO_MIN, cleaning.RATIO_MAX)]
    return cleaning.cleaned_rows(latest, measured, key, label, carry)


def open_candidate_features(latest: DataFrame, pipeline: PipelineModel, key: str = KEY,
                            label: str = LABEL) -> DataFrame:
    """Cleaned feature rows of current rows still labelled exactly CANDIDATE."""
    return model_features(latest.where(F.col(label) == OPEN_CLASS), pipeline, key, label)


def score_rows(rows: DataFrame, pipeline: PipelineModel, key: str = KEY, keep: tuple[str, ...] = ()) -> DataFrame:
    """``key``, ``keep`` columns, ``probability`` and ``predicted_class`` for
    cleaned rows.

    The predicted class is the class string mapped to 1.0 when the
    probability exceeds 0.5, else the one mapped to 0.0.  The label mapping
    is not applied, so rows of any disposition can be scored.
    """
    names = modeling.class_names(pipeline)
    scored = modeling.score(scoring_model(pipeline), rows)
    return scored.select(key, *keep, F.col("p1").alias("probability"),
                         F.when(F.col("p1") > 0.5, F.lit(names[1])).otherwise(F.lit(names[0])).alias("predicted_class"))


def score_open_candidates(rows: DataFrame, pipeline: PipelineModel, key: str = KEY) -> DataFrame:
    """``rowid, probability, predicted_class`` for cleaned open candidate rows."""
    return score_rows(rows, pipeline, key)


def scoring_job(spark: SparkSession, raw_path: str, deliveries_path: str, model_path: str, out: str) -> DataFrame:
    """Score every candidate whose current version is still open with the saved
    model and write the scores to ``out``, replacing earlier scores."""
    pipeline = load_model(model_path)
    latest = latest_versions(spark.read.parquet(raw_path), spark.read.parquet(deliveries_path))
    scores = score_open_candidates(open_candidate_features(latest, pipeline), pipeline)
    scores.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def candidate_scoring_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train the model from the catalogue (:func:`catalogue_to_model_job`), then
    score every open candidate with the saved model."""
    out = out or run_folder(spark, "candidate_scoring_job")
    catalogue_to_model_job(spark, folder, f"{out}/training")
    return scoring_job(spark, f"{folder}/{CATALOGUE}.parquet", f"{folder}/{DELIVERIES}.parquet",
                       f"{out}/training/model", f"{out}/scores")
