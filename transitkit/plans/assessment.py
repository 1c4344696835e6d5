"""How well the classifier does in use: on candidates that were open when it was
trained, and on stars that it has not seen, against a random forest."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitkit.functions.columns import is_settled, key_bucket
from transitkit.operators import cleaning, features, metrics, modeling
from transitkit.operators.versions import latest_versions
from transitkit.plans.cleaning import KEPT_COLUMNS_ON_GIVEN_TABLES, cleaned_catalogue
from transitkit.session import run_folder, store
from transitkit.sources.tables import CATALOGUE, DELIVERIES, KEY, LABEL, OPEN_CLASS, RELEASE, SETTLED_CLASSES, UPDATED, read_table

PENALTY = 10 ** -5.5
FOLDS, FOLD_SEED = 5, 5043
MEASUREMENTS = [c for c, _ in KEPT_COLUMNS_ON_GIVEN_TABLES]


def states_by_release(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What each release knew: per release (``as_of``) and candidate the current
    row among rows delivered up to then.  Rows of unknown releases are left out.

    Each row counts for its own and every later release; tasks reduce these
    before the shuffle."""
    known = deliveries.select(F.col("delivname").alias(RELEASE), F.col("released").alias("_released"))
    later = deliveries.select(F.col("delivname").alias("as_of"), F.col("released").alias("_until"))
    seen = raw.join(known.join(later, F.col("_released") <= F.col("_until")), RELEASE)
    payload = [c for c in raw.columns if c not in (KEY, UPDATED)]
    best = seen.groupBy("as_of", KEY).agg(F.max(F.struct(UPDATED, "_released", *payload)).alias("_v"))
    return best.select("as_of", *[F.col(c) if c == KEY else F.col(f"_v.{c}") for c in raw.columns])


def release_backtest_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per release: how a classifier trained on what the release knew predicts the
    candidates that were open then and have been settled since.

    Returns ``delivname, n_train, n_resolved, accuracy, auc`` for every release
    and writes each prediction to ``out/scores``."""
    out = out or run_folder(spark, "release_backtest_job")
    deliveries = read_table(spark, folder, DELIVERIES)
    raw = read_table(spark, folder, CATALOGUE).select(KEY, LABEL, RELEASE, UPDATED, *MEASUREMENTS)
    states = states_by_release(raw, deliveries)
    final = latest_versions(raw.select(KEY, LABEL, RELEASE, UPDATED).join(
        deliveries.select(F.col("delivname").alias(RELEASE)), RELEASE, "left_semi"), deliveries)
    settled = final.where(is_settled(LABEL, SETTLED_CLASSES)).select(KEY, F.col(LABEL).alias("final"))
    cleaned = cleaning.cleaned_rows(states, MEASUREMENTS, carry=("as_of",)).join(settled, KEY, "left")
    train, resolved = is_settled(LABEL, SETTLED_CLASSES), (F.col(LABEL) == OPEN_CLASS) & F.col("final").isNotNull()
    one = lambda column: (F.col(column) == SETTLED_CLASSES[0]).cast("double")
    rows = store(cleaned.where(train | resolved).select(
        "*", train.alias("trains"), F.when(train, one(LABEL)).otherwise(one("final")).alias("label")), "release_states")
    counts = store(rows.groupBy("as_of").agg(
        F.count_if("trains").alias("n_train"), F.count_if(~F.col("trains")).alias("n_resolved"),
        F.count_distinct(F.when(F.col("trains"), F.col("label"))).alias("n_classes")), "release_counts")
    names = [c for c in cleaned.columns if c not in (KEY, LABEL, "as_of", "final")]
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)

    def predicted(release: str) -> DataFrame:
        part = vectors.where(F.col("as_of") == release)
        known = part.where("trains").select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
        model = modeling.fit_lasso(known, PENALTY)
        known.unpersist()
        return modeling.score(model, part.where("NOT trains")).select(
            F.col("as_of").alias("delivname"), KEY, F.col("p1").alias("probability"), "label", "raw_margin")

    testable = [r.as_of for r in counts.where("n_resolved > 0 AND n_classes = 2").select("as_of").collect()]
    with ThreadPoolExecutor(max_workers=8) as pool:
        scored = list(pool.map(predicted, testable))
    untested = rows.join(counts.where("n_classes < 2").select("as_of"), "as_of").where("NOT trains").select(
        F.col("as_of").alias("delivname"), KEY, F.lit(None).cast("double").alias("probability"), "label",
        F.lit(None).cast("double").alias("raw_margin"))
    reduce(DataFrame.unionByName, scored, untested).write.mode("overwrite").parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores").where("probability IS NOT NULL")
    accuracy = scores.groupBy("delivname").agg(
        F.avg(((F.col("probability") > 0.5).cast("double") == F.col("label")).cast("double")).alias("accuracy"))
    return (deliveries.select("delivname")
            .join(counts.withColumnRenamed("as_of", "delivname"), "delivname", "left")
            .join(accuracy, "delivname", "left")
            .join(metrics.roc_auc(scores, "raw_margin", ["delivname"]).select("delivname", "auc"), "delivname", "left")
            .select("delivname", F.coalesce("n_train", F.lit(0)).alias("n_train"),
                    F.coalesce("n_resolved", F.lit(0)).alias("n_resolved"), "accuracy", "auc"))


def model_family_comparison_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The L1 logistic classifier (``lasso``) and a random forest (``forest``) by
    cross-validation in which all candidates of a star share a fold.

    Returns ``family, fold, n_train, n_test, auc`` and writes the score of every
    test row to ``out/scores``.  Scores are NULL where the training rows have
    one class only."""
    out = out or run_folder(spark, "model_family_comparison_job")
    raw = read_table(spark, folder, CATALOGUE).select(KEY, "kepid", RELEASE, UPDATED)
    folds = latest_versions(raw, read_table(spark, folder, DELIVERIES)).select(
        KEY, key_bucket("kepid", FOLD_SEED, FOLDS).cast("int").alias("fold"))
    cleaned = store(cleaned_catalogue(spark, folder).join(folds, KEY), "cleaned_folds")
    totals = cleaned.groupBy("fold").agg(*[F.count_if(F.col(LABEL) == c).alias(f"n{i}") for i, c in enumerate(SETTLED_CLASSES)]).collect()
    names = features.feature_columns(cleaned.drop("fold"), (KEY, LABEL))
    if not totals:
        return spark.createDataFrame([], "family string, fold int, n_train bigint, n_test bigint, auc double")
    _, prepared = modeling.prepare(cleaned, names, LABEL)
    rows = prepared.select(KEY, "fold", "features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    families = {"lasso": modeling.lasso(PENALTY), "forest": RandomForestClassifier(numTrees=50, maxDepth=8, seed=FOLD_SEED)}

    def scored(task: tuple[str, int]) -> DataFrame:
        family, fold = task
        test = rows.where(F.col("fold") == fold)
        if all(sum(r[f"n{i}"] for r in totals if r.fold != fold) for i in range(2)):
            model = families[family].copy().fit(rows.where(F.col("fold") != fold))
            # the lasso's margin, the forest's share of votes
            column = "rawPrediction" if family == "lasso" else "probability"
            test = model.transform(test).withColumn("score", vector_to_array(column)[1])
        else:
            test = test.withColumn("score", F.lit(None).cast("double"))
        return test.select(F.lit(family).alias("family"), "fold", KEY, "label", "score")

    tasks = [(family, r.fold) for family in families for r in totals]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        parts = list(pool.map(scored, tasks))
    reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(f"{out}/scores")
    rows.unpersist()
    scores = spark.read.parquet(f"{out}/scores")
    aucs = metrics.roc_auc(scores.where("score IS NOT NULL"), "score", ["family", "fold"]).select("family", "fold", "auc")
    n_rows = sum(r.n0 + r.n1 for r in totals)
    return (scores.groupBy("family", "fold").agg(F.count(F.lit(1)).alias("n_test")).join(aucs, ["family", "fold"], "left")
            .select("family", "fold", (F.lit(n_rows) - F.col("n_test")).cast("bigint").alias("n_train"), "n_test", "auc"))
