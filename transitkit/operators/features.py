"""Feature preparation: feature choice, vector packing, label index, keyed split."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitkit.functions.columns import key_bucket
from transitkit.sources.tables import KEY, LABEL

# Seeds and shares of the reproducible splits: training/test, then fit/validate.
SPLIT_SEED, TRAIN_RATIO = 5043, 0.9
INNER_SEED, FIT_RATIO = 5044, 0.7
BUCKETS = 10000


def feature_columns(df: DataFrame, exclude: Iterable[str] = (KEY, LABEL)) -> list[str]:
    """Columns whose names contain none of ``exclude`` as a substring, in
    table order (so ``old_rowid`` is left out along with ``rowid``)."""
    parts = list(exclude)
    return [c for c in df.columns if not any(p in c for p in parts)]


def assemble_features(df: DataFrame, features: Sequence[str], keep: Sequence[str] = (KEY, LABEL),
                      out: str = "features") -> DataFrame:
    """``keep`` columns plus ``out``: the features as one ``array<double>`` in
    the given order, integers widened.  A plain projection."""
    return df.select(*keep, F.array(*[F.col(c).cast("double") for c in features]).alias(out))


def label_index(df: DataFrame, label: str = LABEL) -> DataFrame:
    """The label mapping: ``label, n_rows, label_index`` as a double.

    Classes are numbered 0.0, 1.0, ... by row count descending, equal counts
    in ascending string order, which is how ``StringIndexer`` orders
    ``frequencyDesc``.  The window runs over one row per class.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    order = Window.orderBy(F.col("n_rows").desc(), F.col(label).asc())
    return counts.withColumn("label", (F.row_number().over(order) - 1).cast("double"))


def keyed_split(df: DataFrame, key: str = KEY, seed: int = SPLIT_SEED, train_ratio: float = TRAIN_RATIO,
                inner_seed: int = INNER_SEED, inner_ratio: float = FIT_RATIO) -> DataFrame:
    """Add ``bucket``, ``part`` ('train'/'test') and ``inner`` ('fit'/'validate',
    NULL for test rows).

    A row trains when its seed bucket is below ``train_ratio`` × 10000, and a
    training row fits when its inner-seed bucket is below ``inner_ratio`` ×
    10000.  The split depends only on key and seeds, so it is the same
    after repartitioning, reruns or recomputation.
    """
    bucket = key_bucket(key, seed, BUCKETS)
    inner_bucket = key_bucket(key, inner_seed, BUCKETS)
    train = bucket < F.lit(int(round(train_ratio * BUCKETS)))
    fit = inner_bucket < F.lit(int(round(inner_ratio * BUCKETS)))
    return df.withColumns({
        "bucket": bucket,
        "part": F.when(train, "train").otherwise("test"),
        "inner": F.when(train & fit, "fit").when(train, "validate"),
    })


def collinear_groups(df: DataFrame, features: Sequence[str], least: float = 0.9) -> DataFrame:
    """Features whose correlation, regardless of sign, is ``least`` or more,
    grouped with all they are linked to directly or through others.

    One row per linked feature: ``feature, feature_group`` (the group's first
    feature), ``group_size``, and ``partner``, the feature most correlated with it,
    with their ``correlation``.  Features that hold one value only have no links.
    Spark computes the correlations; the driver gets one number per pair of columns.
    """
    spark, result = df.sparkSession, "feature string, feature_group string, group_size bigint, partner string, correlation double"
    numbers = df.select(*[F.col(c).cast("double").alias(c) for c in features])
    moments = numbers.agg(*[f(c).alias(f"{name}_{c}") for c in features for name, f in (("low", F.min), ("high", F.max), ("mean", F.avg), ("sd", F.stddev_pop))]).first()
    varied = [c for c in features if moments[f"low_{c}"] != moments[f"high_{c}"]]
    if len(varied) < 2:
        return spark.createDataFrame([], result)
    # to one scale first, so that small units don't count as no variation
    scaled = numbers.select(array_to_vector(F.array(*[(F.col(c) - moments[f"mean_{c}"]) / moments[f"sd_{c}"] for c in varied])).alias("v"))
    matrix = Correlation.corr(scaled, "v").first()[0].toArray()
    linked = np.abs(matrix) >= least
    np.fill_diagonal(linked, True)
    group = np.arange(len(varied))
    for _ in varied:  # the first feature's number spreads along the links
        group = np.where(linked, group, len(varied)).min(axis=1)
    np.fill_diagonal(matrix, 0)
    partner = np.abs(matrix).argmax(axis=1)
    return spark.createDataFrame([(c, varied[group[i]], int((group == group[i]).sum()), varied[partner[i]], float(matrix[i, partner[i]]))
                                  for i, c in enumerate(varied) if linked[i].sum() > 1], result)
