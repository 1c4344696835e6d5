"""Joins: labels back to features, and release dates onto catalogue rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitkit.sources.tables import KEY, LABEL, RELEASE


def join_labels(features: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """Inner equi-join of a feature table and a label table on ``key``.

    Output columns are the key, the feature columns and then the label
    columns.  A key held by k rows on each side yields k*k rows, as any
    equi-join does; callers reducing to one row per key first get a 1:1 join.
    """
    return features.join(labels, on=key, how="inner")


def with_release_dates(raw: DataFrame, deliveries: DataFrame, release_col: str = RELEASE,
                       out: str = "released") -> DataFrame:
    """Add each row's release date from the deliveries table (NULL when unknown).

    The deliveries table lists releases and grows by a handful of rows a
    year; Spark broadcasts it by its stored size.
    """
    dates = deliveries.select(F.col("delivname").alias("_release_name"), F.col("released").alias(out))
    joined = raw.join(dates, F.col(release_col) == F.col("_release_name"), "left")
    return joined.drop("_release_name")


def split_features_labels(df: DataFrame, key: str = KEY, label: str = LABEL) -> tuple[DataFrame, DataFrame]:
    """The feature table (every column but the label) and the label table."""
    return df.drop(label), df.select(key, label)
