"""Row filters: settled classes and prediction outcomes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitkit.sources.tables import LABEL, SETTLED_CLASSES


def filter_classes(df: DataFrame, column: str = LABEL, classes: Iterable[str] = SETTLED_CLASSES) -> DataFrame:
    """Keep rows whose ``column`` equals one of ``classes`` exactly; NULL goes.

    A plain ``isin`` (NULL fails a WHERE) is pushed to the Parquet scan as
    an ``In`` filter, so row groups without those values are skipped.
    """
    return df.where(F.col(column).isin(list(classes)))


def filter_outcome(df: DataFrame, correct: bool, predicted: float | None = None,
                   label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Keep correct (``correct=True``) or wrong predictions, optionally only
    those predicted as ``predicted``.  Rows without a label never match."""
    hit = F.col(prediction) == F.col(label)
    cond = hit if correct else ~hit
    cond = F.coalesce(cond, F.lit(False))
    if predicted is not None:
        cond = cond & (F.col(prediction) == F.lit(float(predicted)))
    return df.where(cond)
