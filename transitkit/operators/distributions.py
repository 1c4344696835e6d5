"""Distributions of many features, kept as small summaries and compared later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A summary of this size gives shares within about 0.0013 (in 99 of 100 cases)
# and takes up to 100 kB.
SUMMARY_SIZE = 4000
# Two distributions are compared at so many quantiles each.
STEPS = 2000


def summarise(rows: DataFrame, by: str, features: Sequence[str], size: int = SUMMARY_SIZE) -> DataFrame:
    """``by, feature, n_values, summary``: a quantile sketch of each feature in
    each group.  NULL and NaN aren't values.  Every task sketches its own rows."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("value")) for c in features]))
    return (rows.select(by, pairs.alias("pair")).groupBy(by, "pair.feature")
            .agg(F.count("pair.value").alias("n_values"), F.kll_sketch_agg_double("pair.value", size).alias("summary")))


def _steps(summary: str, height: int) -> Column:
    """Where the distribution function of a sketch rises by ``1 / STEPS``."""
    at = F.kll_sketch_get_quantile_double(summary, F.lit([i / STEPS for i in range(1, STEPS + 1)]))
    return F.transform(at, lambda x: F.struct(x.alias("x"), F.lit(height).alias("d")))


def shifts(summaries: DataFrame, by: str, order: str) -> DataFrame:
    """``by, feature, previous, n_values, n_previous, gap`` for each group but
    the first by ``order``: how far its values lie from those of the group before.
    ``gap`` is NULL where one of the two has no values."""
    before = Window.partitionBy("feature").orderBy(F.col(order).asc_nulls_first(), by)  # one row per group
    pairs = summaries.withColumns({"previous": F.lag(by).over(before), "n_previous": F.lag("n_values").over(before),
                                   "_before": F.lag("summary").over(before)}).where("previous IS NOT NULL")
    steps = F.concat(_steps("summary", 1), _steps("_before", -1))
    lead = F.abs(F.sum("step.d").over(Window.partitionBy(by, "feature").orderBy("step.x")))
    gaps = (pairs.where("n_values > 0 AND n_previous > 0").select(by, "feature", F.explode(steps).alias("step"))
            .select(by, "feature", lead.alias("lead")).groupBy(by, "feature").agg((F.max("lead") / STEPS).alias("gap")))
    return pairs.select(by, "feature", "previous", "n_values", "n_previous").join(gaps, [by, "feature"], "left")
