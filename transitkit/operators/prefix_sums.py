"""Prefix sums within groups of any size.

A plain window sends a whole group to one task.  Here the rows are cut into
ranges, summed inside each range, and the ranges are stitched together with
offsets from a table of one row per range and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitkit.session import store


def totals_below(rows: DataFrame, by: Sequence[str], order: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """``rows`` with ``<c>_below`` for each column ``c`` of ``counts``: its total
    over the rows that come before in their group, by the columns ``order``.

    Rows equal in ``by`` and ``order`` come in any order.  The columns ``by``
    must not be NULL.  The ranges are stored when the plan is built.
    """
    spark = rows.sparkSession
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range ids come from sampled bounds; both branches below must see the
    # same ids, so the ranged table is stored once.
    ranged = store(rows.repartitionByRange(n_ranges, *by, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    within = Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns({f"_here_{c}": F.coalesce(F.sum(c).over(within), F.lit(0)) for c in counts})
    totals = ranged.groupBy(*by, "_range").agg(*[F.sum(c).alias(f"_range_{c}") for c in counts])
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_range", *[
        F.coalesce(F.sum(f"_range_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in counts])
    # at most ranges + groups rows; stored, so that Spark knows it is small and
    # does not shuffle the rows again
    joined = local.join(store(offsets, "range_offsets"), on=[*by, "_range"], how="inner")
    return joined.select(*rows.columns, *[(F.col(f"_before_{c}") + F.col(f"_here_{c}")).alias(f"{c}_below") for c in counts])
