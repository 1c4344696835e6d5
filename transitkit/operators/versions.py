"""Candidate versions: the catalogue re-delivers candidates in later releases.

A version is ordered by ``updated_at`` and then by its release date, so a
tie in ``updated_at`` goes to the later release.  Reductions use ``max`` /
``min`` over a struct that starts with that ordering.  These are ordinary
aggregates, so each task pre-aggregates its rows before the shuffle and a
candidate with very many rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitkit.operators.joins import with_release_dates
from transitkit.sources.tables import KEY, LABEL, RELEASE, UPDATED

# Ordering columns added while comparing versions.
ORDER_COLUMNS = ("_o_updated", "_o_released")


def latest_by_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` columns.

    Rows tied on ``order`` are compared on their remaining columns, which
    only decides between rows that are alike on the ordering.  Columns keep
    the order of ``df``.
    """
    payload = [c for c in df.columns if c != key and c not in order]
    best = df.groupBy(key).agg(
        F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_v"))
    return best.select(*[F.col(key) if c == key else F.col(f"_v.`{c}`").alias(c) for c in df.columns])


def with_version_order(raw: DataFrame, deliveries: DataFrame, updated: str = UPDATED) -> DataFrame:
    """Add ``_o_updated`` and ``_o_released``: the ordering of a version."""
    dated = with_release_dates(raw, deliveries, out="_o_released")
    return dated.withColumn("_o_updated", F.col(updated))


def latest_versions(raw: DataFrame, deliveries: DataFrame, key: str = KEY,
                    keep_order: bool = False) -> DataFrame:
    """Reduce the catalogue to each candidate's current row.

    The current row has the greatest ``updated_at``; ties go to the row
    whose release came out later.  Repeated rows collapse.  Columns keep
    their stored order; with ``keep_order`` the ordering columns
    ``_o_updated`` and ``_o_released`` follow the key, which incremental
    merges need to compare versions later.
    """
    best = latest_by_key(with_version_order(raw, deliveries), key, ORDER_COLUMNS)
    rest = [c for c in raw.columns if c != key]
    return best.select(key, *(list(ORDER_COLUMNS) if keep_order else []), *rest)


def disposition_changes(raw: DataFrame, deliveries: DataFrame, key: str = KEY, label: str = LABEL,
                        release: str = RELEASE) -> DataFrame:
    """Candidates whose first and latest versions differ in disposition.

    NULL differs from any string.  Output: key, first and latest disposition
    and the release of each.
    """
    dated = with_version_order(raw, deliveries)
    version = F.struct(*[F.col(c) for c in ORDER_COLUMNS], F.col(label).alias("d"), F.col(release).alias("r"))
    ends = dated.groupBy(key).agg(F.min(version).alias("first"), F.max(version).alias("latest"))
    return (ends.where(~F.col("first.d").eqNullSafe(F.col("latest.d")))
            .select(key,
                    F.col("first.d").alias("first_disposition"),
                    F.col("first.r").alias("first_release"),
                    F.col("latest.d").alias("latest_disposition"),
                    F.col("latest.r").alias("latest_release")))


def settle_lag(raw: DataFrame, deliveries: DataFrame, classes: tuple[str, ...], key: str = KEY,
               label: str = LABEL, release: str = RELEASE, updated: str = UPDATED) -> DataFrame:
    """Per release in which candidates first reached a class in ``classes``:
    ``release, n_candidates, avg_lag_days, max_lag_days``, the lag being whole
    days from a candidate's first version to its first settled version.

    One aggregate per candidate (the earliest version, and the earliest
    settled version), pre-aggregated in every task, then one per release.
    Candidates never settled are left out.
    """
    dated = with_version_order(raw, deliveries)
    version = F.struct(*[F.col(c) for c in ORDER_COLUMNS], F.col(release).alias("r"))
    settled = F.col(label).isin(list(classes))
    ends = dated.groupBy(key).agg(F.min(version).alias("first"),
                                  F.min(F.when(settled, version)).alias("settled"))
    lags = ends.where(F.col("settled").isNotNull()).select(
        F.col("settled.r").alias("release"),
        F.datediff(F.to_date(F.col("settled._o_updated")), F.to_date(F.col("first._o_updated"))).alias("lag"))
    return lags.groupBy("release").agg(
        F.count(F.lit(1)).alias("n_candidates"), F.avg("lag").alias("avg_lag_days"),
        F.max("lag").alias("max_lag_days"))


def waiting_curve(raw: DataFrame, deliveries: DataFrame, opened: str, classes: tuple[str, ...], key: str = KEY,
                  label: str = LABEL, updated: str = UPDATED) -> DataFrame:
    """``days, n_waiting, n_settled, share_waiting``: the share of candidates
    that still wait after so many days (the product-limit estimate).

    Included are candidates whose first version is of class ``opened``.  They
    wait until their first version of a class in ``classes`` or, if there is
    none, at least until the latest update of the whole catalogue; then they
    leave the count without being settled.  One aggregate per candidate, then
    one row per waiting time.
    """
    dated = with_version_order(raw.select(key, label, updated, RELEASE), deliveries)
    now = F.lit(raw.agg(F.max(updated)).first()[0]).cast(raw.schema[updated].dataType)
    version = F.struct(*ORDER_COLUMNS, F.col(label).alias("d"))
    settled = F.col(label).isin(list(classes))
    ends = dated.groupBy(key).agg(F.min(version).alias("first"), F.min(F.when(settled, version)).alias("settled")) \
        .where(F.col("first.d") == opened)
    waited = F.timestamp_diff("DAY", F.col("first._o_updated"), F.coalesce("settled._o_updated", now))
    by_days = ends.groupBy(waited.alias("days")).agg(F.count("*").alias("n"), F.count("settled").alias("n_settled"))
    later = Window.orderBy("days").rowsBetween(0, Window.unboundedFollowing)  # one row per day
    counted = by_days.select("days", F.sum("n").over(later).alias("n_waiting"), "n_settled").where("n_settled > 0")
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return counted.withColumn("share_waiting", F.product(1 - F.col("n_settled") / F.col("n_waiting")).over(so_far))


def version_history(raw: DataFrame, deliveries: DataFrame, key: str = KEY, label: str = LABEL,
                    release: str = RELEASE, updated: str = UPDATED) -> DataFrame:
    """Every distinct version of every candidate, in order: ``key, version``
    (1-based), release, release date, update time, disposition, the previous
    version's disposition and whether it ``changed``.

    Copies collapse first (a distinct, pre-aggregated in every task).  Rows
    alike in key and release are copies, so a candidate keeps at most one
    version per release and the window per candidate holds at most as many
    rows as there are releases, however many rows the candidate has.
    """
    dated = with_release_dates(raw.select(key, release, updated, label), deliveries).distinct()
    order = Window.partitionBy(key).orderBy(F.col(updated).asc(), F.col("released").asc_nulls_first(),
                                            F.col(release).asc())
    number = F.row_number().over(order)
    previous = F.lag(label).over(order)
    return dated.select(
        key, number.cast("int").alias("version"), release, "released", updated, label,
        previous.alias("previous_disposition"),
        ((number > 1) & ~F.col(label).eqNullSafe(previous)).alias("changed"))
