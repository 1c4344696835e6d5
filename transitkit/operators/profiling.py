"""Profiling: shape, value counts, per-column distinct and NULL counts, key
duplication, and counts on skewed keys.

Every report is a single aggregate (or two chained aggregates) with map-side
partial aggregation, so hot keys are reduced in each task before they are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from transitkit.functions.columns import is_settled
from transitkit.sources.tables import KEY, LABEL, RELEASE, SETTLED_CLASSES


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("bigint").alias("n_columns"))


def value_counts(df: DataFrame, column: str, name: str = "n_rows") -> DataFrame:
    """Rows per distinct value of ``column``; NULL is its own group and NaN one value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def _items(df: DataFrame, names: list[str], fields: dict[str, Column]) -> DataFrame:
    """Turn a one-row aggregate with per-column fields into one row per column."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 *[F.col(f"{k}{i}").alias(k) for k in fields])
        for i, c in enumerate(names)]))
    aggs = [expr(c).alias(f"{k}{i}") for i, c in enumerate(names) for k, expr in fields.items()]
    return df.agg(*aggs).select(cells.alias("c")).select("c.*")


def _canonical_text(df: DataFrame, c: str) -> Column:
    """A value as text that is equal exactly when the values are equal under
    grouping: -0.0 folds into 0.0, every NaN is 'NaN', and casts of numbers,
    dates and timestamps to text are one-to-one."""
    col = F.col(f"`{c}`")
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return (F.when(F.isnan(col), F.lit("NaN"))
                 .when(col == 0, F.lit("0.0"))
                 .otherwise(col.cast("string")))
    return col.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: ``column_name, data_type, n_distinct, n_null``.

    ``n_distinct`` counts distinct non-NULL values exactly; NaN is one value
    and 0.0 equals -0.0.  Each row is unpivoted into narrow (column, value)
    pairs in the scan stage; the first aggregate keeps one row per distinct
    pair (pre-aggregated in every task, so a hot value is reduced before the
    shuffle) and the second counts them per column.  The pairs carry one
    value each, unlike Spark's rewrite of many ``count_distinct`` calls,
    whose expanded rows carry every column.
    """
    names = df.columns
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), _canonical_text(df, c).alias("v"))
                                for i, c in enumerate(names)]))
    distinct = df.select(pairs.alias("p")).select("p.i", "p.v").groupBy("i", "v").agg(
        F.count(F.lit(1)).alias("n"))
    per_column = distinct.groupBy("i").agg(
        F.count("v").cast("bigint").alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"))
    index = df.sparkSession.createDataFrame(
        [(i, c, df.schema[c].dataType.simpleString()) for i, c in enumerate(names)],
        "i int, column_name string, data_type string")
    # one row per column on both sides
    return index.join(per_column, on="i", how="left").select(
        "column_name", "data_type", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
        F.coalesce("n_null", F.lit(0)).alias("n_null"))


def _normalised(df: DataFrame, c: str) -> Column:
    """A column with -0.0 folded into 0.0 and every NaN the same NaN."""
    col = F.col(f"`{c}`")
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return (F.when(F.isnan(col), F.lit(float("nan")).cast(df.schema[c].dataType))
                 .when(col == 0, F.lit(0.0).cast(df.schema[c].dataType))
                 .otherwise(col))
    return col


def approx_column_profile(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per column: ``column_name, data_type, n_distinct_approx``.

    One pass keeps a HyperLogLog sketch of ``2**lg_k`` registers per column
    over hashed values (-0.0 and 0.0 are one value, and so are all NaNs), with
    a relative standard error of about ``1 / sqrt(2**lg_k)``.  Columns with
    zero or one distinct non-NULL value are reported exactly, so finding
    constant columns stays exact.
    """
    sketch = lambda c: F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(_normalised(df, c)))
    found = _items(df, df.columns, {
        "k": lambda c: F.min(F.col(f"`{c}`")).eqNullSafe(F.max(F.col(f"`{c}`"))),
        "v": lambda c: F.count(F.col(f"`{c}`")),
        "a": lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(sketch(c), lg_k)),
    })
    exact_small = F.when(F.col("v") == 0, F.lit(0)).when(F.col("k"), F.lit(1))
    return found.select("column_name", "data_type",
                        F.coalesce(exact_small, F.greatest(F.col("a"), F.lit(2))).cast("bigint").alias("n_distinct_approx"))


def duplicate_key_report(df: DataFrame, key: str = KEY, version: str = RELEASE,
                         identity: Sequence[str] | None = None) -> DataFrame:
    """Keys held by more than one row: ``key, n_rows, n_versions, n_repeats, join_rows``.

    ``n_versions`` counts distinct ``version`` values, ``n_repeats`` is the
    number of rows minus the number of distinct whole rows (NULL equals NULL
    and NaN equals NaN, as in grouping), and ``join_rows`` = n_rows², the
    rows a self-join on the key would produce.  Where rows equal in the
    ``identity`` columns are known to be copies, only those columns (which must
    include ``key`` and ``version``) are read and compared.  The first
    aggregate collapses copies in each task before the shuffle.
    """
    whole = df.groupBy(*[F.col(f"`{c}`") for c in identity or df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = whole.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count_distinct(F.col(version)).cast("bigint").alias("n_versions"),
        F.count(F.lit(1)).cast("bigint").alias("_distinct_rows"))
    return (per_key.where(F.col("n_rows") > 1)
            .select(key, "n_rows", "n_versions",
                    (F.col("n_rows") - F.col("_distinct_rows")).alias("n_repeats"),
                    (F.col("n_rows") * F.col("n_rows")).alias("join_rows")))


def group_key_counts(df: DataFrame, group: str = "kepid", key: str = KEY, label: str = LABEL,
                     classes: Iterable[str] = SETTLED_CLASSES) -> DataFrame:
    """Per ``group``: ``n_rows``, distinct ``key`` values, and distinct keys with a
    settled row.

    Two chained aggregates instead of two ``count_distinct``: first by
    (group, key), which spreads a hot group over many tasks, then by group,
    which each task pre-aggregates before the shuffle.
    """
    settled = is_settled(label, list(classes)).cast("int")
    per_key = df.groupBy(group, key).agg(F.count(F.lit(1)).alias("_n"), F.max(settled).alias("_s"))
    return per_key.groupBy(group).agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_candidates"),
        F.sum("_s").cast("bigint").alias("n_settled"))


def release_class_balance(raw: DataFrame, deliveries: DataFrame, release: str = RELEASE,
                          label: str = LABEL) -> DataFrame:
    """Rows per known release and exact disposition; a release that delivered
    nothing gets one row with a NULL disposition and 0 rows.  Rows naming an
    unknown release are left out.

    The catalogue is aggregated first (a few rows per release), then joined
    to the release list.
    """
    counts = raw.groupBy(release, label).agg(F.count(F.lit(1)).alias("n_rows"))
    releases = deliveries.select("delivname", "released")
    joined = releases.join(counts, releases["delivname"] == counts[release], "left")
    return joined.select("delivname", "released", F.col(label),
                         F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))


def missing_by_group(df: DataFrame, columns: list[str], group: str) -> DataFrame:
    """Per column and ``group`` value: ``n_rows``, ``n_missing`` (NULL, or NaN in
    floating columns) and ``missing_share``.  One aggregate over all columns,
    pre-aggregated per task, then one row per (column, group)."""
    def missing(c: str) -> Column:
        col = F.col(f"`{c}`")
        if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            return col.isNull() | F.isnan(col)
        return col.isNull()
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"),
                                *[F.count_if(missing(c)).alias(f"m{i}") for i, c in enumerate(columns)])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("n_missing"))
                                for i, c in enumerate(columns)]))
    return agg.select(group, F.col("_n").alias("n_rows"), cells.alias("c")).select(
        F.col("c.column_name").alias("column_name"), group, "n_rows", F.col("c.n_missing").alias("n_missing"),
        (F.col("c.n_missing") / F.col("n_rows")).alias("missing_share"))


def release_summary(raw: DataFrame, deliveries: DataFrame, current: DataFrame, release: str = RELEASE,
                    key: str = KEY, label: str = LABEL, classes: Iterable[str] = SETTLED_CLASSES) -> DataFrame:
    """Per known release: rows delivered, distinct candidates, repeated rows,
    settled rows, and candidates whose current version comes from it.

    ``current`` is one row per candidate (its current version).  Repeats
    count rows beyond one per (release, candidate), which are copies.
    """
    settled = is_settled(label, list(classes))
    per_key = raw.groupBy(release, key).agg(F.count(F.lit(1)).alias("_n"), F.count_if(settled).alias("_s"))
    delivered = per_key.groupBy(release).agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_candidates"),
        F.sum("_s").cast("bigint").alias("n_settled_rows"))
    latest = current.groupBy(release).agg(F.count(F.lit(1)).alias("n_current"))
    releases = deliveries.select("delivname", "released")
    joined = (releases.join(delivered, releases["delivname"] == delivered[release], "left").drop(release)
              .join(latest, F.col("delivname") == latest[release], "left").drop(release))
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "delivname", "released",
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce("n_candidates", zero).alias("n_candidates"),
        (F.coalesce("n_rows", zero) - F.coalesce("n_candidates", zero)).alias("n_repeated_rows"),
        F.coalesce("n_settled_rows", zero).alias("n_settled_rows"),
        F.coalesce(F.col("n_current").cast("bigint"), zero).alias("n_current"))


def feature_moments_by_group(df: DataFrame, columns: list[str], group: str) -> DataFrame:
    """Per ``group`` value and column: ``n_values`` (non-missing), ``mean`` and
    ``stddev`` (sample), NULL and NaN left out.  One aggregate over all
    columns, pre-aggregated per task, then one row per (group, column)."""
    def present(c: str) -> Column:
        col = F.col(f"`{c}`").cast("double")
        return F.when(~F.isnan(col), col)
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(present(c)).alias(f"n{i}"), F.avg(present(c)).alias(f"m{i}"),
                 F.stddev_samp(present(c)).alias(f"s{i}")]
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_values"), F.col(f"m{i}").alias("mean"),
                 F.col(f"s{i}").alias("stddev"))
        for i, c in enumerate(columns)]))
    return df.groupBy(group).agg(*aggs).select(group, cells.alias("c")).select(group, "c.*")
