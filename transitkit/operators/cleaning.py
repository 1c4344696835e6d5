"""Cleaning: constant-column pruning, missing-value fill, radius-ratio bounds,
and the whole catalogue-cleaning pipeline built from them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitkit.functions.columns import is_numeric_type, radius_bound, zero_if_missing
from transitkit.operators.filtering import filter_classes
from transitkit.operators.projection import drop_columns
from transitkit.operators.versions import latest_versions
from transitkit.session import store
from transitkit.sources.tables import KEY, LABEL, RELEASE, SETTLED_CLASSES, UPDATED

# Identifier, provenance, date and label-leaking columns removed before
# training, matched by name ignoring case.
CATALOGUE_DROP = (
    "kepid", "kepoi_name", "kepler_name", "koi_pdisposition",
    "koi_fpflag_nt", "koi_fpflag_ss", "koi_fpflag_co", "koi_fpflag_ec",
    "koi_sparprov", "koi_trans_mod", "koi_datalink_dvr", "koi_datalink_dvs",
    "koi_tce_delivname", "koi_parm_prov", "koi_limbdark_mod", "koi_fittype",
    "koi_disp_prov", "koi_comment", "koi_vet_date", "koi_eccen_err1",
    "index", "updated_at",
)

# The radius ratio and its signed errors, and the bounds derived from them.
RATIO, RATIO_UPPER_ERR, RATIO_LOWER_ERR = "koi_ror", "koi_ror_err1", "koi_ror_err2"
RATIO_MIN, RATIO_MAX = "koi_ror_min", "koi_ror_max"


def constant_columns(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Columns with at most one distinct non-NULL value: ``column_name, n_distinct``.

    NULL is not a value, NaN is one value, and 0.0 equals -0.0.  One
    aggregate computes ``min <=> max`` and ``count`` per column: a single
    pass with map-side partial aggregation and no per-column distinct
    (``count_distinct`` over many columns would expand every row once per
    column).
    """
    skip = set(exclude)
    names = [c for c in df.columns if c not in skip]
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, n_distinct bigint")
    aggs = []
    for i, c in enumerate(names):
        col = F.col(f"`{c}`")
        aggs.append(F.min(col).eqNullSafe(F.max(col)).alias(f"k{i}"))
        aggs.append((F.count(col) > 0).alias(f"v{i}"))
    row = df.agg(*aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"k{i}").alias("const"),
                 F.when(F.col(f"v{i}"), 1).otherwise(0).cast("bigint").alias("n_distinct"))
        for i, c in enumerate(names)]))
    return (row.select(cells.alias("c"))
            .where(F.col("c.const"))
            .select("c.column_name", "c.n_distinct"))


def drop_constant_columns(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Drop every column with at most one distinct non-NULL value, except ``keep``.

    This runs one aggregate job while the plan is built, because the output
    schema depends on the data.
    """
    names = [r.column_name for r in constant_columns(df, exclude=keep).collect()]
    return df.drop(*names)


def fill_missing(df: DataFrame, value: int = 0, exclude: Iterable[str] = (KEY,)) -> DataFrame:
    """Replace NULL (and NaN in floating columns) by ``value`` in every numeric
    column except ``exclude``; text, dates and timestamps are untouched.
    Filled columns keep their types.  Applying it twice changes nothing."""
    skip = set(exclude)
    cols = []
    for field in df.schema.fields:
        if field.name not in skip and is_numeric_type(field.dataType):
            cols.append(zero_if_missing(field.name, field.dataType, value))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def add_radius_bounds(df: DataFrame, value: str = RATIO, upper_err: str = RATIO_UPPER_ERR,
                      lower_err: str = RATIO_LOWER_ERR, lower_out: str = RATIO_MIN,
                      upper_out: str = RATIO_MAX) -> DataFrame:
    """Add ``value + lower_err`` and ``value + upper_err`` as lower and upper bounds.

    The lower error is stored negative, so both bounds are sums.  A NULL
    operand gives NULL and NaN gives NaN; fill first to avoid both.
    """
    return df.withColumns({lower_out: radius_bound(value, lower_err),
                           upper_out: radius_bound(value, upper_err)})


def cleaned_rows(settled: DataFrame, columns: Sequence[str], key: str = KEY, label: str = LABEL,
                 carry: Sequence[str] = ()) -> DataFrame:
    """The row-wise part of cleaning, for a fixed column list.

    ``columns`` are the kept measurement columns in table order.  Output:
    key, those columns with numeric NULL and NaN as 0, the label, then the
    lower and upper radius-ratio bounds computed after the fill.  ``carry``
    columns are kept unchanged right after the key.  Being a projection, it
    works the same on batches and on streams.
    """
    types = {f.name: f.dataType for f in settled.schema.fields}
    filled = [zero_if_missing(c, types[c]) if is_numeric_type(types[c]) else F.col(c) for c in columns]
    projected = settled.select(F.col(key), *[F.col(c) for c in carry], *filled, F.col(label))
    return add_radius_bounds(projected)


def feature_candidates(latest: DataFrame, drop: Iterable[str] = CATALOGUE_DROP,
                       key: str = KEY, label: str = LABEL) -> DataFrame:
    """Settled current rows with the named columns dropped."""
    return drop_columns(filter_classes(latest, label, SETTLED_CLASSES), drop)


def current_features(raw: DataFrame, deliveries: DataFrame, drop: Iterable[str] = CATALOGUE_DROP,
                     key: str = KEY, label: str = LABEL) -> DataFrame:
    """:func:`feature_candidates` of the raw catalogue.  Only columns that order
    the versions or stay are read: long comments and paths are not shuffled."""
    needed = {RELEASE, UPDATED}
    narrow = drop_columns(raw, [c for c in drop if c.lower() not in needed])
    return feature_candidates(latest_versions(narrow, deliveries, key), drop, key, label)


def kept_columns(narrowed: DataFrame, key: str = KEY, label: str = LABEL) -> list[str]:
    """The measurement columns that are not constant over ``narrowed``, in table order."""
    constant = {r.column_name for r in constant_columns(narrowed, exclude=(key, label)).collect()}
    return [c for c in narrowed.columns if c not in (key, label) and c not in constant]


def clean_catalogue(raw: DataFrame, deliveries: DataFrame, columns: Sequence[str] | None = None,
                    drop: Iterable[str] = CATALOGUE_DROP, key: str = KEY, label: str = LABEL,
                    materialize: bool = True) -> DataFrame:
    """The cleaned, labelled feature table of settled candidates.

    Steps: reduce to current versions; keep rows labelled exactly CONFIRMED
    or FALSE POSITIVE; drop the named columns; drop columns with at most one
    distinct non-NULL value (unless ``columns`` fixes the list); fill numeric
    NULL and NaN with 0 (key excepted); add ``koi_ror_min`` and
    ``koi_ror_max``.  The key is unique after the first step, so joining the
    label table back on the key only reorders columns and is done as a
    projection.

    With ``materialize`` the settled rows are stored in the shared folder
    before the constant-column pass, so the version reduction runs
    once and the lineage is cut.
    """
    narrowed = current_features(raw, deliveries, drop, key, label)
    if columns is None:
        if materialize:
            narrowed = store(narrowed, "settled_candidates")
        columns = kept_columns(narrowed, key, label)
    return cleaned_rows(narrowed, columns, key, label)


def cleaned_feature_columns(raw: DataFrame, deliveries: DataFrame, drop: Iterable[str] = CATALOGUE_DROP,
                            key: str = KEY, label: str = LABEL) -> list[str]:
    """The measurement columns cleaning keeps over the whole table, for jobs
    that clean batches or streams with a fixed column list."""
    return kept_columns(current_features(raw, deliveries, drop, key, label), key, label)
