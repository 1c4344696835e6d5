"""Reports over the raw catalogue: shape, class balance, projections, filters,
profiles, duplicates and versions.  Each function reads the tables it needs
from ``folder`` and returns a DataFrame; none writes unless it says so."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitkit.operators import cleaning, profiling, projection, quarantine as checks, versions
from transitkit.operators.filtering import filter_classes
from transitkit.operators.joins import join_labels, split_features_labels
from transitkit.plans.sqlbuild import filled as _filled, quoted as _quoted
from transitkit.session import run_folder, store
from transitkit.sources.tables import (
    CATALOGUE, CATALOGUE_COLUMNS as _COLUMNS, DELIVERIES, KEY, LABEL, RELEASE, SETTLED_CLASSES, read_table,
)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATALOGUE)


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DELIVERIES)


def catalogue_parquet_read(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue exactly as stored: every row, stored columns and types."""
    return _raw(spark, folder)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of the raw catalogue."""
    return profiling.table_shape(_raw(spark, folder))


def disposition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per exact disposition value (NULL its own group), every version and repeat counted."""
    return profiling.value_counts(_raw(spark, folder), LABEL)


def label_table(spark: SparkSession, folder: str) -> DataFrame:
    """Key and label of every raw row, as stored."""
    return projection.select_columns(_raw(spark, folder), [KEY, LABEL])


def column_slice(spark: SparkSession, folder: str, start: int = 10, stop: int = 20) -> DataFrame:
    """The columns at zero-based positions [start, stop), for a first look."""
    return projection.select_column_range(_raw(spark, folder), start, stop)


def drop_named_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue without identifier, provenance and label-leaking columns."""
    return projection.drop_columns(_raw(spark, folder), cleaning.CATALOGUE_DROP)


def settled_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows labelled exactly CONFIRMED or FALSE POSITIVE, all columns."""
    return filter_classes(_raw(spark, folder), LABEL, SETTLED_CLASSES)


def fill_missing_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with numeric NULL and NaN as 0 (key excepted); text untouched."""
    return cleaning.fill_missing(_raw(spark, folder), 0, exclude=(KEY,))


def radius_ratio_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Lower and upper radius-ratio bounds of every raw row, without filling."""
    raw = _raw(spark, folder).select(KEY, RELEASE, cleaning.RATIO, cleaning.RATIO_UPPER_ERR, cleaning.RATIO_LOWER_ERR)
    return cleaning.add_radius_bounds(raw).select(KEY, RELEASE, cleaning.RATIO, cleaning.RATIO_MIN, cleaning.RATIO_MAX)


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` raw rows by key and release: a well-defined first page."""
    return _raw(spark, folder).orderBy(F.col(KEY).asc(), F.col(RELEASE).asc()).limit(n)


def eccen_error_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per eccentricity-error value among settled raw rows: a column
    inspected before it is dropped."""
    return profiling.value_counts(settled_candidates(spark, folder), "koi_eccen_err1")


def host_star_candidate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per host star: raw rows, distinct candidates and settled candidates."""
    return profiling.group_key_counts(_raw(spark, folder), "kepid", KEY, LABEL, SETTLED_CLASSES)


def class_balance_by_release(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per known release and disposition, empty releases included."""
    return profiling.release_class_balance(_raw(spark, folder), _deliveries(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, exact distinct count and NULL count of every catalogue column."""
    return profiling.column_profile(_raw(spark, folder))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counts of every column, exact for 0 and 1."""
    return profiling.approx_column_profile(_raw(spark, folder))


def constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns with at most one distinct non-NULL value among settled raw rows."""
    return cleaning.constant_columns(settled_candidates(spark, folder))


def duplicate_rowid_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by several raw rows, with versions and exact repeats."""
    return profiling.duplicate_key_report(_raw(spark, folder), KEY, RELEASE, identity=(KEY, RELEASE))


def join_features_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Feature columns and label column joined back on the key: k² rows per
    key held by k rows, as the plain equi-join gives."""
    features, labels = split_features_labels(_raw(spark, folder), KEY, LABEL)
    return join_labels(features, labels, KEY)


def latest_candidate_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per candidate, all stored columns."""
    return versions.latest_versions(_raw(spark, folder), _deliveries(spark, folder))


def release_disposition_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates whose disposition differs between first and latest version."""
    return versions.disposition_changes(_raw(spark, folder), _deliveries(spark, folder))


def settled_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates per settled class, each counted once at its latest version."""
    latest = versions.latest_versions(_raw(spark, folder).select(KEY, LABEL, RELEASE, "updated_at"),
                                      _deliveries(spark, folder))
    settled = filter_classes(latest, LABEL, SETTLED_CLASSES)
    return settled.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n_candidates"))


def feature_missing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per kept measurement column and settled class, how many current rows
    were missing (NULL or NaN) before cleaning fills them with 0: the share
    of each feature the fill invents."""
    narrowed = store(cleaning.current_features(_raw(spark, folder), _deliveries(spark, folder)), "settled_candidates")
    return profiling.missing_by_group(narrowed, cleaning.kept_columns(narrowed), LABEL)


def release_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per known release: rows, candidates, repeated rows, settled rows and
    candidates whose current version it holds (empty releases included)."""
    raw = _raw(spark, folder).select(KEY, LABEL, RELEASE, "updated_at")
    deliveries = _deliveries(spark, folder)
    current = versions.latest_versions(raw, deliveries).select(KEY, RELEASE)
    return profiling.release_summary(raw, deliveries, current)


def candidate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct version of every candidate in order, with the previous
    disposition and whether it changed: the audit trail reviewers follow."""
    return versions.version_history(_raw(spark, folder), _deliveries(spark, folder))


def feature_drift_by_release(spark: SparkSession, folder: str) -> DataFrame:
    """Per release and kept measurement column, over the settled rows that
    release delivered: values present, their mean and standard deviation.
    A shift between releases flags processing changes before retraining."""
    raw = _raw(spark, folder)
    deliveries = _deliveries(spark, folder)
    columns = cleaning.cleaned_feature_columns(raw, deliveries)
    settled = filter_classes(raw.select(RELEASE, LABEL, *columns), LABEL, SETTLED_CLASSES)
    return profiling.feature_moments_by_group(settled, columns, RELEASE)


def stellar_parameter_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per host star: current candidates, how many lack stellar values
    (temperature, gravity or radius) and how many lack a magnitude, to pick
    stars for follow-up observation.  Candidates are reduced to their current
    version first; both aggregates pre-aggregate per task, so the star
    holding most candidates is no single hot task."""
    stellar = ("koi_steff", "koi_slogg", "koi_srad")
    raw = _raw(spark, folder).select(KEY, "kepid", *stellar, "koi_kepmag", RELEASE, "updated_at")
    current = versions.latest_versions(raw, _deliveries(spark, folder))
    lacks_stellar = F.greatest(*[F.col(c).isNull() for c in stellar])
    return current.groupBy("kepid").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.count_if(lacks_stellar).alias("n_missing_stellar"),
        F.count_if(F.col("koi_kepmag").isNull() | F.isnan("koi_kepmag")).alias("n_missing_magnitude"))


def vetting_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per release where candidates first became settled: how many, and the
    average and longest wait in days since each one's first delivery."""
    raw = _raw(spark, folder).select(KEY, LABEL, RELEASE, "updated_at")
    return versions.settle_lag(raw, _deliveries(spark, folder), SETTLED_CLASSES)


def catalogue_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Raw rows the cleaning job cannot label or bound correctly, one row per
    failed check.  Writes the quarantined rows to ``out/rows`` and the count
    per reason to ``out/reasons`` (replacing earlier output) and returns the
    rows as written."""
    out = out or run_folder(spark, "catalogue_quarantine")
    rows = checks.quarantine(_raw(spark, folder), identity=(KEY, RELEASE))
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    checks.reason_counts(written).write.mode("overwrite").parquet(f"{out}/reasons")
    return written


# Reference SQL (DuckDB) stating what each report returns; tests compare.

_SETTLED = f"koi_disposition IN ({_quoted(SETTLED_CLASSES)})"
_PRESENT_DROPS = [c for c, _ in _COLUMNS if c in set(cleaning.CATALOGUE_DROP)]

CATALOGUE_ROWS_SQL = "SELECT * FROM koi_cumulative"
TABLE_SHAPE_SQL = """
SELECT count(*)::BIGINT AS n_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'koi_cumulative')::BIGINT AS n_columns
FROM koi_cumulative"""
DISPOSITION_COUNTS_SQL = "SELECT koi_disposition, count(*)::BIGINT AS n_rows FROM koi_cumulative GROUP BY koi_disposition"
LABEL_TABLE_SQL = "SELECT rowid, koi_disposition FROM koi_cumulative"
COLUMN_SLICE_SQL = "SELECT " + ", ".join(c for c, _ in _COLUMNS[10:20]) + " FROM koi_cumulative"
DROP_NAMED_COLUMNS_SQL = f"SELECT * EXCLUDE ({', '.join(_PRESENT_DROPS)}) FROM koi_cumulative"
SETTLED_CANDIDATES_SQL = f"SELECT * FROM koi_cumulative WHERE {_SETTLED}"
FILL_MISSING_NUMERIC_SQL = ("SELECT " + ", ".join("rowid" if c == KEY else _filled(c, k) for c, k in _COLUMNS)
                            + " FROM koi_cumulative")
RADIUS_RATIO_BOUNDS_SQL = """
SELECT rowid, koi_tce_delivname, koi_ror, koi_ror + koi_ror_err2 AS koi_ror_min, koi_ror + koi_ror_err1 AS koi_ror_max
FROM koi_cumulative"""
PREVIEW_ROWS_SQL = "SELECT * FROM koi_cumulative ORDER BY rowid, koi_tce_delivname LIMIT 20"
ECCEN_ERROR_VALUE_COUNTS_SQL = f"""
SELECT koi_eccen_err1, count(*)::BIGINT AS n_rows FROM koi_cumulative WHERE {_SETTLED} GROUP BY koi_eccen_err1"""
HOST_STAR_CANDIDATE_COUNTS_SQL = f"""
SELECT kepid, count(*)::BIGINT AS n_rows, count(DISTINCT rowid)::BIGINT AS n_candidates,
       count(DISTINCT rowid) FILTER (WHERE {_SETTLED})::BIGINT AS n_settled
FROM koi_cumulative GROUP BY kepid"""
CLASS_BALANCE_BY_RELEASE_SQL = """
SELECT d.delivname, d.released, c.koi_disposition, coalesce(c.n_rows, 0)::BIGINT AS n_rows
FROM koi_deliveries d
LEFT JOIN (SELECT koi_tce_delivname, koi_disposition, count(*) AS n_rows
           FROM koi_cumulative GROUP BY koi_tce_delivname, koi_disposition) c
  ON c.koi_tce_delivname = d.delivname"""
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{k}' AS data_type, count(DISTINCT {c})::BIGINT AS n_distinct, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null FROM koi_cumulative" for c, k in _COLUMNS)
CONSTANT_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c})::BIGINT AS n_distinct FROM koi_cumulative "
    f"WHERE {_SETTLED} HAVING count(DISTINCT {c}) <= 1" for c, _ in _COLUMNS)
DUPLICATE_ROWID_REPORT_SQL = """
WITH whole AS (SELECT *, count(*) AS copies FROM koi_cumulative GROUP BY ALL)
SELECT rowid, sum(copies)::BIGINT AS n_rows, count(DISTINCT koi_tce_delivname)::BIGINT AS n_versions,
       (sum(copies) - count(*))::BIGINT AS n_repeats, (sum(copies) * sum(copies))::BIGINT AS join_rows
FROM whole GROUP BY rowid HAVING sum(copies) > 1"""
JOIN_FEATURES_LABELS_SQL = """
SELECT f.* EXCLUDE (koi_disposition), l.koi_disposition
FROM koi_cumulative f JOIN (SELECT rowid, koi_disposition FROM koi_cumulative) l USING (rowid)"""
LATEST_CANDIDATE_VERSIONS_SQL = """
SELECT * EXCLUDE (_released, _rn) FROM (
  SELECT k.*, d.released AS _released,
         row_number() OVER (PARTITION BY k.rowid ORDER BY k.updated_at DESC, d.released DESC NULLS LAST) AS _rn
  FROM koi_cumulative k LEFT JOIN koi_deliveries d ON d.delivname = k.koi_tce_delivname)
WHERE _rn = 1"""
RELEASE_DISPOSITION_CHANGES_SQL = """
WITH v AS (
  SELECT k.rowid, k.koi_disposition, k.koi_tce_delivname,
         row_number() OVER (PARTITION BY k.rowid ORDER BY k.updated_at, d.released NULLS FIRST) AS a,
         row_number() OVER (PARTITION BY k.rowid ORDER BY k.updated_at DESC, d.released DESC NULLS LAST) AS z
  FROM koi_cumulative k LEFT JOIN koi_deliveries d ON d.delivname = k.koi_tce_delivname)
SELECT f.rowid, f.koi_disposition AS first_disposition, f.koi_tce_delivname AS first_release,
       l.koi_disposition AS latest_disposition, l.koi_tce_delivname AS latest_release
FROM v f JOIN v l ON f.rowid = l.rowid AND f.a = 1 AND l.z = 1
WHERE f.koi_disposition IS DISTINCT FROM l.koi_disposition"""
SETTLED_CLASS_COUNTS_SQL = f"""
SELECT koi_disposition, count(*)::BIGINT AS n_candidates
FROM ({LATEST_CANDIDATE_VERSIONS_SQL}) WHERE {_SETTLED} GROUP BY koi_disposition"""
CATALOGUE_QUARANTINE_SQL = f"""
SELECT rowid, koi_tce_delivname, 'label_null' AS reason, koi_disposition AS raw_disposition
FROM koi_cumulative WHERE koi_disposition IS NULL
UNION ALL
SELECT rowid, koi_tce_delivname, 'label_unknown', koi_disposition FROM koi_cumulative
WHERE koi_disposition IS NOT NULL AND koi_disposition NOT IN ({_quoted(('CONFIRMED', 'FALSE POSITIVE', 'CANDIDATE', 'NOT DISPOSITIONED'))})
UNION ALL
SELECT rowid, koi_tce_delivname, 'lower_error_positive', koi_disposition FROM koi_cumulative WHERE koi_ror_err2 > 0
UNION ALL
SELECT g.rowid, g.koi_tce_delivname, 'repeated_row', g.koi_disposition
FROM (SELECT *, count(*) AS _copies FROM koi_cumulative GROUP BY ALL) g, range(g._copies - 1)"""

RELEASE_SUMMARY_SQL = f"""
WITH per AS (
  SELECT koi_tce_delivname, count(*) AS n_rows, count(DISTINCT rowid) AS n_candidates,
         count(*) FILTER (WHERE {_SETTLED}) AS n_settled_rows
  FROM koi_cumulative GROUP BY koi_tce_delivname),
cur AS (SELECT koi_tce_delivname, count(*) AS n_current FROM ({LATEST_CANDIDATE_VERSIONS_SQL}) GROUP BY 1)
SELECT d.delivname, d.released, coalesce(p.n_rows, 0)::BIGINT AS n_rows,
       coalesce(p.n_candidates, 0)::BIGINT AS n_candidates,
       (coalesce(p.n_rows, 0) - coalesce(p.n_candidates, 0))::BIGINT AS n_repeated_rows,
       coalesce(p.n_settled_rows, 0)::BIGINT AS n_settled_rows, coalesce(c.n_current, 0)::BIGINT AS n_current
FROM koi_deliveries d
LEFT JOIN per p ON p.koi_tce_delivname = d.delivname
LEFT JOIN cur c ON c.koi_tce_delivname = d.delivname"""

VETTING_LAG_REPORT_SQL = f"""
WITH v AS (
  SELECT k.rowid, k.updated_at, k.koi_tce_delivname, ({_SETTLED}) AS settled,
         row_number() OVER (PARTITION BY k.rowid ORDER BY k.updated_at, d.released NULLS FIRST,
                                                          k.koi_tce_delivname) AS a
  FROM koi_cumulative k LEFT JOIN koi_deliveries d ON d.delivname = k.koi_tce_delivname),
s AS (
  SELECT *, row_number() OVER (PARTITION BY rowid ORDER BY updated_at, d_rel NULLS FIRST, koi_tce_delivname) AS b
  FROM (SELECT v.*, d.released AS d_rel FROM v LEFT JOIN koi_deliveries d ON d.delivname = v.koi_tce_delivname)
  WHERE settled)
SELECT s.koi_tce_delivname AS release, count(*)::BIGINT AS n_candidates,
       avg(datediff('day', f.updated_at::DATE, s.updated_at::DATE)) AS avg_lag_days,
       max(datediff('day', f.updated_at::DATE, s.updated_at::DATE))::INTEGER AS max_lag_days
FROM s JOIN v f ON f.rowid = s.rowid AND f.a = 1
WHERE s.b = 1
GROUP BY s.koi_tce_delivname"""

CANDIDATE_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT k.rowid, k.koi_tce_delivname, d.released, k.updated_at, k.koi_disposition
  FROM koi_cumulative k LEFT JOIN koi_deliveries d ON d.delivname = k.koi_tce_delivname)
SELECT rowid, (row_number() OVER w)::INTEGER AS version, koi_tce_delivname, released, updated_at, koi_disposition,
       lag(koi_disposition) OVER w AS previous_disposition,
       (row_number() OVER w > 1 AND koi_disposition IS DISTINCT FROM lag(koi_disposition) OVER w) AS changed
FROM v
WINDOW w AS (PARTITION BY rowid ORDER BY updated_at, released NULLS FIRST, koi_tce_delivname)"""

STELLAR_PARAMETER_GAPS_SQL = f"""
SELECT kepid, count(*)::BIGINT AS n_candidates,
       count(*) FILTER (WHERE koi_steff IS NULL OR koi_slogg IS NULL OR koi_srad IS NULL)::BIGINT AS n_missing_stellar,
       count(*) FILTER (WHERE koi_kepmag IS NULL OR isnan(koi_kepmag))::BIGINT AS n_missing_magnitude
FROM ({LATEST_CANDIDATE_VERSIONS_SQL}) GROUP BY kepid"""

REFERENCE_SQL = {
    "stellar_parameter_gaps": STELLAR_PARAMETER_GAPS_SQL,
    "candidate_history": CANDIDATE_HISTORY_SQL,
    "vetting_lag_report": VETTING_LAG_REPORT_SQL,
    "release_summary": RELEASE_SUMMARY_SQL,
    "catalogue_parquet_read": CATALOGUE_ROWS_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "disposition_counts": DISPOSITION_COUNTS_SQL,
    "label_table": LABEL_TABLE_SQL,
    "column_slice": COLUMN_SLICE_SQL,
    "drop_named_columns": DROP_NAMED_COLUMNS_SQL,
    "settled_candidates": SETTLED_CANDIDATES_SQL,
    "fill_missing_numeric": FILL_MISSING_NUMERIC_SQL,
    "radius_ratio_bounds": RADIUS_RATIO_BOUNDS_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "eccen_error_value_counts": ECCEN_ERROR_VALUE_COUNTS_SQL,
    "host_star_candidate_counts": HOST_STAR_CANDIDATE_COUNTS_SQL,
    "class_balance_by_release": CLASS_BALANCE_BY_RELEASE_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "constant_columns": CONSTANT_COLUMNS_SQL,
    "duplicate_rowid_report": DUPLICATE_ROWID_REPORT_SQL,
    "join_features_labels": JOIN_FEATURES_LABELS_SQL,
    "latest_candidate_versions": LATEST_CANDIDATE_VERSIONS_SQL,
    "release_disposition_changes": RELEASE_DISPOSITION_CHANGES_SQL,
    "settled_class_counts": SETTLED_CLASS_COUNTS_SQL,
    "catalogue_quarantine": CATALOGUE_QUARANTINE_SQL,
}
