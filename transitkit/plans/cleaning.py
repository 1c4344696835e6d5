"""The catalogue-cleaning job and the feature reports built on its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitkit.operators import cleaning, features, profiling
from transitkit.plans import catalogue as _catalogue_sql
from transitkit.plans.sqlbuild import filled as _filled
from transitkit.session import run_folder
from transitkit.sources.files import read_csv, write_csv
from transitkit.sources.tables import CATALOGUE, DELIVERIES, KEY, LABEL, read_table


def cleaned_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned, labelled feature table of settled candidates (not written)."""
    return cleaning.clean_catalogue(read_table(spark, folder, CATALOGUE), read_table(spark, folder, DELIVERIES))


def cleaning_job(spark: SparkSession, raw_path: str, deliveries_path: str, out: str,
                 single_file: bool = False) -> DataFrame:
    """Clean the raw catalogue at ``raw_path`` and write it as CSV with a header.

    Also writes the raw table's shape to ``out/shape`` and its class counts
    to ``out/class_counts``.  Every output replaces what was there, so a rerun
    after a stop gives the same result.  Returns the cleaned table read back
    from ``out/cleaned`` with the schema it was written with.
    """
    raw = spark.read.parquet(raw_path)
    deliveries = spark.read.parquet(deliveries_path)
    profiling.table_shape(raw).write.mode("overwrite").parquet(f"{out}/shape")
    profiling.value_counts(raw, LABEL).write.mode("overwrite").parquet(f"{out}/class_counts")
    cleaned = cleaning.clean_catalogue(raw, deliveries)
    write_csv(cleaned, f"{out}/cleaned", single_file=single_file)
    return read_csv(spark, f"{out}/cleaned", schema=cleaned.schema)


def catalogue_cleaning_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """:func:`cleaning_job` over the catalogue of a table folder."""
    out = out or run_folder(spark, "catalogue_cleaning_job")
    return cleaning_job(spark, f"{folder}/{CATALOGUE}.parquet", f"{folder}/{DELIVERIES}.parquet", out)


def cleaned_csv_write(spark: SparkSession, folder: str, out: str | None = None,
                      single_file: bool = False) -> DataFrame:
    """Write the cleaned table as a CSV folder (one data file on request),
    twice, to show the write replaces earlier output, and read it back."""
    out = out or run_folder(spark, "cleaned_csv_write")
    cleaned = cleaned_catalogue(spark, folder)
    stored = f"{out}/_cleaned_parquet"
    cleaned.write.mode("overwrite").parquet(stored)
    cleaned = spark.read.parquet(stored)
    write_csv(cleaned, f"{out}/csv", single_file=single_file)
    write_csv(cleaned, f"{out}/csv", single_file=single_file)
    return read_csv(spark, f"{out}/csv", schema=cleaned.schema)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """``rowid, koi_disposition, features``: the model's inputs as one array
    of doubles per cleaned row, in table order."""
    cleaned = cleaned_catalogue(spark, folder)
    return features.assemble_features(cleaned, features.feature_columns(cleaned, (KEY, LABEL)))


def collinear_feature_groups(spark: SparkSession, folder: str, least: float = 0.9) -> DataFrame:
    """Features that say nearly the same.  An L1 fit keeps any one of a group, so
    its coefficients should be read by group."""
    cleaned = cleaned_catalogue(spark, folder)
    return features.collinear_groups(cleaned, features.feature_columns(cleaned, (KEY, LABEL)), least)


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    """The class mapping fitted on all cleaned rows: ``koi_disposition, n_rows, label``."""
    return features.label_index(cleaned_catalogue(spark, folder).select(LABEL), LABEL)


def keyed_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """``rowid, bucket, part, inner`` for every cleaned row."""
    keys = cleaned_catalogue(spark, folder).select(KEY)
    return features.keyed_split(keys, KEY).select(KEY, "bucket", "part", "inner")


# Reference SQL (DuckDB) stating what each report returns; tests compare.
# The kept measurement columns are named here; the job finds them from the
# data (constant columns among current settled rows are dropped).
KEPT_COLUMNS_ON_GIVEN_TABLES = (
    ("koi_score", "double"), ("koi_period", "double"), ("koi_period_err1", "double"),
    ("koi_period_err2", "double"), ("koi_time0bk", "double"), ("koi_impact", "double"),
    ("koi_impact_err1", "double"), ("koi_impact_err2", "double"), ("koi_duration", "double"),
    ("koi_duration_err1", "double"), ("koi_duration_err2", "double"), ("koi_depth", "double"),
    ("koi_ror", "double"), ("koi_ror_err1", "double"), ("koi_ror_err2", "double"), ("koi_prad", "double"),
    ("koi_teq", "bigint"), ("koi_insol", "double"), ("koi_model_snr", "double"), ("koi_tce_plnt_num", "int"),
    ("koi_steff", "bigint"), ("koi_slogg", "double"), ("koi_srad", "double"), ("koi_kepmag", "double"),
    ("ra", "double"), ("dec", "double"),
)
_CURRENT_SETTLED = f"""
SELECT * FROM ({_catalogue_sql.LATEST_CANDIDATE_VERSIONS_SQL})
WHERE koi_disposition IN ('CONFIRMED', 'FALSE POSITIVE')"""
CLEANED_CATALOGUE_SQL = f"""
SELECT *, koi_ror + koi_ror_err2 AS koi_ror_min, koi_ror + koi_ror_err1 AS koi_ror_max FROM (
  SELECT rowid, {', '.join(_filled(c, k) for c, k in KEPT_COLUMNS_ON_GIVEN_TABLES)}, koi_disposition
  FROM ({_CURRENT_SETTLED}))"""
LABEL_INDEX_SQL = f"""
SELECT koi_disposition, n_rows,
       (row_number() OVER (ORDER BY n_rows DESC, koi_disposition ASC) - 1)::DOUBLE AS label
FROM (SELECT koi_disposition, count(*)::BIGINT AS n_rows FROM ({_CURRENT_SETTLED}) GROUP BY koi_disposition)"""
_BUCKET = "('0x' || substr(md5('{seed}:' || rowid::VARCHAR), 1, 8))::BIGINT % 10000"
KEYED_TRAIN_TEST_SPLIT_SQL = f"""
SELECT rowid, {_BUCKET.format(seed=5043)} AS bucket,
       CASE WHEN {_BUCKET.format(seed=5043)} < 9000 THEN 'train' ELSE 'test' END AS part,
       CASE WHEN {_BUCKET.format(seed=5043)} >= 9000 THEN NULL
            WHEN {_BUCKET.format(seed=5044)} < 7000 THEN 'fit' ELSE 'validate' END AS inner
FROM ({_CURRENT_SETTLED})"""
ASSEMBLE_FEATURES_SQL = f"""
SELECT rowid, koi_disposition,
       [{', '.join(f'{c}::DOUBLE' for c, _ in KEPT_COLUMNS_ON_GIVEN_TABLES)}, koi_ror_min, koi_ror_max] AS features
FROM ({CLEANED_CATALOGUE_SQL})"""

FEATURE_MISSING_RATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, koi_disposition, count(*)::BIGINT AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if k == 'double' else ''})::BIGINT AS n_missing, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if k == 'double' else ''}) / count(*) AS missing_share "
    f"FROM ({_CURRENT_SETTLED}) GROUP BY koi_disposition"
    for c, k in KEPT_COLUMNS_ON_GIVEN_TABLES)

def _present(c: str, kind: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END" if kind == "double" else f"{c}::DOUBLE"


FEATURE_DRIFT_BY_RELEASE_SQL = "\nUNION ALL\n".join(
    f"SELECT koi_tce_delivname, '{c}' AS column_name, count({_present(c, k)})::BIGINT AS n_values, "
    f"avg({_present(c, k)}) AS mean, stddev_samp({_present(c, k)}) AS stddev "
    f"FROM koi_cumulative WHERE koi_disposition IN ('CONFIRMED', 'FALSE POSITIVE') GROUP BY koi_tce_delivname"
    for c, k in KEPT_COLUMNS_ON_GIVEN_TABLES)

REFERENCE_SQL = {
    "feature_drift_by_release": FEATURE_DRIFT_BY_RELEASE_SQL,
    "feature_missing_rates": FEATURE_MISSING_RATES_SQL,
    "catalogue_cleaning_job": CLEANED_CATALOGUE_SQL,
    "cleaned_csv_write": CLEANED_CATALOGUE_SQL,
    "incremental_catalogue_refresh": CLEANED_CATALOGUE_SQL,
    "streaming_catalogue_cleaning": CLEANED_CATALOGUE_SQL,
    "label_index": LABEL_INDEX_SQL,
    "keyed_train_test_split": KEYED_TRAIN_TEST_SPLIT_SQL,
    "assemble_features": ASSEMBLE_FEATURES_SQL,
}
