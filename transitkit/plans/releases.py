"""What each release of the catalogue changes.

Both jobs take releases one by one.  They keep what later ones are compared with,
so that earlier releases aren't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitkit.operators.cleaning import CATALOGUE_DROP, cleaned_feature_columns
from transitkit.operators.distributions import shifts, summarise
from transitkit.operators.joins import with_release_dates
from transitkit.plans.refresh import merge_batch, read_changes
from transitkit.session import run_folder
from transitkit.sources.tables import CATALOGUE, CATALOGUE_COLUMNS, DELIVERIES, KEY, LABEL, RELEASE, UPDATED, read_table

_NAMES = [name for name, _ in CATALOGUE_COLUMNS]
MEASUREMENTS = [c for c in _NAMES[_NAMES.index("koi_score"):_NAMES.index("dec") + 1] if c not in CATALOGUE_DROP]


def store_summaries(rows: DataFrame, summaries: str) -> None:
    """Summarise the whole releases in ``rows`` into the folder ``summaries``,
    replacing only what it holds of these releases."""
    copies_once = rows.select(KEY, RELEASE, *MEASUREMENTS).dropDuplicates([KEY, RELEASE])
    (summarise(copies_once, RELEASE, MEASUREMENTS).write.partitionBy(RELEASE)
     .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(summaries))


def stored_shifts(spark: SparkSession, summaries: str, deliveries: DataFrame) -> DataFrame:
    """Each summarised release against the one before, per feature."""
    stored = spark.read.schema(f"feature string, n_values bigint, summary binary, {RELEASE} string").parquet(summaries)
    found = shifts(with_release_dates(stored, deliveries), RELEASE, "released")
    return found.withColumnsRenamed({RELEASE: "delivname", "previous": "previous_delivname"}) \
        .select("delivname", "feature", "previous_delivname", "n_values", "n_previous", "gap")


def feature_distribution_shift(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How far each release's measurements lie from the previous release's, as the
    greatest difference of their distribution functions (within 0.005).  A jump
    points to changed processing, to be looked at before retraining."""
    summaries = f"{out or run_folder(spark, 'feature_distribution_shift')}/summaries"
    store_summaries(read_table(spark, folder, CATALOGUE), summaries)
    return stored_shifts(spark, summaries, read_table(spark, folder, DELIVERIES))


def cleaned_table_changes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The rows that each release adds to the cleaned table, removes or changes,
    for users who follow the table without reading it again.  With the same
    ``out``, releases merged before are skipped."""
    raw, deliveries = read_table(spark, folder, CATALOGUE), read_table(spark, folder, DELIVERIES)
    columns = cleaned_feature_columns(raw, deliveries)
    table = f"{out or run_folder(spark, 'cleaned_table_changes')}/table"
    narrow = raw.select(KEY, RELEASE, UPDATED, LABEL, *columns)
    releases = with_release_dates(raw.select(RELEASE).distinct(), deliveries).orderBy("released", RELEASE)
    for release in [r[RELEASE] for r in releases.collect()]:
        merge_batch(spark, narrow.where(narrow[RELEASE] == release), release, deliveries, table, columns, feed=True)
    return read_changes(spark, table).withColumnRenamed("batch_id", "delivname")


# DuckDB SQL for the exact gaps, which the summaries come near; tests compare.
EXACT_DISTRIBUTION_SHIFT_SQL = f"""
WITH r AS (SELECT koi_tce_delivname AS d, row_number() OVER (ORDER BY min(released), d) AS k
  FROM koi_cumulative LEFT JOIN koi_deliveries ON delivname = koi_tce_delivname GROUP BY d),
u AS (SELECT DISTINCT ON (rowid, koi_tce_delivname) koi_tce_delivname AS d, {", ".join(f"{c}::DOUBLE AS {c}" for c in MEASUREMENTS)} FROM koi_cumulative),
v AS (SELECT k, feature, x FROM (UNPIVOT u ON {", ".join(MEASUREMENTS)} INTO NAME feature VALUE x) JOIN r USING (d) WHERE NOT isnan(x)),
n AS (SELECT k, f.feature, count(x) AS n FROM r CROSS JOIN (SELECT unnest({MEASUREMENTS}) AS feature) f LEFT JOIN v USING (k, feature) GROUP BY ALL),
p AS (SELECT k, feature, x, 1 AS here, 0 AS before FROM v UNION ALL SELECT k + 1, feature, x, 0, 1 FROM v),
c AS (SELECT k, feature, sum(here) OVER w AS here, sum(before) OVER w AS before FROM p WINDOW w AS (PARTITION BY k, feature ORDER BY x)),
g AS (SELECT c.k, c.feature, max(abs(here / a.n - before / b.n)) AS gap
  FROM c JOIN n a ON a.k = c.k AND a.feature = c.feature AND a.n > 0 JOIN n b ON b.k = c.k - 1 AND b.feature = c.feature AND b.n > 0 GROUP BY ALL)
SELECT r.d, a.feature, q.d, a.n, b.n, gap
FROM n a JOIN r USING (k) JOIN n b ON b.k = a.k - 1 AND b.feature = a.feature JOIN r q ON q.k = b.k LEFT JOIN g ON g.k = a.k AND g.feature = a.feature"""
