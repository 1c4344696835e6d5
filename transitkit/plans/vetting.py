"""Reports on how candidates are vetted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitkit.operators.versions import waiting_curve
from transitkit.sources.tables import CATALOGUE, DELIVERIES, OPEN_CLASS, SETTLED_CLASSES, read_table


def vetting_time_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The share of open candidates that still wait to be settled after so many
    days.  Candidates that wait to this day count as long as they have waited."""
    return waiting_curve(read_table(spark, folder, CATALOGUE), read_table(spark, folder, DELIVERIES), OPEN_CLASS, SETTLED_CLASSES)


# Reference SQL (DuckDB) stating what each report returns; tests compare.
VETTING_TIME_CURVE_SQL = """
WITH v AS (
  SELECT rowid, updated_at, koi_disposition AS d, row_number() OVER (PARTITION BY rowid ORDER BY updated_at, released NULLS FIRST) AS place
  FROM (SELECT DISTINCT rowid, updated_at, koi_disposition, koi_tce_delivname FROM koi_cumulative)
  LEFT JOIN koi_deliveries ON delivname = koi_tce_delivname),
c AS (
  SELECT rowid, min(updated_at) FILTER (WHERE place = 1) AS opened, min(updated_at) FILTER (WHERE d IN ('CONFIRMED', 'FALSE POSITIVE')) AS settled
  FROM v GROUP BY rowid HAVING max(d) FILTER (WHERE place = 1) = 'CANDIDATE'),
w AS (
  SELECT settled IS NOT NULL AS done,
         floor(epoch(coalesce(settled, (SELECT max(updated_at) FROM koi_cumulative)) - opened) / 86400)::BIGINT AS days FROM c),
n AS (SELECT days, (SELECT count(*) FROM w x WHERE x.days >= w.days) AS n_waiting, count(*) FILTER (WHERE done) AS n_settled FROM w GROUP BY days)
SELECT days, n_waiting, n_settled,
       (SELECT product(1 - m.n_settled / m.n_waiting) FROM n m WHERE m.days <= n.days) AS share_waiting
FROM n WHERE n_settled > 0"""

REFERENCE_SQL = {
    "vetting_time_curve": VETTING_TIME_CURVE_SQL,
}
