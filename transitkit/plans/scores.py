"""Reports that tell how far stored scores can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitkit.operators.asof import latest_before
from transitkit.operators.joins import with_release_dates
from transitkit.operators.metrics import best_first_max
from transitkit.operators.resampling import interval, poisson_limits, resampled_roc_auc
from transitkit.session import store
from transitkit.sources.tables import CATALOGUE, DELIVERIES, KEY, LABEL, OPEN_SCORES, RELEASE, SCORES, UPDATED, read_table


def scores_at_scoring_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored score beside the catalogue version that was current when it
    was made, so that a model isn't judged by what was learned later."""
    columns = ("score_id", KEY, "model_name", "probability", "scored_at")
    tables = [read_table(spark, folder, name).withColumn("source", F.lit(name)) for name in (SCORES, OPEN_SCORES)]
    tables[1] = tables[1].withColumn("model_name", F.lit(None).cast("string"))
    scores = tables[0].select("source", *columns).union(tables[1].select("source", *columns)).dropDuplicates(["source", "score_id"])
    versions = with_release_dates(read_table(spark, folder, CATALOGUE).select(KEY, RELEASE, UPDATED, LABEL), read_table(spark, folder, DELIVERIES)) \
        .select(KEY, F.col(RELEASE).alias("delivname"), F.col(UPDATED).alias("version_updated_at"), LABEL, "released")
    return latest_before(scores, versions, KEY, "scored_at", "version_updated_at", tie="released").drop("released")


def auc_confidence_intervals(spark: SparkSession, folder: str, resamples: int = 100) -> DataFrame:
    """Per stored model: its ROC area and how far it trails the best model, with
    95% intervals from resampled candidates.  A lead whose interval reaches 0
    may be chance."""
    areas = store(resampled_roc_auc(read_table(spark, folder, SCORES), KEY, "raw_margin", ["reg_param", "model_name"], resamples=resamples),
                  "resampled_areas")  # one row per model
    rated = best_first_max(areas.withColumn("auc", F.get("aucs", F.lit(0))), "auc", "reg_param")
    best = F.max(F.when(F.col("best"), F.col("aucs"))).over(Window.partitionBy())
    compared = rated.withColumn("leads", F.zip_with(best, "aucs", lambda a, b: a - b))
    drawn = {c: F.slice(c, 2, resamples) for c in ("aucs", "leads")}
    low, high = interval(drawn["aucs"])
    lead_low, lead_high = interval(drawn["leads"])
    return compared.select("model_name", "reg_param", "auc", low.alias("auc_low"), high.alias("auc_high"),
                           F.get("leads", F.lit(0)).alias("lead"), lead_low.alias("lead_low"), lead_high.alias("lead_high"))


# Reference SQL (DuckDB) stating what each report returns; tests compare.
SCORES_AT_SCORING_TIME_SQL = """
WITH s AS (
  SELECT DISTINCT 'koi_scores' AS source, score_id, rowid, model_name, probability, scored_at FROM koi_scores
  UNION ALL
  SELECT DISTINCT 'koi_open_scores', score_id, rowid, NULL, probability, scored_at FROM koi_open_scores),
v AS (
  SELECT DISTINCT rowid, koi_tce_delivname AS delivname, updated_at, koi_disposition, released
  FROM koi_cumulative LEFT JOIN koi_deliveries ON delivname = koi_tce_delivname),
p AS (
  SELECT s.*, v.delivname, v.updated_at, v.koi_disposition,
         row_number() OVER (PARTITION BY source, score_id ORDER BY v.updated_at DESC NULLS LAST, v.released DESC NULLS LAST) AS place
  FROM s LEFT JOIN v ON v.rowid = s.rowid AND v.updated_at <= s.scored_at)
SELECT source, score_id, rowid, model_name, probability, scored_at, delivname, updated_at, koi_disposition FROM p WHERE place = 1"""

AUC_CONFIDENCE_INTERVALS_SQL = f"""
WITH b AS (SELECT range AS b FROM range(0, 101)),
r AS (SELECT row_number() OVER () AS r, * FROM koi_scores WHERE label IS NOT NULL),
k AS (
  SELECT b, rowid, CASE WHEN b = 0 THEN 1 ELSE len(list_filter([{", ".join(f"{limit:.6f}" for limit in poisson_limits())}],
    lambda x: x <= ('0x' || md5(b || ':' || rowid)[:8])::BIGINT)) END AS k FROM b, (SELECT DISTINCT rowid FROM r)),
g AS (
  SELECT b, model_name, reg_param, raw_margin, sum(k) FILTER (WHERE label = 1) AS pos, sum(k) FILTER (WHERE label = 0) AS neg
  FROM r JOIN k USING (rowid) GROUP BY ALL),
w AS (
  SELECT b, model_name, reg_param, coalesce(pos, 0) AS pos, coalesce(neg, 0) AS neg,
         coalesce(sum(neg) OVER (PARTITION BY b, model_name ORDER BY raw_margin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM g),
a AS (
  SELECT b, model_name, reg_param, sum(pos * (below + neg / 2.0))::DOUBLE / nullif(sum(pos) * sum(neg), 0)::DOUBLE AS auc
  FROM w GROUP BY ALL),
best AS (SELECT model_name FROM a WHERE b = 0 ORDER BY round(auc, 4) DESC, reg_param LIMIT 1),
l AS (SELECT a.*, t.auc - a.auc AS lead FROM a JOIN a t ON t.b = a.b JOIN best ON t.model_name = best.model_name)
SELECT model_name, any_value(reg_param), max(auc) FILTER (WHERE b = 0),
       quantile_disc(auc, 0.025) FILTER (WHERE b > 0), quantile_disc(auc, 0.975) FILTER (WHERE b > 0), max(lead) FILTER (WHERE b = 0),
       quantile_disc(lead, 0.025) FILTER (WHERE b > 0), quantile_disc(lead, 0.975) FILTER (WHERE b > 0)
FROM l GROUP BY model_name"""

REFERENCE_SQL = {
    "scores_at_scoring_time": SCORES_AT_SCORING_TIME_SQL,
    "auc_confidence_intervals": AUC_CONFIDENCE_INTERVALS_SQL,
}
