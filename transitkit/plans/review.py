"""Reports behind decisions on models and scores: which candidates to score
again, from which probability to call a candidate confirmed, which columns give
the label away, and which candidates may echo one on another star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitkit.functions.columns import is_numeric_type, zero_if_missing
from transitkit.operators import metrics
from transitkit.operators.ephemerides import EPHEMERIS, ephemeris_matches
from transitkit.operators.filtering import filter_classes
from transitkit.operators.sky import sky_neighbours
from transitkit.operators.versions import latest_versions
from transitkit.plans.catalogue import LATEST_CANDIDATE_VERSIONS_SQL
from transitkit.session import run_folder, store
from transitkit.sources.tables import (
    CATALOGUE, CATALOGUE_COLUMNS, DELIVERIES, KEY, LABEL, OPEN_CLASS, OPEN_SCORES, RELEASE, SCORES, SETTLED_CLASSES,
    UPDATED, read_table,
)


def stale_scores(current: DataFrame, scores: DataFrame) -> DataFrame:
    """Open candidates of ``current`` (one row per candidate) that were never
    scored, or last scored before their version was updated: ``delivname,
    rowid, updated_at, last_scored_at``.  A score of the same instant is
    current.  Scores are reduced to one row per candidate before the join."""
    last = scores.groupBy(KEY).agg(F.max("scored_at").alias("last_scored_at"))
    still_open = current.where(F.col(LABEL) == OPEN_CLASS)
    return (still_open.join(last, on=KEY, how="left")
            .where(F.col("last_scored_at").isNull() | (F.col("last_scored_at") < F.col(UPDATED)))
            .select(F.col(RELEASE).alias("delivname"), KEY, UPDATED, "last_scored_at"))


def release_score_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The open candidates whose stored score is missing or out of date, so
    that scoring runs only where needed.  Writes them to ``out/candidates`` and
    their number per release to ``out/releases``, and returns the candidates."""
    out = out or run_folder(spark, "release_score_refresh")
    raw = read_table(spark, folder, CATALOGUE).select(KEY, LABEL, RELEASE, UPDATED)
    current = latest_versions(raw, read_table(spark, folder, DELIVERIES))
    stale_scores(current, read_table(spark, folder, OPEN_SCORES)).write.mode("overwrite").parquet(f"{out}/candidates")
    stale = spark.read.parquet(f"{out}/candidates")
    stale.groupBy("delivname").agg(F.count(F.lit(1)).alias("n_candidates")) \
        .write.mode("overwrite").parquet(f"{out}/releases")
    return stale


def decision_threshold_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored model: the probability from which calling a candidate
    confirmed gives the best F1, and the F1 of the stored predictions."""
    return metrics.best_f1_threshold(read_table(spark, folder, SCORES), ["model_name"])


def label_leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric column: how well its value alone separates confirmed from
    false positive candidates, as ROC area and as distance-free ``separation``
    (the greater of the area and its complement).  Missing values count as 0,
    as in cleaning.  Columns near 1 leak the label."""
    raw = read_table(spark, folder, CATALOGUE)
    kinds = {f.name: f.dataType for f in raw.schema.fields if f.name != KEY and is_numeric_type(f.dataType)}
    narrow = raw.select(KEY, LABEL, RELEASE, UPDATED, *kinds)
    settled = filter_classes(latest_versions(narrow, read_table(spark, folder, DELIVERIES)), LABEL, SETTLED_CLASSES)
    values = settled.select((F.col(LABEL) == SETTLED_CLASSES[0]).cast("double").alias("label"),
                            *[zero_if_missing(c, kind).cast("double").alias(c) for c, kind in kinds.items()])
    pairs = values.unpivot(["label"], list(kinds), "column_name", "value")
    areas = metrics.roc_auc(pairs, "value", ["column_name"]).select("column_name", "auc")
    # every column has its row, even without settled candidates
    names = spark.createDataFrame([(c,) for c in kinds], "column_name string")
    return names.join(areas, on="column_name", how="left").withColumn(
        "separation", F.greatest(F.col("auc"), 1 - F.col("auc")))


def ephemeris_match_job(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates whose transits coincide with those of a candidate on another
    star, with the number of such matches and the likely source of the signal.
    One signal then contaminates the other: check these before training on them
    or following them up."""
    raw = read_table(spark, folder, CATALOGUE).select(
        KEY, "kepid", "koi_fpflag_ec", "koi_depth", *EPHEMERIS, RELEASE, UPDATED)
    return ephemeris_matches(store(latest_versions(raw, read_table(spark, folder, DELIVERIES)), "current_ephemerides"))


def sky_neighbour_report(spark: SparkSession, folder: str, arcseconds: float = 60.0) -> DataFrame:
    """Candidates so close in the sky to one on another star that the light of
    both can reach the same pixels, with the nearest of them."""
    raw = read_table(spark, folder, CATALOGUE).select(KEY, "kepid", "ra", "dec", RELEASE, UPDATED)
    current = store(latest_versions(raw, read_table(spark, folder, DELIVERIES)), "current_positions")
    return sky_neighbours(current, arcseconds=arcseconds)


# Reference SQL (DuckDB) stating what each report returns; tests compare.
RELEASE_SCORE_REFRESH_SQL = f"""
SELECT c.koi_tce_delivname AS delivname, c.rowid, c.updated_at, s.last_scored_at
FROM ({LATEST_CANDIDATE_VERSIONS_SQL}) c
LEFT JOIN (SELECT rowid, max(scored_at) AS last_scored_at FROM koi_open_scores GROUP BY rowid) s ON s.rowid = c.rowid
WHERE c.koi_disposition = 'CANDIDATE' AND (s.last_scored_at IS NULL OR s.last_scored_at < c.updated_at)"""

DECISION_THRESHOLD_CHOICE_SQL = """
WITH s AS (SELECT * FROM koi_scores WHERE label IS NOT NULL),
d AS (
  SELECT model_name, count(*) FILTER (WHERE label = 1) AS n_pos,
         2 * count(*) FILTER (WHERE label = 1 AND prediction = 1)
           / nullif(count(*) FILTER (WHERE label = 1) + count(*) FILTER (WHERE prediction = 1), 0) AS f1_default
  FROM s GROUP BY model_name),
c AS (
  SELECT t.model_name, t.threshold, count(*) FILTER (WHERE s.label = 1) AS tp, count(*) AS called
  FROM (SELECT DISTINCT model_name, probability AS threshold FROM s) t
  JOIN s ON s.model_name = t.model_name AND s.probability >= t.threshold
  GROUP BY t.model_name, t.threshold),
b AS (
  SELECT c.*, d.n_pos, d.f1_default, 2 * tp / (called + n_pos) AS f1,
         row_number() OVER (PARTITION BY model_name ORDER BY 2 * tp / (called + n_pos) DESC, threshold DESC) AS place
  FROM c JOIN d USING (model_name))
SELECT model_name, CASE WHEN n_pos > 0 THEN threshold END, CASE WHEN n_pos > 0 THEN tp / called END,
       tp / nullif(n_pos, 0), CASE WHEN n_pos > 0 THEN f1 END, CASE WHEN n_pos > 0 THEN f1_default END
FROM b WHERE place = 1"""

_NUMERIC = [c for c, kind in CATALOGUE_COLUMNS if c != KEY and kind in ("bigint", "int", "double")]
LABEL_LEAK_REPORT_SQL = f"""
WITH cur AS (SELECT * FROM ({LATEST_CANDIDATE_VERSIONS_SQL}) WHERE koi_disposition IN ('CONFIRMED', 'FALSE POSITIVE')),
v AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, koi_disposition = 'CONFIRMED' AS positive, "
    f"CASE WHEN {c} IS NULL OR isnan({c}::DOUBLE) THEN 0 ELSE {c}::DOUBLE END AS value FROM cur" for c in _NUMERIC)}),
g AS (
  SELECT column_name, value, count(*) FILTER (WHERE positive) AS pos, count(*) FILTER (WHERE NOT positive) AS neg
  FROM v GROUP BY column_name, value),
b AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY column_name ORDER BY value
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
a AS (
  SELECT column_name, sum(pos * (below + neg / 2.0)) / nullif(sum(pos) * sum(neg), 0) AS auc FROM b GROUP BY column_name)
SELECT column_name, auc, greatest(auc, 1 - auc) AS separation FROM a"""

EPHEMERIS_MATCH_JOB_SQL = f"""
WITH c AS (
  SELECT *, CASE WHEN isnan(koi_depth) THEN NULL ELSE koi_depth END AS depth FROM ({LATEST_CANDIDATE_VERSIONS_SQL})
  WHERE isfinite(koi_period) AND isfinite(koi_period_err1) AND isfinite(koi_time0bk) AND isfinite(koi_duration)
    AND koi_period > 0),
p AS (
  SELECT a.rowid, a.kepid, a.koi_fpflag_ec, b.rowid AS other, b.depth, least(a.koi_period, b.koi_period) AS period,
         abs(a.koi_time0bk - b.koi_time0bk) AS apart, least(a.koi_duration, b.koi_duration) / 48 AS half
  FROM c a JOIN c b ON a.kepid <> b.kepid AND abs(a.koi_period - b.koi_period) <= a.koi_period_err1 + b.koi_period_err1)
SELECT rowid, kepid, koi_fpflag_ec, count(*) AS n_matches,
       first(other ORDER BY depth DESC NULLS LAST, other) AS parent_rowid
FROM p WHERE least(apart % period, period - apart % period) <= half
GROUP BY rowid, kepid, koi_fpflag_ec"""

SKY_NEIGHBOUR_REPORT_SQL = f"""
WITH c AS (SELECT rowid, kepid, ra, dec, radians(ra) AS x, radians(dec) AS y FROM ({LATEST_CANDIDATE_VERSIONS_SQL})),
p AS (
  SELECT a.rowid, a.kepid, b.rowid AS other,
         3600 * degrees(2 * asin(sqrt(sin((a.y - b.y) / 2) ^ 2 + cos(a.y) * cos(b.y) * sin((a.x - b.x) / 2) ^ 2))) AS apart
  FROM c a JOIN c b ON a.kepid <> b.kepid AND abs(a.dec - b.dec) < 0.017)
SELECT rowid, kepid, count(*) AS n_neighbours, first(other ORDER BY apart, other) AS nearest_rowid, min(apart) AS separation
FROM p WHERE apart <= 60 GROUP BY rowid, kepid"""

REFERENCE_SQL = {
    "sky_neighbour_report": SKY_NEIGHBOUR_REPORT_SQL,
    "ephemeris_match_job": EPHEMERIS_MATCH_JOB_SQL,
    "release_score_refresh": RELEASE_SCORE_REFRESH_SQL,
    "decision_threshold_choice": DECISION_THRESHOLD_CHOICE_SQL,
    "label_leak_report": LABEL_LEAK_REPORT_SQL,
}
