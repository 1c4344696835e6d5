"""Backtest and family comparison over the smallest tables, checked against the
scores they store."""

import datetime as dt

import pytest

from tests.helpers import rows_of
from transitkit.operators.versions import latest_versions
from transitkit.plans import assessment
from transitkit.sources.tables import CATALOGUE, DELIVERIES, read_table


def area(rows, score):
    pos, neg = ([r[score] for r in rows if r.label == label] for label in (1.0, 0.0))
    wins = sum((p > n) + (p == n) / 2 for p in pos for n in neg)
    return wins / (len(pos) * len(neg)) if pos and neg else None


def test_a_release_knows_only_what_was_delivered_by_then(spark):
    day = lambda d: dt.datetime(2026, 1, d)
    raw = spark.createDataFrame(
        [(1, "CANDIDATE", "a", day(1)), (1, "CONFIRMED", "b", day(5)), (2, "CANDIDATE", "b", day(3)),
         (2, "CANDIDATE", "b", day(3)), (2, "FALSE POSITIVE", "a", day(3)), (3, "CONFIRMED", "unknown", day(9))],
        "rowid bigint, koi_disposition string, koi_tce_delivname string, updated_at timestamp_ntz")
    deliveries = spark.createDataFrame([("a", dt.date(2026, 2, 1)), ("b", dt.date(2026, 3, 1))], "delivname string, released date")
    got = assessment.states_by_release(raw, deliveries).select("as_of", "rowid", "koi_disposition").collect()
    assert sorted(map(tuple, got)) == [("a", 1, "CANDIDATE"), ("a", 2, "FALSE POSITIVE"), ("b", 1, "CONFIRMED"), ("b", 2, "CANDIDATE")]


def test_last_state_is_the_current_version(spark, data_root):
    raw, deliveries = (read_table(spark, f"{data_root}/sf0.001", t) for t in (CATALOGUE, DELIVERIES))
    states = assessment.states_by_release(raw, deliveries)
    last = deliveries.orderBy("released", ascending=False).first().delivname
    assert rows_of(states.where(states.as_of == last).select(*raw.columns).collect()) \
        == rows_of(latest_versions(raw, deliveries).select(*raw.columns).collect())


def test_backtest_follows_from_stored_scores(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(assessment, "PENALTY", 0.01)  # fits in few steps
    report = assessment.release_backtest_job(spark, f"{data_root}/sf0.01", scratch).collect()
    assert len(report) == read_table(spark, f"{data_root}/sf0.01", DELIVERIES).count()
    scores = spark.read.parquet(f"{scratch}/scores").collect()
    assert scores
    for r in report:
        own = [s for s in scores if s.delivname == r.delivname]
        assert len(own) == r.n_resolved
        if own:
            assert r.accuracy == pytest.approx(sum((s.probability > 0.5) == s.label for s in own) / len(own))
            assert r.auc == pytest.approx(area(own, "raw_margin"))


def test_families_are_compared_on_the_same_rows(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(assessment, "PENALTY", 0.01)
    report = assessment.model_family_comparison_job(spark, f"{data_root}/sf0.001", scratch).collect()
    scores = spark.read.parquet(f"{scratch}/scores").collect()
    assert {r.family for r in report} == {"lasso", "forest"}
    for r in report:
        own = [s for s in scores if (s.family, s.fold) == (r.family, r.fold)]
        assert r.n_test == len(own) == len({s.rowid for s in own}) and r.n_train + r.n_test == len(scores) / 2
        assert r.auc is None and area(own, "score") is None or r.auc == pytest.approx(area(own, "score"))
