import random

from transitkit.operators.asof import latest_before

EVENTS, FACTS = "id int, k bigint, t int", "k bigint, at int, rank int, what string"


def plain(events, facts):
    out = []
    for i, k, t in events:
        old = [(at, rank is not None, rank or 0, what is not None, what or "") for f, at, rank, what in facts
               if f == k and at is not None and t is not None and at <= t]
        best = max(old, default=None)
        out.append((i, k, t, *((best[0], best[2] if best[1] else None, best[4] if best[3] else None) if best else (None,) * 3)))
    return sorted(out)


def test_one_key_over_many_ranges(spark):
    rng = random.Random(2)
    keys = [1] * 20 + list(range(2, 12))
    events = [(i, rng.choice(keys), rng.choice([None, *range(60)])) for i in range(900)] + [(900, 77, 5), (901, 1, -1)]
    facts = [(rng.choice(keys[:25]), rng.choice([None, *range(0, 60, 7)]), rng.choice([None, 1, 2]), rng.choice(["a", None, "b"])) for _ in range(60)]
    got = latest_before(spark.createDataFrame(events, EVENTS).repartition(5), spark.createDataFrame(facts, FACTS), "k", "t", "at", tie="rank")
    assert got.columns == ["id", "k", "t", "at", "rank", "what"]
    assert sorted(map(tuple, got.collect())) == plain(events, facts)


def test_old_fact_reaches_events_many_ranges_later(spark):
    events = [(i, 5, i) for i in range(1000)]
    got = latest_before(spark.createDataFrame(events, EVENTS), spark.createDataFrame([(5, 3, 1, "old"), (4, 900, 1, "other")], FACTS), "k", "t", "at")
    assert {(r.id, r.what) for r in got.collect()} == {(i, "old" if i >= 3 else None) for i in range(1000)}


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], EVENTS), spark.createDataFrame([(1, 2, 3)], EVENTS)
    assert latest_before(none, spark.createDataFrame([], FACTS), "k", "t", "at").count() == 0
    assert latest_before(one, spark.createDataFrame([], FACTS), "k", "t", "at").first().what is None
