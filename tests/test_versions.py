import datetime as dt

from transitkit.operators import versions


def _tables(spark):
    # made-up candidates and releases for the test
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    raw = spark.createDataFrame([
        (1, "r1", t1, "CANDIDATE"),
        (1, "r2", t2, "CONFIRMED"),      # newer
        (1, "r3", t1, "FALSE POSITIVE"),  # arrives late and older
        (2, "r1", t1, "CANDIDATE"),
        (2, "r2", t1, None),              # same update time, later release wins
        (3, "r1", t1, "CONFIRMED"),
        (3, "r1", t1, "CONFIRMED"),       # repeated row
    ], "rowid long, koi_tce_delivname string, updated_at timestamp_ntz, koi_disposition string")
    rel = spark.createDataFrame([("r1", dt.date(2025, 1, 1)), ("r2", dt.date(2025, 6, 1)), ("r3", dt.date(2025, 9, 1))],
                                "delivname string, released date")
    return raw, rel


def test_latest_versions(spark):
    raw, rel = _tables(spark)
    got = sorted(tuple(r) for r in versions.latest_versions(raw, rel).collect())
    assert [(r[0], r[1], r[3]) for r in got] == [(1, "r2", "CONFIRMED"), (2, "r2", None), (3, "r1", "CONFIRMED")]


def test_disposition_changes(spark):
    raw, rel = _tables(spark)
    got = sorted(tuple(r) for r in versions.disposition_changes(raw, rel).collect())
    assert got == [(1, "CANDIDATE", "r1", "CONFIRMED", "r2"), (2, "CANDIDATE", "r1", None, "r2")]
