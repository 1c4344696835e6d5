import math
import random

from transitkit.operators.ephemerides import ephemeris_matches

SCHEMA = ("rowid bigint, kepid bigint, koi_fpflag_ec int, koi_depth double, koi_period double, koi_period_err1 double, "
          "koi_time0bk double, koi_duration double")


def brute_force(rows):
    def deepness(r):
        return (-math.inf if r[3] is None or math.isnan(r[3]) else r[3], -r[0])
    rows = [r for r in rows if all(v is not None and math.isfinite(v) for v in r[4:]) and r[4] > 0]
    found = []
    for a in rows:
        sources = []
        for b in rows:
            period = min(a[4], b[4])
            apart = abs(a[6] - b[6]) % period
            if a[1] != b[1] and abs(a[4] - b[4]) <= a[5] + b[5] and min(apart, period - apart) <= min(a[7], b[7]) / 48:
                sources.append(b)
        if sources:
            found.append((a[0], a[1], a[2], len(sources), max(sources, key=deepness)[0]))
    return sorted(found)


def test_matches_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    rows = [(i, rng.randrange(40), rng.choice([0, 1, None]), rng.choice([None, math.nan, 10.0, 500.0, 900.0]),
             rng.choice([1.0, 4.0, 16.0]) + rng.uniform(-1, 1) * rng.choice([0.0, 1e-6, 1e-3, 0.5]),
             rng.choice([0.0, 1e-7, 1e-6, 1e-3, 0.25, 3.0]), 150 + rng.uniform(0, 20), rng.uniform(1, 30)) for i in range(300)]
    rows += [(900, 1, 0, 1.0, None, 1.0, 1.0, 1.0), (901, 2, 0, 1.0, 4.0, math.inf, 150.0, 9.0),
             (902, 3, 0, 1.0, math.nan, 1.0, 1.0, 1.0), (903, 4, 0, 1.0, -4.0, 1.0, 150.0, 9.0)]
    expected = brute_force(rows)
    assert len(expected) > 100
    assert sorted(map(tuple, ephemeris_matches(spark.createDataFrame(rows, SCHEMA)).collect())) == expected


def test_matches_of_no_candidates(spark):
    assert ephemeris_matches(spark.createDataFrame([], SCHEMA)).count() == 0
