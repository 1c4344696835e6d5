import math
import random

import pytest

from transitkit.operators.sky import sky_neighbours

SCHEMA = "rowid bigint, kepid bigint, ra double, dec double"


def apart(a, b):
    """Arcseconds between two positions, by the angle between their directions."""
    def direction(r):
        ra, dec = math.radians(r[2]), math.radians(r[3])
        return math.cos(dec) * math.cos(ra), math.cos(dec) * math.sin(ra), math.sin(dec)
    return math.degrees(2 * math.asin(math.dist(direction(a), direction(b)) / 2)) * 3600


def plain(rows, radius):
    out = {}
    for a in rows:
        near = sorted((apart(a, b), b[0]) for b in rows if a[1] != b[1] and apart(a, b) <= radius)
        if near:
            out[a[0]] = (a[1], len(near), near[0][1], near[0][0])
    return out


@pytest.mark.parametrize("radius", [60.0, 7200.0])
def test_matches_all_pairs_everywhere_on_the_sphere(spark, radius):
    rng = random.Random(int(radius))
    centres = [(0.0, 10.0), (359.9999, -40.0), (123.0, 90.0), (200.0, -89.9999), (-0.001, 10.0), (90.0, 0.0)]
    rows = []
    for i in range(240):
        ra, dec = rng.choice(centres)
        spread = radius / 3600 * rng.choice([0.3, 2])
        dec += rng.uniform(-spread, spread)
        dec = math.copysign(180, dec) - dec if abs(dec) > 90 else dec  # over the pole
        wide = 180 if abs(dec) > 89.9 else spread / math.cos(math.radians(dec))
        rows.append((i, rng.randrange(30), ra + rng.uniform(-wide, wide) + rng.choice([0, 360]), dec))
    got = {r.rowid: tuple(r)[1:] for r in sky_neighbours(spark.createDataFrame(rows, SCHEMA), arcseconds=radius).collect()}
    expected = plain(rows, radius)
    assert len(expected) > 100 and set(got) == set(expected)
    for key, (star, n, nearest, separation) in expected.items():
        assert got[key][:3] == (star, n, nearest) and got[key][3] == pytest.approx(separation, abs=1e-4)


def test_equal_positions_and_unusable_ones(spark):
    rows = [(1, 7, 10.0, 5.0), (2, 7, 10.0, 5.0), (3, 8, 370.0, 5.0), (4, 9, None, 5.0), (5, 9, math.nan, 5.0), (6, 9, 1.0, 91.0)]
    got = sky_neighbours(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(1, 7, 1, 3, 0.0), (2, 7, 1, 3, 0.0), (3, 8, 2, 1, 0.0)]
    assert sky_neighbours(spark.createDataFrame([], SCHEMA)).count() == 0
