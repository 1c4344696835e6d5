"""Candidates on different stars whose transits fall together.

Two periods agree within the sum of their errors, so the wider error bounds how
far apart they can lie.  Periods are therefore compared within cells of a few
widths: a candidate looks into the cells around its own period at the width of
its own error, where all candidates with an equal or smaller error are listed.
Each pair meets once (twice at equal widths), through an equi-join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitkit.sources.tables import KEY

#: Cell widths are 4^level days, from about half a second up.
FINEST_LEVEL, WIDEST_LEVEL = -9, 20
EPHEMERIS = ("koi_period", "koi_period_err1", "koi_time0bk", "koi_duration")


def _finite(column: str) -> Column:
    return F.col(column).isNotNull() & (F.abs(column) < F.lit(math.inf))  # NaN is greater than infinity


def _agree(a: str, b: str) -> Column:
    """Whether the transits of ``a`` and ``b`` coincide: equal periods within
    their errors, and mid-transit times a whole number of the shorter period
    apart, within half the shorter duration (hours)."""
    value = lambda side, name: F.col(f"{side}.koi_{name}")
    both = lambda name: (value(a, name), value(b, name))
    period = F.least(*both("period"))
    apart = F.abs(value(a, "time0bk") - value(b, "time0bk")) % period
    return ((F.abs(value(a, "period") - value(b, "period")) <= value(a, "period_err1") + value(b, "period_err1"))
            & (F.least(apart, period - apart) <= F.least(*both("duration")) / 48))


def ephemeris_matches(current: DataFrame, star: str = "kepid", flag: str = "koi_fpflag_ec",
                      depth: str = "koi_depth", key: str = KEY) -> DataFrame:
    """Per candidate of ``current`` (one row per candidate) that matches one on
    another star: ``key, star, flag, n_matches, parent_rowid``.

    The parent is the match with the deepest transit, the likely source of the
    signal; a missing depth counts as lowest and ties go to the smallest key.
    Candidates without a complete, finite ephemeris are left out.  Matches are
    counted with partial aggregation and never stored as pairs."""
    complete = _finite(EPHEMERIS[0]) & (F.col(EPHEMERIS[0]) > 0)
    for column in EPHEMERIS[1:]:
        complete &= _finite(column)
    # 5% above twice the error, so that rounding cannot put a match two cells away
    level = F.ceil(F.log(F.greatest(F.abs("koi_period_err1") * 2.1, F.lit(4.0 ** FINEST_LEVEL))) / math.log(4))
    rows = current.where(complete).select(
        key, star, flag, *EPHEMERIS, F.when(~F.isnan(depth), F.col(depth)).alias("depth"),
        F.least(level, F.lit(WIDEST_LEVEL)).cast("int").alias("level"))
    widest = rows.agg(F.max("level")).first()[0]
    levels = F.sequence("level", F.lit(FINEST_LEVEL if widest is None else widest))
    cell = lambda at: F.least(F.floor(F.col("koi_period") / F.pow(F.lit(4.0), at)), F.lit(1 << 60))
    item = F.struct(*rows.columns)
    listed = rows.select(item.alias("b"), F.explode(levels).alias("at"), "koi_period") \
        .select("b", "at", cell(F.col("at")).alias("cell"))
    looking = rows.select(item.alias("a"), F.col("level").alias("at"), cell(F.col("level")).alias("own")) \
        .select("a", "at", F.explode(F.array(F.col("own") - 1, F.col("own"), F.col("own") + 1)).alias("cell"))
    pairs = looking.join(listed, ["at", "cell"]).where((F.col(f"a.{star}") != F.col(f"b.{star}")) & _agree("a", "b"))
    # at equal widths the other one looks too and finds its own match
    sides = F.when(F.col("a.level") == F.col("b.level"), F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")))) \
        .otherwise(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y"))))
    found = pairs.select(F.explode(sides).alias("m")).select(
        *[F.col(f"m.x.{c}").alias(c) for c in (key, star, flag)],
        F.struct(F.col("m.y.depth").alias("depth"), (-F.col(f"m.y.{key}")).alias("rank")).alias("source"))
    return found.groupBy(key, star, flag).agg(
        F.count(F.lit(1)).alias("n_matches"), (-F.max("source")["rank"]).alias("parent_rowid"))
