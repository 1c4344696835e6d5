"""Neighbours on the sphere.

Positions become points on the unit sphere and are listed in cubes a few search
radii wide.  A point looks into the cubes that its search radius reaches, mostly
its own.  Cubes know no meridian and no pole, so neither needs a special case.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edge of a cube in search radii.
CUBE = 8


def separation(ra_a: Column, dec_a: Column, ra_b: Column, dec_b: Column) -> Column:
    """Angle between two positions, in the unit of the arguments: radians."""
    def half_sine_squared(angle: Column) -> Column:
        return F.pow(F.sin(angle / 2), 2)
    h = half_sine_squared(dec_a - dec_b) + F.cos(dec_a) * F.cos(dec_b) * half_sine_squared(ra_a - ra_b)
    return 2 * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def sky_neighbours(current: DataFrame, key: str = "rowid", star: str = "kepid", ra: str = "ra", dec: str = "dec",
                   arcseconds: float = 60.0) -> DataFrame:
    """Per candidate with a neighbour: ``key, star, n_neighbours, nearest_<key>,
    separation`` (arcseconds).

    Neighbours are candidates of another star within ``arcseconds``; the nearest
    wins, ties going to the smallest key.  ``current`` has one row per
    candidate; those without a finite position are left out.  Candidates that
    share star and position are compared once.
    """
    if not 0 < arcseconds < 3600 * 60:
        raise ValueError("the search radius is an angle between 0 and 60 degrees")
    site = [star, "_ra", "_dec"]
    placed = current.where(f"abs(`{ra}`) < double('infinity') AND abs(`{dec}`) <= 90").select(
        key, star, F.radians(F.pmod(F.col(ra), F.lit(360.0))).alias("_ra"), F.radians(F.col(dec)).alias("_dec"))
    sites = placed.groupBy(*site).agg(F.count("*").alias("n"), F.min(key).alias("first"))
    reach = 2 * math.sin(math.radians(arcseconds / 3600) / 2) * (1 + 1e-9) + 1e-12
    point = (F.cos("_dec") * F.cos("_ra"), F.cos("_dec") * F.sin("_ra"), F.sin("_dec"))

    def cube(*shifts: float) -> Column:
        return F.struct(*[F.floor((p + shift) / (CUBE * reach)).alias(axis) for p, shift, axis in zip(point, shifts, "xyz")])
    corners = [cube(x, y, z) for x in (-reach, reach) for y in (-reach, reach) for z in (-reach, reach)]
    listed = sites.select(F.struct(*sites.columns).alias("b"), cube(0, 0, 0).alias("cube"))
    looking = sites.select(*site, F.explode(F.array_distinct(F.array(*corners))).alias("cube"))
    apart = F.degrees(separation(F.col("_ra"), F.col("_dec"), F.col("b._ra"), F.col("b._dec"))) * 3600
    pairs = looking.join(listed, "cube").where(F.col(star) != F.col(f"b.{star}")).withColumn("separation", apart) \
        .where(F.col("separation") <= arcseconds)
    found = pairs.groupBy(*site).agg(F.sum("b.n").alias("n_neighbours"), F.min(F.struct("separation", "b.first")).alias("nearest"))
    return placed.join(found, site).select(key, star, "n_neighbours", F.col("nearest.first").alias(f"nearest_{key}"), "nearest.separation")
