"""Connected components of a large graph, as a series of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitkit.session import store


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each node's neighbours hung on the smallest node among them and itself."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return pairs.join(least, "a").select("b", "least")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a`` and ``b``,
    bigint): the root is the smallest node that can be reached.

    Alternates two steps until nothing changes: larger neighbours move to a
    node's smallest neighbour, then smaller ones do.  Both keep the
    components and never add edges, and a few rounds suffice.  Each round is
    stored, so a lost executor costs part of one round.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return df.where("a > b").distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = store(tidy(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "graph")
    before = state(current)
    while True:
        both = current.union(current.select("b", "a"))
        large = _to_smallest(both).where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # hang each node's larger neighbours first, then all smaller ones
        large = tidy(large.union(current.groupBy("a").agg(F.min("b").alias("b"))))
        small = _to_smallest(large).select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = large.groupBy("a").agg(F.min("b").alias("b"))
        current = store(tidy(small.union(own)), "graph")
        now = state(current)
        if now == before:
            break
        before = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(current.select("b", "b").distinct())
