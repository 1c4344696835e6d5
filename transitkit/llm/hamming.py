"""Block tables: which bits two fingerprints within a Hamming radius share.

Split 64 bits into ``radius + extra`` blocks.  Two fingerprints that differ in
at most ``radius`` bits agree on ``extra`` whole blocks at least, so they meet
in one of the tables keyed by a choice of ``extra`` blocks.  No pair is missed.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 64


def signed(value: int) -> int:
    """An unsigned 64-bit number as Spark's bigint holds it."""
    return value - (1 << 64) if value >> 63 else value


def table_masks(radius: int, extra: int) -> list[int]:
    """One 64-bit mask per table: the blocks its key takes."""
    blocks = radius + extra
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    whole = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(whole, extra)]


def key_blocks(count: int) -> int:
    """How many blocks a key takes, so that keys outnumber ``count`` fingerprints
    or nearly do and unrelated ones rarely meet: 2 up to 2**27, then one more
    for every 64 times as many."""
    extra = 2
    while count >> (27 + 6 * (extra - 2)):
        extra += 1
    return extra


def table_keys(fingerprint: Column, masks: list[int]) -> Column:
    """Array of (table, key), one for every table."""
    return F.array(*[F.struct(F.lit(t).alias("table"), fingerprint.bitwiseAND(F.lit(signed(mask))).alias("key"))
                     for t, mask in enumerate(masks)])
