"""As-of join: each event with the latest fact of its key at the event's time.

Events and facts are sorted together by key and time and cut into ranges, so a
key with very many rows is spread over tasks.  Inside a range the latest fact
is carried down the rows.  Only a range's first key can need a fact from an
earlier range, so one row per range hands those over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitkit.session import store


def latest_before(events: DataFrame, facts: DataFrame, key: str, event_time: str, fact_time: str,
                  tie: str | None = None) -> DataFrame:
    """``events`` with the other columns of the fact that was current.

    That is the fact of equal ``key`` with the greatest ``fact_time`` at or
    before ``event_time``; ties go to the greatest ``tie`` column, then to the
    greatest other columns.  Events without one keep their row, with NULLs.
    Facts without a time are never current, and events without a time have
    none.  Apart from ``key``, the two tables' columns must have different names.
    """
    found = [c for c in facts.columns if c != key]
    fact = F.struct(*[F.col(c) for c in (tie, fact_time) if c], *[F.col(c) for c in found if c not in (tie, fact_time)])
    old = facts.where(F.col(fact_time).isNotNull()).select(F.col(key), F.col(fact_time).alias("_at"), F.lit(0).alias("_kind"), fact.alias("_fact"),
                                                           F.lit(None).cast(events.select(F.struct("*")).schema[0].dataType).alias("_event"))
    new = events.select(F.col(key), F.col(event_time).alias("_at"), F.lit(1).alias("_kind"), F.lit(None).cast(old.schema["_fact"].dataType).alias("_fact"),
                        F.struct("*").alias("_event"))
    order = ["_at", "_kind", "_fact"]  # facts of an event's own time come before it
    ranged = store(old.union(new).repartitionByRange(key, "_at", "_kind").withColumn("_range", F.spark_partition_id()), "events_and_facts")
    within = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # the greatest fact of all earlier ranges; one row per range
    ends = ranged.groupBy("_range").agg(F.max(F.when(F.col("_kind") == 0, F.struct(key, *order))).alias("_end"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    handed = store(ends.select("_range", F.max("_end").over(earlier).alias("_before")), "facts_handed_over")
    here = ranged.withColumn("_here", F.last("_fact", ignorenulls=True).over(within)).where("_kind = 1").join(handed, "_range")
    current = F.coalesce("_here", F.when(F.col(f"_before.{key}") == F.col(key), F.col("_before._fact")))
    return here.select("_event", F.when(F.col("_at").isNotNull(), current).alias("_current")) \
        .select("_event.*", *[F.col(f"_current.{c}").alias(c) for c in found])
