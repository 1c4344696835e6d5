"""Mixing sources to target weights by systematic sampling.

Each source's target says how many copies of its documents the mix expects,
the same number for all of them, mostly a fraction.  Within a source these
numbers are summed up from the shortest document to the longest, starting at
one random offset, and a document is taken once for every whole number that the
sum passes.  Documents of every length are thus taken at the same rate, and
the words taken miss the target by about one long document at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitkit.operators.prefix_sums import totals_below
from transitkit.session import store

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: Most copies of a source, and so of any of its documents.
MOST = 2
SEED = 42

#: Expected copies are counted in steps of 2**-24, so that sums are exact.
_STEP_BITS = 24


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``source, place, source_size, target`` for each source of ``sized``
    (columns ``source`` and ``size``); ``place`` counts them in code-point order,
    NULL last.

    The targets share ``share`` times all words by weight.  None exceeds
    ``most`` times its source: what is left over goes to the others by weight.
    Like water poured over steps, every source gets its weight times one
    level, or its limit if that is lower, and the level is the greatest of
    those found by filling the sources that are full first.
    """
    if not 0 <= share <= most or min(weights) <= 0:
        raise ValueError("weights must be positive, and the share of all words between 0 and the most copies")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # one row per source
    weighed = sources.withColumn("place", place).withColumns({
        "weight": F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights)),
        "limit": F.col("source_size") * float(most)})
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = F.coalesce(F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * float(share)
    levels = weighed.withColumn("level", (total - before) / left)
    target = F.least("limit", F.col("weight") * F.max("level").over(Window.partitionBy()))
    return levels.select("source", "place", "source_size", target.alias("target"))


def draw_copies(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST,
                seed: int = SEED) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and ``copies``, how often the
    mix takes the document.

    ``sized`` needs ``doc_id``, ``source`` and ``size``.  NULL is a source of its
    own.  A source without words has target 0 and is left out.  Rows that are
    equal in all three columns are drawn one by one.  The draw depends on
    ``seed`` and these columns only, so reruns agree.
    """
    targets = store(source_targets(sized, weights, share, most), "source_targets") \
        .withColumnRenamed("source", "_source")
    step = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) * (1 << _STEP_BITS))
    known = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumns({"_expected": step, "_tie": F.xxhash64(F.lit(seed), "doc_id")})
    summed = totals_below(known, ["place"], ["size", "_tie", "doc_id"], ["_expected"])
    offset = F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(1 << _STEP_BITS))
    start = F.col("_expected_below") + offset
    copies = F.shiftright(start + F.col("_expected"), _STEP_BITS) - F.shiftright(start, _STEP_BITS)
    return summed.select(*sized.columns, "source_size", "target", copies.alias("copies"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST,
                  seed: int = SEED) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is drawn.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; all its columns are kept.
    An empty table gives an empty mix."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    drawn = draw_copies(sized, weights, share, most, seed).where("copies > 0")
    return drawn.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 1.5 times the corpus takes of every document."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    sized = store(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")
    return draw_copies(sized).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
