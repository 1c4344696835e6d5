"""Benchmark passages in training text, found with a positional inverted index.

The index has a posting for every word of every document: term, document and
place.  It is stored in segments, one for each task's documents, sorted by term.
Test windows are all looked up together, in a fixed number of passes over the
index.  A window begins with the postings of its rarest term, each of which says
where the whole window would start.  The list of the second rarest term, moved by
its offset, is intersected with these places, and what is left, mostly true
matches, with the lists of all other terms.  Every step is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitkit.llm.rows import KEY, read_documents, shown_id, with_key, without_documents
from transitkit.session import store

WINDOW = 10

#: Words by which a term may stand off its place in a proximity match.
SLACK = 2

#: Places are compared within cells of so many words.
_CELL = 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BREAKS), "")


def _term(word: Column) -> Column:
    """A term's number in the index."""
    return F.xxhash64(word)


def position_index(docs: DataFrame) -> DataFrame:
    """Stored postings ``term, _id, _tag, place``.  Each document has one more,
    of the empty term, whose place is the number of its words."""
    ended = F.array_append(words(F.col("text")), "")
    postings = with_key(docs).select(*KEY, F.posexplode(ended).alias("place", "word")).select(_term(F.col("word")).alias("term"), *KEY, "place")
    return store(postings.sortWithinPartitions("term"), "position_index")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item, phrase``: every run of ``window`` words of an item, or the whole
    item if it has fewer; items without words have none."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    return items.where(F.size("w") > 0).select("item", F.explode(F.transform(starts, lambda s: F.slice("w", s, window))).alias("phrase")).distinct()


def _rarest_first(windows: DataFrame, index: DataFrame) -> DataFrame:
    """``window, item, length, lists``: the terms of each window that may occur,
    with their offsets ``at``, the rarest of the corpus first."""
    numbered = windows.select(F.xxhash64("item", F.array_join("phrase", " ")).alias("window"), "item", F.size("phrase").alias("length"),
                              F.posexplode("phrase").alias("at", "word")).withColumn("term", _term(F.col("word")))
    counts = index.join(numbered.select("term").distinct(), "term", "left_semi").groupBy("term").count()
    return numbered.join(counts, "term").groupBy("window", "item", "length") \
        .agg(F.sort_array(F.collect_list(F.struct("count", "at", "term"))).alias("lists")).where(F.size("lists") == F.col("length"))


def _near(expected: DataFrame, index: DataFrame, slack: int, how: str) -> DataFrame:
    """Joins to the column ``expected`` of each row (a term and its place) the
    document's postings of that term at most ``slack`` words away."""
    low, high = (F.floor((F.col("expected.place") + d) / _CELL) for d in (-slack, slack))
    asked = expected.withColumn("cell", F.explode(F.array_distinct(F.array(low, high)))).withColumn("term", F.col("expected.term"))
    listed = index.select("term", *KEY, F.floor(F.col("place") / _CELL).alias("cell"), F.col("place").alias("found"))
    same = [asked[c] == listed[c] for c in ("term", *KEY, "cell")]
    joined = asked.join(listed, [*same, F.abs(F.col("found") - F.col("expected.place")) <= slack], how)
    return joined.select(*[asked[c] for c in expected.columns], *(["found"] if how == "inner" else []))


def find_passages(index: DataFrame, windows: DataFrame, slack: int = 0) -> DataFrame:
    """``_id, _tag, item, start, length, exact`` of each place where a test window occurs.

    ``exact`` marks the phrase itself.  With ``slack`` there are proximity
    matches, too: beside the rarest term, each term may stand up to ``slack``
    words from its place."""
    ranked = store(_rarest_first(windows, index), "ranked_windows")
    rarest = ranked.select("window", "length", F.col("lists")[0]["term"].alias("term"), F.col("lists")[0]["at"].alias("at"), F.get("lists", F.lit(1)).alias("next"))
    starts = index.join(rarest, "term").withColumn("start", F.col("place") - F.col("at")).where("start >= 0") \
        .select(*KEY, "window", "start", "next")

    def expected(entry: Column) -> Column:
        return F.struct(entry["term"].alias("term"), (F.col("start") + entry["at"]).alias("place"))
    second = index.join(ranked.select(F.get("lists", F.lit(1))["term"].alias("term")).distinct(), "term", "left_semi")
    both = _near(starts.where("next IS NOT NULL").withColumn("expected", expected(F.col("next"))), second, slack, "left_semi")
    left = store(starts.where("next IS NULL").union(both.select(*starts.columns)).select(*KEY, "window", "start").distinct(), "passage_starts")
    entries = left.join(ranked, "window").select(*left.columns, "item", "length", F.explode("lists").alias("entry"))
    # few documents are left; their keys are stored, so that Spark knows how few
    held = index.join(store(left.select(*KEY).distinct(), "passage_documents"), list(KEY), "left_semi")
    met = _near(entries.withColumn("expected", expected(F.col("entry"))), held, slack, "inner")
    here = F.col("found") == F.col("expected.place")
    return met.groupBy(*KEY, "window", "start", "item", "length").agg(
        F.count_distinct("entry.at").alias("met"), F.count_distinct(F.when(here, F.col("entry.at"))).alias("in_place")) \
        .where("met = length").select(*KEY, "item", "start", "length", (F.col("in_place") == F.col("length")).alias("exact"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """``_id, _tag, n_words, n_hit, n_items, items_sha256, contaminated, n_near``
    per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored.  ``n_hit`` counts the words inside an
    occurrence of any test window and ``n_items`` the items they come from.
    ``n_near`` counts the items of which a window occurs with words up to
    ``slack`` places off; it takes no part in the rest.
    NULL and empty texts have no words.  Rows delivered twice come back twice;
    items that share an id count once, and a NULL item id is an empty one.
    Without benchmark items no document is contaminated.
    """
    index = position_index(docs)
    exact = F.when(F.col("exact"), F.struct("start", "length"))
    places = F.flatten(F.transform("places", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1)))
    hits = find_passages(index, benchmark_windows(benchmark, window), slack).groupBy(*KEY).agg(
        F.collect_set(exact).alias("places"), F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
        F.count_distinct("item").alias("n_near")).select(*KEY, F.size(F.array_distinct(places)).cast("bigint").alias("n_hit"), "items", "n_near")
    whole = index.where(F.col("term") == _term(F.lit(""))).select(*KEY, F.col("place").cast("bigint").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    hit, near = (F.coalesce(c, F.lit(0).cast("bigint")) for c in ("n_hit", "n_near"))
    return whole.join(hits, list(KEY), "left").select(
        *KEY, "n_words", hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), near.alias("n_near"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a test window.

    All columns are kept.  NULL texts, empty texts and NULL ids are kept; of a
    row delivered twice both stay or both go."""
    return without_documents(docs, contamination(docs, benchmark, window, slack=0).where("contaminated"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in the benchmark table, by windows of 10 words."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return contamination(read_documents(spark, folder), benchmark).select(
        shown_id().alias("doc_id"), "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "n_near")
