"""Word counts over the text notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitkit.operators import text
from transitkit.session import run_folder
from transitkit.sources.files import read_text_lines
from transitkit.sources.tables import NOTES, read_table


def _notes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, NOTES)


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word of every note line: ``line_id, position, word``."""
    return text.tokenize(_notes(spark, folder), "value", keep=("line_id",))


def note_words(spark: SparkSession, folder: str) -> DataFrame:
    """``word, count`` over every note line."""
    return text.word_count(_notes(spark, folder), "value")


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent note words with their rank."""
    return text.top_words(note_words(spark, folder), k)


def file_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path, word, count``: word counts per note file."""
    return text.grouped_word_count(_notes(spark, folder), "file_path", "value")


def approx_top_words(spark: SparkSession, folder: str, k: int = 20, capacity: int = 10_000) -> DataFrame:
    """The ``k`` most frequent note words from bounded per-task summaries."""
    return text.approx_top_words(_notes(spark, folder), "value", k, capacity)


def word_count_job(spark: SparkSession, lines_path: str, out: str, k: int = 20) -> DataFrame:
    """Read plain text lines from ``lines_path``, count every word, write the
    counts to ``out/counts`` and the ``k`` most frequent to ``out/top``
    (replacing earlier output).  Returns the written counts."""
    counts = text.word_count(read_text_lines(spark, lines_path), "value")
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    written = spark.read.parquet(f"{out}/counts")
    text.top_words(written, k).write.mode("overwrite").parquet(f"{out}/top")
    return written


def note_word_count_job(spark: SparkSession, folder: str, out: str | None = None, k: int = 20) -> DataFrame:
    """The word-count job over the note table: lines are read from the table,
    counted, and the counts and top words are written under ``out``."""
    out = out or run_folder(spark, "note_word_count_job")
    counts = text.word_count(_notes(spark, folder), "value")
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    written = spark.read.parquet(f"{out}/counts")
    text.top_words(written, k).write.mode("overwrite").parquet(f"{out}/top")
    return written


# Reference SQL (DuckDB) stating what each report returns; tests compare.
_WORDS = """
WITH lines AS (
  SELECT line_id, file_path,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS ws
  FROM note_lines)"""
TOKENIZE_LINES_SQL = _WORDS + """
SELECT line_id, (generate_subscripts(ws, 1) - 1)::INTEGER AS position, unnest(ws) AS word FROM lines"""
WORD_COUNTS_SQL = _WORDS + """
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(ws) AS word FROM lines) GROUP BY word"""
TOP_WORDS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count DESC, word ASC)::INTEGER AS rank, word, count
  FROM ({WORD_COUNTS_SQL}))
WHERE rank <= 20"""
FILE_WORD_COUNTS_SQL = _WORDS + """
SELECT file_path, word, count(*)::BIGINT AS count
FROM (SELECT file_path, unnest(ws) AS word FROM lines) GROUP BY file_path, word"""
NOTE_LINES_SQL = "SELECT value FROM note_lines"

REFERENCE_SQL = {
    "tokenize_lines": TOKENIZE_LINES_SQL,
    "note_word_count_job": WORD_COUNTS_SQL,
    "streaming_note_word_count": WORD_COUNTS_SQL,
    "top_words": TOP_WORDS_SQL,
    "file_word_counts": FILE_WORD_COUNTS_SQL,
    "note_text_read": NOTE_LINES_SQL,
}
