"""Validation of raw catalogue rows: rows cleaning cannot label or bound
correctly are set aside with a reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitkit.sources.tables import KEY, KNOWN_DISPOSITIONS, LABEL, RELEASE

# Reasons a raw row is set aside.
LABEL_NULL = "label_null"
LABEL_UNKNOWN = "label_unknown"
LOWER_ERROR_POSITIVE = "lower_error_positive"
REPEATED_ROW = "repeated_row"

# Repeats written out at a time, so that no row holds an array as long as its copies.
_CHUNK = 10_000


def quarantine(raw: DataFrame, key: str = KEY, release: str = RELEASE, label: str = LABEL,
               lower_err: str = "koi_ror_err2", identity: Sequence[str] | None = None) -> DataFrame:
    """One row per raw row and failed check: ``key, release, reason, raw_disposition``.

    Row checks (NULL label, a label that is not exactly a known disposition,
    a positive lower error) are a projection and need no shuffle.  As in
    Spark SQL ordering, NaN counts as greater than any number, so a NaN
    lower error is set aside too.  Repeats are found by grouping whole rows,
    or only the ``identity`` columns where rows equal in them are known to be
    copies; either way copies collapse in each task before the shuffle.  Each
    copy after the first yields one row.
    """
    lab = F.col(label)
    reasons = F.array_compact(F.array(
        F.when(lab.isNull(), F.lit(LABEL_NULL)),
        F.when(lab.isNotNull() & ~lab.isin(list(KNOWN_DISPOSITIONS)), F.lit(LABEL_UNKNOWN)),
        F.when(F.col(lower_err) > 0, F.lit(LOWER_ERROR_POSITIVE)),
    ))
    row_checks = raw.select(key, release, F.explode(reasons).alias("reason"), lab.alias("raw_disposition"))
    same = list(identity or raw.columns)
    copies = raw.groupBy(*[F.col(f"`{c}`") for c in same]).agg(
        F.count(F.lit(1)).alias("_n"), F.any_value(lab).alias("raw_disposition"))
    start = F.sequence(F.lit(2).cast("bigint"), F.col("_n"), F.lit(_CHUNK).cast("bigint"))
    chunk = F.sequence(F.col("_start"), F.least(F.col("_start") + _CHUNK - 1, F.col("_n")))
    repeats = (copies.where(F.col("_n") > 1)
               .select(key, release, "raw_disposition", "_n", F.explode(start).alias("_start"))
               .select(key, release, "raw_disposition", F.explode(chunk).alias("_copy"))
               .select(key, release, F.lit(REPEATED_ROW).alias("reason"), "raw_disposition"))
    return row_checks.unionByName(repeats)


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows per reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
