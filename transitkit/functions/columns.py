"""Expressions over catalogue columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DataType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType,
)

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)
FLOATING_TYPES = (FloatType, DoubleType)


def is_numeric_type(data_type: DataType) -> bool:
    return isinstance(data_type, NUMERIC_TYPES)


def key_bucket(key: Column | str, seed: int, buckets: int = 10000) -> Column:
    """A reproducible bucket in ``[0, buckets)`` for a row key.

    The bucket is the first 8 hex digits of ``md5("<seed>:<key>")`` read as an
    integer, modulo ``buckets``.  It depends only on the seed and the key,
    never on partitioning or row order, so splits built on it survive
    re-runs, repartitioning and recomputation after lost executors.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("bigint")


def is_settled(label: Column | str, classes: Iterable[str]) -> Column:
    """True when the label equals one of ``classes`` exactly (NULL is not settled)."""
    label = F.col(label) if isinstance(label, str) else label
    return F.coalesce(label.isin(list(classes)), F.lit(False))


def radius_bound(value: Column | str, error: Column | str) -> Column:
    """``value + error``: the upper bound with the positive error, the lower
    bound with the (stored negative) lower error.  NULL and NaN pass through."""
    value = F.col(value) if isinstance(value, str) else value
    error = F.col(error) if isinstance(error, str) else error
    return value + error


def zero_if_missing(name: str, data_type: DataType, value: int | float = 0) -> Column:
    """The column with NULL (and NaN for floating types) replaced by ``value``
    cast to the column's type."""
    col = F.col(f"`{name}`")
    fill = F.lit(value).cast(data_type)
    if isinstance(data_type, FLOATING_TYPES):
        return F.when(col.isNull() | F.isnan(col), fill).otherwise(col).alias(name)
    return F.coalesce(col, fill).alias(name)


def cuts_below(cuts: Column, most: int, value: Column) -> Column:
    """How many of the sorted values in the array ``cuts``, at most ``most``, are
    less than ``value``, found by halving steps."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(max(1, most).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(cuts, at + step - 1) < value, at + step).otherwise(at))


def same_value(left: Column, right: Column) -> Column:
    """NULL-safe equality where NaN equals NaN (Spark's ``<=>``)."""
    return left.eqNullSafe(right)
