"""Projections: by name, by position, and dropping named columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep the named columns, in the order given."""
    return df.select(*list(columns))


def select_column_range(df: DataFrame, start: int = 10, stop: int = 20) -> DataFrame:
    """Keep the columns at zero-based positions ``[start, stop)``, clipped to the width."""
    return df.select(*df.columns[max(start, 0):max(stop, 0)])


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by name, matching case-insensitively and ignoring unknown names.

    The remaining columns keep their order.  Dropping is a projection, so the
    Parquet scan never reads the dropped columns.
    """
    lowered = {n.lower() for n in names}
    return df.select(*[c for c in df.columns if c.lower() not in lowered])
