"""Small builders for reference SQL over wide tables (DuckDB dialect)."""

from __future__ import annotations

from collections.abc import Iterable

NUMERIC = ("bigint", "int", "double")


def quoted(values: Iterable[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def filled(name: str, kind: str) -> str:
    """A column with numeric NULL (and NaN) replaced by 0."""
    if kind == "double":
        return f"CASE WHEN {name} IS NULL OR isnan({name}) THEN 0.0 ELSE {name} END AS {name}"
    if kind in NUMERIC:
        return f"coalesce({name}, 0) AS {name}"
    return name
