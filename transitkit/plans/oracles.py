"""Reference SQL (DuckDB dialect) for the reports whose result SQL can state,
collected from the plan modules.  Tests compare each report with its SQL."""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    from transitkit.plans import catalogue, cleaning, evaluation, notes, review, scores, vetting
    found: dict[str, str] = {}
    for module in (catalogue, notes, evaluation, cleaning, review, scores, vetting,):
        found.update(getattr(module, "REFERENCE_SQL", {}))
    return found
