"""Physical plans: work stays in the JVM, filters reach the scan, scans read
only the columns a report needs."""

import pytest

from transitkit.plans import catalogue, evaluation, notes


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [
    catalogue.latest_candidate_versions, catalogue.column_profile, catalogue.duplicate_rowid_report,
    catalogue.host_star_candidate_counts, catalogue.settled_class_counts, notes.file_word_counts,
    notes.top_words, evaluation.outcome_counts, evaluation.regression_metrics,
])
def test_no_python_evaluation(spark, sf001, report):
    plan = plan_of(report(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_settled_filter_is_pushed_to_the_scan(spark, sf001):
    plan = plan_of(catalogue.settled_candidates(spark, sf001))
    assert "PushedFilters: [In(koi_disposition" in plan


def test_projection_prunes_the_scan(spark, sf001):
    plan = plan_of(catalogue.label_table(spark, sf001))
    assert "ReadSchema: struct<rowid:bigint,koi_disposition:string>" in plan
    plan = plan_of(catalogue.settled_class_counts(spark, sf001))
    assert "koi_comment" not in plan


def test_host_star_counts_have_no_expand(spark, sf001):
    assert "Expand" not in plan_of(catalogue.host_star_candidate_counts(spark, sf001))
