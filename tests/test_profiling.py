from pyspark.sql import functions as F

from transitkit.operators import profiling


def test_column_profile_counts_nan_once_and_zero_once(spark):
    nan = float("nan")
    df = spark.createDataFrame([(0.0, "a"), (-0.0, "A"), (nan, None), (nan, "a"), (None, "a ")], "x double, s string")
    got = {r.column_name: (r.data_type, r.n_distinct, r.n_null) for r in profiling.column_profile(df).collect()}
    assert got == {"x": ("double", 2, 1), "s": ("string", 3, 1)}


def test_approx_profile_bounds(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/koi_cumulative.parquet")
    exact = {r.column_name: r.n_distinct for r in profiling.column_profile(raw).collect()}
    approx = {r.column_name: r.n_distinct_approx for r in profiling.approx_column_profile(raw).collect()}
    assert exact.keys() == approx.keys()
    for name, n in exact.items():
        if n <= 1:
            assert approx[name] == n
        assert abs(approx[name] - n) <= 0.05 * n + 1


def test_duplicate_key_report(spark):
    nan = float("nan")
    rows = [(1, "r1", nan), (1, "r1", nan), (1, "r2", 1.0), (2, "r1", None), (3, "r1", 0.0), (3, "r1", 0.0)]
    df = spark.createDataFrame(rows, "rowid long, rel string, x double")
    got = sorted(tuple(r) for r in profiling.duplicate_key_report(df, "rowid", "rel").collect())
    assert got == [(1, 3, 2, 1, 9), (3, 2, 1, 1, 4)]


def test_group_key_counts_on_hot_group(spark):
    rows = [(9, i % 50, "CONFIRMED" if i % 3 == 0 else "CANDIDATE") for i in range(600)] + [(1, 1000, None)]
    df = spark.createDataFrame(rows, "kepid long, rowid long, koi_disposition string")
    got = {r.kepid: (r.n_rows, r.n_candidates, r.n_settled) for r in profiling.group_key_counts(df).collect()}
    settled = len({i % 50 for i in range(600) if i % 3 == 0})
    assert got == {9: (600, 50, settled), 1: (1, 1, 0)}


def test_release_balance_lists_empty_release(spark):
    # made-up releases for the test
    raw = spark.createDataFrame([("a", "X"), ("a", None), ("zz", "X")], "koi_tce_delivname string, koi_disposition string")
    rel = spark.sql("SELECT 'a' AS delivname, DATE'2026-01-01' AS released UNION ALL "
                    "SELECT 'b', DATE'2026-02-01'")
    got = sorted(((r.delivname, r.koi_disposition, r.n_rows) for r in
                  profiling.release_class_balance(raw, rel).collect()), key=repr)
    assert got == sorted([("a", None, 1), ("a", "X", 1), ("b", None, 0)], key=repr)
    assert profiling.table_shape(raw).first() == (3, 2)
    assert profiling.value_counts(raw, "koi_disposition").agg(F.sum("n_rows")).first()[0] == 3
