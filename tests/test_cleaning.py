import math

from pyspark.sql import functions as F

from transitkit.operators import cleaning, features, joins, projection


def test_constant_columns_rules(spark):
    nan = float("nan")
    rows = [(None, 5.0, nan, 0.0, nan, "a"), (None, None, nan, -0.0, 1.0, "a")]
    df = spark.createDataFrame(rows, "all_null double, five_or_null double, nans double, zeros double, "
                                     "nan_or_one double, same string")
    got = {r.column_name: r.n_distinct for r in cleaning.constant_columns(df).collect()}
    assert got == {"all_null": 0, "five_or_null": 1, "nans": 1, "zeros": 1, "same": 1}
    kept = cleaning.drop_constant_columns(df, keep=("same",)).columns
    assert kept == ["nan_or_one", "same"]


def test_constant_columns_has_no_expand(spark):
    df = spark.range(10).select(F.col("id"), (F.col("id") % 2).alias("b"), F.lit(1).alias("c"))
    plan = cleaning.constant_columns(df)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


def test_fill_missing_types_and_idempotence(spark):
    rows = [(None, None, float("nan"), None, None), (7, 2, 1.5, "x", True)]
    df = spark.createDataFrame(rows, "rowid long, n int, d double, s string, b boolean")
    once = cleaning.fill_missing(df, 0, exclude=("rowid",))
    assert [(f.name, f.dataType) for f in once.schema] == [(f.name, f.dataType) for f in df.schema]
    got = sorted((tuple(r) for r in once.collect()), key=repr)
    assert (None, 0, 0.0, None, None) in got
    twice = cleaning.fill_missing(once, 0, exclude=("rowid",))
    assert sorted((tuple(r) for r in twice.collect()), key=repr) == got


def test_radius_bounds_pass_null_and_nan(spark):
    rows = [(0.1, 0.02, -0.01), (0.1, None, -0.01), (float("nan"), 0.01, 0.01)]
    df = spark.createDataFrame(rows, "koi_ror double, koi_ror_err1 double, koi_ror_err2 double")
    got = [tuple(r) for r in cleaning.add_radius_bounds(df).select("koi_ror_min", "koi_ror_max").collect()]
    assert math.isclose(got[0][0], 0.09) and math.isclose(got[0][1], 0.12)
    assert math.isclose(got[1][0], 0.09) and got[1][1] is None
    assert math.isnan(got[2][0]) and math.isnan(got[2][1])


def test_drop_is_case_insensitive_and_ignores_unknown(spark):
    df = spark.createDataFrame([(1, 2, 3)], "rowid long, KepID long, x long")
    assert projection.drop_columns(df, ["kepid", "index"]).columns == ["rowid", "x"]


def test_column_range_is_clipped(spark):
    df = spark.createDataFrame([tuple(range(12))], ", ".join(f"c{i} int" for i in range(12)))
    assert projection.select_column_range(df, 10, 20).columns == ["c10", "c11"]


def test_join_labels_gives_k_squared_rows(spark):
    df = spark.createDataFrame([(1, "a", "x"), (1, "b", "y"), (2, "c", "z"), (None, "d", "w")],
                               "rowid long, f string, koi_disposition string")
    feats, labels = joins.split_features_labels(df)
    joined = joins.join_labels(feats, labels)
    assert joined.columns == ["rowid", "f", "koi_disposition"]
    assert joined.count() == 5


def test_feature_choice_by_substring(spark):
    df = spark.createDataFrame([(1, 2, 3.0, "a")], "rowid long, old_rowid long, x double, koi_disposition string")
    assert features.feature_columns(df) == ["x"]


def test_clean_catalogue_matches_rules_on_odd_rows(spark, data_root):
    folder = f"{data_root}/odd"
    raw = spark.read.parquet(f"{folder}/koi_cumulative.parquet")
    deliveries = spark.read.parquet(f"{folder}/koi_deliveries.parquet")
    cleaned = cleaning.clean_catalogue(raw, deliveries)
    assert cleaned.columns[0] == "rowid"
    assert cleaned.columns[-3:] == ["koi_disposition", "koi_ror_min", "koi_ror_max"]
    assert cleaned.select("rowid").distinct().count() == cleaned.count()
    assert cleaned.where(~F.col("koi_disposition").isin("CONFIRMED", "FALSE POSITIVE")).count() == 0
    numeric = [f.name for f in cleaned.schema.fields if f.dataType.typeName() in ("double", "long", "integer")]
    missing = cleaned.where(F.greatest(*[F.col(c).isNull().cast("int") for c in numeric if c != "rowid"]) == 1)
    assert missing.count() == 0
