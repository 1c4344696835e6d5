from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from transitkit.operators import features


def test_keyed_split_is_stable_disjoint_and_complete(spark, duck_sf001, sf001):
    keys = spark.read.parquet(f"{sf001}/koi_cumulative.parquet").select("rowid").distinct()
    a = {tuple(r) for r in features.keyed_split(keys).select("rowid", "bucket", "part", "inner").collect()}
    shuffled = keys.repartition(7, F.rand(1)).sortWithinPartitions(F.rand(2))
    b = {tuple(r) for r in features.keyed_split(shuffled).select("rowid", "bucket", "part", "inner").collect()}
    assert a == b
    assert len(a) == keys.count()
    for rowid, bucket, part, inner in a:
        assert (part == "train") == (bucket < 9000)
        assert (inner is None) == (part == "test")
    expected = dict(duck_sf001.execute(
        "SELECT rowid, ('0x' || substr(md5('5043:' || rowid::VARCHAR), 1, 8))::BIGINT % 10000 "
        "FROM (SELECT DISTINCT rowid FROM koi_cumulative)").fetchall())
    assert {r[0]: r[1] for r in a} == expected
    parts = {r[2] for r in a}
    assert parts == {"train", "test"}


def test_label_index_matches_string_indexer(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "koi_disposition string")
    ours = {r.koi_disposition: r.label for r in features.label_index(df).collect()}
    assert ours == {"c": 0.0, "a": 1.0, "b": 2.0}
    model = StringIndexer(inputCol="koi_disposition", outputCol="label", stringOrderType="frequencyDesc").fit(df)
    assert {v: float(i) for i, v in enumerate(model.labels)} == ours


def test_assemble_features_widens_integers(spark):
    df = spark.createDataFrame([(1, 2, 0.5, "x")], "rowid long, n int, d double, koi_disposition string")
    row = features.assemble_features(df, ["n", "d"]).first()
    assert row.features == [2.0, 0.5]
