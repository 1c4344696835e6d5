import duckdb
import numpy as np
import pytest

from tests.helpers import norm
from transitkit.operators import cleaning
from transitkit.operators.features import collinear_groups
from transitkit.plans import releases
from transitkit.plans.cleaning import cleaned_catalogue, collinear_feature_groups


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_gaps_are_near_the_exact_ones(spark, data_root, name):
    folder = f"{data_root}/{name}"
    con = duckdb.connect()
    for t in ("koi_cumulative", "koi_deliveries"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    exact = {r[:5]: r[5] for r in con.execute(releases.EXACT_DISTRIBUTION_SHIFT_SQL).fetchall()}
    got = {tuple(r)[:5]: r.gap for r in releases.feature_distribution_shift(spark, folder).collect()}
    assert got.keys() == exact.keys() and len(got) > 26
    assert all((gap is None) == (exact[k] is None) and (gap is None or abs(gap - exact[k]) <= 0.005) for k, gap in got.items())


def test_a_new_release_leaves_the_other_summaries(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/odd/koi_cumulative.parquet")
    deliveries = spark.read.parquet(f"{data_root}/odd/koi_deliveries.parquet")
    for (name,) in sorted(raw.select("koi_tce_delivname").distinct().collect()):
        releases.store_summaries(raw.where(raw.koi_tce_delivname == name), f"{scratch}/summaries")
    at_once = releases.feature_distribution_shift(spark, f"{data_root}/odd")
    one_by_one = releases.stored_shifts(spark, f"{scratch}/summaries", deliveries)
    assert sorted(map(norm, one_by_one.collect()), key=repr) == sorted(map(norm, at_once.collect()), key=repr)


def test_changes_follow_the_cleaned_table(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    raw, deliveries = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("koi_cumulative", "koi_deliveries"))
    columns = cleaning.cleaned_feature_columns(raw, deliveries)
    delivered = {r.koi_tce_delivname for r in raw.select("koi_tce_delivname").distinct().collect()}
    expected, before, merged = [], {}, []
    for release in [r.delivname for r in deliveries.orderBy("released").collect() if r.delivname in delivered]:
        merged.append(release)
        table = cleaning.clean_catalogue(raw.where(raw.koi_tce_delivname.isin(merged)), deliveries, columns=columns)
        after = {r.rowid: r for r in table.collect()}
        for key in before.keys() | after.keys():
            old, new = before.get(key), after.get(key)
            if old != new:
                change = "added" if old is None else "removed" if new is None else "changed"
                differing = [c for c in table.columns if old[c] != new[c]] if change == "changed" else None
                expected.append((release, key, change, old and old.koi_disposition, new and new.koi_disposition, differing))
        before = after
    changes = releases.cleaned_table_changes(spark, folder, out=scratch)
    assert {r[2] for r in expected} == {"added", "removed", "changed"}
    assert sorted(map(tuple, changes.collect()), key=repr) == sorted(expected, key=repr)
    again = releases.cleaned_table_changes(spark, folder, out=scratch)
    assert again.count() == len(expected)


def test_collinear_groups_equal_a_plain_correlation_matrix(spark, sf001):
    cleaned = cleaned_catalogue(spark, sf001).drop("rowid", "koi_disposition")
    values = np.array(cleaned.collect(), dtype=float)
    matrix = np.corrcoef(values.T)
    np.fill_diagonal(matrix, 0)
    got = {r.feature: r for r in collinear_feature_groups(spark, sf001).collect()}
    assert got.keys() == {c for c, row in zip(cleaned.columns, matrix) if np.abs(row).max() >= 0.9} != set()
    for i, name in enumerate(cleaned.columns):
        if name in got:
            best = np.abs(matrix[i]).argmax()
            assert got[name].partner == cleaned.columns[best] and got[name].correlation == pytest.approx(matrix[i, best])
            assert got[name].feature_group == got[got[name].partner].feature_group


def test_links_join_a_chain_whatever_the_units(spark):
    rng = np.random.default_rng(5)
    a, noise, more = rng.normal(size=(3, 500))
    b = a + 0.42 * noise
    c = b + 0.42 * more
    table = spark.createDataFrame([(float(x), float(-1e-9 * y), float(1e6 + z), 7.0) for x, y, z in zip(a, b, c)], "a double, b double, c double, same double")
    assert abs(np.corrcoef(a, c)[0, 1]) < 0.9
    found = {r.feature: (r.feature_group, r.group_size) for r in collinear_groups(table, table.columns).collect()}
    assert found == dict.fromkeys("abc", ("a", 3))
    assert collinear_groups(table.limit(0), table.columns).count() == 0
