import os

import pyarrow.parquet as pq

from tests.helpers import rows_of
from transitkit.operators import cleaning
from transitkit.plans.refresh import merge_batch, read_cleaned_table


def land(table_path, folder, parts, first, last):
    """Write rows of ``table_path`` as arrival files ``first`` .. ``last - 1``
    of ``parts`` consecutive slices, in file order."""
    table = pq.read_table(table_path)
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_incremental_refresh_equals_batch_cleaning(spark, data_root, scratch):
    source = f"{data_root}/odd/koi_cumulative.parquet"
    raw = spark.read.parquet(source)
    deliveries = spark.read.parquet(f"{data_root}/odd/koi_deliveries.parquet")
    columns = cleaning.cleaned_feature_columns(raw, deliveries)
    land(source, f"{scratch}/batches", 3, 0, 3)
    table = f"{scratch}/table"
    files = sorted(os.listdir(f"{scratch}/batches"))
    for name in files:
        assert merge_batch(spark, spark.read.parquet(f"{scratch}/batches/{name}"), name, deliveries, table, columns,
                           base_every=2)
    assert os.listdir(f"{table}/base") == ["v=2"]  # the third batch is read beside the base of the first two
    merged = rows_of(read_cleaned_table(spark, table).collect())
    assert not merge_batch(spark, spark.read.parquet(f"{scratch}/batches/{files[0]}"), files[0], deliveries,
                           table, columns)
    assert rows_of(read_cleaned_table(spark, table).collect()) == merged
    assert merged == rows_of(cleaning.clean_catalogue(raw, deliveries, columns=columns).collect())


def test_merge_after_a_stop_in_the_first_ledger_write(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/odd/koi_cumulative.parquet").limit(200)
    deliveries = spark.read.parquet(f"{data_root}/odd/koi_deliveries.parquet")
    columns = ["koi_period", "koi_ror", "koi_ror_err1", "koi_ror_err2"]
    os.makedirs(f"{scratch}/table/_ledger/_temporary/0")
    assert merge_batch(spark, raw, "first", deliveries, f"{scratch}/table", columns)
    assert not merge_batch(spark, raw, "first", deliveries, f"{scratch}/table", columns)
    assert read_cleaned_table(spark, f"{scratch}/table").count() > 0
