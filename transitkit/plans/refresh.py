"""Incremental refresh of the cleaned table from newly delivered batches.

The table lives in a folder with these parts:

* ``versions/v=<n>`` -- what batch ``n`` delivered: per candidate its latest
  version's ordering (update time, release date), whether it is settled, and
  its cleaned columns.  Unsettled candidates are kept so that an older settled
  version can never come back.
* ``base/v=<n>``     -- the greatest version per candidate of batches 1 to
  ``n``, written every few batches so that reads stay short.
* ``changes/v=<n>``  -- on request, what batch ``n`` changed in the cleaned table.
* ``_ledger``        -- one row per merged batch: its number, its id and the
  base that readers start from.

Merging writes only the batch's own rows; the table is the greatest version per
candidate over the base and the batches after it, an aggregate with map-side
pre-aggregation.  A batch already in the ledger is skipped, so replays are
no-ops; a stop before the ledger append is repaired by the rerun, which writes
the same folders again.  One writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitkit.functions.columns import is_settled
from transitkit.operators import cleaning
from transitkit.operators.versions import ORDER_COLUMNS, latest_by_key, latest_versions
from transitkit.sources.files import read_if_any
from transitkit.sources.tables import KEY, LABEL, SETTLED_CLASSES

SETTLED_FLAG = "_settled"


def _ledger(spark: SparkSession, table: str) -> list[tuple[int, str, int]]:
    """``(number, batch id, base)`` of the merged batches, in order."""
    ledger = read_if_any(spark, f"{table}/_ledger")  # a folder without files is an empty ledger, too
    rows = [] if ledger is None else ledger.collect()
    return sorted((int(r["number"]), str(r["batch_id"]), int(r["base"])) for r in rows)


def _current(spark: SparkSession, table: str, number: int, base: int, key: str) -> DataFrame:
    """The greatest version per candidate after batch ``number``."""
    paths = [f"{table}/versions/v={n}" for n in range(base + 1, number + 1)]
    if base:
        paths.append(f"{table}/base/v={base}")
    return latest_by_key(spark.read.schema(spark.read.parquet(paths[0]).schema).parquet(*paths), key, ORDER_COLUMNS)


def versioned_rows(batch: DataFrame, deliveries: DataFrame, columns: Sequence[str],
                   key: str = KEY, label: str = LABEL) -> DataFrame:
    """A batch reduced to one version per candidate, with its ordering, the
    settled flag and the cleaned columns (fixed list ``columns``)."""
    latest = latest_versions(batch, deliveries, key, keep_order=True) \
        .withColumn(SETTLED_FLAG, is_settled(label, SETTLED_CLASSES))
    return cleaning.cleaned_rows(latest, columns, key, label, carry=(*ORDER_COLUMNS, SETTLED_FLAG))


def _changed_rows(rows: DataFrame, before: DataFrame | None, batch_id: str, key: str, label: str) -> DataFrame:
    """The cleaned rows that differ once a batch's versions ``rows`` have joined
    the versions ``before``."""
    columns = [c for c in rows.columns if c not in (key, SETTLED_FLAG, *ORDER_COLUMNS)]
    version = F.struct(*ORDER_COLUMNS, *[c for c in rows.columns if c != key and c not in ORDER_COLUMNS])  # compared as latest_by_key does
    new = rows.select(key, version.alias("_new"))
    if before is None:
        pairs = new.withColumn("_old", F.lit(None).cast(new.schema["_new"].dataType))
    else:
        pairs = new.join(before.select(key, version.alias("_old")), key, "left")
    pairs = pairs.withColumn("_new", F.greatest("_old", "_new"))
    was, now = (F.coalesce(F.col(f"{v}.{SETTLED_FLAG}"), F.lit(False)) for v in ("_old", "_new"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns]))
    change = F.when(now & ~was, "added").when(was & ~now, "removed").when(was & now & (F.size(differing) > 0), "changed")
    return (pairs.withColumn("change", change).where("change IS NOT NULL")
            .select(F.lit(batch_id).alias("batch_id"), key, "change", F.when(was, F.col(f"_old.{label}")).alias("old_disposition"),
                    F.when(now, F.col(f"_new.{label}")).alias("new_disposition"),
                    F.when(F.col("change") == "changed", differing).alias("changed_columns")))


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: str, deliveries: DataFrame, table: str,
                columns: Sequence[str], key: str = KEY, label: str = LABEL, base_every: int = 16,
                feed: bool = False) -> bool:
    """Merge one delivered batch into the table at ``table``, writing a new base
    once ``base_every`` batches have come since the last.  With ``feed`` the
    changes to the cleaned table are written, too; see :func:`read_changes`.

    Returns False when the ledger already lists ``batch_id``.
    """
    ledger = _ledger(spark, table)
    if any(b == batch_id for _, b, _ in ledger):
        return False
    last, _, base = ledger[-1] if ledger else (0, "", 0)
    number = last + 1
    versioned_rows(batch, deliveries, columns, key, label) \
        .write.mode("overwrite").parquet(f"{table}/versions/v={number}")
    if feed:
        before = _current(spark, table, last, base, key) if last else None
        _changed_rows(spark.read.parquet(f"{table}/versions/v={number}"), before, batch_id, key, label) \
            .write.mode("overwrite").parquet(f"{table}/changes/v={number}")
    if number - base >= base_every:
        _current(spark, table, number, base, key).write.mode("overwrite").parquet(f"{table}/base/v={number}")
        base = number
    entry = spark.createDataFrame([(number, batch_id, base)], "number int, batch_id string, base int")
    entry.write.mode("append").parquet(f"{table}/_ledger")
    return True


def read_cleaned_table(spark: SparkSession, table: str, key: str = KEY, label: str = LABEL) -> DataFrame:
    """The cleaned table as of the latest merged batch: settled candidates only,
    with the cleaning job's columns."""
    ledger = _ledger(spark, table)
    if not ledger:
        raise ValueError(f"no batch has been merged into {table}")
    number, _, base = ledger[-1]
    state = _current(spark, table, number, base, key)
    drop = {SETTLED_FLAG, *ORDER_COLUMNS}
    return state.where(F.col(SETTLED_FLAG)).select(*[c for c in state.columns if c not in drop])


def read_changes(spark: SparkSession, table: str) -> DataFrame:
    """``batch_id``, key, ``change`` (added, removed or changed), the disposition
    before and after, and the differing columns of changed rows: what each merged
    batch did to the cleaned table.  All batches must have been merged with ``feed``."""
    return spark.read.parquet(*[f"{table}/changes/v={number}" for number, _, _ in _ledger(spark, table)])


def refresh_from_batches(spark: SparkSession, batches: Sequence[tuple[str, str]], deliveries: DataFrame,
                         table: str, columns: Sequence[str]) -> DataFrame:
    """Merge ``(batch_id, parquet_path)`` batches in order and return the table."""
    for batch_id, path in batches:
        merge_batch(spark, spark.read.parquet(path), batch_id, deliveries, table, columns)
    return read_cleaned_table(spark, table)
