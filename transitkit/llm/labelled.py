"""Labelled documents for training, in a bounded number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitkit.session import store


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_value: int) -> DataFrame:
    """``text, label`` of up to ``per_value`` training documents for each value
    of the column ``label``, chosen by a hash of the id.

    Held-out documents and NULL ids, labels and texts are left out.  More than
    100 label values are an error: such a column holds no grades."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col(label).isNotNull()) \
        .select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    values = [r.label for r in known.select("label").distinct().orderBy("label").limit(101).collect()]
    if len(values) > 100:
        raise ValueError(f"the column {label} has more than 100 values")
    chosen = None
    for value in values:
        some = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_value)
        chosen = some if chosen is None else chosen.union(some)
    chosen = known if chosen is None else chosen
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    # at most ``per_value`` ids for each label value
    return store(texts.join(F.broadcast(chosen), "doc_id").select("text", "label"), "training_sample")
