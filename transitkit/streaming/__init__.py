"""Structured Streaming versions of the incremental jobs.

Streams are read from folders of Parquet files as they land.  Stateful
operators are Spark's streaming aggregations (state kept per key in the
state store, recovered from the checkpoint after a stop).  Results go to an
update log: every micro-batch writes the keys it changed to its own folder,
overwritten on replay, so a restart can neither lose nor double a row.  The
current table is read from the log by keeping, per key, the row written by
the latest micro-batch.
"""
