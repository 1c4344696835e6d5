"""Session helpers: building a session and storing what later steps read again.

Jobs that write intermediate tables, models or streaming checkpoints put them
under the folder named by ``spark.checkpoint.dir``, which on a cluster is
shared storage visible to every executor.  A session without that setting
uses its own warehouse folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "transitkit",
                  config: Mapping[str, str] | None = None) -> SparkSession:
    """A session tuned for local runs: few shuffle partitions, AQE on, no UI.

    ``config`` adds or replaces Spark settings."""
    settings = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    } | dict(config or {})
    spark = SparkSession.builder.master(master).appName(app_name).config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate output: ``spark.checkpoint.dir``, else the
    session's warehouse folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) \
        or spark.sparkContext.getConf().get("spark.checkpoint.dir", None) \
        or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_folder(spark)}/transitkit/{job}/{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in a new run folder and read it back.

    Later steps then read stored columns instead of running the plan again:
    lineage is cut, a lost executor costs a re-read, and Spark knows the
    table's true size when it plans joins."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
