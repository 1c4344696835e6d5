"""The catalogue tables and how to load them from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table.  Names are constants so that
jobs and tests agree on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Table names inside a data folder.
CATALOGUE = "koi_cumulative"   # raw candidate catalogue, one row per candidate per release
DELIVERIES = "koi_deliveries"  # catalogue releases and their dates
SCORES = "koi_scores"          # stored scores of tuned models
OPEN_SCORES = "koi_open_scores"  # stored scores of open candidates
NOTES = "note_lines"           # text notes, one row per line

# Settled classes: the two dispositions the classifier learns.
SETTLED_CLASSES = ("CONFIRMED", "FALSE POSITIVE")
OPEN_CLASS = "CANDIDATE"
# Every disposition the archive uses, settled or not.
KNOWN_DISPOSITIONS = ("CONFIRMED", "FALSE POSITIVE", "CANDIDATE", "NOT DISPOSITIONED")

KEY = "rowid"
LABEL = "koi_disposition"
RELEASE = "koi_tce_delivname"
UPDATED = "updated_at"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder with its stored schema."""
    return spark.read.parquet(table_path(folder, name))


# The raw catalogue's columns and Spark SQL types, in stored order.
CATALOGUE_COLUMNS = (
    ("rowid", "bigint"), ("kepid", "bigint"), ("kepoi_name", "string"), ("kepler_name", "string"),
    ("koi_disposition", "string"), ("koi_pdisposition", "string"), ("koi_score", "double"),
    ("koi_fpflag_nt", "int"), ("koi_fpflag_ss", "int"), ("koi_fpflag_co", "int"), ("koi_fpflag_ec", "int"),
    ("koi_period", "double"), ("koi_period_err1", "double"), ("koi_period_err2", "double"),
    ("koi_time0bk", "double"), ("koi_impact", "double"), ("koi_impact_err1", "double"),
    ("koi_impact_err2", "double"), ("koi_duration", "double"), ("koi_duration_err1", "double"),
    ("koi_duration_err2", "double"), ("koi_depth", "double"), ("koi_ror", "double"),
    ("koi_ror_err1", "double"), ("koi_ror_err2", "double"), ("koi_prad", "double"), ("koi_teq", "bigint"),
    ("koi_insol", "double"), ("koi_model_snr", "double"), ("koi_tce_plnt_num", "int"), ("koi_steff", "bigint"),
    ("koi_slogg", "double"), ("koi_srad", "double"), ("koi_kepmag", "double"), ("ra", "double"),
    ("dec", "double"), ("koi_eccen", "double"), ("koi_eccen_err1", "double"), ("koi_ldm_coeff4", "double"),
    ("koi_sparprov", "string"), ("koi_trans_mod", "string"), ("koi_datalink_dvr", "string"),
    ("koi_datalink_dvs", "string"), ("koi_tce_delivname", "string"), ("koi_parm_prov", "string"),
    ("koi_limbdark_mod", "string"), ("koi_fittype", "string"), ("koi_disp_prov", "string"),
    ("koi_comment", "string"), ("koi_vet_stat", "string"), ("koi_vet_date", "date"),
    ("updated_at", "timestamp_ntz"),
)


def catalogue_schema() -> str:
    """The raw catalogue's schema as a DDL string, for readers that must not infer it."""
    return ", ".join(f"`{name}` {kind}" for name, kind in CATALOGUE_COLUMNS)
