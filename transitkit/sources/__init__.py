"""Readers and writers: Parquet tables, CSV folders, text lines and models."""

from transitkit.sources.tables import read_table, CATALOGUE, DELIVERIES, SCORES, NOTES
from transitkit.sources.models import save_model, load_model

__all__ = [
    "read_table", "CATALOGUE", "DELIVERIES", "SCORES", "NOTES",
    
    "save_model", "load_model",
]
