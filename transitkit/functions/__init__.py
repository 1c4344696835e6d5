"""Column expressions shared by operators and jobs.  All are built from Spark
SQL functions, so they run inside whole-stage code generation."""
from transitkit.functions.columns import (
    key_bucket, is_settled, radius_bound, zero_if_missing, is_numeric_type, same_value,
)

__all__ = [
    "key_bucket", "is_settled", "radius_bound", "zero_if_missing",
    "is_numeric_type", "same_value",
]
