"""Column expressions shared by the jobs; all are built-in Spark functions."""

from ratewise.functions.columns import (
    decimal_or_null,
    drop_trailing_cr,
    integer_or_null,
    release_year,
    row_id,
    seeded_key,
    trim_space,
)

__all__ = [
    "decimal_or_null",
    "drop_trailing_cr",
    "integer_or_null",
    "release_year",
    "row_id",
    "seeded_key",
    "trim_space",
]
