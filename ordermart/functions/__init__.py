"""Column expressions shared by the models and reports (all JVM-side, no Python UDFs)."""

from ordermart.functions.columns import (
    add_amounts,
    latest_timestamp,
    month_start,
    nonzero_flag,
    stringify_columns,
    timestamp_ntz_sql,
    to_timestamp_ntz,
    with_short_ids,
)

__all__ = [
    "add_amounts",
    "latest_timestamp",
    "month_start",
    "nonzero_flag",
    "stringify_columns",
    "timestamp_ntz_sql",
    "to_timestamp_ntz",
    "with_short_ids",
]
