"""Scalar column functions.

Each is a built-in Spark expression, so it stays inside whole-stage code generation. The
timestamp reader is also available as SQL text, because staging views are published as SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_ntz_sql(column: str) -> str:
    """SQL reading text as a zoneless timestamp.

    The wall-clock value is kept whatever the session time zone; a bare date means midnight and
    NULL stays NULL. Text that is not a timestamp fails the query instead of turning into NULL,
    whether or not the session runs in ANSI mode.
    """
    c = f"`{column}`"
    return (
        f"coalesce(try_cast({c} AS TIMESTAMP_NTZ), "
        f"if({c} IS NULL, NULL, raise_error(concat('not a timestamp in {column}: ', {c}))))"
    )


def to_timestamp_ntz(column: str) -> Column:
    """Column form of :func:`timestamp_ntz_sql`."""
    return F.expr(timestamp_ntz_sql(column))


def latest_timestamp(*columns: Column | str) -> Column:
    """Latest of several timestamps in a row, ignoring NULLs; NULL only when all are NULL."""
    return F.greatest(*[_col(c) for c in columns])


def add_amounts(a: Column | str, b: Column | str) -> Column:
    """Unrounded sum of two doubles; NULL when either is NULL."""
    return _col(a) + _col(b)


def nonzero_flag(c: Column | str) -> Column:
    """Turns a count into a boolean flag."""
    return _col(c) != 0


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date; NULL stays NULL."""
    return F.trunc(F.to_date(_col(c)), "month")


def stringify_columns(df: DataFrame) -> DataFrame:
    """Every column rendered as text, as a per-record validator sees it; NULL stays NULL."""
    return df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def short_id(column: str) -> Column:
    """Text column ``column`` as bytes that tell the same values apart: 16 for an id of 32 hexadecimal digits.

    Any other text keeps its bytes and gets one or two more, so that it never has 16. NULL stays NULL.
    :func:`full_id` gives the text back.
    """
    c = f"`{column}`"
    return F.expr(
        f"if(octet_length({c}) = 32 AND lower(hex(unhex({c}))) = {c}, unhex({c}), "
        f"concat(cast({c} AS BINARY), if(octet_length({c}) < 15, X'00', X'0000')))"
    )


def full_id(column: str) -> Column:
    """The text that :func:`short_id` was given."""
    c = f"`{column}`"
    return F.expr(
        f"if(octet_length({c}) = 16, lower(hex({c})), "
        f"cast(substring({c}, 1, octet_length({c}) - if(octet_length({c}) < 16, 1, 2)) AS STRING))"
    )


def with_short_ids(build: Callable[..., DataFrame], *inputs: DataFrame) -> DataFrame:
    """``build(*inputs)``, with the text columns named ``..._id`` in their short form meanwhile.

    Ids are most of a row's bytes, and shuffle files cannot compress them. ``build`` may compare, group and
    pass on ids under their names, and nothing else.
    """
    ids = {f.name for df in inputs for f in df.schema.fields if f.name.endswith("_id") and f.dataType.simpleString() == "string"}
    built = build(*[df.select([short_id(c).alias(c) if c in ids else F.col(f"`{c}`") for c in df.columns]) for df in inputs])
    return built.select([full_id(c).alias(c) if c in ids else F.col(f"`{c}`") for c in built.columns])
