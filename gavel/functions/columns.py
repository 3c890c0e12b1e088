"""Column expressions shared by the reports and rules.

All are built from Spark's own functions, so they stay inside whole-stage code generation.
Calendar labels are computed in UTC whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def format_period(ts, grain: str = "month") -> Column:
    """'yyyy-MM' (month) or 'yyyy-MM-dd' (day) label of an instant in UTC."""
    pattern = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}[grain]
    return F.date_format(utc_date(ts), pattern)


def utc_midnight(day: dt.date | str) -> dt.datetime:
    """Midnight UTC of a calendar date, as an aware datetime."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def days_before(as_of: dt.date | str, days: int) -> dt.datetime:
    """Midnight UTC of (as_of - days): the cutoff the recency reports compare against."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of[:10])
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return utc_midnight(as_of - dt.timedelta(days=days))


def instant(value: dt.datetime | str) -> dt.datetime:
    """Parse an ISO instant; a value without an offset is taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def clock(as_of=None) -> Column:
    """One instant for a whole job: the given as_of, else the query's current timestamp."""
    return F.lit(instant(as_of)) if as_of is not None else F.current_timestamp()


def money(x, precision: int = 38, scale: int = 2) -> Column:
    return (F.col(x) if isinstance(x, str) else x).cast(T.DecimalType(precision, scale))


def round_half_up(x: Column, digits: int) -> Column:
    """Round a decimal, halves away from zero (Spark's round, not bround)."""
    return F.round(x, digits)


def micros_between(later, earlier) -> Column:
    """Whole microseconds from earlier to later."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.unix_micros(later) - F.unix_micros(earlier)


def seconds_between(later, earlier) -> Column:
    return micros_between(later, earlier).cast("double") / F.lit(float(MICROS_PER_SECOND))


def key_text(*cols) -> Column:
    """A row's key as text: parts joined by '|', integers as decimal digits, timestamps as
    microseconds since the epoch, and a NULL part written as empty."""
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(col)
    return F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])


def key_part(df_schema: T.StructType, name: str) -> Column:
    """Text of one key column for key_text, by its declared type."""
    dtype = df_schema[name].dataType
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(F.col(name)).cast("string")
    return F.col(name).cast("string")


def row_key(df_schema: T.StructType, key: tuple[str, ...]) -> Column:
    return key_text(*[key_part(df_schema, k) for k in key])


def format_reason(template: str, *cols) -> Column:
    """Put row values into a message, as printf-style format_string."""
    return F.format_string(template, *[F.col(c) if isinstance(c, str) else c for c in cols])
