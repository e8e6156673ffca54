"""Date and timestamp expressions whose results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_date,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_like,
    regexp_replace,
    timestamp_seconds,
    to_date,
    unix_seconds,
    when,
)

# Schema inference treats strings with this prefix as timestamps.
TIMESTAMP_PREFIX_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"

# The catalog's date formats for months (anomes) and days (anomesdia).
MONTH_FORMAT = "yyyyMM"
DAY_FORMAT = "yyyyMMdd"

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def looks_like_timestamp(text: Column | str) -> Column:
    """Check whether a string starts with a date and time, without validating their values."""
    return regexp_like(text, lit(TIMESTAMP_PREFIX_PATTERN))


def parse_timestamp_sql(text_sql: str, fraction_digits: int | None = None) -> str:
    """Build the SQL for :func:`parse_timestamp`, for use in generated expressions."""
    fraction = f"([.][0-9]{{1,{fraction_digits or ''}}})?"
    pattern = rf"\A(?!0000){TIMESTAMP_PREFIX_PATTERN}{fraction}(Z|[+-][0-9]{{2}}:[0-9]{{2}})?\z"
    has_zone = (
        f"endswith({text_sql}, 'Z') OR substring({text_sql}, -6, 1) IN ('+', '-')"
    )
    zoned_sql = f"if({has_zone}, {text_sql}, concat({text_sql}, 'Z'))"
    return f"CASE WHEN {text_sql} RLIKE r'{pattern}' THEN try_cast({zoned_sql} AS TIMESTAMP_LTZ) END"


def parse_timestamp(column_name: str, fraction_digits: int | None = None) -> Column:
    """Parse the named column as a timestamp, assuming UTC if there is no offset.

    The format is a date, a space or ``T``, a time, optional fractional seconds and an optional ``Z`` or offset. Returns
    null for invalid dates, trailing text, or fractional seconds longer than ``fraction_digits`` if that is set.
    """
    return expr(parse_timestamp_sql(column_name, fraction_digits))


def utc_wall_time_sql(timestamp_sql: str) -> str:
    """Build SQL that converts a timestamp to its UTC wall-clock time, as a ``TIMESTAMP_NTZ``."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp_sql}), TIMESTAMP_NTZ '1970-01-01')"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def format_month(timestamp: Column | str | None = None) -> Column:
    """Format a date or wall-clock timestamp as ``yyyyMM``. Defaults to the current month."""
    return date_format(
        current_date() if timestamp is None else to_date(timestamp), MONTH_FORMAT
    )


def format_day(timestamp: Column | str) -> Column:
    """Format a date or wall-clock timestamp as ``yyyyMMdd``."""
    return date_format(to_date(timestamp), DAY_FORMAT)


def parse_day(text: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` string as a date. Returns null for invalid input."""
    pattern = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"
    return when(
        regexp_like(text, lit(pattern)), regexp_replace(text, pattern, "$1-$2-$3")
    ).try_cast("date")
