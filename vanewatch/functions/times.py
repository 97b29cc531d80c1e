"""Date and time expressions. All use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from vanewatch.functions.sql import quoted

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ZONE_PATTERN = r"Z|[+-]\d\d:\d\d"
_FULL_TIMESTAMP_PATTERN = (
    rf"^\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:(?:\.\d+)?(?:{_ZONE_PATTERN}))?\z"
)
_LOCAL_DATETIME_PATTERN = (
    r"\d{4}(?:-\d\d(?:-\d\d(?:[T ]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?)?)?)?"
)
_NO_ZONE_AFTER_DATE = r"(?![\d-]+[Z+:])"
_ISO_TIMESTAMP_PATTERN = (
    rf"^\s*{_NO_ZONE_AFTER_DATE}({_LOCAL_DATETIME_PATTERN})({_ZONE_PATTERN})?\s*\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def parse_timestamp_sql(expr: str) -> str:
    """Build the SQL equivalent of :func:`parse_timestamp` for a string-valued SQL expression."""
    # Validate the format first, because Spark's cast also accepts formats such as time-only strings. The first
    # branch handles nearly every row with one regex match; the second normalises partial or padded timestamps.
    return f"""try_cast(CASE
        WHEN {expr} RLIKE r'{_FULL_TIMESTAMP_PATTERN}' THEN if(octet_length({expr}) = 19, concat({expr}, 'Z'), {expr})
        WHEN {expr} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN concat(
            overlay('0000-01-01 00:00:00' PLACING regexp_extract({expr}, r'{_ISO_TIMESTAMP_PATTERN}', 1) FROM 1),
            regexp_replace(regexp_extract({expr}, r'{_ISO_TIMESTAMP_PATTERN}', 2), r'^\\z', 'Z'))
    END AS timestamp)"""


def parse_timestamp(column: str) -> Column:
    """Parse an ISO 8601 string as a timestamp, returning null for other formats or invalid dates.

    Date and time are separated by ``T`` or a space. Values without an offset are treated as UTC,
    surrounding whitespace is ignored, and omitted trailing fields default to their minimum value.
    """
    return F.expr(parse_timestamp_sql(quoted(column)))


def period_number(column: str, duration: timedelta) -> Column:
    """Return the timestamp's period index, counting periods of length ``duration`` from the Unix epoch."""
    micros = f"unix_micros({quoted(column)})"
    return F.expr(
        f"({micros} - pmod({micros}, {to_micros(duration)}L)) div {to_micros(duration)}L"
    )


def period_start(column: str, duration: timedelta) -> Column:
    """Truncate the timestamp to the start of its period of length ``duration``."""
    return F.timestamp_micros(period_number(column, duration) * to_micros(duration))


def clock_hour(column: str) -> Column:
    """Truncate the timestamp to the UTC hour."""
    return period_start(column, HOUR)


def utc_date(column: str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_number(column, DAY).cast("int"))


def add_hours(column: str, hours: int | Column) -> Column:
    """Add ``hours`` to the timestamp. Unlike interval arithmetic, this ignores daylight saving time."""
    return F.timestamp_micros(F.unix_micros(column) + hours * to_micros(HOUR))


def previous_instant(timestamp: str | Column) -> Column:
    """Subtract one microsecond, converting an exclusive upper bound to an inclusive one."""
    return F.timestamp_micros(F.unix_micros(timestamp) - 1)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(HOUR)
