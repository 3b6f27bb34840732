"""Time-zone-independent arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert through the session time zone and give wrong results
around daylight-saving transitions. These helpers use intervals instead, which have no time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit, pmod, regexp_substr

MICROS_PER_MINUTE = 60_000_000

# Text formats truncate timestamps to milliseconds by default.
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_LOCAL_DATETIME = rf"\A{_DATE}(?:\z|[T ]{_TIME}(?={_ZONE}?\z))"


def as_timestamp_ntz(value: datetime | str | Column) -> Column:
    """Convert a value to a ``timestamp_ntz`` literal. A Column is assumed to have that type and is returned as is."""
    return value if isinstance(value, Column) else lit(str(value)).cast("timestamp_ntz")


def interval(duration: str) -> Column:
    """Build an interval literal from a fixed duration such as ``"6 hours"``."""
    return expr(f"INTERVAL {duration}")


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 date or timestamp, dropping any UTC offset without applying it. Invalid text gives null."""
    return regexp_substr(text, lit(_LOCAL_DATETIME)).try_cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed seconds as decimal(20,6); negative if ``end`` is before ``start``."""
    return (end - start).cast("decimal(20,6)")


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds as a bigint; negative if ``end`` is before ``start``."""
    return call_function("div", end - start, interval("1 microsecond"))


def epoch() -> Column:
    """Return the Unix epoch as a ``timestamp_ntz`` literal."""
    return as_timestamp_ntz("1970-01-01")


def descending_time_key(timestamp: Column) -> Column:
    """Return a key that sorts timestamps in descending order, for use inside a struct sort key."""
    return epoch() - timestamp


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def floor_time(timestamp: Column, minutes: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``minutes``, which must divide a day evenly."""
    offset_micros = pmod(
        micros_between(epoch(), timestamp), lit(minutes * MICROS_PER_MINUTE)
    )
    return timestamp - interval("1 microsecond") * offset_micros
