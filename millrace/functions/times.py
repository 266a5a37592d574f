"""UTC timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from millrace.errors import InvalidJob

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MICROS_PER_UNIT = {
    "microsecond": 1,
    "millisecond": MILLISECOND,
    "second": SECOND,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
    "week": 7 * DAY,
}
DURATION_PART_PATTERN = rf"\s*(\d+)\s+({'|'.join(MICROS_PER_UNIT)})s?\s*"
ZONED_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)


def duration_micros(duration: str) -> int:
    """Parse a duration such as '10 minutes' or '1 hour 30 minutes' into microseconds."""
    normalized = duration.lower().removeprefix("interval")
    if not re.fullmatch(f"(?:{DURATION_PART_PATTERN})+", normalized):
        raise InvalidJob(f"{duration!r} is not a duration such as '10 minutes'")
    parts = re.findall(DURATION_PART_PATTERN, normalized)
    return sum(int(count) * MICROS_PER_UNIT[unit] for count, unit in parts)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_index(timestamp: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing `timestamp`, from the Unix epoch."""
    return floor_div(unix_micros(timestamp), period_micros)


def utc_hour(timestamp: Column) -> Column:
    return timestamp_micros(period_index(timestamp, HOUR) * HOUR)


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def elapsed(start: Column, end: Column, unit_micros: int) -> Column:
    """Return the units elapsed from `start` to `end`, rounded down (-0.5 becomes -1)."""
    return floor_div(unix_micros(end) - unix_micros(start), unit_micros)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a Z suffix or UTC offset; return null otherwise."""
    return when(text.rlike(ZONED_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
