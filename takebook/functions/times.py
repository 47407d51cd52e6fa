"""UTC date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    regexp_substr,
    struct,
    substring,
    timestamp_micros,
    to_csv,
    unix_micros,
    when,
)

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
_ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"


def timestamp_literal(micros: int | None) -> Column:
    """Create a timestamp literal from microseconds since the Unix epoch."""
    return timestamp_micros(lit(micros).cast("bigint"))


def floor_to_period(micros: Column, period_micros: int) -> Column:
    """Round the epoch time `micros` down to a multiple of `period_micros`."""
    return micros - pmod(micros, lit(period_micros))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        (floor_to_period(unix_micros(timestamp), MICROS_PER_DAY) / MICROS_PER_DAY).cast(
            "int"
        )
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as yyyy-MM."""
    return substring(utc_date(timestamp).cast("string"), 1, 7)


def format_utc(timestamp: Column, pattern: str = ISO_FORMAT) -> Column:
    """Format a timestamp in UTC. Uses `to_csv` because, unlike `date_format`, it accepts an explicit time zone."""
    return when(
        timestamp.isNotNull(),
        to_csv(struct(timestamp), {"timeZone": "UTC", "timestampFormat": pattern}),
    )


def parse_iso(text: Column) -> Column:
    """A time written like 2025-01-31T09:05:07.123Z; null for other forms and impossible dates."""
    return regexp_substr(text, lit(_ISO_TIMESTAMP_PATTERN)).try_cast("timestamp")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, with microsecond precision."""
    return micros_between(start, end) / MICROS_PER_SECOND
