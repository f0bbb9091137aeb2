"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# ISO 8601 date and time with optional fractional seconds, and the UTC offsets that may follow it.
DATE_TIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    A bare cast is too permissive: it accepts ``"2024"`` or ``"08:00"`` and interprets strings
    without an offset in the session time zone.
    """
    return (
        F.when(text.rlike(rf"^{DATE_TIME_PATTERN}{OFFSET_PATTERN}\z"), text)
        .when(text.rlike(rf"^{DATE_TIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
        .try_cast("timestamp")
    )


def add_seconds(timestamp: Column | str, seconds: Column) -> Column:
    """Add a signed number of elapsed seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds.cast("long") * SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def micros_to_seconds(micros: Column) -> Column:
    """Convert microseconds to whole seconds, truncating toward zero."""
    return F.call_function("div", micros, F.lit(SECOND))


def gap_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated toward zero."""
    return micros_to_seconds(micros_between(start, end))


def max_gap_micros(max_gap_s: int) -> int:
    """Return the largest gap, in microseconds, that still truncates to ``max_gap_s`` seconds."""
    if max_gap_s < 0:
        raise ValueError(f"max_gap_s must not be negative, got {max_gap_s}")
    return (max_gap_s + 1) * SECOND - 1


def within_gap(left: Column | str, right: Column | str, max_gap_s: int) -> Column:
    """Return whether timestamps are at most ``max_gap_s`` whole seconds apart, in either order."""
    exclusive_limit = F.lit(max_gap_micros(max_gap_s) + 1)
    return F.call_function("div", micros_between(left, right), exclusive_limit) == 0


def floor_to(micros: Column, step: int) -> Column:
    """Round epoch microseconds down to a multiple of ``step``, including times before 1970."""
    return micros - F.pmod(micros, F.lit(step))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, 0 to 23."""
    return (F.pmod(F.unix_micros(timestamp), F.lit(DAY)) / HOUR).cast("int")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def local_weekday(timestamp: Column | str, time_zone: str) -> Column:
    """Return the ISO weekday of a timestamp in ``time_zone``, 1 for Monday to 7 for Sunday."""
    return F.weekday(utc_day(F.from_utc_timestamp(timestamp, time_zone))) + 1


def local_hour(timestamp: Column | str, time_zone: str) -> Column:
    """Return the wall-clock hour of a timestamp in ``time_zone``, 0 to 23."""
    return utc_hour(F.from_utc_timestamp(timestamp, time_zone))
