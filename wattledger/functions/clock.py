"""Wall-clock arithmetic.

A *wall time* is a local date and time, stored as seconds since 1970-01-01 00:00 local time.
Unlike Spark's calendar functions, integer arithmetic on wall times is independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

HALF_HOUR_SECONDS = 1800
DAY_SECONDS = 86_400
SLOTS_PER_DAY = DAY_SECONDS // HALF_HOUR_SECONDS
SLOTS_PER_WEEK = 7 * SLOTS_PER_DAY


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to an instant. Fractions are dropped, as labels never have sub-second precision."""
    return timestamp_seconds(unix_seconds(instant) + seconds)


def slot_end(slot: Column, month_start: Column | str = "month_start") -> Column:
    """Return the end timestamp of a month's zero-based half-hour ``slot``."""
    return add_seconds(month_start, (slot + 1) * HALF_HOUR_SECONDS)


def _to_java_zone(zone: Column | str) -> Column | str:
    """Map ``zone`` to a Java time zone ID. Java lacks only ROC, the legacy alias of Asia/Taipei."""
    if isinstance(zone, str):
        return "Asia/Taipei" if zone == "ROC" else zone
    return when(zone == "ROC", "Asia/Taipei").otherwise(zone)


def wall_time(instant: Column | str, zone: Column | str) -> Column:
    """Convert ``instant`` to a wall time in ``zone``."""
    return unix_seconds(from_utc_timestamp(instant, _to_java_zone(zone)))


def to_instant(wall_seconds: Column, zone: Column | str) -> Column:
    """Convert a wall time in ``zone`` to an instant. The result is best-effort where ``is_ambiguous`` is true."""
    return to_utc_timestamp(timestamp_seconds(wall_seconds), _to_java_zone(zone))


def is_ambiguous(wall_seconds: Column, zone: Column | str) -> Column:
    """Return true if an offset transition in ``zone``, such as DST, skips or repeats the wall time.

    Two UTC offsets are possible near a transition. Neither is valid in a gap, and both are in an overlap.
    """

    def offset_at(seconds: Column) -> Column:
        return wall_time(timestamp_seconds(seconds), zone) - seconds

    def is_valid_offset(offset: Column) -> Column:
        return offset_at(wall_seconds - offset) == offset

    offset_before = offset_at(wall_seconds - DAY_SECONDS)
    offset_after = offset_at(wall_seconds + DAY_SECONDS)
    return when(offset_before == offset_after, False).otherwise(
        is_valid_offset(offset_before) == is_valid_offset(offset_after)
    )


def midnight(day: Column | str) -> Column:
    """Return the wall time at the start of a date."""
    return unix_date(day).cast("long") * DAY_SECONDS


def date_of(wall_seconds: Column) -> Column:
    """Return the date of a wall time."""
    return date_from_unix_date(floor(wall_seconds / DAY_SECONDS).cast("int"))


def minute_of_day(wall_seconds: Column) -> Column:
    """Return the minute of the day for a wall time, from 0 to 1439."""
    return (pmod(wall_seconds, lit(DAY_SECONDS)) / 60).cast("int")


def local_day(interval_end: Column | str, zone: Column | str) -> Column:
    """Return an interval's local date. An interval ending at midnight belongs to the previous day."""
    return date_of(wall_time(add_seconds(interval_end, -1), zone))


def slot_of_day(interval_end: Column | str, zone: Column | str) -> Column:
    """Return an interval's half-hour index within its local day, from 0 (ending 00:30) to 47."""
    return (minute_of_day(wall_time(add_seconds(interval_end, -1), zone)) / 30).cast(
        "int"
    )


def time_of_week(interval_end: Column | str, zone: Column | str) -> Column:
    """Return a key shared by intervals that end on the same local weekday and time."""
    return pmod(wall_time(interval_end, zone), lit(7 * DAY_SECONDS))


def is_workday(day: Column | str) -> Column:
    """Return true for Monday to Friday. Public holidays are treated as ordinary days."""
    return weekday(day) < 5


def format_wall_time(wall_seconds: Column) -> Column:
    """Format a wall time as ``yyyy-MM-dd HH:mm``."""
    minute = minute_of_day(wall_seconds)
    return format_string(
        "%s %02d:%02d",
        date_of(wall_seconds).cast("string"),
        (minute / 60).cast("int"),
        minute % 60,
    )
