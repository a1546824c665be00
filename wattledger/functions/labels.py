"""Strict parsing of the timestamp labels in meter feeds.

Spark's parsers are too lenient for billing: for example, they read ``10:30`` as a time on the
current date. A label must therefore match its layout exactly before it is converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    regexp_replace,
    substring,
    timestamp_seconds,
    translate,
    when,
)

from wattledger.functions.clock import is_ambiguous, to_instant, format_wall_time

_PADDED_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d"

# Timestamp layouts that a provider contract can specify.
LAYOUT_PATTERNS = {
    "iso": rf"^\d{{4}}-\d\d-\d\dT{_PADDED_TIME_PATTERN}:[0-5]\d(?:Z|[+-]{_PADDED_TIME_PATTERN})?\z",
    "day_first": rf"^\d\d?/\d\d?/\d{{4}} {_TIME_PATTERN}\z",
    "year_first": rf"^\d{{4}}-\d\d?-\d\d? {_TIME_PATTERN}\z",
}


def label_wall_time(label: Column, layout: Column | str) -> Column:
    """Parse a label into a wall time, or null if it does not match the layout or its date is invalid."""
    if isinstance(layout, Column):
        return coalesce(
            *[
                when(layout == name, label_wall_time(label, name))
                for name in LAYOUT_PATTERNS
            ]
        )
    if layout == "iso":
        normalised = substring(label, 1, 19)
    elif layout == "day_first":
        normalised = regexp_replace(label, r"^(\d+)/(\d+)/(\d+)", "$3-$2-$1")
    else:
        normalised = label
    since_epoch = normalised.try_cast("timestamp_ntz") - expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    return when(label.rlike(LAYOUT_PATTERNS[layout]), since_epoch.cast("long"))


def label_offset(label: Column) -> Column:
    """Return a valid label's explicit offset in seconds east of UTC, or null if it has none."""
    offset_prefix = substring(label, 20, 1)
    hours, minutes = (substring(label, start, 2).try_cast("int") for start in (21, 24))
    seconds = hours * 3600 + minutes * 60
    return (
        when(offset_prefix == "Z", 0)
        .when(offset_prefix == "+", seconds)
        .when(offset_prefix == "-", -seconds)
    )


def label_instant(label: Column, wall_seconds: Column, zone: Column | str) -> Column:
    """Convert a label's wall time to an instant using its explicit offset, falling back to ``zone``."""
    return coalesce(
        timestamp_seconds(wall_seconds - label_offset(label)),
        to_instant(wall_seconds, zone),
    )


def label_is_ambiguous(
    label: Column, wall_seconds: Column, zone: Column | str
) -> Column:
    """Return true if a label has no explicit offset and its wall time is skipped or repeated in ``zone``."""
    return when(
        label_offset(label).isNull(), is_ambiguous(wall_seconds, zone)
    ).otherwise(False)


def format_label(wall_seconds: Column, layout: str) -> Column:
    """Format a whole-minute wall time as a zero-padded label. ``iso`` labels are marked as UTC."""
    formatted = format_wall_time(wall_seconds)
    if layout == "iso":
        return concat(translate(formatted, " ", "T"), lit(":00Z"))
    if layout == "day_first":
        return regexp_replace(formatted, r"^(\d+)-(\d+)-(\d+)", "$3/$2/$1")
    return formatted
