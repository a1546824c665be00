"""Resample readings of any duration and alignment to the half-hour grid, splitting those that cross a boundary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from wattledger.functions import clock
from wattledger.operators.calendar import with_half_hours, with_month_bounds

REGRID_COLUMNS = ("interval_end", "billing_month", "kwh", "flag", "covered_seconds")


def prorate_to_half_hours(readings: DataFrame, key: Sequence[str]) -> DataFrame:
    """Prorate each reading's ``kwh`` over the ``seconds`` before its ``interval_end`` and sum by half-hour.

    Returns ``energy`` and ``covered_seconds`` for every half-hour that a reading overlaps. Null
    readings contribute to neither. Half-hours are aligned to UTC, which matches nearly every time zone.
    """
    end = unix_seconds("interval_end")
    half_hour = lit(clock.HALF_HOUR_SECONDS)
    start = end - col("seconds")
    slot_starts = sequence(start - pmod(start, half_hour), end - 1, half_hour)
    overlap = least(end, col("begins") + half_hour) - greatest(start, "begins")
    return (
        readings.withColumn("begins", explode(slot_starts))
        .groupBy(*key, "begins")
        .agg(
            F.sum(col("kwh") * (overlap / col("seconds"))).alias("energy"),
            F.sum(when(isnotnull("kwh"), overlap).otherwise(0)).alias(
                "covered_seconds"
            ),
        )
        .withColumn("interval_end", timestamp_seconds(col("begins") + half_hour))
        .drop("begins")
    )


def pad_and_flag_half_hours(
    half_hours: DataFrame, key: Sequence[str], zone: str
) -> DataFrame:
    """Pad ``prorate_to_half_hours`` output to full billing months and derive ``kwh`` and ``flag``.

    A fully covered half-hour is flagged as actual. A partially covered one is scaled up and flagged as
    estimated, so that it is not mistaken for low consumption. One with no coverage is flagged as missing.
    """
    month = left(clock.local_day("interval_end", zone).cast("string"), lit(7)).alias(
        "billing_month"
    )
    months = half_hours.select(*key, month, lit(zone).alias("zone_name")).distinct()
    covered_seconds = coalesce("covered_seconds", lit(0))
    energy = col("energy")
    is_fully_covered = covered_seconds >= clock.HALF_HOUR_SECONDS
    has_coverage = covered_seconds > 0
    derived_columns = {
        "kwh": when(is_fully_covered, energy).when(
            has_coverage, energy * clock.HALF_HOUR_SECONDS / covered_seconds
        ),
        "flag": when(is_fully_covered, "actual")
        .when(has_coverage, "estimated")
        .otherwise("missing"),
        "covered_seconds": covered_seconds,
    }
    grid = with_half_hours(with_month_bounds(months))
    return (
        grid.join(half_hours, [*key, "interval_end"], "left")
        .withColumns(derived_columns)
        .select(*key, *REGRID_COLUMNS)
    )
