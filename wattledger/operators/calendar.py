"""Half-hourly calendar tables for billing months.

Intervals are labelled by their end time, from 00:30 on the 1st to 00:00 on the 1st of the next month
in local time. They are counted in elapsed time, so a DST transition adds or removes two intervals.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    unix_seconds,
)

from wattledger.errors import ConfigurationError
from wattledger.functions import clock
from wattledger.functions.cells import MONTH_PATTERN, is_month
from wattledger.operators.keys import ZONE_COLUMN
from wattledger.policy import LOCAL_ZONE
from wattledger.session import locked_cached_property

# Broadcast threshold for tables with one entry per half-hour, which take up to 200 kB per month.
_MAX_BROADCAST_MONTHS = 240

# Broadcast threshold for the bounds table (one row per month). A single time zone cannot exceed it.
_MAX_BROADCAST_BOUNDS = 120_000


def with_month_bounds(months: DataFrame) -> DataFrame:
    """Add ``first_day``, ``month_start`` and ``half_hours`` to ``billing_month, zone_name`` rows."""
    first_day = concat("billing_month", lit("-01")).try_cast("date")
    start, end = (
        clock.to_instant(clock.midnight(day), col("zone_name"))
        for day in (first_day, add_months(first_day, 1))
    )
    half_hours = ceil(
        (unix_seconds(end) - unix_seconds(start)) / clock.HALF_HOUR_SECONDS
    )
    return months.withColumns(
        {
            "first_day": first_day,
            "month_start": start,
            "half_hours": half_hours.cast("int"),
        }
    )


def with_half_hours(bounds: DataFrame) -> DataFrame:
    """Explode ``with_month_bounds`` output to one row per half-hour, adding ``slot`` and ``interval_end``."""
    slots = bounds.withColumn("slot", explode(sequence(lit(0), col("half_hours") - 1)))
    return slots.withColumn("interval_end", clock.slot_end(col("slot")))


def build_labelled_grid(months: DataFrame) -> DataFrame:
    """Build one row per half-hour for each distinct ``billing_month, zone_name``, with its local time label."""
    grid = with_half_hours(
        with_month_bounds(months.select("billing_month", "zone_name").distinct())
    )
    wall_time = clock.wall_time("interval_end", col("zone_name"))
    return grid.select(
        "billing_month",
        "zone_name",
        (col("slot") + 1).alias("interval_no"),
        "interval_end",
        clock.format_wall_time(wall_time).alias("local_label"),
        ((wall_time - unix_seconds("interval_end")) / 60)
        .cast("int")
        .alias("utc_offset_minutes"),
    )


def get_configured_months(portfolios: DataFrame) -> list[str]:
    """Collect the distinct valid billing months in ``portfolios``. The month format allows at most 120,000."""
    months = portfolios.select("billing_month").filter(is_month(col("billing_month")))
    return [row[0] for row in months.distinct().collect()]


class Calendar:
    """Calendar tables for the billing months of one run, in a single time zone."""

    # Key columns of the calendar tables in addition to the month.
    zone_key: tuple[str, ...] = ()

    def __init__(
        self, spark: SparkSession, months: Iterable[str], zone: Column | str
    ) -> None:
        self.spark = spark
        self.months = sorted(set(months))
        self.zone, self.zones = zone, [zone]
        for month in self.months:
            if not re.fullmatch(MONTH_PATTERN, month):
                raise ConfigurationError(f"{month!r} is not a month like 2025-11")

    @classmethod
    def configured(cls, portfolios: DataFrame, zone: str) -> Calendar:
        """Create a calendar for the months returned by ``get_configured_months``."""
        return cls(portfolios.sparkSession, get_configured_months(portfolios), zone)

    @property
    def latest_month(self) -> str | None:
        """The latest billing month, or None if the calendar is empty."""
        return self.months[-1] if self.months else None

    def key(self, column: str = "billing_month") -> list[str]:
        """Return the join key for a calendar table: ``column`` plus the time zone column, if any."""
        return [column, *self.zone_key]

    def label_zone(self, zone_name: str) -> Column | str:
        """Return the time zone for parsing timestamp labels, resolving ``LOCAL_ZONE`` to the calendar's zone."""
        return self.zone if zone_name == LOCAL_ZONE else zone_name

    @locked_cached_property
    def _bounds(self) -> DataFrame:
        def explode_values(values: list[str]) -> Column:
            return explode(lit(values).cast("array<string>"))

        months = self.spark.range(1, numPartitions=1).select(
            explode_values(self.months).alias("billing_month")
        )
        if self.zone_key:
            return with_month_bounds(
                months.withColumn(ZONE_COLUMN, explode_values(self.zones))
            )
        return with_month_bounds(months.withColumn(ZONE_COLUMN, lit(self.zone))).drop(
            ZONE_COLUMN
        )

    @locked_cached_property
    def span(self) -> tuple[int, int]:
        """The start of the first month and the end of the last, in Unix seconds, or ``(0, 0)`` if empty."""
        start = unix_seconds("month_start")
        min_max = self._bounds.agg(
            F.min(start), F.max(start + col("half_hours") * clock.HALF_HOUR_SECONDS)
        ).first()
        return min_max[0] or 0, min_max[1] or 0

    def bounds(self) -> DataFrame:
        """Return each month's ``first_day``, ``month_start`` and ``half_hours`` count, broadcast if small enough."""
        return self.for_lookup(self._bounds, _MAX_BROADCAST_BOUNDS)

    def grid(self) -> DataFrame:
        """Return one row per half-hour, with ``billing_month``, 0-based ``slot`` and ``interval_end``."""
        return with_half_hours(self._bounds).select(*self.key(), "slot", "interval_end")

    def steps(self, seconds: int) -> DataFrame:
        """Return the ``interval_end`` of every interval of the given length, with its month's ``first_day``."""
        end_offsets = sequence(
            lit(seconds), col("half_hours") * clock.HALF_HOUR_SECONDS, lit(seconds)
        )
        intervals = self._bounds.withColumn("elapsed", explode(end_offsets))
        interval_end = clock.add_seconds("month_start", col("elapsed")).alias(
            "interval_end"
        )
        return intervals.select(*self.key("first_day"), interval_end)

    def by_slot(self, name: str, value: Column) -> DataFrame:
        """Evaluate ``value`` over the ``grid`` and collect it per month into array column ``name``, in slot order."""
        ordered_values = sort_array(collect_list(struct("slot", name)))[name].alias(
            name
        )
        return self.for_lookup(
            self.grid().withColumn(name, value).groupBy(*self.key()).agg(ordered_values)
        )

    def peers(self) -> DataFrame:
        """Return a per-month array where ``peers[slot]`` lists the slots ending at the same local weekday and time."""
        peer_window = Window.partitionBy(
            *self.key(), clock.time_of_week("interval_end", self.zone)
        )
        return self.by_slot("peers", sort_array(collect_list("slot").over(peer_window)))

    def for_lookup(self, df: DataFrame, max_months: int | None = None) -> DataFrame:
        """Add a broadcast hint to a calendar table, or a sort-merge hint if months times zones exceeds the limit."""
        should_broadcast = len(self.months) * len(self.zones) <= (
            max_months or _MAX_BROADCAST_MONTHS
        )
        return df.hint("broadcast" if should_broadcast else "merge")


class ZonedCalendar(Calendar):
    """A calendar of the same months in several time zones. The zone column is part of its tables' join key."""

    zone_key = (ZONE_COLUMN,)

    def __init__(
        self, spark: SparkSession, months: Iterable[str], zones: Iterable[str]
    ) -> None:
        super().__init__(spark, months, col(ZONE_COLUMN))
        self.zones = sorted(set(zones))
