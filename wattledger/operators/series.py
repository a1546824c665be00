"""Align readings to the monthly grid and pack them into one row per meter and month.

A *series* row stores its month in parallel arrays with one element per half-hour: ``kwh``,
``flags`` and optionally ``sources``. Element ``slot`` ends ``slot + 1`` half-hours after
``month_start``. The calendar limits a series to about 1,500 elements, however many lines a meter
sends. Downstream joins move nine bytes per reading, and the quality checks need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    max_by,
    posexplode,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wattledger.errors import ConfigurationError
from wattledger.functions import clock
from wattledger.operators.calendar import Calendar
from wattledger.operators.keys import (
    ARRIVAL_ORDER,
    SERIES_KEY,
    series_order,
    zone_columns,
)
from wattledger.operators.scaling import broadcast_if_small, evaluate_once, union_all
from wattledger.session import checkpoint
from wattledger.sources.contracts import FEED_CONTRACTS, FeedContract

_SLOT_BITS = 11

# Audit fields that a series stores for each resolved reading that had duplicates.
RESEND_STRUCT_SQL = "struct(interval_end, copies, kind, kwh AS kept_kwh)"


class QualityFlag(IntEnum):
    """Data quality of a half-hourly value, stored in a series as one byte."""

    ACTUAL = 0
    INTERPOLATED = 1
    ESTIMATED = 2
    SUSPECT = 3
    MISSING = 4

    @property
    def code(self) -> Column:
        """The flag as a tinyint literal, as stored in a series."""
        return expr(f"{self.value}Y")

    @property
    def label(self) -> str:
        """The flag's lowercase name, as shown in results."""
        return self.name.lower()


# The flags that can remain after gap filling.
ASSESSED_FLAGS = (
    QualityFlag.ACTUAL,
    QualityFlag.INTERPOLATED,
    QualityFlag.ESTIMATED,
    QualityFlag.SUSPECT,
)


def flag_label(code: Column) -> Column:
    """Map a stored flag code to its label."""
    return lit([flag.label for flag in QualityFlag])[code.cast("int")]


def count_flag(flag: QualityFlag) -> Column:
    """Count the half-hours in a series that have ``flag``."""
    return expr(f"bigint(size(flags) - size(array_remove(flags, {flag.value}Y)))")


def feed_rank(feeds: Sequence[FeedContract]) -> Column:
    """Return the 1-based position of a row's ``feed`` in ``feeds``."""
    return array_position(lit([feed.provider for feed in feeds]), col("feed"))


def _aggregate_subintervals(
    readings: DataFrame, key: Sequence[str], expected_count: int
) -> DataFrame:
    """Sum the subintervals of each half-hour, scaling up the total when some are null or absent."""
    non_null_count = count("kwh")
    scale = when(non_null_count >= expected_count, 1.0).otherwise(
        try_divide(lit(expected_count), non_null_count)
    )
    flag = when(non_null_count >= expected_count, QualityFlag.ACTUAL.code).when(
        non_null_count > 0, QualityFlag.ESTIMATED.code
    )
    aggregated = readings.groupBy(
        series_order(key, col("slot")), "slot", *reversed(key)
    ).agg(
        (F.sum("kwh") * scale).alias("kwh"),
        flag.otherwise(QualityFlag.MISSING.code).alias("flag"),
        max_by("source", when(isnotnull("kwh"), struct(*ARRIVAL_ORDER))).alias(
            "source"
        ),
        collect_list("resend").alias("resends"),
        non_null_count.alias("parts"),
    )
    return aggregated.drop("series_order")


def to_half_hours(
    resolved: DataFrame,
    contract: FeedContract,
    calendar: Calendar,
    series_key: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Convert one feed's ``deduplicate_readings`` output to one row per series and ``slot`` that has readings.

    Shorter intervals are summed into the half-hour in which they end. An unpaired quarter-hour is
    doubled and flagged as estimated, so that an incomplete pair is not mistaken for low consumption.
    Plant output below zero or above nameplate capacity is flagged as suspect and never clipped.
    """
    intervals_per_slot, remainder = divmod(
        clock.HALF_HOUR_SECONDS, contract.interval_minutes * 60
    )
    if remainder:
        raise ConfigurationError(
            f"{contract.provider}: its intervals do not add up to half-hours"
        )

    # Resolved readings are partitioned by series, so neither subinterval aggregation nor ``pack_series`` shuffles them.
    key = ["feed", *series_key]
    readings = resolved.join(calendar.bounds(), calendar.key()).selectExpr(
        "*",
        f"int((unix_seconds(interval_end) - unix_seconds(month_start) - 1) div {clock.HALF_HOUR_SECONDS}) AS slot",
        "concat(feed, ':', file_name) AS source",
        f"if(copies > 1, {RESEND_STRUCT_SQL}, NULL) AS resend",
    )
    if intervals_per_slot > 1:
        return _aggregate_subintervals(readings, key, intervals_per_slot)

    flag = QualityFlag.ACTUAL.code
    if contract.is_plant:
        flag = when(
            expr("kwh < 0 OR kwh > cap_kwh"), QualityFlag.SUSPECT.code
        ).otherwise(flag)
    resends = expr("if(resend IS NULL, NULL, array(resend)) AS resends")
    return readings.select(*key, "slot", "kwh", flag.alias("flag"), "source", resends)


def pack_series(
    half_hourly: DataFrame,
    calendar: Calendar,
    series_key: Sequence[str] = SERIES_KEY,
    with_sources: bool = False,
) -> DataFrame:
    """Pack ``to_half_hours`` rows into one series per feed, meter and month.

    A half-hour without a row is null and flagged as missing; it is never zero-filled.
    ``resends`` lists the readings that had duplicates, so that they can be reported without
    a second pass over the lines.
    """
    fill_values = {"kwh": lit(None).cast("double"), "flag": QualityFlag.MISSING.code}
    array_columns = {"kwh": col("cells.kwh"), "flags": col("cells.flag")}
    if with_sources:
        fill_values["source"] = lit(None).cast("string")
        array_columns["sources"] = col("cells.source")

    # The aggregation sorts by its grouping keys, and each array is then sorted by slot. A single radix
    # sort on a hash with the slot in its low bits pre-sorts the data for both.
    hashed = half_hourly.withColumn(
        "series_hash", shiftleft(xxhash64("feed", *series_key), _SLOT_BITS)
    )
    presorted = hashed.sortWithinPartitions(expr("series_hash + slot"))
    grouped = presorted.groupBy("series_hash", "feed", *series_key).agg(
        collect_list(struct("slot", *fill_values)).alias("cells"),
        flatten(collect_list("resends")).alias("resends"),
    )
    missing_cells = transform(
        array_except(sequence(lit(0), col("half_hours") - 1), col("cells.slot")),
        lambda slot: struct(
            slot.alias("slot"), *[v.alias(name) for name, v in fill_values.items()]
        ),
    )
    dense = grouped.join(calendar.bounds(), calendar.key()).withColumn(
        "cells", sort_array(concat("cells", missing_cells))
    )
    return evaluate_once(dense, **array_columns).select(
        "feed", *series_key, "month_start", *array_columns, "resends"
    )


def select_preferred_feed(
    series: DataFrame,
    feeds: Sequence[FeedContract] = FEED_CONTRACTS,
    series_key: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """For each meter-month, keep the series whose feed is listed last in ``feeds``, and add ``feed_count``.

    Feeds are never mixed within a month, because two providers may not be measuring the same thing.
    """
    series_window = Window.partitionBy(*series_key)
    ranked = series.withColumns(
        {
            "feed_count": count("*").over(series_window).cast("int"),
            "wins": feed_rank(feeds) == F.max(feed_rank(feeds)).over(series_window),
        }
    )
    return ranked.filter("wins").drop("wins")


def select_preferred_feed_in_place(
    series: DataFrame,
    feeds: Sequence[FeedContract] = FEED_CONTRACTS,
    series_key: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Apply ``select_preferred_feed`` to checkpointed series, preserving their partitioning.

    The feed is selected using only the key columns, and the result is joined back only for meter-months
    with multiple feeds. The series are shuffled only if that result is too large to broadcast.
    """
    preferred_feeds = select_preferred_feed(
        series.select("feed", *series_key), feeds, series_key
    )
    multi_feed_keys = checkpoint(
        preferred_feeds.filter("feed_count > 1").withColumnRenamed("feed", "winner")
    )
    joined = series.join(broadcast_if_small(multi_feed_keys), list(series_key), "left")
    preferred_series = joined.filter("winner IS NULL OR winner = feed")
    return preferred_series.select(
        *series.columns, expr("coalesce(feed_count, 1) AS feed_count")
    )


def find_grid_violations(series: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the series whose element count (``labels``) differs from their month's ``half_hours``.

    Packing only adds missing half-hours, so a duplicate or off-grid label makes the count too high,
    as does a duplicate series.
    """
    label_counts = series.groupBy(*SERIES_KEY).agg(F.sum(size("kwh")).alias("labels"))
    with_expected = label_counts.join(calendar.bounds(), "billing_month", "left")
    return with_expected.filter("NOT labels <=> half_hours").select(
        *SERIES_KEY, "labels", "half_hours"
    )


def pad_missing_month(
    series: DataFrame, meters: DataFrame, month: str | None, calendar: Calendar
) -> DataFrame:
    """Return all series for ``meters``, adding an all-missing series for each meter that has none in ``month``.

    The series are shuffled once, by meter, which is the partitioning that per-meter models need.
    """
    target_month = lit(month).cast("string")
    meter_window = Window.partitionBy("meter_id")
    placeholders = meters.select(
        target_month.alias("billing_month"), "meter_id", lit(True).alias("blank")
    ).distinct()
    combined = union_all(
        [
            series.select(*SERIES_KEY, "kwh", "flags", lit(False).alias("blank")),
            placeholders,
        ]
    ).withColumns(
        {
            "wanted": F.max("blank").over(meter_window),
            "delivered": F.max(
                ~col("blank") & (col("billing_month") == target_month)
            ).over(meter_window),
        }
    )
    padded = combined.filter("wanted AND NOT (blank AND delivered)").join(
        calendar.bounds(), "billing_month"
    )
    return padded.select(
        *SERIES_KEY,
        "month_start",
        expr("coalesce(kwh, array_repeat(double(NULL), half_hours)) AS kwh"),
        coalesce(
            "flags", array_repeat(QualityFlag.MISSING.code, col("half_hours"))
        ).alias("flags"),
    )


def list_resends(feed_series: DataFrame) -> DataFrame:
    """Return one row per reading that was sent more than once, with its ``copies``, ``kind`` and ``kept_kwh``."""
    return feed_series.select(
        "feed", *SERIES_KEY, *zone_columns(feed_series), inline("resends")
    )


def unpack_series(series: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode series into one row per half-hour.

    The columns are the series key, ``interval_end``, ``kwh``, ``flag``, ``source`` if available, then ``extra_columns``.
    """
    has_sources = "sources" in series.columns
    cells = arrays_zip("kwh", "flags", *(["sources"] if has_sources else []))
    exploded = series.select(
        *SERIES_KEY,
        "month_start",
        *extra_columns,
        posexplode(cells).alias("slot", "cell"),
    )
    return exploded.select(
        *SERIES_KEY,
        clock.slot_end(col("slot")).alias("interval_end"),
        "cell.kwh",
        flag_label(col("cell.flags")).alias("flag"),
        *([col("cell.sources").alias("source")] if has_sources else []),
        *extra_columns,
    )


def get_actual_readings(series: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the half-hours that are flagged as actual and have a non-null ``kwh``."""
    readings = unpack_series(series, *extra_columns)
    return readings.filter(
        (col("flag") == QualityFlag.ACTUAL.label) & isnotnull("kwh")
    ).drop("flag")
