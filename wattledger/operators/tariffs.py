"""Time-of-use tariffs: parse time windows from free text, validate them, and price each half-hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    get,
    greatest,
    isnull,
    lag,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
)

from wattledger.functions import clock
from wattledger.operators.calendar import Calendar
from wattledger.operators.scaling import union_all

# Reserved bucket name for a free-text note about the tariff.
NOTE_KEY = "note"

# Matches a time range in a bucket's description, such as 06:30-09:00.
_CLOCK_RANGE_PATTERN = r"([0-9]{1,2}):([0-9]{2})\s*-\s*([0-9]{1,2}):([0-9]{2})"

# A tariff has 49 price slots: 0 to 47 for the half-hours of a working day, plus one for the weekend.
WEEKEND_SLOT = clock.SLOTS_PER_DAY


def price_slot(interval_end: Column | str, zone: Column | str) -> Column:
    """Return a half-hour's price slot (0 to 48), based on its local start time."""
    is_workday = clock.is_workday(clock.local_day(interval_end, zone))
    return when(is_workday, clock.slot_of_day(interval_end, zone)).otherwise(
        WEEKEND_SLOT
    )


def has_clock_range(text: Column) -> Column:
    """Return whether a bucket's description contains a time range. A bucket without one is the catch-all."""
    return coalesce(text.rlike(_CLOCK_RANGE_PATTERN), lit(False))


def parse_windows(periods: DataFrame) -> DataFrame:
    """Return one row per time range in each bucket's description, or one row numbered 0 for a catch-all.

    Every range is treated as a weekday window, regardless of the surrounding text. ``bad_clock``
    flags a range with an invalid hour or minute.
    """
    ranges = regexp_extract_all("period_text", lit(_CLOCK_RANGE_PATTERN), 0)
    exploded = periods.filter(col("tou") != NOTE_KEY).select(
        "tariff_id", "tou", posexplode_outer(ranges).alias("position", "range")
    )
    from_hour, from_minute, to_hour, to_minute = (
        regexp_extract("range", _CLOCK_RANGE_PATTERN, group).cast("int")
        for group in (1, 2, 3, 4)
    )
    has_invalid_time = (greatest(from_hour, to_hour) > 23) | (
        greatest(from_minute, to_minute) > 59
    )
    return exploded.select(
        "tariff_id",
        "tou",
        coalesce(col("position") + 1, lit(0)).alias("window_no"),
        (from_hour * 60 + from_minute).alias("start_min"),
        (to_hour * 60 + to_minute).alias("end_min"),
        isnull("range").alias("is_catch_all"),
        has_invalid_time.alias("bad_clock"),
    )


def find_period_violations(periods: DataFrame) -> DataFrame:
    """Return one row per invalid, empty or overlapping window, and per tariff without exactly one catch-all."""
    range_error = when(col("bad_clock"), "bad_clock").when(
        expr("start_min >= end_min"), "empty_window"
    )
    window_spec = Window.partitionBy("tariff_id", range_error).orderBy(
        "start_min", "end_min", "tou", "window_no"
    )
    overlap = when(col("start_min") < lag("end_min").over(window_spec), "overlap")
    window_violations = (
        parse_windows(periods)
        .filter("NOT is_catch_all")
        .select(
            "tariff_id",
            coalesce(range_error, overlap).alias("rule"),
            "tou",
            "window_no",
        )
        .filter("rule IS NOT NULL")
    )

    is_catch_all = (col("tou") != NOTE_KEY) & ~has_clock_range(col("period_text"))
    catch_all_violations = (
        periods.groupBy("tariff_id")
        .agg(
            count_if(is_catch_all).alias("catch_alls"),
            lit("catch_all_count").alias("rule"),
        )
        .filter("catch_alls != 1")
    )
    return union_all([window_violations, catch_all_violations])


def find_rate_violations(periods: DataFrame, rates: DataFrame) -> DataFrame:
    """Return one row per bucket with a missing or null rate, and per rate with no matching bucket."""
    join_keys = ["tariff_id", "tou"]
    buckets = periods.filter(col("tou") != NOTE_KEY).select(
        *join_keys, lit(True).alias("bucket")
    )
    bucket_rates = rates.select(
        *join_keys, "rate_zar_per_kwh", lit(True).alias("rated")
    )
    problem = (
        when(isnull("rated"), "no_rate")
        .when(isnull("bucket"), "no_bucket")
        .when(isnull("rate_zar_per_kwh"), "null_rate")
    )
    joined = buckets.join(bucket_rates, join_keys, "full")
    return joined.select(*join_keys, problem.alias("problem")).filter(
        "problem IS NOT NULL"
    )


def build_price_lists(periods: DataFrame, rates: DataFrame) -> DataFrame:
    """Return one row per valid tariff, where ``prices[price_slot]`` holds a bucket and its rate.

    A valid tariff's windows don't overlap, so their count is bounded by the minutes in a day.
    """
    invalid_tariffs = union_all(
        violations.select("tariff_id")
        for violations in (
            find_period_violations(periods),
            find_rate_violations(periods, rates),
        )
    )
    price = struct("tou", "rate_zar_per_kwh")
    valid_tariffs = (
        parse_windows(periods)
        .join(invalid_tariffs, "tariff_id", "left_anti")
        .join(rates, ["tariff_id", "tou"])
        .groupBy("tariff_id")
        .agg(
            collect_list(struct("start_min", "end_min", price.alias("price"))).alias(
                "windows"
            ),
            F.max(when(col("is_catch_all"), price)).alias("catch_all"),
        )
    )

    def get_slot_price(slot: Column) -> Column:
        # The weekend slot maps to 24:00, after the end of every valid window, so it gets the catch-all price.
        start = slot * 30
        matching_windows = F.filter(
            "windows", lambda w: (w["start_min"] <= start) & (start < w["end_min"])
        )
        return coalesce(get(matching_windows, 0)["price"], col("catch_all"))

    slots = sequence(lit(0), lit(WEEKEND_SLOT))
    return valid_tariffs.select(
        "tariff_id", transform(slots, get_slot_price).alias("prices")
    )


def explode_slot_prices(prices: DataFrame) -> DataFrame:
    """Explode ``build_price_lists`` output into one row per tariff and ``price_slot``."""
    slots = prices.select(
        "tariff_id", posexplode("prices").alias("price_slot", "price")
    )
    return slots.select("tariff_id", "price_slot", "price.*")


def build_price_calendar(prices: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the bucket and rate of every calendar half-hour for each tariff from ``build_price_lists``."""
    grid = calendar.grid().withColumn(
        "price_slot", price_slot("interval_end", calendar.zone)
    )
    return (
        explode_slot_prices(prices)
        .join(calendar.for_lookup(grid), "price_slot")
        .select("tariff_id", "interval_end", "billing_month", "tou", "rate_zar_per_kwh")
    )
