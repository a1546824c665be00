"""Meter analytics: weekly profiles, spikes, level shifts, site limits and correction checks.

``readings`` always holds rows from ``get_actual_readings``: measured half-hours with no quality issues.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    get,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    unix_seconds,
    upper,
    weekday,
    when,
)

from wattledger.functions import arrays, clock
from wattledger.operators.allocation import SITES_PER_SALT
from wattledger.operators.calendar import Calendar
from wattledger.operators.keys import (
    ARRIVAL_ORDER,
    PORTFOLIO_MONTH_KEY,
    READING_KEY,
    SERIES_KEY,
)
from wattledger.operators.portfolios import SiteJoiner
from wattledger.operators.quality import trusted_kwh, warning_if
from wattledger.operators.scaling import evaluate_once, find_hot_keys, salted_join
from wattledger.policy import TOLERANCE


def compute_weekly_profile(readings: DataFrame, zone: str) -> DataFrame:
    """Compute each series' mean reading by local weekday (0 is Monday) and minute of day at interval end."""
    wall_time = clock.wall_time("interval_end", zone)
    return readings.groupBy(
        *SERIES_KEY,
        weekday(clock.date_of(wall_time)).alias("weekday"),
        clock.minute_of_day(wall_time).alias("slot_min"),
    ).agg(count("*").alias("samples"), avg("kwh").alias("mean_kwh"))


def rank_worst_series(reconciliation: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` series per month and ``feed``, ranked by unbilled and then untrusted half-hours."""
    rank_window = Window.partitionBy("billing_month", "feed").orderBy(
        desc("unbilled_null"), desc("untrusted"), "meter_id"
    )
    # Filtering on the rank lets each task keep only its local top N rows before the shuffle.
    return (
        reconciliation.withColumn("untrusted", expr("intervals - actual"))
        .filter("untrusted > 0")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .selectExpr(
            "billing_month",
            "feed",
            "place",
            "meter_id",
            "unbilled_null",
            "untrusted",
            "100 * untrusted / intervals AS untrusted_pct",
        )
    )


def _kwh_at_offset(offset: int) -> Column:
    """Return the ``kwh`` exactly ``offset`` half-hours away in the same series, or null if there is no such row."""
    time_window = Window.partitionBy(*SERIES_KEY).orderBy("interval_end")
    is_contiguous = lead("interval_end", offset).over(time_window) == clock.add_seconds(
        "interval_end", offset * clock.HALF_HOUR_SECONDS
    )
    return when(is_contiguous, lead("kwh", offset).over(time_window))


def backtest_fills(series: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute each series' mean absolute error for both gap-fill methods, over readings that both can estimate.

    Both estimates use the series' own arrays, so a task holds one series at a time and needs no sort.
    """

    def estimate_slot(slot: Column) -> Column:
        peer_values = transform(array_remove(col("peers")[slot], slot), trusted_kwh)
        interpolated = (trusted_kwh(slot - 1) + trusted_kwh(slot + 1)) / 2
        return struct(
            trusted_kwh(slot).alias("kwh"),
            interpolated.alias("line"),
            arrays.mean(peer_values).alias("profile"),
        )

    slots = sequence(lit(0), size("kwh") - 1)
    estimates = series.join(calendar.peers(), calendar.key()).select(
        *SERIES_KEY, inline(transform(slots, estimate_slot))
    )
    return (
        estimates.filter("kwh IS NOT NULL AND line IS NOT NULL AND profile IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("points"),
            avg("kwh").alias("mean_kwh"),
            expr("avg(abs(line - kwh)) AS interpolation_mae"),
            expr("avg(abs(profile - kwh)) AS profile_mae"),
        )
    )


def _with_median(df: DataFrame, output_col: str, values: Column) -> DataFrame:
    with_sorted_values = evaluate_once(df, ordered=sort_array(values))
    median_sql = (
        "(ordered[int((size(ordered) - 1) / 2)] + ordered[int(size(ordered) / 2)]) / 2"
    )
    return with_sorted_values.withColumn(output_col, expr(median_sql)).drop("ordered")


def find_spikes(
    readings: DataFrame,
    zone: str,
    min_peers: int = 6,
    mad_factor: float = 8,
    median_factor: float = 0.75,
) -> DataFrame:
    """Find outliers relative to the series' median for the same time of day and day type.

    An outlier deviates by more than ``mad_factor`` median absolute deviations and by more than
    ``median_factor`` times the median. The second threshold avoids false positives on very steady loads.
    """
    is_workday = clock.is_workday(clock.local_day("interval_end", zone))
    groups = (
        readings.groupBy(
            clock.slot_of_day("interval_end", zone).alias("slot"),
            is_workday.alias("workday"),
            *SERIES_KEY,
        )
        .agg(collect_list(struct("interval_end", "kwh")).alias("peers"))
        .filter(size("peers") >= min_peers)
    )
    groups = _with_median(groups, "median_kwh", col("peers.kwh"))
    groups = _with_median(
        groups, "mad_kwh", expr("transform(peers, peer -> abs(peer.kwh - median_kwh))")
    )

    median = col("median_kwh")
    threshold = (
        greatest(mad_factor * col("mad_kwh"), median_factor * F.abs(median)) + TOLERANCE
    )
    outliers = F.filter("peers", lambda peer: F.abs(peer["kwh"] - median) > threshold)
    return groups.select(*SERIES_KEY, "median_kwh", "mad_kwh", inline(outliers)).select(
        "meter_id",
        "interval_end",
        "billing_month",
        "kwh",
        "median_kwh",
        "mad_kwh",
        expr("if(kwh > median_kwh, 'high', 'low') AS direction"),
        (_kwh_at_offset(-1).isNull() & _kwh_at_offset(1).isNull()).alias("isolated"),
    )


def find_level_shifts(
    readings: DataFrame, zone: str, min_ratio: float = 1.5, min_readings: int = 224
) -> DataFrame:
    """Find the days on which a meter's mean load shifts, by comparing the week before with the week after.

    Adjacent days detect the same shift, so only the strongest day in each consecutive run is reported.
    """
    daily = readings.groupBy(
        "meter_id", clock.local_day("interval_end", zone).alias("change_day")
    ).agg(F.sum("kwh").alias("kwh"), count("*").alias("n"))
    day_window = Window.partitionBy("meter_id").orderBy(unix_date("change_day"))

    def rolling_mean(start: int, end: int) -> Column:
        week_window = day_window.rangeBetween(start, end)
        return when(
            F.sum("n").over(week_window) >= min_readings,
            F.sum("kwh").over(week_window) / F.sum("n").over(week_window),
        )

    candidates = (
        daily.withColumns(
            {"before_kwh": rolling_mean(-7, -1), "after_kwh": rolling_mean(0, 6)}
        )
        .filter("before_kwh > 0 AND after_kwh > 0")
        .withColumn(
            "strength",
            expr(
                "try_divide(greatest(before_kwh, after_kwh), least(before_kwh, after_kwh))"
            ),
        )
        .filter(col("strength") >= min_ratio)
        .withColumn("stretch", unix_date("change_day") - row_number().over(day_window))
    )
    strongest_shift_sql = "max_by(struct(change_day, before_kwh, after_kwh, strength), struct(strength, -unix_date(change_day)))"
    return (
        candidates.groupBy("meter_id", "stretch")
        .agg(
            expr(strongest_shift_sql).alias("step"), count("*").alias("candidate_days")
        )
        .select("meter_id", "step.*", "candidate_days")
    )


def check_site_bounds(
    series: DataFrame, portfolios: DataFrame, sites: DataFrame, site_joiner: SiteJoiner
) -> DataFrame:
    """Count each site's half-hours above its declared demand or below zero, and find its peak."""
    portfolio_sites = site_joiner.join(sites, portfolios.select(*PORTFOLIO_MONTH_KEY))
    loads = evaluate_once(
        series,
        peak=array_max("kwh"),
        negative=arrays.count_where("kwh", lambda kwh: kwh < 0),
    )
    peak_slots = arrays.positions_where(
        col("kwh"), lambda slot: col("peak") - get("kwh", slot) <= TOLERANCE
    )
    loads = loads.withColumn("peak_end", clock.slot_end(get(peak_slots, 0)))

    limit_kwh = col("max_demand_kw") * 0.5
    over_limit_count = when(
        limit_kwh.isNotNull(),
        arrays.count_where("kwh", lambda kwh: kwh - limit_kwh > TOLERANCE),
    )
    site_stats = salted_join(
        portfolio_sites,
        loads,
        find_hot_keys(portfolio_sites, SERIES_KEY, SITES_PER_SALT),
        ["portfolio_id", "site_ord"],
    ).select(
        *PORTFOLIO_MONTH_KEY,
        "site_ord",
        "meter_id",
        over_limit_count.alias("over_limit"),
        "negative",
        (2 * col("peak")).alias("peak_kw"),
        "peak_end",
    )
    return site_stats.withColumn(
        "severity", warning_if(expr("over_limit > 0 OR negative > 0"))
    )


def find_replaced_values(conflicting_lines: DataFrame) -> DataFrame:
    """Return ``replaced_kwh`` for each conflict with a ``kept_kwh``: the latest received value that differs from it."""
    superseded = conflicting_lines.filter("kwh != kept_kwh")
    return superseded.groupBy(*READING_KEY, "billing_month", "kept_kwh").agg(
        max_by("kwh", struct(*ARRIVAL_ORDER)).alias("replaced_kwh")
    )


def evaluate_corrections(
    corrections: DataFrame, screened: DataFrame, calendar: Calendar
) -> DataFrame:
    """Check whether each correction is closer to the meter's expected load than the value it replaced.

    ``corrections`` must include the feed's ``interval_minutes``. The expected load is the mean
    for the same weekday and time in the other weeks of the month.
    """
    series_corrections = corrections.groupBy(*SERIES_KEY).agg(
        collect_list(
            struct(
                "feed", "interval_end", "kept_kwh", "replaced_kwh", "interval_minutes"
            )
        ).alias("all")
    )
    series = screened.select(*SERIES_KEY, "month_start", "kwh", "flags")

    def with_expected_kwh(correction: Column) -> Column:
        elapsed_seconds = unix_seconds(correction["interval_end"]) - unix_seconds(
            "month_start"
        )
        slot = ((elapsed_seconds - 1) / clock.HALF_HOUR_SECONDS).cast("int")
        peer_mean = arrays.mean(
            transform(array_remove(get("peers", slot), slot), trusted_kwh)
        )
        return correction.withField(
            "expected_kwh", peer_mean * (correction["interval_minutes"] / 30)
        )

    verdict_sql = f"""CASE
        WHEN expected_kwh IS NULL THEN 'unknown'
        WHEN abs(kept_kwh - expected_kwh) > abs(replaced_kwh - expected_kwh) + {TOLERANCE} THEN 'doubtful'
        ELSE 'plausible'
    END AS verdict"""
    return (
        series_corrections.join(series, list(SERIES_KEY), "left")
        .join(calendar.peers(), "billing_month")
        .select("meter_id", inline(transform("all", with_expected_kwh)))
        .selectExpr(
            *READING_KEY, "kept_kwh", "replaced_kwh", "expected_kwh", verdict_sql
        )
    )


def compare_unused_series(
    feed_series: DataFrame, claims: DataFrame, configured_series: DataFrame
) -> DataFrame:
    """Compare each series excluded from billing with the claimed meter it probably belongs to.

    A series is excluded because another feed supplies the meter (``rival_feed``) or because its serial
    differs in case or whitespace (``misspelt_serial``). A serial with no exact match gets one row per
    meter that it matches after normalization. ``recoverable`` counts the half-hours found only in the
    unused series, which is all of them if the meter has no series. ``mean_difference_kwh`` over the
    ``shared`` half-hours indicates how reliable the unused series is.
    """
    normalized_id = upper(regexp_replace("meter_id", r"\s", "")).alias("folded")
    unused = feed_series.join(
        configured_series, ["feed", *SERIES_KEY], "left_anti"
    ).select("feed", *SERIES_KEY, "kwh", normalized_id)
    claimed_ids = claims.groupBy("billing_month", normalized_id).agg(
        collect_set("meter_id").alias("claimed")
    )
    matched_meter_id = expr(
        "explode(if(array_contains(claimed, meter_id), array(meter_id), claimed))"
    )
    billed = configured_series.selectExpr(
        "billing_month", "meter_id AS billed_meter_id", "kwh AS billed_kwh"
    )
    kwh_pairs = inline(
        arrays_zip("kwh", coalesce("billed_kwh", array()).alias("billed_kwh"))
    )
    kind = expr(
        "if(meter_id = billed_meter_id, 'rival_feed', 'misspelt_serial') AS kind"
    )
    return (
        unused.join(claimed_ids, ["billing_month", "folded"])
        .withColumn("billed_meter_id", matched_meter_id)
        .join(billed, ["billing_month", "billed_meter_id"], "left")
        .select("feed", *SERIES_KEY, "billed_meter_id", kind, kwh_pairs)
        .groupBy("feed", *SERIES_KEY, "billed_meter_id", "kind")
        .agg(
            expr("count_if(kwh IS NOT NULL AND billed_kwh IS NULL) AS recoverable"),
            expr("count(kwh - billed_kwh) AS shared"),
            expr("avg(abs(kwh - billed_kwh)) AS mean_difference_kwh"),
        )
    )
