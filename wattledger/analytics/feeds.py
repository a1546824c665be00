"""Provider feed profiling: timestamp label conventions, arrival latency, volumes and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_micros,
    when,
    xxhash64,
)

from wattledger.functions import clock
from wattledger.functions.cells import is_blank
from wattledger.operators.scaling import running_total
from wattledger.operators.staging import select_raw_cells, with_label_timestamp
from wattledger.session import checkpoint
from wattledger.sources.contracts import FeedContract, contracts_to_df

_MICROS_PER_HOUR = 3_600_000_000

# 2^15 HyperLogLog buckets give distinct counts a standard error of about 0.6%.
_SKETCH_BITS = 15


def infer_label_conventions(
    feed: DataFrame, contract: FeedContract, timezone: str, max_age_days: int = 90
) -> DataFrame:
    """Infer from each file's first and last label whether its labels are interval-beginning or interval-ending.

    A file covering whole local days starts at midnight if labels are interval-beginning, and ends at midnight
    if they are interval-ending. Misaligned labels, future labels and those older than ``max_age_days`` are ignored.
    """
    interval_seconds = contract.interval_minutes * 60
    # All meters in a file share the same labels, so deduplicate them before parsing.
    labels = with_label_timestamp(
        select_raw_cells(feed, contract)
        .select("feed", "file_name", "received_at", "label_text")
        .distinct(),
        contract,
    )
    age_micros = unix_micros("received_at") - unix_micros("label_at")
    is_valid = (
        clock.wall_time("label_at", timezone) % interval_seconds == 0
    ) & age_micros.between(0, max_age_days * 24 * _MICROS_PER_HOUR)
    label_ranges = (
        labels.filter(is_valid)
        .groupBy("feed", "file_name")
        .agg(
            F.min("label_at").alias("first_label"),
            F.max("label_at").alias("last_label"),
        )
    )

    def is_midnight(label_col: str, offset_seconds: int = 0) -> Column:
        return (
            clock.wall_time(label_col, timezone) + offset_seconds
        ) % clock.DAY_SECONDS == 0

    observed_convention = (
        when(
            is_midnight("first_label") & is_midnight("last_label", interval_seconds),
            "beginning",
        )
        .when(
            is_midnight("first_label", -interval_seconds) & is_midnight("last_label"),
            "ending",
        )
        .otherwise("unclear")
    )
    return label_ranges.withColumn("observed", observed_convention)


def compare_conventions(
    observed_df: DataFrame, contracts: Sequence[FeedContract]
) -> DataFrame:
    """Flag files whose ``observed`` convention contradicts the contract or the provider's documentation."""
    contracts_df = contracts_to_df(
        observed_df.sparkSession, contracts
    ).withColumnRenamed("provider", "feed")
    return observed_df.join(broadcast(contracts_df), "feed").selectExpr(
        *observed_df.columns,
        "observed NOT IN ('unclear', convention) AS against_contract",
        "coalesce(observed NOT IN ('unclear', documented_convention), false) AS against_documentation",
    )


def measure_timeliness(staged: DataFrame, late_after_hours: int = 36) -> DataFrame:
    """Compute first-arrival and revision delays of readings per feed and month.

    The quantiles are exact. They are derived from a running total over the delay histogram, so no
    single task has to hold all of a feed's readings.
    """
    group_cols = ["feed", "billing_month"]
    delays = staged.groupBy(*group_cols, "meter_id", "interval_end").agg(
        expr("unix_micros(min(received_at)) - unix_micros(interval_end) AS delay"),
        expr(
            "if(min(kwh) < max(kwh), unix_micros(max(received_at)) - unix_micros(interval_end), NULL) AS revision"
        ),
    )
    histogram = delays.groupBy(*group_cols, "delay").agg(
        count("*").alias("n"),
        count("revision").alias("revised"),
        F.max("revision").alias("revision"),
    )
    ranked = running_total(
        histogram, "rank", col("n"), order=["delay"], within=group_cols
    )
    totals = ranked.groupBy(*group_cols).agg(F.sum("n").alias("readings"))

    def delay_percentile_hours(percentile: int) -> Column:
        return (
            expr(f"min(if(100 * rank >= {percentile} * readings, delay, NULL))")
            / _MICROS_PER_HOUR
        )

    is_late = col("delay") > late_after_hours * _MICROS_PER_HOUR
    return (
        ranked.join(broadcast(totals), group_cols)
        .groupBy(*group_cols, "readings")
        .agg(
            F.sum(when(is_late, col("n")).otherwise(0)).alias("late_readings"),
            delay_percentile_hours(50).alias("median_delay_hours"),
            delay_percentile_hours(99).alias("p99_delay_hours"),
            F.sum("revised").alias("revised_readings"),
            (F.max("revision") / _MICROS_PER_HOUR).alias("max_revision_hours"),
        )
    )


def estimate_volumes(staged: DataFrame, timezone: str) -> DataFrame:
    """Count rows and approximate distinct meters and readings per feed, by day received and overall.

    The input is scanned once; the overall estimates merge the daily HyperLogLog sketches.
    """
    daily_sketches = staged.groupBy(
        "feed", clock.date_of(clock.wall_time("received_at", timezone)).alias("day")
    ).agg(
        count("*").alias("lines"),
        hll_sketch_agg(xxhash64("meter_id"), _SKETCH_BITS).alias("meters"),
        hll_sketch_agg(xxhash64("meter_id", "interval_end"), _SKETCH_BITS).alias(
            "readings"
        ),
    )
    return (
        daily_sketches.withColumn("period", expr("explode(array(string(day), 'all'))"))
        .groupBy("feed", "period")
        .agg(
            F.sum("lines").alias("lines"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("meters", "readings")
            ],
        )
    )


def find_heavy_hitters(raw_cells: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the meter IDs that account for at least ``min_percent`` of their feed's rows.

    Counting by meter ID shuffles one small row per meter and task. A sketch would save little, so
    ``estimated_lines`` is an exact count.
    """
    counts = checkpoint(
        raw_cells.filter(~is_blank("meter_id")).groupBy("feed", "meter_id").count()
    )
    totals = counts.groupBy("feed").agg(F.sum("count").alias("feed_lines"))
    return (
        counts.join(broadcast(totals), "feed")
        .filter(100 * col("count") >= min_percent * col("feed_lines"))
        .select("feed", "meter_id", "feed_lines", col("count").alias("estimated_lines"))
    )


def estimate_load_quantiles(
    readings: DataFrame, timezone: str, accuracy: int = 2500
) -> DataFrame:
    """Approximate p50, p95 and p99 load per feed, month and local hour, with a relative rank error of ``1 / accuracy``."""
    local_hour = (
        (clock.slot_of_day("interval_end", timezone) / 2)
        .cast("int")
        .alias("local_hour")
    )
    quantiles = readings.groupBy(local_hour, "feed", "billing_month").agg(
        count("*").alias("readings"),
        percentile_approx("kwh", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return quantiles.selectExpr(
        "feed",
        "billing_month",
        "local_hour",
        "readings",
        "q[0] AS p50_kwh",
        "q[1] AS p95_kwh",
        "q[2] AS p99_kwh",
    )
