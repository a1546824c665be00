"""Match plants' zero-output runs to the outage log and estimate the exposure if the zeros are wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    transform,
    unix_micros,
)

from wattledger.functions import arrays, clock
from wattledger.functions.amounts import sum_or_zero, sums_or_zero
from wattledger.operators.calendar import Calendar
from wattledger.operators.keys import PORTFOLIO_MONTH_KEY, SERIES_KEY
from wattledger.operators.quality import list_runs, span_columns, typical_kwh
from wattledger.operators.scaling import evaluate_once

RUN_KEY = ("portfolio_id", "span_start")

_MICROS_PER_SECOND = 1_000_000


def join_plant_portfolios(plant_rows: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Join rows keyed by series to every portfolio-month that uses the series as its generator meter."""
    plants = portfolios.select(
        *PORTFOLIO_MONTH_KEY, col("generator_meter").alias("meter_id"), "capacity_mw"
    )
    return plant_rows.join(plants, list(SERIES_KEY))


def find_plant_zero_runs(screened: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Return one row per portfolio-month and zero run of its plant."""
    return join_plant_portfolios(
        list_runs(screened).filter("kind = 'zero_run'"), portfolios
    )


def match_outage_log(
    zero_runs: DataFrame, outage_log: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count the log entries that overlap each run, and select the one with the longest overlap.

    The range join is bucketed by day to avoid comparing each run with the plant's entire log.
    Pairs are deduplicated by keeping only the day on which their overlap starts.
    """

    def to_epoch_day(micros: Column) -> Column:
        return floor(micros / (clock.DAY_SECONDS * _MICROS_PER_SECOND))

    def explode_days(spans: DataFrame, start_col: str, end_col: str) -> DataFrame:
        non_empty_spans = spans.filter(f"{start_col} < {end_col}")
        return non_empty_spans.withColumn(
            "day",
            explode(sequence(to_epoch_day(col(start_col)), to_epoch_day(col(end_col)))),
        )

    runs = zero_runs.select(
        *RUN_KEY,
        unix_micros(clock.add_seconds("span_start", -clock.HALF_HOUR_SECONDS)).alias(
            "run_from"
        ),
        unix_micros("span_end").alias("run_to"),
    )
    calendar_start, calendar_end = (
        lit(bound * _MICROS_PER_SECOND) for bound in calendar.span
    )
    entries = outage_log.filter("started_at < ended_at").select(
        "portfolio_id",
        "entry_id",
        "cause",
        greatest(unix_micros("started_at"), calendar_start).alias("entry_from"),
        least(unix_micros("ended_at"), calendar_end).alias("entry_to"),
    )
    overlap_start = greatest("run_from", "entry_from")
    matches = (
        explode_days(runs, "run_from", "run_to")
        .join(explode_days(entries, "entry_from", "entry_to"), ["portfolio_id", "day"])
        .withColumn("overlap", least("run_to", "entry_to") - overlap_start)
        .filter((col("overlap") > 0) & (col("day") == to_epoch_day(overlap_start)))
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("entries"),
            expr("min(struct(-overlap, entry_id, cause, overlap)) AS best"),
        )
    )
    return zero_runs.join(matches, list(RUN_KEY), "left").selectExpr(
        *RUN_KEY,
        "billing_month",
        "intervals",
        "coalesce(entries, 0) AS entries",
        "best.entry_id",
        "best.cause",
        f"best.overlap / {60 * _MICROS_PER_SECOND} AS overlap_minutes",
    )


def impute_typical_output(plants: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the plants that have zero runs, with output during those runs imputed from their weekly profile.

    Each element of ``runs`` gains a ``typical`` array. ``kwh`` holds those values within the runs
    (0 where no typical value exists) and is null elsewhere.
    """

    def with_typical(run: Column) -> Column:
        slots = sequence(run["first"], run["first"] + run["length"] - 1)
        return run.withField("typical", transform(slots, typical_kwh))

    zero_run_plants = plants.withColumn(
        "runs", expr("filter(runs, run -> run.kind = 'zero_run')")
    ).filter("size(runs) > 0")
    profiled = evaluate_once(
        zero_run_plants.join(calendar.peers(), "billing_month"),
        runs=transform("runs", with_typical),
    )
    imputed_kwh = arrays.overlay_spans(
        expr("array_repeat(double(NULL), size(kwh))"),
        col("runs"),
        lambda run: transform(run["typical"], lambda kwh: coalesce(kwh, lit(0.0))),
    )
    return profiled.select(*SERIES_KEY, "month_start", "runs", imputed_kwh.alias("kwh"))


def aggregate_exposure(
    imputed_output: DataFrame, portfolios: DataFrame, imputed_allocation: DataFrame
) -> DataFrame:
    """Sum the imputed output and the resulting extra allocation and wheeling amount per portfolio and run."""
    runs = imputed_output.select(
        *SERIES_KEY, "month_start", explode("runs").alias("run")
    )
    half_hours = (
        join_plant_portfolios(runs, portfolios)
        .select(*PORTFOLIO_MONTH_KEY, *span_columns(col("run")), "run.typical")
        .select("*", posexplode("typical").alias("offset", "estimated_kwh"))
        .withColumn(
            "interval_end",
            clock.add_seconds("span_start", col("offset") * clock.HALF_HOUR_SECONDS),
        )
    )
    extra_allocation = (
        imputed_allocation.filter("generation_kwh IS NOT NULL")
        .groupBy("portfolio_id", "interval_end")
        .agg(
            sum_or_zero("allocated_kwh").alias("extra_allocated_kwh"),
            sum_or_zero(expr("allocated_kwh * rate_zar_per_kwh")).alias(
                "extra_wheeling_zar"
            ),
        )
    )
    return (
        half_hours.join(extra_allocation, ["portfolio_id", "interval_end"], "left")
        .groupBy(*RUN_KEY, "billing_month", "intervals")
        .agg(
            count_if(isnull("estimated_kwh")).alias("unprofiled"),
            *sums_or_zero("estimated_kwh", "extra_allocated_kwh", "extra_wheeling_zar"),
        )
    )
