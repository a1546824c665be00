"""Data quality checks and repairs for series: stuck values, gaps, completeness and physical bounds.

Each series is stored as one row, so these checks are row-level projections that need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    forall,
    get,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from wattledger.functions import arrays
from wattledger.functions.clock import slot_end
from wattledger.operators.calendar import Calendar
from wattledger.operators.keys import PORTFOLIO_MONTH_KEY, SERIES_KEY
from wattledger.operators.scaling import evaluate_once
from wattledger.operators.series import ASSESSED_FLAGS, QualityFlag, count_flag
from wattledger.operators.staging import nameplate_kwh
from wattledger.policy import DEFAULT_POLICY, ReadingPolicy


def warning_if(condition: Column) -> Column:
    """Return severity ``warning`` if ``condition`` holds, otherwise ``info``, for checks that also report passes."""
    return when(condition, "warning").otherwise("info")


def span_columns(span: Column) -> list[Column]:
    """Return columns for the first and last ``interval_end`` and the length of a run or gap."""
    return [
        slot_end(span["first"]).alias("span_start"),
        slot_end(span["first"] + span["length"] - 1).alias("span_end"),
        span["length"].cast("long").alias("intervals"),
    ]


def trusted_kwh(slot: Column) -> Column:
    """Return the value at ``slot`` if it is flagged as actual, otherwise null."""
    return when(get("flags", slot) == QualityFlag.ACTUAL.code, get("kwh", slot))


def typical_kwh(slot: Column) -> Column:
    """Return the mean of the actual values at the same weekday and time as ``slot``. Requires the ``peers`` column."""
    return arrays.mean(transform(col("peers")[slot], trusted_kwh))


def flag_runs(series: DataFrame, policy: ReadingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Flag long runs of identical actual values as suspect, and list them in ``runs``.

    The values are left unchanged: a run may be an outage, a stuck register or just a solar plant at night.
    """
    kwh = col("kwh")

    def build_run(repeat_span: Column) -> Column:
        value = kwh[repeat_span["first"]]
        return struct(
            repeat_span["first"].alias("first"),
            (repeat_span["length"] + 1).alias("length"),
            value.alias("kwh"),
            when(value == 0, "zero_run").otherwise("frozen_reading").alias("kind"),
        )

    def equals_next(slot: Column) -> Column:
        # Compare the raw values first, which short-circuits the flag lookups for nearly every slot.
        return (kwh[slot] == get(kwh, slot + 1)) & (
            trusted_kwh(slot) == trusted_kwh(slot + 1)
        )

    series = evaluate_once(series, repeats=arrays.positions_where(kwh, equals_next))
    runs = transform(arrays.consecutive_runs(col("repeats")), build_run)
    series = evaluate_once(
        series, runs=F.filter(runs, lambda run: run["length"] >= policy.run_min)
    )
    flags = arrays.overlay_spans(
        col("flags"),
        col("runs"),
        lambda run: array_repeat(QualityFlag.SUSPECT.code, run["length"]),
    )
    return evaluate_once(series.drop("repeats"), flags=flags)


def _choose_gap_fills(gaps: Column, policy: ReadingPolicy) -> Column:
    """Add a ``decision`` to each ``(first, length)`` gap, with its ``fill`` values unless it is refused."""

    def with_candidate_fill(gap: Column) -> Column:
        first, length = gap["first"], gap["length"]
        before = get("kwh", first - 1)
        after = get("kwh", first + length)
        linear_fill = transform(
            sequence(lit(1), length),
            lambda step: before + (after - before) * step / (length + 1),
        )
        profile_fill = transform(sequence(first, first + length - 1), typical_kwh)
        can_interpolate = (
            (length <= policy.interpolate_max) & before.isNotNull() & after.isNotNull()
        )
        fill = when(can_interpolate, linear_fill).when(
            length <= policy.estimate_max, profile_fill
        )
        return gap.withField("bridged", can_interpolate).withField("fill", fill)

    def with_decision(gap: Column) -> Column:
        is_complete = forall(gap["fill"], lambda value: value.isNotNull())
        decision = when(gap["bridged"], "interpolated").when(is_complete, "estimated")
        refusal_reason = when(gap["fill"].isNull(), "too_long").when(
            ~is_complete, "no_profile"
        )
        return struct(
            gap["first"].alias("first"),
            gap["length"].alias("length"),
            decision.otherwise("refused").alias("decision"),
            refusal_reason.alias("refusal"),
            when(is_complete, gap["fill"]).alias("fill"),
        )

    return transform(transform(gaps, with_candidate_fill), with_decision)


def repair_gaps(
    series: DataFrame, calendar: Calendar, policy: ReadingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Fill gaps (consecutive nulls) by interpolation or estimation where possible, and list them all in ``gaps``.

    A short gap between two values is linearly interpolated. A longer one is imputed with the series' mean
    actual value for each weekday and time, provided all of those means exist. Any other gap stays null and is
    flagged as suspect. A gap is never partially filled, and filled values are never used to fill other gaps.
    If the series has a ``sources`` lineage column, a gap's source is set to ``gap_fill`` or ``unbilled``.
    """
    kwh, gaps = col("kwh"), col("gaps")
    null_slots = arrays.positions_where(kwh, lambda slot: kwh[slot].isNull())
    series = evaluate_once(series, holes=null_slots).join(
        calendar.peers(), calendar.key()
    )
    series = evaluate_once(
        series, gaps=_choose_gap_fills(arrays.consecutive_runs(col("holes")), policy)
    )

    def fill_values(gap: Column) -> Column:
        return coalesce(gap["fill"], array_repeat(lit(None), gap["length"]))

    def fill_flags(gap: Column) -> Column:
        flag = (
            when(gap["decision"] == "interpolated", QualityFlag.INTERPOLATED.code)
            .when(gap["decision"] == "estimated", QualityFlag.ESTIMATED.code)
            .otherwise(QualityFlag.SUSPECT.code)
        )
        return array_repeat(flag, gap["length"])

    def fill_sources(gap: Column) -> Column:
        return array_repeat(
            when(gap["fill"].isNull(), "unbilled").otherwise("gap_fill"), gap["length"]
        )

    fill_funcs = {"kwh": fill_values, "flags": fill_flags, "sources": fill_sources}
    repaired_columns = {
        name: arrays.overlay_spans(col(name), gaps, fill_funcs[name])
        for name in series.columns
        if name in fill_funcs
    }
    return evaluate_once(series.drop("holes", "peers"), **repaired_columns)


def flag_and_repair(
    series: DataFrame, calendar: Calendar, policy: ReadingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Flag runs, then repair gaps.

    This order keeps stuck values out of estimates and prevents filled values from counting towards a run.
    """
    return repair_gaps(flag_runs(series, policy), calendar, policy)


def list_runs(flagged: DataFrame) -> DataFrame:
    """Return one row per run detected by ``flag_runs``."""
    runs = flagged.select(*SERIES_KEY, "month_start", explode("runs").alias("run"))
    return runs.select(*SERIES_KEY, *span_columns(col("run")), "run.kwh", "run.kind")


def list_gaps(assessed: DataFrame) -> DataFrame:
    """Return one row per gap, with its repair decision and the total energy filled."""
    gaps = assessed.select(*SERIES_KEY, "month_start", explode("gaps").alias("gap"))
    return gaps.select(
        *SERIES_KEY,
        *span_columns(col("gap")),
        "gap.decision",
        "gap.refusal",
        arrays.total("gap.fill").alias("filled_kwh"),
    )


def count_unknown() -> Column:
    """Count the null half-hour values in a series."""
    return arrays.count_where("kwh", lambda kwh: kwh.isNull())


def measure_completeness(series: DataFrame) -> DataFrame:
    """Count each series' missing and null values before repair, and check that its first and last values exist."""
    with_counts = series.withColumns(
        {
            "expected": size("kwh").cast("long"),
            "unknown": count_unknown(),
            "missing_rows": count_flag(QualityFlag.MISSING),
        }
    )
    null_count = col("unknown")
    return with_counts.select(
        *SERIES_KEY,
        "expected",
        "missing_rows",
        (null_count - col("missing_rows")).alias("present_null"),
        (col("expected") - null_count).alias("measured"),
        element_at("kwh", 1).isNotNull().alias("first_present"),
        element_at("kwh", -1).isNotNull().alias("last_present"),
        warning_if(null_count > 0).alias("severity"),
    )


def reconcile_intervals(assessed: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Count the half-hours of each repaired series by quality flag."""
    return assessed.select(
        *SERIES_KEY,
        size("kwh").cast("long").alias("intervals"),
        *[count_flag(flag).alias(flag.label) for flag in ASSESSED_FLAGS],
        count_unknown().alias("unbilled_null"),
        arrays.total("kwh").alias("total_kwh"),
        *passthrough_columns,
    )


def check_plant_bounds(generation: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Count each plant's half-hours above its nameplate capacity or below zero, before any repair."""
    plants = portfolios.select(
        *PORTFOLIO_MONTH_KEY,
        col("generator_meter").alias("meter_id"),
        nameplate_kwh().alias("cap_kwh"),
    )
    plant_stats = plants.join(generation, list(SERIES_KEY)).select(
        *PORTFOLIO_MONTH_KEY,
        "meter_id",
        "cap_kwh",
        arrays.count_where("kwh", lambda kwh: kwh > col("cap_kwh")).alias("over_cap"),
        arrays.count_where("kwh", lambda kwh: kwh < 0).alias("negative"),
        array_max("kwh").alias("max_kwh"),
        array_min("kwh").alias("min_kwh"),
    )
    return plant_stats.withColumn(
        "severity", warning_if(expr("over_cap + negative > 0"))
    )


def find_unreconciled_series(
    reconciliation: DataFrame, calendar: Calendar
) -> DataFrame:
    """The ``reconcile_intervals`` rows whose flag counts do not add up to their month."""
    total_flag_count = expr(" + ".join(flag.label for flag in ASSESSED_FLAGS))
    with_bounds = reconciliation.join(calendar.bounds(), "billing_month", "left")
    return with_bounds.filter(~total_flag_count.eqNullSafe(col("half_hours"))).select(
        *reconciliation.columns
    )
