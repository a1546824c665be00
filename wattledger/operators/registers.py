"""Convert cumulative register readings to interval energy and prorate it onto the half-hour grid."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    month,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_seconds,
    when,
    year,
)

from wattledger.functions.cells import finite_or_null, is_blank, to_number
from wattledger.functions.clock import (
    DAY_SECONDS,
    HALF_HOUR_SECONDS,
    local_day,
    add_seconds,
)
from wattledger.operators.calendar import Calendar
from wattledger.operators.keys import ARRIVAL_ORDER, SERIES_KEY
from wattledger.operators.resends import latest
from wattledger.operators.series import RESEND_STRUCT_SQL, QualityFlag, flag_label
from wattledger.operators.staging import select_raw_cells, with_label_timestamp
from wattledger.policy import TOLERANCE
from wattledger.sources.contracts import ENERGY_CONTRACT

REGISTER_CONTRACT = replace(
    ENERGY_CONTRACT,
    provider="register",
    file_glob="register_*.csv",
    register_kind="cumulative",
    value_column="register_kwh",
)


def get_latest_register_readings(feed: DataFrame) -> DataFrame:
    """Return the latest register reading by arrival for each meter and ``label_at``, dropping it if ``value`` is null."""
    lines = with_label_timestamp(
        select_raw_cells(feed, REGISTER_CONTRACT), REGISTER_CONTRACT
    )
    valid_lines = lines.filter(isnotnull("label_at") & ~is_blank("meter_id")).select(
        "meter_id",
        "label_at",
        *ARRIVAL_ORDER,
        to_number(col("value_text")).alias("value"),
    )
    return (
        latest(valid_lines, ["label_at", "meter_id"])
        .filter("value IS NOT NULL")
        .drop(*ARRIVAL_ORDER)
    )


def compute_register_deltas(
    readings: DataFrame,
    rollover_at: float = 1_000_000,
    key: Sequence[str] = ("meter_id",),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Compute the energy between consecutive register readings, keeping the later reading's ``carried`` columns.

    A drop from the top 10% of the register's range to the bottom 10% is a rollover. Any other drop
    is a reset, and the energy for that interval is null. Energy is not prorated across gaps.
    """
    # Partition the window by day. Only each day's first and last readings are compared across days.
    day = floor(unix_seconds("label_at") / DAY_SECONDS).alias("day")
    daily = readings.select(
        *key, day, struct("label_at", "value", *carried).alias("now")
    )
    within_days = daily.withColumn(
        "before", lag("now").over(Window.partitionBy("day", *key).orderBy("now"))
    )
    across_days = (
        daily.groupBy("day", *key)
        .agg(F.min("now").alias("now"), F.max("now").alias("before"))
        .withColumn(
            "before", lag("before").over(Window.partitionBy(*key).orderBy("day"))
        )
    )
    pairs = within_days.unionByName(across_days).filter("before IS NOT NULL")

    previous = col("before.value")
    current = col("now.value")
    is_rollover = (previous >= rollover_at * 9 / 10) & (current < rollover_at / 10)
    is_regular = (
        unix_seconds("now.label_at") - unix_seconds("before.label_at")
        == HALF_HOUR_SECONDS
    )
    kind = when(
        current >= previous, when(is_regular, "regular").otherwise("irregular")
    ).when(is_rollover, "rollover")
    return pairs.select(
        *key,
        col("now.label_at").alias("interval_end"),
        col("before.label_at").alias("interval_start"),
        when(current >= previous, current - previous)
        .when(is_rollover, current - previous + rollover_at)
        .alias("kwh"),
        kind.otherwise("reset").alias("kind"),
        *[f"now.{name}" for name in carried],
    )


def compute_register_spans(
    resolved: DataFrame, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Apply ``compute_register_deltas`` to a cumulative feed's resolved readings. Spans can cross month boundaries."""
    key = ["feed", *(name for name in series_key if name != "billing_month")]
    non_null_readings = resolved.filter("kwh IS NOT NULL").selectExpr(
        *key,
        "interval_end AS label_at",
        "kwh AS value",
        "cap_kwh",
        "concat(feed, ':', file_name) AS source",
    )
    return compute_register_deltas(
        non_null_readings, key=key, carried=["cap_kwh", "source"]
    )


def _split_spans_by_month(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode each span into one row per month it overlaps.

    ``seconds`` is the span's full duration. ``low`` and ``high`` bound the overlap, in seconds from the month start.
    """
    start_day = local_day(add_seconds("interval_start", 1), calendar.zone)
    end_day = local_day("interval_end", calendar.zone)
    month_diff = (
        (year(end_day) - year(start_day)) * 12 + month(end_day) - month(start_day)
    )

    def seconds_from_month_start(timestamp_col: str) -> Column:
        return unix_seconds(timestamp_col) - unix_seconds("month_start")

    overlap_columns = {
        "seconds": unix_seconds("interval_end") - unix_seconds("interval_start"),
        "low": greatest(seconds_from_month_start("interval_start"), lit(0)),
        "high": least(
            seconds_from_month_start("interval_end"),
            col("half_hours") * HALF_HOUR_SECONDS,
        ),
    }
    return (
        spans.withColumn("further", explode(sequence(lit(0), month_diff)))
        .withColumn("first_day", add_months(trunc(start_day, "month"), "further"))
        .join(calendar.bounds(), calendar.key("first_day"))
        .withColumns(overlap_columns)
        .filter("low < high")
    )


def prorate_spans(
    spans: DataFrame, calendar: Calendar, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Prorate ``compute_register_spans`` output by time, returning one row per series and overlapped ``slot``.

    ``covered_seconds`` is the overlap with spans that have non-null energy. A half-hour with no
    coverage is flagged as missing. Otherwise its energy is scaled up to the full half-hour and
    flagged as estimated, unless a single span matches the half-hour exactly. Plant output above
    nameplate capacity is flagged as suspect.
    """
    overlap = col("overlap")
    covered_seconds = col("covered_seconds")
    has_kwh = isnotnull("kwh")
    flag = (
        when(covered_seconds == 0, QualityFlag.MISSING.code)
        .when(expr("kwh > cap_kwh"), QualityFlag.SUSPECT.code)
        .when(col("measured"), QualityFlag.ACTUAL.code)
        .otherwise(QualityFlag.ESTIMATED.code)
    )
    return (
        _split_spans_by_month(spans, calendar)
        .repartition(*series_key)
        .withColumn(
            "slot",
            expr(
                f"explode(sequence(int(low div {HALF_HOUR_SECONDS}), int((high - 1) div {HALF_HOUR_SECONDS})))"
            ),
        )
        .withColumn(
            "overlap",
            expr(
                f"least(high, (slot + 1) * {HALF_HOUR_SECONDS}) - greatest(low, slot * {HALF_HOUR_SECONDS})"
            ),
        )
        .groupBy("feed", *series_key, "slot")
        .agg(
            F.sum(col("kwh") * (overlap / col("seconds"))).alias("energy"),
            F.sum(when(has_kwh, overlap).otherwise(0)).alias("covered_seconds"),
            bool_or(
                (overlap == HALF_HOUR_SECONDS) & (col("seconds") == HALF_HOUR_SECONDS)
            ).alias("measured"),
            F.max("cap_kwh").alias("cap_kwh"),
            max_by("source", when(has_kwh, col("interval_end"))).alias("source"),
        )
        .withColumn(
            "kwh", col("energy") * try_divide(lit(HALF_HOUR_SECONDS), covered_seconds)
        )
        .select(
            "feed",
            *series_key,
            "slot",
            "kwh",
            flag.alias("flag"),
            "source",
            "covered_seconds",
        )
    )


def register_to_half_hours(
    resolved: DataFrame, calendar: Calendar, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Convert a cumulative feed's materialized, resolved readings to half-hourly rows.

    This is the equivalent of ``series.to_half_hours`` for cumulative feeds. Re-sent readings are
    attached to the meter's series for their month, if that series exists.
    """
    key = ["feed", *series_key]
    resends = (
        resolved.filter("copies > 1")
        .groupBy(*key)
        .agg(collect_list(expr(RESEND_STRUCT_SQL)).alias("resends"))
    )
    half_hours = prorate_spans(
        compute_register_spans(resolved, series_key), calendar, series_key
    )
    is_first_slot = col("slot") == F.min("slot").over(Window.partitionBy(*key))
    with_first_slot = half_hours.withColumn("opens_series", is_first_slot)
    return with_first_slot.join(
        resends.withColumn("opens_series", lit(True)), [*key, "opens_series"], "left"
    )


def pad_to_full_months(half_hours: DataFrame, calendar: Calendar) -> DataFrame:
    """Pad ``prorate_spans`` output to full months, flagging the added half-hours as missing."""
    grid = (
        half_hours.select(*SERIES_KEY)
        .distinct()
        .join(calendar.for_lookup(calendar.grid()), "billing_month")
    )
    return grid.join(half_hours, [*SERIES_KEY, "slot"], "left").select(
        "meter_id",
        "interval_end",
        "billing_month",
        "kwh",
        flag_label(coalesce("flag", QualityFlag.MISSING.code)).alias("flag"),
        coalesce("covered_seconds", lit(0)).alias("covered_seconds"),
    )


def check_energy_balance(
    spans: DataFrame, readings: DataFrame, calendar: Calendar
) -> DataFrame:
    """Reconcile the spans' ``registered_kwh`` with the readings' unscaled ``landed_kwh``, per meter and month."""
    registered = _split_spans_by_month(spans, calendar).selectExpr(
        *SERIES_KEY, "kwh * ((high - low) / seconds) AS registered_kwh"
    )
    landed = readings.selectExpr(
        *SERIES_KEY, f"kwh * (covered_seconds / {HALF_HOUR_SECONDS}) AS landed_kwh"
    )
    sums = [
        coalesce(F.sum(name), lit(0.0)).alias(name)
        for name in ("registered_kwh", "landed_kwh")
    ]
    abs_diff = coalesce(
        finite_or_null(expr("abs(landed_kwh - registered_kwh)")), lit(0.0)
    )
    return (
        registered.unionByName(landed, allowMissingColumns=True)
        .groupBy(*SERIES_KEY)
        .agg(*sums)
        .withColumn("conserved", abs_diff <= TOLERANCE * (1 + F.abs("registered_kwh")))
    )
