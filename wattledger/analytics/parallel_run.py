"""Parallel-run validation: compare a new provider's readings with the current (reference) feed for the same meters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    expr,
    get,
    left,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from wattledger.functions import clock
from wattledger.operators.keys import SERIES_KEY
from wattledger.operators.regrid import prorate_to_half_hours
from wattledger.operators.series import unpack_series

# Identifies one candidate interpretation of a family's files, excluding the time zone.
READING_RULE_KEY = ("family", "value", "convention", "unit")

# UTC offsets range from -12:00 to +14:00 in 15-minute steps. The bounds here are in half-hours.
_OFFSET_RANGE_HALF_HOURS = (-24, 28)

# A new reading matches if it is within this percentage of the reference reading for the same half-hour.
TOLERANCE_PCT = 1


def score_reading_rules(readings: DataFrame, reference_series: DataFrame) -> DataFrame:
    """Count hourly matches against ``reference_series`` for each ``READING_RULE_KEY`` and UTC ``offset``.

    ``readings`` has one row per family, candidate ``value`` column, ``convention``, meter and
    label, with the label's ``wall`` time, the ``number`` and the family's ``step``. For ``absolute``
    labels, the wall time is in UTC. The result has the number of ``matches`` per wall-clock
    ``hour`` of the labels; hours with no matches are omitted.
    """
    seconds_to_end = expr("if(convention = 'beginning', step, 0)")
    regrid_key = [
        "family",
        "value",
        "convention",
        "meter_id",
        "absolute",
        "step",
        "quarter",
    ]
    shifted = readings.withColumn(
        "quarter", expr("explode(if(absolute, array(0), array(0, 900)))")
    ).select(
        *regrid_key,
        timestamp_seconds(col("wall") + seconds_to_end - col("quarter")).alias(
            "interval_end"
        ),
        col("step").alias("seconds"),
        col("number").alias("kwh"),
    )
    fully_covered = prorate_to_half_hours(shifted, regrid_key).filter(
        col("covered_seconds") == clock.HALF_HOUR_SECONDS
    )
    wall_time = unix_seconds("interval_end") - 1
    with_hour = fully_covered.withColumn(
        "hour", wall_time - pmod(wall_time, lit(2 * clock.HALF_HOUR_SECONDS))
    )
    candidate_months = [
        left(clock.date_of(wall_time + days * clock.DAY_SECONDS).cast("string"), lit(7))
        for days in (-1, 1)
    ]

    candidate_offsets = when(col("absolute"), lit([0])).otherwise(
        sequence(*map(lit, _OFFSET_RANGE_HALF_HOURS))
    )
    slot = expr(
        f"int((unix_seconds(interval_end) - unix_seconds(month_start)) div {clock.HALF_HOUR_SECONDS}) - ahead - 1"
    )
    kwh_by_unit = {"kwh": col("energy"), "kw": expr("energy * step / 3600")}
    score_key = ["family", "value", "convention", "hour", "offset"]
    return (
        with_hour.withColumn(
            "billing_month", explode(array_distinct(array(*candidate_months)))
        )
        .join(
            reference_series.select(*SERIES_KEY, "month_start", "kwh"), list(SERIES_KEY)
        )
        .withColumn("ahead", explode(candidate_offsets))
        .withColumns(
            {
                "known": get("kwh", slot),
                "offset": col("ahead") * clock.HALF_HOUR_SECONDS + col("quarter"),
            }
        )
        .groupBy(*score_key)
        .agg(
            *[
                count_if(_matches(kwh, TOLERANCE_PCT)).alias(unit)
                for unit, kwh in kwh_by_unit.items()
            ]
        )
        .unpivot(score_key, list(kwh_by_unit), "unit", "matches")
        .filter("matches > 0")
    )


def _matches(kwh: Column, tolerance_pct: float) -> Column:
    return F.abs(kwh - col("known")) <= F.abs("known") * (tolerance_pct / 100)


def validate_meters(
    half_hours: DataFrame,
    reference_series: DataFrame,
    tolerance_pct: float = TOLERANCE_PCT,
    pass_pct: float = 90,
) -> DataFrame:
    """Summarize regridded half-hours per ``provider`` and ``meter_id`` and compare them with ``reference_series``.

    Only actual half-hours that have a reference value are compared. A meter passes if at least
    ``pass_pct`` percent of them are within ``tolerance_pct`` percent of that value.
    """
    matched_series = reference_series.join(half_hours, list(SERIES_KEY), "left_semi")
    reference_readings = unpack_series(matched_series).select(
        "meter_id", "interval_end", col("kwh").alias("known")
    )
    is_comparable = expr("flag = 'actual' AND known IS NOT NULL")
    is_within_tolerance = F.abs(col("kwh") - col("known")) <= F.abs("known") * (
        tolerance_pct / 100
    )
    meets_threshold = 100 * col("matches") >= pass_pct * col("compared")
    return (
        half_hours.join(reference_readings, ["meter_id", "interval_end"], "left")
        .groupBy("provider", "meter_id")
        .agg(
            *[
                count_if(col("flag") == flag).alias(f"{flag}_intervals")
                for flag in ("actual", "estimated")
            ],
            F.sum("kwh").alias("total_kwh"),
            count_if(is_comparable).alias("compared"),
            count_if(is_comparable & is_within_tolerance).alias("matches"),
            F.sum(when(is_comparable, col("kwh"))).alias("new_kwh"),
            F.sum(when(is_comparable, col("known"))).alias("present_kwh"),
        )
        .fillna(0, ["total_kwh", "new_kwh", "present_kwh"])
        .withColumn(
            "verdict",
            when(col("compared") == 0, "unchecked")
            .when(meets_threshold, "pass")
            .otherwise("fail"),
        )
    )
