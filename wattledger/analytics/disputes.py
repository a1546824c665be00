"""Billing dispute analytics: detect double billing and attribute invoice changes to their causes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    size,
    when,
)

from wattledger.functions import arrays
from wattledger.functions.amounts import least_or_null, sum_or_zero
from wattledger.functions.clock import slot_end
from wattledger.operators.allocation import allocate
from wattledger.operators.keys import SERIES_KEY, SITE_MONTH_KEY
from wattledger.operators.scaling import salted_join
from wattledger.operators.tariffs import price_slot
from wattledger.policy import TOLERANCE
from wattledger.session import written

# Floating-point tolerance in kWh: two runs may sum the same readings in a different order.
_CHANGE_TOLERANCE = 1e-7


def find_double_billing(
    site_totals: DataFrame, joined_series: DataFrame, hot_keys: DataFrame, timezone: str
) -> DataFrame:
    """Compute, per billed meter and month, the energy allocated across all portfolios in excess of consumption.

    Each portfolio caps a site's allocation at its consumption, independently of other portfolios. An
    interval's excess is split among them pro rata by allocation and priced at each portfolio's rate.
    Only the ``joined_series`` rows of meters billed by multiple portfolios are exploded to half-hours.
    """
    meter_totals = written(
        site_totals.groupBy(*SERIES_KEY).agg(
            count("*").alias("portfolio_count"),
            F.max("consumption_kwh").alias("consumption_kwh"),
            F.sum("allocated_kwh").alias("allocated_kwh"),
        )
    )
    shared_series = salted_join(
        joined_series,
        meter_totals.filter("portfolio_count > 1").select(*SERIES_KEY),
        hot_keys,
        SITE_MONTH_KEY,
        "left_semi",
    )
    excess_totals = (
        allocate(shared_series, timezone)
        .groupBy("interval_end", *SERIES_KEY)
        .agg(
            expr("sum(allocated_kwh) - max(consumption_kwh) AS excess"),
            expr(
                "try_divide(sum(allocated_kwh * rate_zar_per_kwh), sum(allocated_kwh)) AS mean_rate"
            ),
        )
        .filter(col("excess") > TOLERANCE)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("excess_intervals"),
            F.sum("excess").alias("excess_kwh"),
            expr("sum(excess * mean_rate) AS excess_zar"),
        )
    )
    return meter_totals.join(excess_totals, list(SERIES_KEY), "left").fillna(
        0, ["excess_intervals", "excess_kwh", "excess_zar"]
    )


def with_measured_mask(
    joined_series: DataFrame, assessed_series: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Add a boolean ``measured`` array to ``join_load_and_generation`` rows that is false where the site has gaps."""
    all_true = array_repeat(lit(True), size("kwh"))
    measured_mask = arrays.overlay_spans(
        all_true, col("gaps"), lambda gap: array_repeat(lit(False), gap["length"])
    )
    site_masks = assessed_series.filter("is_site").select(
        *hot_keys.drop("salts").columns, measured_mask.alias("measured")
    )
    return salted_join(joined_series, site_masks, hot_keys, SITE_MONTH_KEY)


def explain_changes(old_df: DataFrame, new_df: DataFrame, timezone: str) -> DataFrame:
    """Compare two ``with_measured_mask`` outputs, aggregating intervals, energy and charges by site-month and ``cause``.

    Only site-months present in both inputs are compared. Each interval gets the first matching cause:
    both the plant and site values changed, only the plant value changed, or neither changed; the site
    reading arrived late, was withdrawn or was corrected; or the interval is still a gap and its estimate changed.
    """

    def zip_intervals(df: DataFrame, version: str, *extra_cols: str) -> DataFrame:
        return df.select(
            *SITE_MONTH_KEY,
            arrays_zip("generation", "consumption", "measured").alias(version),
            *extra_cols,
        )

    def has_changed(field: str) -> Column:
        old_value = col(f"cell.old.{field}")
        new_value = col(f"cell.new.{field}")
        return coalesce(
            F.abs(new_value - old_value) > _CHANGE_TOLERANCE,
            old_value.isNull() != new_value.isNull(),
        )

    def allocated_kwh(version: str) -> Column:
        return least_or_null(
            expr(f"cell.{version}.generation * (allocation_pct / 100)"),
            col(f"cell.{version}.consumption"),
        )

    was_measured = col("cell.old.measured")
    is_measured = col("cell.new.measured")
    cause = (
        when(
            has_changed("generation"),
            when(has_changed("consumption"), "plant_and_site").otherwise("plant"),
        )
        .when(~has_changed("consumption"), "unchanged")
        .when(
            is_measured,
            when(was_measured, "corrected_reading").otherwise("late_reading"),
        )
        .when(was_measured, "withdrawn_reading")
        .otherwise("moved_estimate")
    )
    return (
        zip_intervals(old_df, "old")
        .join(
            zip_intervals(new_df, "new", "allocation_pct", "month_start", "prices"),
            list(SITE_MONTH_KEY),
        )
        .select("*", posexplode(arrays_zip("old", "new")).alias("slot", "cell"))
        .withColumn(
            "rate",
            col("prices")[price_slot(slot_end(col("slot")), timezone)][
                "rate_zar_per_kwh"
            ],
        )
        .groupBy(*SITE_MONTH_KEY, cause.alias("cause"))
        .agg(
            count("*").alias("intervals"),
            *[
                sum_or_zero(allocated_kwh(version)).alias(f"{version}_kwh")
                for version in ("old", "new")
            ],
            *[
                sum_or_zero(allocated_kwh(version) * col("rate")).alias(
                    f"{version}_zar"
                )
                for version in ("old", "new")
            ],
        )
    )
