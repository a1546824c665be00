"""Increase wheeled energy for the same generation by redistributing unused entitlement or optimising shares."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    floor,
    inline,
    lead,
    least,
    lit,
    log,
    shiftright,
    struct,
    try_divide,
    zip_with,
)

from wattledger.functions import arrays
from wattledger.functions.amounts import least_or_null, sum_or_zero
from wattledger.operators.keys import PORTFOLIO_MONTH_KEY, SITE_MONTH_KEY
from wattledger.operators.scaling import broadcast_if_small
from wattledger.session import checkpoint

# Each band groups 2**_BAND_BITS consecutive grades.
_BAND_BITS = 6


def redistribute(allocation_df: DataFrame) -> DataFrame:
    """Compute each site's allocation if unused entitlement were redistributed until convergence.

    This is weighted water-filling: each site receives the lesser of its consumption and a common
    level times its share. Sort sites by consumption per share, descending. If exactly the first k
    have unmet demand, the level is the energy left by the others divided by the sum of those k
    shares. The true level is the maximum of these candidates, so one sort replaces the iteration.
    Partitioning by half-hour splits even the largest portfolio-month into about 1,500 groups.
    """
    interval_window = Window.partitionBy("interval_end", "portfolio_id")
    running_window = interval_window.orderBy(
        expr("try_divide(need, share)").desc()
    ).rowsBetween(Window.unboundedPreceding, 0)
    is_eligible = "consumption_kwh IS NOT NULL AND allocation_pct > 0"
    demand_df = allocation_df.selectExpr(
        "*",
        f"if({is_eligible}, consumption_kwh, NULL) AS need",
        f"if({is_eligible}, allocation_pct, NULL) AS share",
    )
    available_kwh = (
        col("generation_kwh")
        * least(F.sum("allocation_pct").over(interval_window), lit(100.0))
        / 100
    )
    remaining_kwh = available_kwh - (
        F.sum("need").over(interval_window) - F.sum("need").over(running_window)
    )
    received_kwh = least_or_null(col("need"), col("level") * col("share"))
    return (
        demand_df.withColumn(
            "candidate", try_divide(remaining_kwh, F.sum("share").over(running_window))
        )
        .withColumn("level", F.max("candidate").over(interval_window))
        .groupBy(*SITE_MONTH_KEY)
        .agg(
            sum_or_zero("allocated_kwh").alias("allocated_kwh"),
            sum_or_zero(received_kwh).alias("redistributed_kwh"),
            sum_or_zero(received_kwh * col("rate_zar_per_kwh")).alias("wheeling_zar"),
        )
    )


def _yield_curves(paired_df: DataFrame, precision: float) -> DataFrame:
    """Build each site-month's yield curve as ``pieces``: the percentage points of share in each ``grade``.

    A grade is a geometric bucket of marginal yield (kWh per point), with a ratio of ``1 + precision``
    between buckets. A half-hour saturates at the share that covers its consumption.
    """
    exploded_intervals = inline(arrays_zip("generation", "consumption"))
    saturation_df = (
        paired_df.repartition(*SITE_MONTH_KEY)
        .select(*SITE_MONTH_KEY, exploded_intervals)
        .filter("generation > 0 AND consumption > 0")
        .withColumn(
            "covered_at", expr("least(try_divide(100 * consumption, generation), 100)")
        )
    )
    saturation_window = Window.partitionBy(*SITE_MONTH_KEY).orderBy(desc("covered_at"))
    marginal_yield = F.sum("generation").over(
        saturation_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        saturation_df.select(
            *SITE_MONTH_KEY,
            floor(log(marginal_yield) / math.log1p(precision)).alias("grade"),
            (
                col("covered_at") - lead("covered_at", 1, 0.0).over(saturation_window)
            ).alias("points"),
        )
        .groupBy(*SITE_MONTH_KEY, "grade")
        .agg(F.sum("points").alias("points"))
        .filter("points > 0")
        .groupBy(*SITE_MONTH_KEY)
        .agg(collect_list(struct("grade", "points")).alias("pieces"))
    )


def _find_budget_cutoff(pieces_df: DataFrame, rank_col: str) -> DataFrame:
    """Find where each portfolio-month's ``budget`` runs out when allocated in descending ``rank_col`` order.

    The ``last`` struct holds the lowest funded rank, its ``remaining`` budget and its capacity in ``points``.
    """
    preceding_window = (
        Window.partitionBy(*PORTFOLIO_MONTH_KEY)
        .orderBy(desc(rank_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    funded_df = (
        pieces_df.groupBy(*PORTFOLIO_MONTH_KEY, rank_col)
        .agg(F.sum("points").alias("points"), F.max("budget").alias("budget"))
        .withColumn(
            "remaining",
            col("budget") - coalesce(F.sum("points").over(preceding_window), lit(0.0)),
        )
        .filter("remaining > 0")
    )
    cutoff_df = funded_df.groupBy(*PORTFOLIO_MONTH_KEY).agg(
        F.min(struct(rank_col, "remaining", "points")).alias("last")
    )
    return broadcast_if_small(checkpoint(cutoff_df))


def propose_shares(paired_df: DataFrame, precision: float = 0.001) -> DataFrame:
    """Compute the shares, totalling at most 100, that maximise each portfolio-month's wheeled energy.

    A site's yield is concave in its share, so it is optimal to assign the 100 points greedily to the
    curve segments with the highest marginal yield. Bucketing segments into grades reduces a portfolio
    of any size to a small histogram, with a relative error of at most ``precision``. The cutoff is
    found in two passes: first the band in which the budget runs out, then the grade within that band.
    """
    curves_df = checkpoint(_yield_curves(paired_df, precision))
    pieces_df = curves_df.select(*PORTFOLIO_MONTH_KEY, inline("pieces")).withColumn(
        "band", shiftright("grade", _BAND_BITS)
    )
    band_cutoff_df = _find_budget_cutoff(
        pieces_df.withColumn("budget", lit(100.0)), "band"
    )
    in_band_df = pieces_df.join(band_cutoff_df, list(PORTFOLIO_MONTH_KEY)).filter(
        "band = last.band"
    )
    grade_cutoff_df = _find_budget_cutoff(
        in_band_df.withColumn("budget", col("last.remaining")), "grade"
    )
    proposed_pct_sql = """aggregate(pieces, 0D, (points, piece) -> points + piece.points * CASE
        WHEN piece.grade > last.grade THEN 1
        WHEN piece.grade = last.grade THEN least(last.remaining / last.points, 1) ELSE 0 END)"""
    # Broadcast the narrow cutoff and proposal tables if possible, to avoid shuffling rows with month-long arrays.
    curves_with_cutoff_df = curves_df.join(grade_cutoff_df, list(PORTFOLIO_MONTH_KEY))
    proposals_df = broadcast_if_small(
        checkpoint(
            curves_with_cutoff_df.selectExpr(
                *SITE_MONTH_KEY, f"{proposed_pct_sql} AS proposed_pct"
            )
        )
    )

    def compute_yield(share_col: str) -> Column:
        matched_kwh = zip_with(
            "generation",
            "consumption",
            lambda generated, consumed: least_or_null(
                generated * (col(share_col) / 100), consumed
            ),
        )
        return arrays.total(matched_kwh)

    return (
        paired_df.join(proposals_df, list(SITE_MONTH_KEY), "left")
        .fillna(0.0, ["proposed_pct"])
        .select(
            *SITE_MONTH_KEY,
            col("allocation_pct").alias("current_pct"),
            compute_yield("allocation_pct").alias("current_kwh"),
            "proposed_pct",
            compute_yield("proposed_pct").alias("proposed_kwh"),
        )
    )
