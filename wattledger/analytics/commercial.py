"""Commercial analytics for settled months: customer savings, trader margin, and tariff and netting comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, isnotnull, row_number, when

from wattledger.functions.amounts import sum_or_zero, sums_or_zero, to_invoice
from wattledger.functions.clock import local_day
from wattledger.operators.billing import ENERGY_COLUMNS
from wattledger.operators.keys import PORTFOLIO_MONTH_KEY, SITE_MONTH_KEY
from wattledger.operators.portfolios import SiteJoiner
from wattledger.operators.scaling import LookupTable


def _energy_prices(portfolios: DataFrame) -> DataFrame:
    price_exprs = [
        f"{price}_zar_per_kwh AS {price}" for price in ("buy", "sell", "levy")
    ]
    return portfolios.selectExpr(*PORTFOLIO_MONTH_KEY, "tariff_id", *price_exprs)


def compute_savings(
    summary: DataFrame, portfolios: DataFrame, rates: DataFrame, site_joiner: SiteJoiner
) -> DataFrame:
    """Compute the energy cost with and without wheeling per statement line. Null prices propagate as nulls."""
    grid_rates = rates.selectExpr("tariff_id", "tou", "grid_zar_per_kwh AS grid")
    costs = (
        LookupTable(grid_rates, ["tariff_id", "tou"])
        .join(
            site_joiner.join(summary, _energy_prices(portfolios)), spread_by="meter_id"
        )
        .selectExpr(
            *SITE_MONTH_KEY,
            "tou",
            "consumption_kwh * grid AS grid_only_zar",
            "residual_kwh * grid + allocated_kwh * (sell + rate_zar_per_kwh + levy) AS with_wheeling_zar",
            "allocated_kwh * (grid - sell - rate_zar_per_kwh - levy) AS saving_zar",
        )
    )
    return costs.withColumn(
        "saving_pct", expr("try_divide(100 * saving_zar, grid_only_zar)")
    )


def compute_margin(
    account: DataFrame, charges: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Compute the trader's margin per portfolio-month. The trader buys all generation and sells the allocated energy."""
    wheeling = charges.groupBy(*PORTFOLIO_MONTH_KEY).agg(
        F.sum("wheeling_zar").alias("wheeling")
    )
    priced = account.join(wheeling, list(PORTFOLIO_MONTH_KEY)).join(
        _energy_prices(portfolios), list(PORTFOLIO_MONTH_KEY)
    )
    margin_expr = "allocated_kwh * sell - generation_kwh * buy"
    return priced.selectExpr(
        *PORTFOLIO_MONTH_KEY,
        "allocated_kwh * (sell + levy) + wheeling AS revenue_zar",
        "allocated_kwh * levy + wheeling AS passed_on_zar",
        "generation_kwh * buy AS purchase_zar",
        "unallocated_kwh * buy AS surplus_cost_zar",
        f"{margin_expr} AS margin_zar",
        f"try_divide({margin_expr}, generation_kwh) AS margin_zar_per_kwh",
    )


def compare_tariffs(
    allocation: DataFrame, members: DataFrame, slot_prices: DataFrame
) -> DataFrame:
    """Compute the invoice for each site-month in ``members`` under every tariff, ranked cheapest first by ``place``.

    Each month is pre-aggregated to the 49 price slots that tariffs can distinguish, so each
    additional tariff costs 49 multiplications per site rather than a scan of its readings.
    """
    kwh_by_slot = allocation.groupBy(*SITE_MONTH_KEY, "price_slot").agg(
        sum_or_zero("allocated_kwh").alias("kwh")
    )
    invoices = (
        kwh_by_slot.join(slot_prices, "price_slot")
        .groupBy(*SITE_MONTH_KEY, "tariff_id")
        .agg(to_invoice(expr("sum(kwh * rate_zar_per_kwh)")).alias("invoice_zar"))
    )
    rank_window = Window.partitionBy(*SITE_MONTH_KEY).orderBy(
        "invoice_zar", "tariff_id"
    )
    return invoices.join(
        members.selectExpr(*SITE_MONTH_KEY, "tariff_id AS own_tariff"),
        list(SITE_MONTH_KEY),
    ).select(
        *invoices.columns,
        expr("tariff_id = own_tariff AS is_current"),
        row_number().over(rank_window).alias("place"),
    )


def compare_netting(allocation: DataFrame, timezone: str) -> DataFrame:
    """Compute each site's matched energy when netted per half-hour, day, time-of-use bucket or month."""
    has_allocation = isnotnull("allocated_kwh")
    daily_tou_totals = allocation.groupBy(
        *SITE_MONTH_KEY, local_day("interval_end", timezone).alias("day"), "tou"
    ).agg(
        sum_or_zero("allocated_kwh").alias("allocated"),
        sum_or_zero(when(has_allocation, col("entitlement_kwh"))).alias("entitled"),
        sum_or_zero(when(has_allocation, col("consumption_kwh"))).alias("used"),
    )
    grouping_sets = [
        [*SITE_MONTH_KEY, "day"],
        [*SITE_MONTH_KEY, "tou"],
        [*SITE_MONTH_KEY],
    ]
    netted = daily_tou_totals.groupingSets(
        grouping_sets, *SITE_MONTH_KEY, "day", "tou"
    ).agg(
        F.sum("allocated").alias("allocated"),
        expr("least(sum(entitled), sum(used)) AS matched"),
    )
    return netted.groupBy(*SITE_MONTH_KEY).agg(
        expr(
            "sum(allocated) FILTER (WHERE day IS NULL AND tou IS NULL) AS half_hourly_kwh"
        ),
        expr("sum(matched) FILTER (WHERE day IS NOT NULL) AS daily_kwh"),
        expr("sum(matched) FILTER (WHERE tou IS NOT NULL) AS bucket_kwh"),
        expr("sum(matched) FILTER (WHERE day IS NULL AND tou IS NULL) AS monthly_kwh"),
    )


def roll_up_fleet(
    summary: DataFrame, portfolios: DataFrame, site_joiner: SiteJoiner
) -> DataFrame:
    """Sum energy and unrounded charges by time-of-use bucket, with tariff and month subtotals and a fleet total."""
    rollup_cols = ["billing_month", "tariff_id", "tou"]
    amount_cols = [*ENERGY_COLUMNS, "wheeling_zar"]
    grain = expr(
        "array('bucket', 'tariff', 'month', 'fleet')[bit_count(grouping_id())] AS grain"
    )
    return (
        site_joiner.join(summary, portfolios.select(*PORTFOLIO_MONTH_KEY, "tariff_id"))
        .rollup(*rollup_cols)
        .agg(
            grain,
            count_distinct("meter_id").alias("meters"),
            *sums_or_zero(*amount_cols),
        )
        .select("grain", *rollup_cols, "meters", *amount_cols)
    )
