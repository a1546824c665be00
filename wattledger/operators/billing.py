"""Build statements and invoices from allocated energy.

Wheeling is charged on allocated energy, not on consumption. Amounts keep full precision
throughout; only the site invoice is rounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    try_sum,
    when,
)

from wattledger.functions.amounts import sum_or_zero, sums_or_zero, to_cents, to_invoice
from wattledger.operators.keys import PORTFOLIO_MONTH_KEY, SITE_MONTH_KEY, zone_columns
from wattledger.operators.portfolios import SiteJoiner
from wattledger.operators.scaling import LookupTable, running_total, union_all
from wattledger.operators.series import ASSESSED_FLAGS

ENERGY_COLUMNS = ("consumption_kwh", "allocated_kwh", "residual_kwh")
INVOICE_COLUMNS = (
    *SITE_MONTH_KEY,
    "site",
    *ENERGY_COLUMNS,
    "wheeling_zar",
    "invoice_zar",
)

_FLAG_COLUMNS = tuple(f"{flag.label}_kwh" for flag in ASSESSED_FLAGS)
_COUNT_COLUMNS = ("intervals", "excluded_intervals", "capped_intervals")


def determine_billing_status(
    portfolios: DataFrame,
    violations: DataFrame,
    missing_meters: DataFrame,
    invariants: DataFrame,
) -> DataFrame:
    """Return the status of each portfolio-month: ``billed``, or the first reason to withhold its invoices.

    ``problems`` counts the violations, missing meters or failed invariants for that reason.
    """
    dfs_by_reason = {
        "invalid_config": violations,
        "missing_meter": missing_meters,
        "failed_invariant": invariants.filter("NOT passed"),
        "billed": portfolios,
    }
    reasons_df = union_all(
        df.select(*PORTFOLIO_MONTH_KEY, lit(reason).alias("reason"))
        for reason, df in dfs_by_reason.items()
    )
    counts = {
        reason: count_if(col("reason") == reason)
        for reason in dfs_by_reason
        if reason != "billed"
    }
    return reasons_df.groupBy(*PORTFOLIO_MONTH_KEY).agg(
        coalesce(
            *[when(n > 0, reason) for reason, n in counts.items()], lit("billed")
        ).alias("status"),
        coalesce(*[when(n > 0, n) for n in counts.values()], lit(0)).alias("problems"),
    )


def filter_billed(df: DataFrame, status: DataFrame, joiner: SiteJoiner) -> DataFrame:
    """Keep only the rows whose portfolio-month is billed."""
    billed_keys = status.filter("status = 'billed'").select(*PORTFOLIO_MONTH_KEY)
    return joiner.join(df, billed_keys, "left_semi")


def aggregate_by_site(bucket_totals: DataFrame, members: DataFrame) -> DataFrame:
    """Sum the bucket totals and compute the invoice amount for each site-month in ``members``."""
    totals = bucket_totals.groupBy(*SITE_MONTH_KEY).agg(
        *sums_or_zero(*ENERGY_COLUMNS, "wheeling_zar", *_FLAG_COLUMNS),
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
    )
    attribute_columns = (
        "site_ord",
        "site",
        "allocation_pct",
        "tariff_id",
        "invoiced_at",
        *zone_columns(members),
    )
    site_attributes = members.select(*SITE_MONTH_KEY, *attribute_columns)
    return site_attributes.join(totals, list(SITE_MONTH_KEY)).withColumn(
        "invoice_zar", to_invoice(col("wheeling_zar"))
    )


def number_sites(sites: DataFrame) -> DataFrame:
    """Assign each portfolio's sites a consecutive, 1-based ``site_no`` in their configured order."""
    keys = sites.select("portfolio_id", "site_ord")
    return running_total(
        keys, "site_no", lit(1), order=["site_ord"], within=["portfolio_id"]
    )


def build_statement_lines(
    bucket_totals: DataFrame,
    members: DataFrame,
    site_numbers: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Build one line per site-month in ``members`` and rated bucket, numbered in statement order.

    A bucket with no intervals still gets a line, with null amounts.
    """
    tariff_window = Window.partitionBy("tariff_id")
    buckets = rates.select(
        "tariff_id",
        "tou",
        "rate_zar_per_kwh",
        row_number().over(tariff_window.orderBy("tou_ord", "tou")).alias("bucket_no"),
        count("*").over(tariff_window).alias("buckets"),
    )
    sites = members.select(*SITE_MONTH_KEY, "site_ord", "site", "tariff_id")
    return (
        LookupTable(buckets, ["tariff_id"])
        .join(
            sites.join(site_numbers, ["portfolio_id", "site_ord"]), spread_by="meter_id"
        )
        .join(bucket_totals, [*SITE_MONTH_KEY, "tou"], "left")
        .selectExpr(
            *SITE_MONTH_KEY,
            "tou",
            "(site_no - 1) * buckets + bucket_no AS line_no",
            "site",
            *ENERGY_COLUMNS,
            "coalesce(excluded_intervals, 0) AS excluded_intervals",
            "rate_zar_per_kwh",
            "wheeling_zar",
        )
    )


def aggregate_invoices(site_totals: DataFrame) -> DataFrame:
    """Total the invoices of each portfolio-month. Invoices are rounded before summing, not after."""
    total_cents = try_sum(to_cents(col("invoice_zar")))
    return site_totals.groupBy(*PORTFOLIO_MONTH_KEY).agg(
        count("*").alias("invoices"),
        total_cents.alias("total_cents"),
        (total_cents / 100).alias("total_zar"),
        F.sum("wheeling_zar").alias("unrounded_zar"),
    )


def summarise_generation(pool_totals: DataFrame) -> DataFrame:
    """Summarise each plant's monthly generation and allocation. ``unallocated_pct`` is null if generation is zero."""
    return pool_totals.selectExpr(
        *PORTFOLIO_MONTH_KEY,
        "generation_kwh",
        "allocated_kwh",
        "unallocated_kwh",
        "try_divide(100 * unallocated_kwh, generation_kwh) AS unallocated_pct",
    )


def split_by_flag(site_totals: DataFrame) -> DataFrame:
    """Return each site's billed energy, broken down by the quality flag of its own readings."""
    return site_totals.select(*SITE_MONTH_KEY, "site", *_FLAG_COLUMNS)


def summarise_shape_mismatch(
    site_totals: DataFrame, generation_summary: DataFrame, joiner: SiteJoiner
) -> DataFrame:
    """Report how often consumption caps each site's allocation, with the residual and unallocated percentages."""
    unallocated = generation_summary.select(*PORTFOLIO_MONTH_KEY, "unallocated_pct")
    return joiner.join(site_totals, unallocated).selectExpr(
        *SITE_MONTH_KEY,
        "100 * capped_intervals / intervals AS cap_binding_pct",
        "try_divide(100 * residual_kwh, consumption_kwh) AS residual_pct",
        "unallocated_pct",
    )


def split_by_origin(traced_allocation: DataFrame) -> DataFrame:
    """Aggregate each site's interval count, energy and charge by origin (source file or gap repair)."""
    return traced_allocation.groupBy(
        *SITE_MONTH_KEY, col("source").alias("origin")
    ).agg(
        count("*").alias("intervals"),
        sum_or_zero("allocated_kwh").alias("allocated_kwh"),
        sum_or_zero(expr("allocated_kwh * rate_zar_per_kwh")).alias("wheeling_zar"),
    )
