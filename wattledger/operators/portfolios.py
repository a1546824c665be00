"""Validate portfolios (a plant, its sites and a tariff) and reconcile their meters with the feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from wattledger.functions.cells import is_blank, is_month
from wattledger.operators.keys import PORTFOLIO_MONTH_KEY, SERIES_KEY, zone_columns
from wattledger.operators.quality import warning_if
from wattledger.operators.scaling import broadcast_if_small, find_hot_keys, salted_join
from wattledger.policy import TOLERANCE
from wattledger.session import checkpoint

# Portfolios with more sites than this are salted across multiple tasks in joins.
SITES_PER_TASK = 20_000


class SiteJoiner:
    """Join site-level rows to portfolio-level rows, salting large portfolios to avoid skew.

    The ``sites`` are counted once to find hot keys. Only those keys are salted, so if there are none
    that count is the only overhead.
    """

    def __init__(self, sites: DataFrame) -> None:
        hot_keys = find_hot_keys(sites, ["portfolio_id"], SITES_PER_TASK)
        self._large = None if hot_keys.isEmpty() else checkpoint(hot_keys)

    def join(
        self, df: DataFrame, portfolios: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join on ``portfolio_id``, and on ``billing_month`` if ``df`` has it. Unmatched portfolios are dropped."""
        month_columns = [name for name in ("billing_month",) if name in df.columns]
        salt_columns = [name for name in ("site_ord", "meter_id") if name in df.columns]
        if self._large is None or not salt_columns:
            return df.join(portfolios, ["portfolio_id", *month_columns], how)
        return salted_join(
            df, portfolios, self._large, salt_columns, how, also_on=month_columns
        )


def get_configured_meters(
    portfolios: DataFrame, sites: DataFrame, joiner: SiteJoiner
) -> DataFrame:
    """Return one row per plant meter and site meter of each portfolio-month, excluding blank meter IDs."""
    portfolio_months = portfolios.select(
        *PORTFOLIO_MONTH_KEY,
        "invoiced_at",
        "generator_meter",
        *zone_columns(portfolios),
    )
    plant_meters = portfolio_months.withColumns(
        {"meter_id": col("generator_meter"), "is_site": lit(False)}
    )
    site_meters = joiner.join(sites, portfolio_months).select(
        *portfolio_months.columns, "meter_id", lit(True).alias("is_site")
    )
    return (
        plant_meters.unionByName(site_meters)
        .filter(~is_blank("meter_id"))
        .drop("generator_meter")
    )


def _count_site_violations(sites: DataFrame) -> DataFrame:
    """Count the sites that violate each rule, for every portfolio that has sites."""
    has_missing_field = is_blank("site") | is_blank("meter_id") | is_blank("provider")
    share_in_range = coalesce(col("allocation_pct").between(0, 100), lit(False))
    counts_by_meter = sites.groupBy("portfolio_id", "meter_id").agg(
        count("*").alias("sites"),
        count_if(has_missing_field).alias("missing_site_field"),
        count_if(~share_in_range).alias("bad_share"),
    )
    duplicate_count = when((col("sites") > 1) & ~is_blank("meter_id"), col("sites"))
    return counts_by_meter.groupBy("portfolio_id").agg(
        *[
            F.sum(name).alias(name)
            for name in ("sites", "missing_site_field", "bad_share")
        ],
        F.sum(duplicate_count).alias("duplicate_meter"),
    )


def find_violations(
    portfolios: DataFrame, sites: DataFrame, valid_tariffs: DataFrame
) -> DataFrame:
    """Return one row per portfolio-month and violated ``rule``. ``n`` counts invalid sites, or is 1 for other rules."""

    def to_count(is_violated: Column) -> Column:
        return is_violated.cast("long")

    rules = {
        "bad_month": to_count(~is_month(col("billing_month"))),
        "missing_generator": to_count(
            is_blank("generator_name") | is_blank("generator_meter")
        ),
        "bad_capacity": to_count(expr("capacity_mw IS NULL OR capacity_mw <= 0")),
        "no_sites": to_count(isnull("sites")),
        "bad_tariff": to_count(isnull("tariff_is_sound")),
        "missing_site_field": col("missing_site_field"),
        "bad_share": col("bad_share"),
        "duplicate_meter": col("duplicate_meter"),
    }
    valid_tariff_ids = valid_tariffs.select(
        "tariff_id", lit(True).alias("tariff_is_sound")
    )
    return (
        portfolios.join(valid_tariff_ids, "tariff_id", "left")
        .join(_count_site_violations(sites), "portfolio_id", "left")
        .withColumns(rules)
        .unpivot(list(PORTFOLIO_MONTH_KEY), list(rules), "rule", "n")
        .filter("n > 0")
    )


def sum_shares(portfolios: DataFrame, sites: DataFrame) -> DataFrame:
    """Sum the contracted shares of each portfolio-month. Totals other than 100% are reported, never rescaled."""
    shares = sites.groupBy("portfolio_id").agg(
        count("*").alias("site_count"), F.sum("allocation_pct").alias("total_pct")
    )
    return (
        portfolios.select(*PORTFOLIO_MONTH_KEY)
        .join(shares, "portfolio_id", "left")
        .fillna(0, ["site_count", "total_pct"])
        .withColumn("severity", warning_if(F.abs(col("total_pct") - 100) >= TOLERANCE))
    )


def reconcile_meters(configured_meters: DataFrame, observed: DataFrame) -> DataFrame:
    """Reconcile ``get_configured_meters`` output with the ``observed`` series, which need a ``feed`` column."""
    portfolio_counts = configured_meters.groupBy(*SERIES_KEY).agg(
        count_distinct("portfolio_id").alias("portfolios")
    )
    status = (
        when(isnull("feed"), "no_data")
        .when(isnull("portfolios"), "unconfigured")
        .otherwise("matched")
    )
    return portfolio_counts.join(
        observed.select(*SERIES_KEY, "feed"), list(SERIES_KEY), "full"
    ).select(
        *SERIES_KEY,
        status.alias("status"),
        coalesce("portfolios", lit(0)).alias("portfolio_count"),
        "feed",
    )


def get_meter_roles(
    configured_meters: DataFrame, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return one row per configured series, with flags for whether any portfolio uses it as a site or a plant."""
    return configured_meters.groupBy(*series_key).agg(
        bool_or("is_site").alias("is_site"), bool_or(~col("is_site")).alias("is_plant")
    )


def attach_meter_roles(
    series: DataFrame,
    configured_meters: DataFrame,
    series_key: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Add the ``get_meter_roles`` flags to checkpointed ``series`` (one row per key) and drop unconfigured series.

    Most series are site-only, so that is the default and only the exceptions are joined back. The
    series are shuffled only if there are too many exceptions to broadcast.
    """
    key = list(series_key)
    roles = (
        series.select(*key)
        .join(get_meter_roles(configured_meters, key), key, "left")
        .fillna(False, ["is_site", "is_plant"])
    )
    non_default_roles = broadcast_if_small(
        checkpoint(roles.filter("is_plant OR NOT is_site"))
    )
    return (
        series.join(non_default_roles, key, "left")
        .fillna({"is_site": True, "is_plant": False})
        .filter("is_site OR is_plant")
    )


def missing_meters(
    configured_meters: DataFrame,
    series: DataFrame,
    series_key: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Return the distinct configured meters of each portfolio-month that have no matching series."""
    unmatched = configured_meters.join(
        series.select(*series_key), list(series_key), "left_anti"
    )
    return unmatched.select(*PORTFOLIO_MONTH_KEY, "meter_id").distinct()
