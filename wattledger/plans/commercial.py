"""Jobs for financial reporting and what-if analysis of settled months."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wattledger.analytics import commercial, disputes, outages, shares
from wattledger.operators import allocation, tariffs
from wattledger.operators.corrections import compare_invoices
from wattledger.plans.run import SettlementPipeline
from wattledger.session import checkpoint, run_concurrently, written


def customer_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's energy cost with and without wheeling, and the saving, per bucket."""
    pipeline = SettlementPipeline.of(spark, data_dir)
    return commercial.compute_savings(
        pipeline.summary,
        pipeline.portfolios,
        pipeline.tables["tariff_rates"],
        pipeline.site_joins,
    )


def trader_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trader's revenue, costs and margin for each portfolio-month."""
    pipeline = SettlementPipeline.of(spark, data_dir)
    return commercial.compute_margin(
        pipeline.account, pipeline.bucket_totals, pipeline.portfolios
    )


def tariff_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice each billed site's month under every valid tariff."""
    pipeline = SettlementPipeline.of(spark, data_dir)
    allocations = pipeline.allocation
    slot_prices = written(tariffs.explode_slot_prices(pipeline.configuration.prices))
    return pipeline.billed_summary(
        commercial.compare_tariffs(allocations, pipeline.members, slot_prices)
    )


def netting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much more energy would be matched by netting per day, bucket or month."""
    pipeline = SettlementPipeline.of(spark, data_dir)
    return pipeline.billed_summary(
        commercial.compare_netting(pipeline.allocation, pipeline.policy.zone)
    )


def fleet_energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fleet-wide energy and charges, with subtotals by month, tariff and bucket."""
    pipeline = SettlementPipeline.of(spark, data_dir)
    return commercial.roll_up_fleet(
        pipeline.summary, pipeline.portfolios, pipeline.site_joins
    )


def redistribute_unused_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's energy and charges if unused entitlement were redistributed to the other sites."""
    pipeline = SettlementPipeline.of(spark, data_dir)
    return pipeline.billed_summary(shares.redistribute(pipeline.allocation))


def optimise_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contracted shares that would have maximised wheeled energy in each portfolio-month."""
    pipeline = SettlementPipeline.of(spark, data_dir)
    return pipeline.billed_summary(shares.propose_shares(pipeline.paired))


def zero_run_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the energy and charges affected if a plant's run of zeros was lost telemetry, not an outage."""
    pipeline = SettlementPipeline.of(spark, data_dir)
    pipeline.prepare("assessed", "popular_series")
    imputed = checkpoint(
        outages.impute_typical_output(
            pipeline.assessed.filter("is_plant"), pipeline.calendar
        )
    )
    joined = allocation.join_load_and_generation(
        pipeline.members,
        pipeline.assessed.filter("is_site"),
        imputed,
        pipeline.popular_series,
    )
    exposure = outages.aggregate_exposure(
        imputed, pipeline.portfolios, allocation.allocate(joined, pipeline.policy.zone)
    )
    return pipeline.billed_summary(exposure)


def label_override_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute what each site would pay if labels were parsed with the provider's documented convention.

    A contract may override the documented convention for whether a label marks the start or end of its
    interval. That shifts every reading by one interval, and this job measures the billing impact.
    """
    pipeline = SettlementPipeline.of(spark, data_dir)
    documented_feeds = [
        replace(feed, convention=feed.documented_convention)
        for feed in pipeline.feeds
        if feed.overridden
    ]
    # Only the overridden feeds are reprocessed.
    baseline, reprocessed = run_concurrently(
        spark,
        lambda: pipeline.series_by_feed,
        lambda: pipeline.variant(feeds=documented_feeds).series_by_feed,
    )
    documented_pipeline = pipeline.variant()
    documented_pipeline.series_by_feed = baseline | reprocessed
    documented, asserted = run_concurrently(
        spark, lambda: documented_pipeline.invoices, lambda: pipeline.invoices
    )
    return compare_invoices(documented=documented, asserted=asserted)


def double_billed_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites billed across several portfolios for more energy than they used, and price the excess."""
    pipeline = SettlementPipeline.of(spark, data_dir)
    return disputes.find_double_billing(
        pipeline.site_totals,
        pipeline.billed(pipeline.paired),
        pipeline.popular_series,
        pipeline.policy.zone,
    )
