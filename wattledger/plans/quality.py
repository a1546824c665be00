"""Data quality jobs that validate and repair the configured meters' readings and report findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import findings, portfolios, quality
from wattledger.operators.keys import SERIES_KEY
from wattledger.operators.series import select_preferred_feed, unpack_series
from wattledger.plans.run import AssessmentPipeline, IngestionPipeline
from wattledger.session import require_empty
from wattledger.sources.sinks import OutputFolder


def meter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile configured and observed meters to find those that are missing, unconfigured or configured twice."""
    pipeline = AssessmentPipeline.of(spark, data_dir)
    # A series exists for every staged key, so the distinct keys are enough and the series need not be built.
    observed_df = select_preferred_feed(
        pipeline.staged.select("feed", *SERIES_KEY).distinct(), pipeline.feeds
    )
    configured_df = pipeline.claims.join(
        pipeline.calendar.bounds(), "billing_month", "left_semi"
    )
    return portfolios.reconcile_meters(configured_df, observed_df)


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each configured meter-month before repair."""
    return quality.measure_completeness(
        AssessmentPipeline.of(spark, data_dir).configured
    )


def value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stuck registers and zero-coded outages: runs of identical readings lasting at least three hours."""
    return quality.list_runs(AssessmentPipeline.of(spark, data_dir).screened)


def assess_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag stuck values and repair gaps; write the assessed readings and their findings."""
    pipeline = AssessmentPipeline.of(spark, data_dir)
    require_empty(
        quality.find_unreconciled_series(pipeline.reconciliation, pipeline.calendar),
        "flag counts do not add up",
    )
    readings_df = unpack_series(pipeline.assessed)
    OutputFolder(spark, out_dir).publish(
        pipeline.calendar.months,
        assessed_readings=readings_df,
        assessment_findings=lambda: findings.assessment_findings(pipeline.assessed),
    )
    return readings_df


def gap_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each gap with its repair decision and the energy imputed for it."""
    return quality.list_gaps(AssessmentPipeline.of(spark, data_dir).assessed)


def interval_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each configured meter's half-hour intervals by quality flag after repair."""
    return AssessmentPipeline.of(spark, data_dir).reconciliation


def feed_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion check results for each feed, including checks that passed."""
    return IngestionPipeline.of(spark, data_dir, accounted=True).feed_findings.select(
        "feed", *findings.FINDING_COLUMNS
    )


def meter_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality check results for each meter, including checks that passed."""
    return AssessmentPipeline.of(spark, data_dir, audited=True).meter_findings.select(
        *findings.FINDING_COLUMNS
    )


def quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the three quality tables, and return all findings with the most severe first."""
    pipeline = AssessmentPipeline.of(spark, data_dir, accounted=True)
    OutputFolder(spark, out_dir).publish(
        pipeline.owned_months, **pipeline.report_tables()
    )
    return pipeline.ranked_findings
