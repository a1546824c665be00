"""Meter diagnostics jobs that go beyond the checks required for billing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from wattledger.analytics import meters, outages
from wattledger.operators import quality
from wattledger.operators.resends import find_conflicting_lines
from wattledger.operators.series import get_actual_readings, list_resends
from wattledger.plans.run import AssessmentPipeline
from wattledger.session import checkpoint
from wattledger.sources.contracts import contracts_to_df


def weekday_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's typical weekly profile, as used to fill gaps."""
    pipeline = AssessmentPipeline.of(spark, data_dir)
    return meters.compute_weekly_profile(
        get_actual_readings(pipeline.screened), pipeline.policy.zone
    )


def worst_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten meters per month and feed that most need a field visit."""
    return meters.rank_worst_series(
        quality.reconcile_intervals(
            AssessmentPipeline.of(spark, data_dir).assessed, "feed"
        )
    )


def gap_fill_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the two gap-filling rules against known readings."""
    pipeline = AssessmentPipeline.of(spark, data_dir)
    return meters.backtest_fills(pipeline.screened, pipeline.calendar)


def spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site readings that are outliers for their meter and time of day."""
    pipeline = AssessmentPipeline.of(spark, data_dir)
    return meters.find_spikes(pipeline.site_readings, pipeline.policy.zone)


def step_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days with a level shift in a site's load, such as after a meter swap."""
    pipeline = AssessmentPipeline.of(spark, data_dir)
    return meters.find_level_shifts(pipeline.site_readings, pipeline.policy.zone)


def site_load_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each site's readings lie between zero and its declared maximum demand."""
    pipeline = AssessmentPipeline.of(spark, data_dir)
    return meters.check_site_bounds(
        pipeline.series,
        pipeline.portfolios,
        pipeline.tables["sites"],
        pipeline.site_joins,
    )


def resend_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each conflicting resend is closer to the typical load than the value it replaced."""
    pipeline = AssessmentPipeline.of(spark, data_dir, audited=True)
    conflicts = find_conflicting_lines(
        pipeline.staged, list_resends(pipeline.feed_series)
    )
    interval_lengths = contracts_to_df(spark, pipeline.feeds).selectExpr(
        "provider AS feed", "interval_minutes"
    )
    replaced = meters.find_replaced_values(conflicts).join(
        broadcast(interval_lengths), "feed"
    )
    return meters.evaluate_corrections(replaced, pipeline.screened, pipeline.calendar)


def zero_runs_against_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each plant's runs of zeros to the outage log entries that best explain them."""
    pipeline = AssessmentPipeline.of(spark, data_dir)
    zero_runs = checkpoint(
        outages.find_plant_zero_runs(pipeline.screened_plants, pipeline.portfolios)
    )
    return outages.match_outage_log(
        zero_runs, pipeline.tables["outage_log"], pipeline.calendar
    )


def recoverable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps that could be filled with readings received under a misspelt meter serial or in another feed."""
    pipeline = AssessmentPipeline.of(spark, data_dir, audited=True)
    return meters.compare_unused_series(
        pipeline.feed_series, pipeline.claims, pipeline.configured
    )
