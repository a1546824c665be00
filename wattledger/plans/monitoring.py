"""Monitoring jobs for provider feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.analytics import feeds
from wattledger.operators.scaling import union_all
from wattledger.operators.series import get_actual_readings
from wattledger.operators.staging import select_raw_cells
from wattledger.plans.run import IngestionPipeline
from wattledger.sources.contracts import FEED_CONTRACTS
from wattledger.sources.tables import InputTables


def label_convention_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each file's labels mark interval start or end, and compare with the declared conventions."""
    pipeline = IngestionPipeline.of(spark, data_dir)
    inferred_by_feed = pipeline.each_feed(
        lambda feed: feeds.infer_label_conventions(
            pipeline.tables[feed.table], feed, pipeline.policy.zone
        )
    )
    return feeds.compare_conventions(
        union_all(inferred_by_feed.values()), pipeline.asserted
    )


def delivery_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's delivery latency and revision window, to help choose an invoicing date."""
    return feeds.measure_timeliness(IngestionPipeline.of(spark, data_dir).staged)


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's distinct meter and reading counts, per day and overall."""
    pipeline = IngestionPipeline.of(spark, data_dir)
    return feeds.estimate_volumes(pipeline.staged, pipeline.policy.zone)


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter gateways: serials that account for at least 1% of a feed's lines."""
    tables = InputTables(spark, data_dir)
    raw_df = union_all(
        select_raw_cells(tables[contract.table], contract)
        for contract in FEED_CONTRACTS
        if not contract.is_plant
    )
    return feeds.find_heavy_hitters(raw_df)


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide load quantiles by hour of day, for setting plausibility limits."""
    pipeline = IngestionPipeline.of(spark, data_dir)
    return feeds.estimate_load_quantiles(
        get_actual_readings(pipeline.series, "feed"), pipeline.policy.zone
    )
