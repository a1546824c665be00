"""Ingestion jobs that turn raw feed lines into canonical half-hourly readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import left, lit

from wattledger.errors import ConfigurationError
from wattledger.functions.clock import local_day
from wattledger.operators import findings, quality, registers, resends
from wattledger.operators.series import find_grid_violations, unpack_series
from wattledger.operators.staging import QUARANTINE_COLUMNS, STAGED_COLUMNS, quarantined
from wattledger.plans.run import IngestionPipeline
from wattledger.session import checkpoint, require_empty, written
from wattledger.sources.contracts import (
    ENERGY_CONTRACT,
    GENERATION_CONTRACT,
    POWER_CONTRACT,
    FeedContract,
)
from wattledger.sources.sinks import OutputFolder
from wattledger.sources.tables import InputTables


def stage_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of the three feeds as meter, interval end, kWh and billing month."""
    return IngestionPipeline.of(spark, data_dir).staged.select(*STAGED_COLUMNS)


def quarantine_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the rejected lines, each with its rejection reason and raw cells."""
    quarantine_df = OutputFolder(spark, out_dir).write(
        "quarantine", IngestionPipeline.of(spark, data_dir).quarantine
    )
    return quarantine_df.select(*QUARANTINE_COLUMNS)


def feed_line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines read, rejected, superseded and kept for each delivered file."""
    pipeline = IngestionPipeline.of(spark, data_dir)
    return resends.reconcile_line_counts(pipeline.lines, pipeline.resolved)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicated readings, listing all values where the duplicates conflict."""
    pipeline = IngestionPipeline.of(spark, data_dir)
    duplicates_df = written(resends.filter_duplicated_readings(pipeline.resolved))
    return resends.audit_duplicates(pipeline.staged, duplicates_df).drop(
        "billing_month"
    )


def ingest_feed(
    tables: InputTables, contract: FeedContract, out: OutputFolder
) -> DataFrame:
    """Align one feed to the half-hour grid and write its readings, quarantine, conflicts and findings."""
    pipeline = IngestionPipeline(tables, feeds=[contract], accounted=True, traced=True)
    outputs = {
        "readings": lambda: unpack_series(pipeline.feed_series),
        "quarantine": lambda: pipeline.quarantine,
        "conflicts": lambda: pipeline.conflicts,
        "findings": lambda: pipeline.feed_findings,
    }
    out.publish(
        pipeline.owned_months,
        **{f"{contract.provider}_{name}": build for name, build in outputs.items()},
    )
    return unpack_series(pipeline.feed_series)


def ingest_energy_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Align the half-hourly UTC energy feed to the local-time grid and flag missing readings."""
    return ingest_feed(
        InputTables(spark, data_dir), ENERGY_CONTRACT, OutputFolder(spark, out_dir)
    )


def ingest_power_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resample the quarter-hourly mean-power feed to half-hourly energy."""
    return ingest_feed(
        InputTables(spark, data_dir), POWER_CONTRACT, OutputFolder(spark, out_dir)
    )


def ingest_generation_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Align the generation feed to the half-hour grid and flag physically impossible output."""
    return ingest_feed(
        InputTables(spark, data_dir), GENERATION_CONTRACT, OutputFolder(spark, out_dir)
    )


def physical_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each plant-month for output that is negative or exceeds nameplate capacity."""
    pipeline = IngestionPipeline.of(spark, data_dir, feeds=[GENERATION_CONTRACT])
    return quality.check_plant_bounds(pipeline.feed_series, pipeline.portfolios)


def canonical_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the readings of one series per meter and month, warning where feeds overlap."""
    pipeline = IngestionPipeline.of(spark, data_dir, audited=True, traced=True)
    # Feed selection shuffles every series, so checkpoint it for reuse by the check, both tables and the result.
    series_df = checkpoint(pipeline.series)
    require_empty(
        find_grid_violations(series_df, pipeline.calendar),
        "labels repeat or lie off the grid",
    )
    readings_df = unpack_series(series_df, "feed", "feed_count")
    OutputFolder(spark, out_dir).publish(
        pipeline.calendar.months,
        canonical_readings=readings_df,
        rival_feeds=findings.multi_feed_findings(series_df),
    )
    return readings_df


def register_to_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interval energy from cumulative registers, handling rollovers, resets and gaps."""
    readings_df = written(
        registers.get_latest_register_readings(
            InputTables(spark, data_dir)["register_feed"]
        )
    )
    return registers.compute_register_deltas(readings_df)


def ingest_register_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: FeedContract = registers.REGISTER_CONTRACT,
) -> DataFrame:
    """Align a cumulative register feed to the half-hour grid, conserving energy across rollovers and gaps.

    Writes the readings, rollover and reset events, each meter's energy balance, and the quarantined
    lines, including those with no numeric value. Nothing is published if any balance check fails.
    """
    if not contract.is_cumulative:
        raise ConfigurationError(
            f"{contract.provider}: its values are not those of a cumulative register"
        )
    pipeline = IngestionPipeline.of(
        spark, data_dir, feeds=[contract], accounted=True, verbatim=True
    )
    spans_df = written(registers.compute_register_spans(written(pipeline.resolved)))
    readings_df = written(
        registers.pad_to_full_months(
            written(registers.prorate_spans(spans_df, pipeline.calendar)),
            pipeline.calendar,
        )
    )
    balance_df = written(
        registers.check_energy_balance(spans_df, readings_df, pipeline.calendar)
    )
    require_empty(
        balance_df.filter("NOT conserved"),
        "the half-hours do not add up to what the registers counted",
    )

    null_kwh_df = pipeline.lines.filter("reason IS NULL AND kwh IS NULL").withColumn(
        "reason", lit("no_value")
    )
    month_col = left(
        local_day("interval_end", pipeline.policy.zone).cast("string"), lit(7)
    )
    outputs = {
        "readings": readings_df,
        "events": spans_df.filter("kind IN ('rollover', 'reset')")
        .withColumn("billing_month", month_col)
        .drop("cap_kwh"),
        "balance": balance_df,
        "quarantine": pipeline.quarantine.unionByName(quarantined(null_kwh_df)),
    }
    prefixed_outputs = {
        f"{contract.provider}_{name}": df for name, df in outputs.items()
    }
    OutputFolder(spark, out_dir).publish(pipeline.owned_months, **prefixed_outputs)
    return readings_df
