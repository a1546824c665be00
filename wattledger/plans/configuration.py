"""Jobs that validate tariffs, portfolios and configuration documents before any readings are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import config_documents, portfolios, tariffs
from wattledger.operators.calendar import Calendar, build_labelled_grid
from wattledger.policy import DEFAULT_POLICY
from wattledger.session import checkpoint
from wattledger.sources.sinks import OutputFolder
from wattledger.sources.tables import InputTables


def _load_price_lists(tables: InputTables) -> DataFrame:
    return tariffs.build_price_lists(tables["tariff_periods"], tables["tariff_rates"])


def _load_validated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = config_documents.parse_documents(
        InputTables(spark, data_dir)["config_documents"]
    )
    return config_documents.judge_documents(checkpoint(parsed))


def tariff_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the weekday time windows from each tariff bucket's description."""
    return tariffs.parse_windows(InputTables(spark, data_dir)["tariff_periods"]).drop(
        "bad_clock"
    )


def tariff_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation failures in each tariff's periods."""
    return tariffs.find_period_violations(
        InputTables(spark, data_dir)["tariff_periods"]
    )


def rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buckets with a missing or null rate, and rates with no matching bucket."""
    tables = InputTables(spark, data_dir)
    return tariffs.find_rate_violations(
        tables["tariff_periods"], tables["tariff_rates"]
    )


def tou_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket and rate of every half-hour in the configured months for each valid tariff."""
    tables = InputTables(spark, data_dir)
    return tariffs.build_price_calendar(
        _load_price_lists(tables),
        Calendar.configured(tables["portfolios"], DEFAULT_POLICY.zone),
    )


def portfolio_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every configuration violation that blocks settlement of a portfolio-month."""
    tables = InputTables(spark, data_dir)
    return portfolios.find_violations(
        tables["portfolios"], tables["sites"], _load_price_lists(tables)
    )


def share_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each portfolio-month's contracted shares, with a warning where the total is not 100%."""
    tables = InputTables(spark, data_dir)
    return portfolios.sum_shares(tables["portfolios"], tables["sites"])


def validate_config_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each JSON configuration, reporting the first invalid section."""
    return _load_validated_documents(spark, data_dir).select(
        "document_id", "verdict", "detail"
    )


def load_config_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write accepted documents as configuration tables, quarantine the rest, and return the accepted sites."""
    validated = checkpoint(_load_validated_documents(spark, data_dir))
    accepted = validated.filter("verdict = 'ok'")
    tables = config_documents.configuration_tables(accepted)
    OutputFolder(spark, out_dir).publish(
        **tables,
        tariff_windows=tariffs.parse_windows(tables["tariff_periods"]).drop(
            "bad_clock"
        ),
        rejected_documents=validated.filter("verdict != 'ok'").select(
            "document_id", "verdict", "detail", "body"
        ),
    )
    return config_documents.site_entries(accepted)


def month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the half-hour calendar for every month and time zone used by an accepted document."""
    return build_labelled_grid(
        _load_validated_documents(spark, data_dir).filter("verdict = 'ok'")
    )
