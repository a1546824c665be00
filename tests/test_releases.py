"""Tests for atomic multi-table publishing and strict runs."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import explode, lit

from tests.builders import at, collect_sorted
from wattledger.errors import WithheldError
from wattledger.plans.run import SettlementPipeline

JULY = "2026-07"


def content(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def make_marked_df(spark, marker: str, *months: str):
    return spark.range(1).select(
        explode(lit(list(months))).alias("billing_month"), lit(marker).alias("mark")
    )


def test_require_all_billed_accepts_empty_input_and_raises_on_invalid_portfolio(
    spark, inputs, tmp_path
):
    SettlementPipeline(inputs.tables(spark, tmp_path / "empty")).require_all_billed()
    inputs.portfolio(1)
    with pytest.raises(WithheldError) as exc_info:
        SettlementPipeline(
            inputs.tables(spark, tmp_path / "faulty")
        ).require_all_billed()
    assert collect_sorted(exc_info.value.withheld, "portfolio_id", "status") == [
        (1, "invalid_config")
    ]
