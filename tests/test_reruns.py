"""Tests for reruns: reprocessed months, resumed settlements, reverted corrections, late data and new months."""

from __future__ import annotations
from pathlib import Path

import pytest

from tests.builders import JUNE, Inputs, at
from tests.expected import SqlOracle, assert_same_rows
from wattledger.plans.ingest import ingest_energy_feed
from wattledger.plans.run import SettlementPipeline
from wattledger.sources.sinks import NO_MONTH, OutputFolder
from wattledger.streaming.meters import DailyEnergyJob, MeterSilencesJob

JULY = "2026-07"


def add_two_months(inputs: Inputs) -> Inputs:
    """Add one site with June and July data, plus a portfolio with a malformed billing month."""
    inputs.site(1, "M", 100)
    for month in (JUNE, JULY):
        inputs.portfolio(1, month=month)
        inputs.plant_month(1, lambda slot: 100 + slot % 2, month)
        inputs.load_month("M", lambda slot: 1 + slot % 2, month)
    inputs.portfolio(2, {"N": 100}, month="June")
    inputs.energy("M", "never", 1)
    return inputs


def read_files_outside_month(output_dir: Path, month: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes()
        for path in output_dir.rglob("*.parquet")
        if month not in path.parent.name
    }


def write_monthly_deliveries(inputs: Inputs, base_dir: Path) -> tuple[str, str]:
    """Write June and July snapshots of the input tables and return their paths.

    The June snapshot includes one early July reading. The July snapshot adds invalid lines.
    """
    inputs.portfolio(1, {"M": 100})
    inputs.portfolio(2, month="June")
    for timestamp in ("2026-06-02 10:00", "2026-06-02 10:00", "2026-07-02 10:00"):
        inputs.energy("M", at(timestamp), 1)
    june_dir = inputs.write(base_dir / JUNE)
    inputs.portfolio(1, month=JULY)
    for meter, timestamp in (
        ("M", "garbled"),
        ("M", at("2026-07-02 10:10")),
        (None, at("2026-07-02 11:00")),
    ):
        inputs.energy(meter, timestamp, 1)
    return june_dir, inputs.write(base_dir / JULY)


def test_rerun_skips_no_month_partition_only_when_inputs_are_unchanged(
    spark, inputs, tmp_path
):
    def get_owned_months(snapshot_name: str) -> list[str]:
        pipeline = SettlementPipeline(
            inputs.tables(spark, tmp_path / snapshot_name), months=[JUNE]
        )
        with pipeline.updating(OutputFolder(spark, f"{tmp_path}/out"), "anything"):
            return pipeline.owned_months

    inputs.portfolio(1)
    assert [get_owned_months("first"), get_owned_months("unchanged")] == [
        [JUNE, NO_MONTH],
        [JUNE],
    ]
    inputs.energy("M", "garbled", 1)
    assert get_owned_months("one more line") == [JUNE, NO_MONTH]


def test_quarantine_is_cleared_when_rerun_rejects_nothing(spark, inputs, tmp_path):
    inputs.energy("M", at("2026-07-02 10:00"), 1)
    for month, rejected_count in ((JUNE, 1), (JULY, 0)):
        inputs.portfolio(1, month=month)
        ingest_energy_feed(spark, inputs.write(tmp_path / month), f"{tmp_path}/out")
        assert (
            spark.read.parquet(f"{tmp_path}/out/energy_quarantine").count()
            == rejected_count
        )


@pytest.mark.parametrize(
    ("job", "relation"),
    [(DailyEnergyJob, "daily_energy"), (MeterSilencesJob, "meter_silences")],
)
def test_early_readings_are_included_once_their_month_is_configured(
    spark, inputs, tmp_path, job, relation
):
    inputs.portfolio(1)
    for timestamp in ("2026-06-02 10:00", "2026-07-02 10:00", "2026-08-02 10:00"):
        inputs.energy("M", at(timestamp), 1)
    assert (
        job(inputs.tables(spark, tmp_path / "before"), f"{tmp_path}/state")
        .backfill()
        .count()
        == 1
    )

    inputs.portfolio(1, month=JULY)
    updated_tables = inputs.tables(spark, tmp_path / "after")
    for _ in range(2):
        result = job(updated_tables, f"{tmp_path}/state").backfill().toArrow()
    assert result.num_rows == 2
    assert_same_rows(result, SqlOracle(f"{tmp_path}/after")[f"stream_{relation}"])
