"""Test late corrections across reruns, restarts and mid-batch failures."""

from __future__ import annotations

import json
from functools import partial
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import RECEIVED_AT, Inputs, at, half_hour_ends, collect_sorted
from tests.expected import SqlOracle, assert_same_rows
from wattledger.cli import STREAMS, main
from wattledger.plans import uploads
from wattledger.session import run_concurrently
from wattledger.sources.tables import InputTables

INVOICED = at("2026-07-05 12:00")
LATE = at("2026-07-20 06:00")
INTERVAL_ENDS = half_hour_ends()
UPLOAD_TEMPLATE = "meter_serial,reading_timestamp_utc,consumption_kwh\nT,2026-06-01T00:30:00Z,{}\nT,never,1\n"


def invoiced_fleet() -> Inputs:
    """Build three invoiced portfolios with one site each."""
    inputs = Inputs()
    inputs.tariff(anytime=(None, 1.0))
    for portfolio in (1, 2, 3):
        inputs.portfolio(portfolio, {f"M{portfolio}": 100}, invoiced_at=INVOICED)
        inputs.plant_month(portfolio, lambda slot: 100)
        inputs.load_month(
            f"M{portfolio}", lambda slot: None if 100 <= slot < 120 else 1
        )
    inputs.energy("M1", "never", 1)
    inputs.power("P", "5/6/2026 10:00", 4)
    inputs.power("P", "6/6/2026 10:00", 4)
    inputs.upload("energy_1.csv", UPLOAD_TEMPLATE.format(1))
    return inputs


def corrected_fleet() -> Inputs:
    """Build the invoiced fleet plus late data that raises the first portfolio's bill and makes the second unbillable."""
    inputs = invoiced_fleet()
    inputs.energy("M1", INTERVAL_ENDS[10], 51, received=LATE)
    inputs.energy("M1", INTERVAL_ENDS[11], 1, received=LATE)
    inputs.energy("M2", INTERVAL_ENDS[110], -1, received=LATE)
    inputs.power("P", "5/6/2026 10:15", 8, received=LATE)
    inputs.power("P", "6/6/2026 10:00", "", received=LATE)
    inputs.upload("energy_2.csv", UPLOAD_TEMPLATE.format(2), LATE)
    inputs.upload("energy_1_again.csv", UPLOAD_TEMPLATE.format(1), LATE)
    return inputs


@pytest.fixture
def before(tmp_path) -> str:
    return invoiced_fleet().write(tmp_path / "before")


@pytest.fixture(scope="module")
def after(tmp_path_factory) -> str:
    return corrected_fleet().write(tmp_path_factory.mktemp("after"))


def test_archive_deduplicates_content_and_preserves_bytes(
    spark, before, after, tmp_path
):
    for data_dir in (before, after):
        summary = uploads.archive_uploads_once(spark, data_dir, f"{tmp_path}/archive")
    assert collect_sorted(summary, "file_name", "deliveries") == [
        ("energy_1.csv", 2),
        ("energy_2.csv", 1),
    ]
    contents = collect_sorted(
        spark.read.parquet(f"{tmp_path}/archive/contents"), "content"
    )
    assert contents == [(UPLOAD_TEMPLATE.format(kwh).encode(),) for kwh in (1, 2)]


def deliver(data_dir: str, inbox: Path, table_names, received_at) -> None:
    for name in table_names:
        (inbox / name).mkdir(parents=True, exist_ok=True)
        rows = pq.read_table(f"{data_dir}/{name}.parquet").filter(
            pc.field("received_at") == received_at
        )
        pq.write_table(rows, inbox / name / f"{received_at:%Y%m%d}.parquet")


def run_with_a_crash(spark, name: str, data_dir: str, folder: Path):
    """Stream both deliveries, failing the second batch after its writes so that the restart replays it."""
    inbox = folder / "inbox"
    state_dir = str(folder / "state")

    class CrashingJob(STREAMS[name]):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped on purpose")

    job = CrashingJob(InputTables(spark, data_dir), state_dir)
    deliver(data_dir, inbox, job.inputs, RECEIVED_AT)
    job.start(str(inbox)).awaitTermination()
    deliver(data_dir, inbox, job.inputs, LATE)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.start(str(inbox)).awaitTermination()
    assert (
        main(
            [
                "stream",
                name,
                "--data",
                data_dir,
                "--inbox",
                str(inbox),
                "--out",
                state_dir,
            ]
        )
        == 0
    )
    return job


@pytest.fixture(scope="module")
def restarted(spark, after, tmp_path_factory) -> dict:
    runs = [
        partial(run_with_a_crash, spark, name, after, tmp_path_factory.mktemp(name))
        for name in STREAMS
    ]
    return dict(zip(STREAMS, run_concurrently(spark, *runs), strict=True))


@pytest.mark.parametrize("name", ["daily-energy", "meter-silences"])
def test_handles_out_of_order_batches(spark, after, tmp_path, name):
    job = STREAMS[name](InputTables(spark, after))
    for received_at in (LATE, RECEIVED_AT):
        deliver(after, tmp_path, job.inputs, received_at)
        job.start(str(tmp_path)).awaitTermination()
    assert_same_rows(
        job.result().toArrow(), SqlOracle(after)[f"stream_{name.replace('-', '_')}"]
    )


@pytest.mark.parametrize("name", ["meter-silences", "correction-alerts"])
def test_repeated_backfill_processes_only_new_records(
    spark, before, after, tmp_path, name
):
    for data_dir in (before, after, after):
        result = STREAMS[name](
            InputTables(spark, data_dir), f"{tmp_path}/state"
        ).backfill()
    assert_same_rows(
        result.toArrow(), SqlOracle(after)[f"stream_{name.replace('-', '_')}"]
    )
