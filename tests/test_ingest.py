"""Test ingestion of feed lines into series on hand-computed cases."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest

from tests.builders import JUNE, RECEIVED_AT, at, half_hour_ends, collect_sorted
from wattledger.errors import ConfigurationError
from wattledger.operators.calendar import Calendar
from wattledger.operators.series import find_grid_violations, unpack_series
from wattledger.plans import ingest
from wattledger.plans.run import IngestionPipeline
from wattledger.policy import ReadingPolicy
from wattledger.sources.contracts import POWER_CONTRACT


def non_missing_readings(readings) -> list[tuple]:
    return collect_sorted(
        readings.filter("flag != 'missing'"), "interval_end", "kwh", "flag"
    )


def test_calendar_grid_counts_elapsed_half_hours_across_dst(spark):
    calendar = Calendar(
        spark, ["2026-03", "2026-06", "2026-10", "2026-12"], "Europe/London"
    )
    assert [
        n for _, n in collect_sorted(calendar.grid().groupBy("billing_month").count())
    ] == [1486, 1440, 1490, 1488]
    assert collect_sorted(calendar.grid(), "interval_end")[-1] == (
        at("2027-01-01 02:00"),
    )


def test_rejects_unknown_time_zones_and_malformed_months(spark):
    with pytest.raises(ConfigurationError, match="Mars/Olympus"):
        ReadingPolicy(zone="Mars/Olympus")
    with pytest.raises(ConfigurationError, match="2026-6"):
        Calendar(spark, ["2026-6"], "UTC")


def test_energy_feed_filters_to_local_month_and_keeps_latest_record(
    spark, inputs, tmp_path
):
    inputs.portfolio(1)
    boundary_kwh = {
        "2026-05-31T22:00:00Z": 1,
        "2026-05-31T22:30:00Z": 2,
        "2026-06-30T22:00:00Z": 3,
        "2026-06-30T22:30:00Z": 4,
    }
    for label, kwh in boundary_kwh.items():
        inputs.energy("A", label, kwh)
    corrected = at("2026-06-08 10:30")
    withdrawn = at("2026-06-08 11:00")
    inputs.energy(
        "A",
        "2026-06-08T10:30:00+02:00",
        7,
        received=RECEIVED_AT + timedelta(days=1),
        file="fix.csv",
    )
    for end, kwh in (
        (corrected, 3),
        (withdrawn, 5),
        (withdrawn, ""),
        (at("2026-06-08 11:15"), 6),
    ):
        inputs.energy("A", end, kwh)

    out_dir = tmp_path / "out"
    readings = ingest.ingest_energy_feed(spark, inputs.write(tmp_path), str(out_dir))

    assert [
        end for (end,) in collect_sorted(readings, "interval_end")
    ] == half_hour_ends()
    assert [kwh for _, kwh, _ in non_missing_readings(readings)] == [2, 7, None, 3]
    assert collect_sorted(readings.filter("kwh = 7"), "source") == [("energy:fix.csv",)]

    def read_output(name: str, *columns: str) -> list[tuple]:
        return collect_sorted(spark.read.parquet(f"{out_dir}/energy_{name}"), *columns)

    assert read_output("readings", *readings.columns) == collect_sorted(readings)
    assert read_output("conflicts", "interval_end", "kwh", "kept_kwh") == [
        (corrected, 3, 7),
        (corrected, 7, 7),
    ]
    reasons = read_output("quarantine", "value_text", "reason")
    assert reasons == [
        ("1", "outside_months"),
        ("4", "outside_months"),
        ("6", "off_grid"),
    ]
    assert read_output("findings", "check_name", "severity", "n") == [
        ("duplicates", "info", 1),
        ("duplicates", "warning", 2),
        ("feed_read", "info", 9),
        ("window", "info", 2),
    ]


def test_power_feed_aggregates_quarter_hours_and_extrapolates_partial_intervals(
    spark, inputs, tmp_path
):
    inputs.portfolio(1)
    lines = {
        "31/05/2026 23:45": 9,
        "01/06/2026 00:00": 800,
        "01/06/2026 00:15": 720,
        "13/06/2026 10:00": 800,
    }
    lines |= {
        "13/06/2026 10:15": "",
        "13/06/2026 11:00": "",
        "30/6/2026 23:30": 600,
        "30/6/2026 23:45": 680,
    }
    for start, kw in lines.items():
        inputs.power("P", start, kw)
    assert non_missing_readings(
        ingest.ingest_power_feed(spark, inputs.write(tmp_path))
    ) == [
        (at("2026-06-01 00:30"), 380, "actual"),
        (at("2026-06-13 10:30"), 400, "estimated"),
        (at("2026-07-01 00:00"), 320, "actual"),
    ]


def test_feed_interval_is_configurable_via_contract(spark, inputs, tmp_path):
    inputs.portfolio(1)
    for minute in (0, 10, 20, 30, 40):
        inputs.power("P", f"5/6/2026 10:{minute:02}", 60)
    pipeline = IngestionPipeline(
        inputs.tables(spark, tmp_path),
        feeds=[replace(POWER_CONTRACT, interval_minutes=10)],
    )
    assert [
        row[1:] for row in non_missing_readings(unpack_series(pipeline.series))
    ] == [(30, "actual"), (30, "estimated")]


def test_out_of_range_generation_is_flagged_but_kept(spark, inputs, tmp_path):
    inputs.portfolio(1)
    for start, kwh in {
        "2026-05-31 23:30": 1,
        "2026-06-01 00:00": 2500,
        "2026-06-02 00:00": 2600,
    }.items():
        inputs.generation(1, start, kwh)
    inputs.generation(1, "2026-06-03 00:00", -5)
    inputs.generation(1, "2026-06-30 23:30", "NaN")
    assert non_missing_readings(
        ingest.ingest_generation_feed(spark, inputs.write(tmp_path))
    ) == [
        (at("2026-06-01 00:30"), 2500, "actual"),
        (at("2026-06-02 00:30"), 2600, "suspect"),
        (at("2026-06-03 00:30"), -5, "suspect"),
        (at("2026-07-01 00:00"), None, "actual"),
    ]


def test_selects_one_feed_per_month_and_reports_overlapping_feeds(
    spark, inputs, tmp_path
):
    inputs.portfolio(1)
    inputs.load_month("M", lambda slot: slot)
    inputs.power("M", "5/6/2026 10:00", 4)
    readings = ingest.canonical_readings(
        spark, inputs.write(tmp_path), str(tmp_path / "out")
    )
    counts = collect_sorted(readings.groupBy("feed", "feed_count", "kwh").count())
    assert counts == [("power", 2, None, 1439), ("power", 2, 2, 1)]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/rival_feeds"), "subject", "severity"
    ) == [("M", "warning")]


def test_duplicate_series_is_reported_as_grid_violation(spark, inputs, tmp_path):
    inputs.portfolio(1)
    inputs.energy("M", at("2026-06-05 10:00"), 1)
    inputs.power("M", "5/6/2026 10:00", 4)
    pipeline = IngestionPipeline(inputs.tables(spark, tmp_path))
    assert collect_sorted(
        find_grid_violations(pipeline.feed_series, pipeline.calendar)
    ) == [(JUNE, "M", 2880, 1440)]


def test_quarantines_local_times_repeated_or_skipped_by_dst(spark, inputs, tmp_path):
    inputs.portfolio(1, month="2025-11")
    inputs.portfolio(1, month="2026-03")
    for start in (
        "2025-11-02 00:30",
        "2025-11-02 01:30",
        "2025-11-02 02:00",
        "2026-03-08 02:30",
    ):
        inputs.generation(1, start, 1)
    pipeline = IngestionPipeline(
        inputs.tables(spark, tmp_path), ReadingPolicy(zone="America/Denver")
    )
    assert collect_sorted(pipeline.quarantine, "line_id", "reason") == [
        (2, "ambiguous_time"),
        (4, "ambiguous_time"),
    ]
    (first,), (second,) = collect_sorted(pipeline.staged, "interval_end")
    assert second - first == timedelta(hours=2.5)
