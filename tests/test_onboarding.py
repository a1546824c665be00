"""Tests for provider onboarding: contract inference, resampling and meter validation. All files are synthetic."""

from __future__ import annotations

import random
from dataclasses import asdict, replace
from zoneinfo import ZoneInfo

import pytest

from tests.builders import (
    HALF_HOUR,
    QUARTER_HOUR,
    Inputs,
    at,
    half_hour_ends,
    collect_sorted,
)
from wattledger.analytics.inference import propose_contracts, assign_file_families
from wattledger.plans import uploads
from wattledger.plans.run import IngestionPipeline
from wattledger.session import written
from wattledger.sources.contracts import (
    ENERGY_CONTRACT,
    POWER_CONTRACT,
    FeedContract,
    collect_contracts,
)
from wattledger.sources.providers import ProviderContracts
from wattledger.sources.tables import InputTables

INTERVAL_ENDS = half_hour_ends()


def load(slot: int) -> float:
    return round(random.Random(slot).uniform(10, 90), 2)


def make_parallel_run_file(meter: str, multiplier: float = 1) -> str:
    """Build a CSV with one day of 15-minute power readings in Nepal time, newest first.

    The file also has a voltage column, a multiline remark and one invalid line.
    """
    nepal_tz = ZoneInfo("Asia/Kathmandu")
    lines = []
    for quarter in range(96):
        interval_start = at("2026-06-03 00:00", nepal_tz) + QUARTER_HOUR * quarter
        kw = 2 * multiplier * load((interval_start - INTERVAL_ENDS[0]) // HALF_HOUR + 1)
        remark = '"seal\r\n""ok"""' if quarter == 7 else ""
        lines.append(
            f"{interval_start.astimezone(nepal_tz):%Y-%m-%d %H:%M};230.{quarter};{remark};{kw:.3f};{meter}"
        )
    return "\r\n".join(["a;kWh;c;d;e", *reversed(lines), "soon;1;;2;x"]).replace(
        ".", ","
    )


@pytest.fixture(scope="module")
def inbox(tmp_path_factory) -> str:
    inputs = Inputs()
    inputs.portfolio(1)
    for meter in ("E-1", "E-2", "E-3"):
        inputs.load_month(meter, load)
    bodies = [
        make_parallel_run_file("E-1"),
        make_parallel_run_file("E-2"),
        make_parallel_run_file("E-3", 10),
        make_parallel_run_file("N-4"),
    ]
    for i, body in enumerate(
        [*bodies, bodies[0], "", "name,desk\nAda,7", "when;what\n2026-06-02 10:00;hi"]
    ):
        inputs.upload(f"new_{i}.txt", body, inbox="onboarding_uploads")

    interval_starts = [at("2026-06-02 00:00") + HALF_HOUR * step for step in range(48)]
    timestamp_formats = {"utc": "%Y-%m-%dT%H:%M:%SZ", "naive": "%Y-%m-%dT%H:%M:%S"}
    for name, timestamp_format in timestamp_formats.items():
        lines = [
            f"{interval_start:{timestamp_format}},1.5"
            for interval_start in interval_starts
        ]
        inputs.upload(
            f"{name}_1.csv",
            "\n".join([f"{name},kWh", *random.Random(0).sample(lines, len(lines))]),
        )
    for name, start in {
        "spring": "2026-03-29 01:00",
        "autumn": "2026-10-25 00:00",
    }.items():
        interval_start = [
            (at(start) + QUARTER_HOUR * step).astimezone(ZoneInfo("Europe/Berlin"))
            for step in range(90)
        ]
        inputs.upload(
            f"{name}_1.txt",
            "\n".join(
                [
                    f"{name};kW",
                    *(
                        f"{local_time:%Y-%m-%d %H:%M};1,5"
                        for local_time in interval_start
                    ),
                ]
            ),
        )
    return inputs.write(tmp_path_factory.mktemp("inbox"))


@pytest.fixture(scope="module")
def proposed(spark, inbox, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("proposals")
    returned_df = uploads.infer_feed_contracts(spark, inbox, str(output_dir))
    stored_df = spark.read.parquet(f"{output_dir}/proposed_contracts")
    assert collect_sorted(returned_df) == collect_sorted(
        stored_df, *returned_df.columns
    )
    rows_by_header = {row.header: row for row in stored_df.collect()}
    assert None not in rows_by_header
    return lambda header, *fields: tuple(
        rows_by_header[header][field] for field in fields
    )


def test_infers_time_zone_unit_and_value_column_from_parallel_run(proposed):
    fields = (
        "status",
        "zone_name",
        "interval_minutes",
        "unit",
        "convention",
        "meter_column",
        "value_column",
    )
    assert proposed("a;kWh;c;d;e", *fields) == (
        "confirmed",
        "Asia/Kathmandu",
        15,
        "kw",
        "beginning",
        "e",
        "d",
    )
    assert proposed("a;kWh;c;d;e", "compared", "matches") == (141, 94)


def test_infers_interval_and_convention_regardless_of_line_order(proposed):
    assert proposed("utc,kWh", "interval_minutes", "convention", "zone_basis") == (
        30,
        "beginning",
        "offset",
    )


def test_naive_timestamps_fall_back_to_default_time_zone(proposed):
    assert proposed("naive,kWh", "status", "zone_basis") == ("proposed", "default")


@pytest.mark.parametrize("season", ["spring", "autumn"])
def test_infers_time_zone_from_dst_transition(proposed, season):
    fields = (
        "file_glob",
        "zone_name",
        "zone_basis",
        "interval_minutes",
        "convention",
        "meter_column",
    )
    expected = f"{season}_*.txt", "Europe/Berlin", "clock_change", 15, "beginning", None
    assert proposed(f"{season};kW", *fields) == expected
    assert "Europe/London" not in proposed(f"{season};kW", "equal_zones")[0]


def test_reports_reason_for_each_unusable_file_family(proposed):
    fields = "status", "reason", "interval_minutes", "matches"
    assert proposed("name,desk", *fields) == (
        "unreadable",
        "no column holds time labels",
        None,
        None,
    )
    assert proposed("when;what", *fields) == (
        "proposed",
        "no column holds numbers",
        30,
        None,
    )


def test_supports_one_file_per_interval(spark, inputs, tmp_path):
    inputs.portfolio(1)
    for meter in ("E-1", "E-2"):
        inputs.load_month(meter, lambda slot: load(slot) if slot < 20 else None)
    for slot in range(14):
        readings = [
            ("E-1", load(slot)),
            *([("E-2", 10 * load(slot))] if slot < 2 else []),
        ]
        lines = [
            f"{meter},{INTERVAL_ENDS[slot]:%Y-%m-%dT%H:%M:%SZ},{kwh}"
            for meter, kwh in readings
        ]
        inputs.upload(
            f"tick_{slot}.csv", "\n".join(["a,b,c", *lines]), inbox="onboarding_uploads"
        )
    checks_df = uploads.onboard_providers(spark, inputs.write(tmp_path))
    assert collect_sorted(checks_df, "meter_id", "compared", "verdict") == [
        ("E-1", 14, "pass"),
        ("E-2", 2, "fail"),
    ]


def test_validates_every_meter_in_confirmed_file_family(spark, inbox, tmp_path):
    checks_df = uploads.onboard_providers(spark, inbox, str(tmp_path))
    count_columns = "actual_intervals", "estimated_intervals", "compared", "matches"
    assert collect_sorted(checks_df, "meter_id", *count_columns, "verdict") == [
        ("E-1", 47, 2, 47, 47, "pass"),
        ("E-2", 47, 2, 47, 47, "pass"),
        ("E-3", 47, 2, 47, 0, "fail"),
        ("N-4", 47, 2, 0, 0, "unchecked"),
    ]
    existing_kwh = sum(map(load, range(89, 136)))
    totals = collect_sorted(
        checks_df.filter("meter_id = 'E-3'"), "present_kwh", "new_kwh", "total_kwh"
    )
    assert totals == [
        pytest.approx(
            (
                existing_kwh,
                10 * existing_kwh,
                10 * (existing_kwh + load(88) + load(136)),
            )
        )
    ]
    assert spark.read.parquet(f"{tmp_path}/unconfirmed_uploads").count() == 3
    assert (
        collect_sorted(spark.read.parquet(f"{tmp_path}/rejected_lines"), "line")
        == [("soon;1;;2;x",)] * 4
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/contracts"), "decimal_mark"
    ) == [(",",)]


def test_infers_contracts_of_held_out_providers(spark, data_dir):
    tables = InputTables(spark, data_dir)
    files_df = written(assign_file_families(tables["raw_uploads"]))
    empty_contracts = ProviderContracts(tables["provider_contracts"].limit(0))
    existing_df = IngestionPipeline(tables).land(ENERGY_CONTRACT).limit(0)
    proposals = (
        propose_contracts(files_df, empty_contracts, existing_df, "Africa/Johannesburg")
        .orderBy("files")
        .collect()
    )
    largest_family = {row.label_column: row.asDict() for row in proposals}
    contracts = [
        contract
        for contract in collect_contracts(tables["provider_contracts"])
        if contract.label_column in largest_family
    ]
    assert len(contracts) >= 5
    fields = [
        "interval_minutes",
        "unit",
        "convention",
        "field_delimiter",
        "decimal_mark",
        "label_layout",
    ]
    fields += ["meter_column", "clock_column", "value_column"]
    for contract in contracts:
        proposal = largest_family[contract.label_column]
        assert {field: proposal[field] for field in fields} == {
            field: asdict(contract)[field] for field in fields
        }
        assert proposal["readable_pct"] > 90
        assert (
            contract.zone_name in proposal["equal_zones"]
            or proposal["zone_basis"] == "default"
        )
    assert (
        sum(
            largest_family[contract.label_column]["zone_basis"] == "clock_change"
            for contract in contracts
        )
        >= 2
    )


def test_proposed_contract_is_usable_without_changes(spark, inputs, tmp_path):
    lines = [
        f"ok|S-{meter}|{hour}:00|2/6/2026|{meter},5"
        for hour in range(1, 24)
        for meter in (1, 2)
    ]
    inputs.upload(
        "hourly-0602.dat", "\n".join(["state|unit|time|date|mean kW", *lines])
    )
    inputs.upload(
        "power_0602.csv",
        "start;kWh\n2026-06-02 00:00;1\n2026-06-02 00:30;2",
        inbox="onboarding_uploads",
    )
    uploads.infer_feed_contracts(
        spark, inputs.write(tmp_path / "before"), f"{tmp_path}/out"
    )
    proposal, conflicting_proposal = (
        spark.read.parquet(f"{tmp_path}/out/proposed_contracts")
        .orderBy("file_glob")
        .collect()
    )
    assert (proposal.glob_is_taken, conflicting_proposal.glob_is_taken) == (False, True)

    contract_fields = {
        name: value
        for name, value in proposal.asDict().items()
        if name in asdict(POWER_CONTRACT)
    }
    inputs.add(
        "provider_contracts",
        **asdict(FeedContract(provider="hourly", **contract_fields)),
    )
    normalized_df = uploads.normalize_uploads(spark, inputs.write(tmp_path / "after"))
    readings = collect_sorted(normalized_df, "interval_end", "meter_id", "kwh")
    assert len(readings) == 46
    assert readings[:2] == [
        (at("2026-06-02 01:00"), "S-1", 1.5),
        (at("2026-06-02 01:00"), "S-2", 2.5),
    ]


def test_glob_matching_scales_to_thousands_of_providers(spark, tmp_path):
    globs = {f"p{i}": f"p{i}_*.csv" for i in range(5000)} | {
        "odd": "100%_!*",
        "any": "*_77.csv",
    }
    inputs = Inputs(
        replace(ENERGY_CONTRACT, provider=provider, file_glob=glob)
        for provider, glob in globs.items()
    )
    for name in ("p4999_1.csv", "p12x1.csv", "100%_!\n", "1000_!", "p1_77.csv"):
        inputs.upload(name, ",".join(ENERGY_CONTRACT.columns))
    manifest = collect_sorted(
        uploads.upload_manifest(spark, inputs.write(tmp_path)),
        "upload_id",
        "provider",
        "status",
    )
    outcomes = [
        provider if status == "ok" else status for _, provider, status in manifest
    ]
    assert outcomes == ["p4999", "unmatched", "odd", "unmatched", "ambiguous"]


def test_splits_reading_that_spans_multiple_half_hours(spark, tmp_path):
    inputs = Inputs([replace(ENERGY_CONTRACT, interval_minutes=60)])
    lines = [
        "M,2026-06-02T08:15:00Z,60",
        "N,2026-06-30T22:00:00Z,-8",
        "N,2026-06-30T21:45:00Z,4",
    ]
    inputs.upload(
        "energy_1.csv",
        "\n".join(
            [",".join(ENERGY_CONTRACT.columns), *lines, "O,2026-06-30T22:01:00Z,"]
        ),
    )
    resampled_df = uploads.regrid_uploads(
        spark, inputs.write(tmp_path / "data"), f"{tmp_path}/out"
    )
    assert collect_sorted(resampled_df.groupBy("series_id").count()) == [
        ("M", 1440),
        ("N", 1440),
        ("O", 1440 + 1488),
    ]
    assert collect_sorted(
        resampled_df.filter("flag != 'missing'"),
        "interval_end",
        "kwh",
        "flag",
        "covered_seconds",
    ) == [
        (at("2026-06-02 09:30"), 30, "estimated", 900),
        (at("2026-06-02 10:00"), 30, "actual", 1800),
        (at("2026-06-02 10:30"), 30, "estimated", 900),
        (at("2026-06-30 23:00"), 2, "estimated", 900),
        (at("2026-06-30 23:30"), -2, "actual", 3600),
        (at("2026-07-01 00:00"), -3, "actual", 2700),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/partly_covered").count() == 3
