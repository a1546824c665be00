"""End-to-end tests from input files to output files, mostly through the CLI. All files are synthetic."""

from __future__ import annotations

import csv
import json
import os
import time
from dataclasses import asdict, replace
from pathlib import Path

import pytest

from tests.awkward import valid_config_document
from tests.builders import HALF_HOUR, LOCAL_ZONE, half_hour_ends
from wattledger.cli import main
from wattledger.sources.contracts import (
    ENERGY_CONTRACT,
    GENERATION_CONTRACT,
    POWER_CONTRACT,
)


def write(path: Path, *lines: str) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\r\n".join(lines).encode())
    return path


def read_csv_report(folder: Path) -> list[dict]:
    return [
        row
        for part in folder.rglob("*.csv")
        for row in csv.DictReader(part.read_text("utf-8").splitlines())
    ]


@pytest.fixture
def command(spark, tmp_path) -> list[str]:
    """Write one month of input files and return the CLI arguments to process them.

    The plant generates 1,000 kWh in every half-hour, and each site has readings for a single half-hour.
    """
    data_dir = tmp_path / "data"
    generation_lines = [
        f"{(end - HALF_HOUR).astimezone(LOCAL_ZONE):%Y-%m-%d %H:%M},1000"
        for end in half_hour_ends()
    ]
    write(
        data_dir / "weir_generation_202606.csv",
        "timestamp_sast,generation_kwh",
        *generation_lines,
    )
    energy_lines = ["E1,2026-06-01T06:00:00Z,100", "E1,soon,1", "E1,,1,140.5"]
    write(
        data_dir / "energy_202606.csv", ",".join(ENERGY_CONTRACT.columns), *energy_lines
    )
    write(
        data_dir / "a folder" / "energy_202606_fix.csv",
        '\ufeff"consumption_kwh",state,meter_serial,reading_timestamp_utc',
        "",
        '700,"ok, revised",E1,2026-06-01T06:00:00Z',
    )
    write(
        data_dir / "power_202606.csv",
        ";".join(POWER_CONTRACT.columns),
        "P1;06/06/2026;10:00;800",
        "P1;06/06/2026;10:15;720",
    )
    config_path = write(
        tmp_path / "config.json", json.dumps(valid_config_document(), indent=2)
    )
    return [
        "run",
        "--config",
        str(config_path),
        "--data",
        str(data_dir),
        "--out",
        str(tmp_path / "out"),
    ]


def test_missing_required_column_error_includes_file_name(command, tmp_path, caplog):
    write(tmp_path / "data" / "power_commas.csv", ",".join(POWER_CONTRACT.columns))
    assert main(command) == 2
    assert "power_commas.csv lacks the required column(s) serial" in caplog.text


def test_fails_when_provider_has_no_files(command, tmp_path, caplog):
    contracts = [
        ENERGY_CONTRACT,
        replace(POWER_CONTRACT, file_glob="kw_*.csv"),
        GENERATION_CONTRACT,
    ]
    path = write(
        tmp_path / "contracts.json",
        *(json.dumps(asdict(contract)) for contract in contracts),
    )
    assert main([*command, "--contracts", str(path)]) == 2
    assert "matches kw_*.csv" in caplog.text


def test_one_file_option_rejects_second_file(command, caplog):
    assert main([*command, "--one-file"]) == 2
    assert "energy should have one file" in caplog.text


def test_rejects_invalid_config_and_logs_validation_error(command, tmp_path, caplog):
    write(
        tmp_path / "config.json",
        json.dumps(valid_config_document(timezone="somewhere")),
    )
    assert main(command) == 2
    assert "IANA zone" in caplog.text


def test_cli_lists_and_runs_jobs(spark, inputs, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "tariff_windows" in capsys.readouterr().out
    assert (
        main(
            [
                "job",
                "tariff_windows",
                "--data",
                inputs.write(tmp_path),
                "--out",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out/results/tariff_windows").count() == 6
