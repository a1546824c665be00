"""Tests for CSV records that span lines, input splits and chunks. All files, including stray quotes, are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest

from tests.builders import at, collect_sorted
from tests.test_landing import write
from wattledger.cli import main
from wattledger.sources.contracts import ENERGY_CONTRACT

HEADER = ",".join(ENERGY_CONTRACT.columns)


def test_backfill_accounts_for_every_exported_record(spark, inputs, tmp_path):
    inputs.portfolio(1)
    first_key = "M,2026-06-01T08:00:00Z"
    second_key = "M,2026-06-01T08:30:00Z"
    multiline_remark = "was\nN,2026-06-01T08:00:00Z,1,ok"
    write(
        tmp_path / "export/energy_1.csv",
        HEADER,
        f"{first_key},1",
        "",
        "M,never,1",
        f"{second_key},1,140.5",
    )
    write(
        tmp_path / "export/energy_2.csv",
        f"remark,{HEADER}",
        f'5" pipe,{second_key},x',
        f'"{multiline_remark}",{first_key},2',
    )
    path_args = [
        "--data",
        inputs.write(tmp_path / "data"),
        "--export",
        f"{tmp_path}/export",
        "--out",
        f"{tmp_path}/out",
    ]
    assert main(["backfill", *path_args]) == 0

    readings_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in ("readings", "quarantine")
    )
    assert collect_sorted(
        readings_df, "interval_end", "kwh", "record_no", "copies", "remark"
    ) == [
        (at("2026-06-01 10:00"), 2, 5, 2, multiline_remark),
        (at("2026-06-01 10:30"), None, 4, 1, '5" pipe'),
    ]
    assert collect_sorted(quarantine_df, "record_no", "reason") == [
        (2, "unreadable_label"),
        (3, "malformed"),
    ]
