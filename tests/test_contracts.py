"""Test how contracts control feed parsing: cumulative registers, sign rules, and adapters for other formats."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame

from tests.builders import JUNE, RECEIVED_AT, Inputs, at, collect_sorted
from tests.test_landing import write
from wattledger.errors import ConfigurationError
from wattledger.operators.registers import REGISTER_CONTRACT
from wattledger.plans.ingest import ingest_register_feed
from wattledger.plans.run import SettlementPipeline
from wattledger.plans.uploads import normalize_uploads
from wattledger.sources.contracts import ENERGY_CONTRACT, GENERATION_CONTRACT


def register(
    inputs: Inputs, meter: str | None, local_time: str, total, **arrival_options
) -> None:
    label = f"{at(local_time):%Y-%m-%dT%H:%M:%SZ}"
    inputs.line(
        "register",
        meter_serial=meter,
        reading_timestamp_utc=label,
        register_kwh=str(total),
        **arrival_options,
    )


def test_register_readings_are_resampled_to_grid_across_rollovers_and_resets(
    spark, inputs, tmp_path
):
    inputs.portfolio(1)
    totals = {
        "00:00": 999_900,
        "00:30": 1,
        "01:15": 999_970,
        "01:45": 30,
        "02:00": "n/a",
        "02:40": 5,
        "03:00": 9,
    }
    for time_of_day, total in totals.items():
        register(inputs, "R", f"2026-06-01 {time_of_day}", total)
    register(
        inputs,
        "R",
        "2026-06-01 00:30",
        999_910,
        received=RECEIVED_AT + timedelta(days=1),
    )
    register(inputs, "R", "2026-05-31 23:30", 0)
    register(inputs, None, "2026-06-01 00:30", 0)
    register(inputs, "read once", "2026-06-01 00:30", 0)

    readings = ingest_register_feed(
        spark, inputs.write(tmp_path / "data"), f"{tmp_path}/out"
    )
    assert collect_sorted(readings.groupBy("meter_id").count()) == [("R", 1440)]
    assert collect_sorted(
        readings.filter("flag != 'missing'"),
        "interval_end",
        "kwh",
        "flag",
        "covered_seconds",
    ) == [
        (at("2026-06-01 00:30"), 10, "actual", 1800),
        (at("2026-06-01 01:00"), 40, "estimated", 1800),
        (at("2026-06-01 01:30"), 20 + 30, "estimated", 1800),
        (at("2026-06-01 02:00"), 2 * 30, "estimated", 900),
        (at("2026-06-01 03:00"), 1.5 * 4, "estimated", 1200),
    ]

    def read_output(name: str, *columns: str) -> list[tuple]:
        return collect_sorted(
            spark.read.parquet(f"{tmp_path}/out/register_{name}"), *columns
        )

    assert read_output("events", "kind", "kwh") == [("reset", None), ("rollover", 60)]
    assert read_output("balance", "registered_kwh", "landed_kwh", "conserved") == [
        (134, 134, True)
    ]
    assert read_output("quarantine", "reason") == [
        ("no_meter",),
        ("no_value",),
        ("outside_months",),
    ]


def test_bills_month_using_negative_register_readings_from_adjacent_months(
    spark, tmp_path
):
    inputs = Inputs()
    inputs.tariff(anytime=(None, 1.0))
    inputs.site(1, "R", 100)
    for month in ("2026-05", JUNE, "2026-07"):
        inputs.portfolio(1, month=month)
    inputs.plant_month(1, lambda slot: 100)
    for day, total in (
        ("05-31", 0),
        ("06-11", -1),
        ("06-11", -11 * 96),
        ("07-02", -11 * 96 - 21 * 48),
    ):
        register(inputs, "R", f"2026-{day} 00:00", total)
    feeds = [replace(REGISTER_CONTRACT, sign_rule="negative"), GENERATION_CONTRACT]
    pipeline = SettlementPipeline(
        inputs.tables(spark, tmp_path),
        feeds=feeds,
        months=[JUNE],
        pruned=True,
        audited=True,
    )
    assert collect_sorted(pipeline.site_totals, "estimated_kwh", "invoice_zar") == [
        pytest.approx((10 * 96 + 20 * 48,) * 2)
    ]
    assert collect_sorted(pipeline.conflicts, "kwh", "kept_kwh") == [
        (1, 1056),
        (1056, 1056),
    ]


@pytest.mark.parametrize(
    "terms",
    [
        {"register_kind": "net"},
        {"sign_rule": "either"},
        {"register_kind": "cumulative", "unit": "kw"},
    ],
)
def test_rejects_unsupported_contract_terms(terms):
    with pytest.raises(ConfigurationError):
        replace(ENERGY_CONTRACT, **terms)


def test_normalize_uploads_applies_sign_rule_and_rejects_running_totals(
    spark, tmp_path
):
    inputs = Inputs([replace(ENERGY_CONTRACT, sign_rule="negative"), REGISTER_CONTRACT])
    for contract in (ENERGY_CONTRACT, REGISTER_CONTRACT):
        inputs.upload(
            f"{contract.provider}_1.csv",
            f"{','.join(contract.columns)}\nM,2026-06-01T00:30:00Z,-7",
        )
    lines = normalize_uploads(spark, inputs.write(tmp_path / "known"))
    assert collect_sorted(lines, "outcome", "kwh") == [
        ("ok", 7),
        ("running_total", None),
    ]
    inputs.rows["provider_contracts"][0]["sign_rule"] = "either"
    with pytest.raises(ConfigurationError, match="either"):
        normalize_uploads(spark, inputs.write(tmp_path / "unknown"))
