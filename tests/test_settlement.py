"""Tests for tariffs, allocation, withholding and invoices, with hand-calculated expected values."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.builders import Inputs, at, collect_sorted
from wattledger.analytics import shares
from wattledger.operators import billing, tariffs
from wattledger.plans.run import SettlementPipeline

FIRST_INTERVAL_END = at("2026-06-01 00:30")


def month_starting_with(kwh: float | None):
    """Return a profile with `kwh` in the first half-hour and zeros after. None creates a gap too long to fill."""
    return lambda slot: kwh if slot < (13 if kwh is None else 1) else 0


# Portfolio ID -> (generation, [(share, consumption) per site]) for the first half-hour.
CASES = {
    1: (1000, [(40, 500), (35, 300), (25, 250)]),
    2: (1000, [(40, None), (40, 100)]),
    3: (0, [(100, 250)]),
    4: (1000, [(60, 900), (60, 900)]),
    5: (1000, [(60, 100), (60, 900)]),
    6: (None, [(100, 250)]),
    7: (1000, [(100, -1)]),
    8: (1000, [(30, 0.004), (30, 0.004), (30, 0.004)]),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory) -> SettlementPipeline:
    inputs = Inputs()
    inputs.tariff()
    for portfolio_id, (generation, sites) in CASES.items():
        inputs.portfolio(portfolio_id)
        inputs.plant_month(portfolio_id, month_starting_with(generation))
        for site_index, (share, consumption) in enumerate(sites):
            inputs.site(portfolio_id, f"M{portfolio_id}{site_index}", share)
            inputs.load_month(
                f"M{portfolio_id}{site_index}", month_starting_with(consumption)
            )
    inputs.portfolio(9, {"M10": 50, "only in May": 50}, generator_meter="G1")
    inputs.energy("only in May", at("2026-05-20 10:00"), 1)
    inputs.portfolio(10, {"M10": 100}, generator_meter="G1", tariff_id=404)
    return SettlementPipeline(
        inputs.tables(spark, tmp_path_factory.mktemp("settlement"))
    )


def first_interval_rows(df, portfolio_id: int, *columns: str) -> list[tuple]:
    return collect_sorted(
        df.filter(
            (df.portfolio_id == portfolio_id) & (df.interval_end == FIRST_INTERVAL_END)
        ),
        *columns,
    )


def test_tou_bucket_is_determined_by_interval_start(run):
    buckets = dict(
        collect_sorted(
            tariffs.build_price_calendar(run.configuration.prices, run.calendar),
            "interval_end",
            "tou",
        )
    )
    monday_ends_by_tou = {
        "offpeak": "06:00 22:30",
        "standard": "06:30 07:00 10:30 20:30 22:00",
        "peak": "07:30 10:00 18:30 20:00",
    }
    for tou, end_times in monday_ends_by_tou.items():
        assert {
            buckets[at(f"2026-06-01 {end_time}")] for end_time in end_times.split()
        } == {tou}
    assert buckets[at("2026-06-06 08:00")] == "offpeak"
    assert [list(buckets.values()).count(tou) for tou in monday_ends_by_tou] == [
        736,
        484,
        220,
    ]


def test_allocation_is_minimum_of_share_and_consumption(run):
    assert first_interval_rows(run.allocation, 1, "allocated_kwh", "residual_kwh") == [
        (250, 0),
        (300, 0),
        (400, 100),
    ]
    assert first_interval_rows(run.pool, 1, "generation_kwh", "unallocated_kwh") == [
        (1000, 50)
    ]


def test_unknown_consumption_is_neither_allocated_nor_billed(run):
    assert first_interval_rows(run.allocation, 2, "allocated_kwh") == [(None,), (100,)]
    assert first_interval_rows(run.pool, 2, "unallocated_kwh", "unknown_sites") == [
        (900, 1)
    ]
    assert collect_sorted(
        run.site_totals.filter("meter_id = 'M20'"), "invoice_zar", "excluded_intervals"
    ) == [(0, 13)]


def test_invalid_portfolios_are_withheld_and_valid_ones_are_billed(run):
    assert collect_sorted(
        run.status.filter("status != 'billed'"), "portfolio_id", "status"
    ) == [
        (4, "failed_invariant"),
        (6, "failed_invariant"),
        (7, "failed_invariant"),
        (9, "missing_meter"),
        (10, "invalid_config"),
    ]
    assert collect_sorted(
        run.invariants.filter("NOT passed"), "portfolio_id", "rule", "violations"
    ) == [
        (4, "negative_pool", 1),
        (6, "site_balance", 13),
        (7, "negative_allocation", 1),
    ]
    assert {
        portfolio_id for (portfolio_id,) in collect_sorted(run.invoices, "portfolio_id")
    } == {1, 2, 3, 5, 8}


def test_statement_lines_are_ordered_by_site_and_rate(run):
    lines = collect_sorted(
        run.summary.filter("portfolio_id = 1"),
        "line_no",
        "meter_id",
        "tou",
        "wheeling_zar",
    )
    assert [line[0] for line in lines] == list(range(1, 10))
    assert [line[1:] for line in lines[:4]] == [
        ("M10", "peak", 0),
        ("M10", "standard", 0),
        ("M10", "offpeak", 400 * 1.1),
        ("M11", "peak", 0),
    ]


def test_total_is_sum_of_rounded_invoices(run):
    total = billing.aggregate_invoices(run.invoices).filter("portfolio_id = 8").first()
    assert (total.total_cents, total.unrounded_zar) == (0, pytest.approx(0.0132))


def test_unallocated_pct_is_null_when_generation_is_zero(run):
    accounts_df = run.account.filter("portfolio_id IN (1, 3)")
    assert collect_sorted(accounts_df, "portfolio_id", "unallocated_pct") == [
        (1, 5),
        (3, None),
    ]


def test_redistributes_unused_entitlement_to_site_with_unmet_demand(run):
    redistributed_df = shares.redistribute(run.allocation.filter("portfolio_id = 1"))
    assert collect_sorted(redistributed_df, "allocated_kwh", "redistributed_kwh") == [
        (250, 250),
        (300, 300),
        (400, 450),
    ]
