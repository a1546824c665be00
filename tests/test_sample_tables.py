"""Run every job on the sample tables and check it against its reference SQL or its guaranteed bounds."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pytest

from tests.expected import to_pandas, assert_same_rows
from tests.jobs import run_selected_jobs


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    yield from run_selected_jobs(request, spark, data_dir)


@pytest.fixture
def table(running, job):
    return running[job].result()


@pytest.fixture
def rows(table) -> pd.DataFrame:
    return to_pandas(table)


def of(*job_names: str):
    return pytest.mark.parametrize("job", job_names)


@of("quality_report")
def test_every_finding_has_detail_and_action(rows):
    assert (rows.detail.str.strip().str.len() > 0).all()
    assert (rows.action.str.strip().str.len() > 0).all()


@of("validate_config_documents")
def test_only_rejected_documents_have_a_detail(rows):
    assert (rows.detail.isna() == (rows.verdict == "ok")).all()


@of("approx_distinct_readings")
def test_distinct_counts_are_within_five_percent(rows, expected):
    exact = expected["exact_feed_volumes"]
    merged = rows.merge(to_pandas(exact), validate="1:1")
    assert len(merged) == len(rows) == len(exact)
    assert (merged.lines == merged.true_lines).all()
    for column in ("meters", "readings"):
        assert (
            (merged[column] - merged[f"true_{column}"]).abs()
            <= np.maximum(2, 0.05 * merged[f"true_{column}"])
        ).all()


@of("approx_heavy_senders")
def test_heavy_hitters_match_exact_result_at_one_percent_threshold(table, expected):
    exact = expected["exact_heavy_senders"]
    assert_same_rows(table, exact)


@of("approx_load_quantiles")
def test_quantiles_are_within_rank_error_bound(rows, expected):
    exact = expected["ordered_hourly_loads"]
    merged = rows.merge(to_pandas(exact), validate="1:1")
    assert len(merged) == len(rows) == len(exact)
    for row in merged.itertuples():
        n = len(row.ordered)
        assert row.readings == n
        for q, estimate in (
            (0.5, row.p50_kwh),
            (0.95, row.p95_kwh),
            (0.99, row.p99_kwh),
        ):
            min_rank = max(math.floor((q - 0.002) * n), 1)
            max_rank = min(math.ceil((q + 0.002) * n) + 1, n)
            assert row.ordered[min_rank - 1] <= estimate <= row.ordered[max_rank - 1]


def optimal_total_yield(sites: list[pd.DataFrame]) -> float:
    """Return the exact optimal yield by greedily allocating 100 percentage points in order of marginal gain."""
    segments = []
    for site in sites:
        generating = site[site.generation_kwh > 0]
        required_pct = (
            100 * generating.consumption_kwh / generating.generation_kwh
        ).sort_values()
        kwh_per_point = (
            generating.generation_kwh[required_pct.index][::-1].cumsum()[::-1] / 100
        )
        segments += zip(kwh_per_point, np.diff(required_pct, prepend=0), strict=True)
    total_kwh, remaining_pct = 0.0, 100.0
    for marginal_gain, width in sorted(segments, reverse=True):
        total_kwh += marginal_gain * min(width, remaining_pct)
        remaining_pct -= min(width, remaining_pct)
    return total_kwh


def error_ratio_to_baseline(
    df: pd.DataFrame, estimate_column: str, scale: pd.Series | float = 1.0
) -> float:
    eval_mask = df.actual_kwh.notna() & df.baseline_kwh.notna()
    assert np.isfinite(df[estimate_column]).all() and (df[estimate_column] >= 0).all()
    model_error, baseline_error = (
        ((df[column] - df.actual_kwh).abs() / scale)[eval_mask].sum()
        for column in (estimate_column, "baseline_kwh")
    )
    return model_error / baseline_error
