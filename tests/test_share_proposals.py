"""Proposed shares are joined to the readings without shuffling the readings. All readings are synthetic."""

from __future__ import annotations

import pytest

from tests.builders import collect_sorted
from tests.test_growth import shuffle_write_metrics
from tests.test_scaling import AT_SCALE_CONF
from tests.test_volumes import count_shuffles
from wattledger.analytics import shares
from wattledger.analytics.shares import propose_shares
from wattledger.session import checkpoint


def test_computes_yields_without_shuffling_readings(spark, settings):
    settings(AT_SCALE_CONF)
    paired_df = spark.range(3).selectExpr(
        "1L AS portfolio_id",
        "'2026-06' AS billing_month",
        "concat('M', id) AS meter_id",
        "30D AS allocation_pct",
        "array(100D, 100D) AS generation",
        "array_repeat(20D * id, 2) AS consumption",
    )
    proposals_df = propose_shares(checkpoint(paired_df))
    assert count_shuffles(proposals_df) == 0
    assert collect_sorted(
        proposals_df, "meter_id", "current_kwh", "proposed_pct", "proposed_kwh"
    ) == [
        ("M0", 0, 0, 0),
        ("M1", 40, 20, 40),
        ("M2", 60, 40, 80),
    ]


def test_shuffles_fine_grained_buckets_for_one_band_only(spark, settings, monkeypatch):
    settings(AT_SCALE_CONF)
    paired_df = spark.range(2).selectExpr(
        "1L AS portfolio_id",
        "'2026-06' AS billing_month",
        "concat('M', id) AS meter_id",
        "50D AS allocation_pct",
        "array_repeat(1000D, 1000) AS generation",
        "transform(sequence(1, 1000), slot -> double(slot)) AS consumption",
    )
    checkpointed_dfs = []
    monkeypatch.setattr(
        shares, "checkpoint", lambda df: checkpointed_dfs.append(df) or checkpoint(df)
    )
    proposals = propose_shares(checkpoint(paired_df)).collect()
    assert [row.proposed_pct for row in proposals] == pytest.approx([50, 50])
    assert (
        max(
            row_count
            for df in checkpointed_dfs
            for row_count, _ in shuffle_write_metrics(
                df._jdf.queryExecution().executedPlan()
            )
        )
        < 250
    )
