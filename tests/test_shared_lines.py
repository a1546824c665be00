"""Two settlement runs over the same input rows share one shuffle. All test data is synthetic."""

from __future__ import annotations

from tests.builders import at, collect_sorted
from tests.test_growth import shuffle_write_metrics
from wattledger.operators.series import get_actual_readings
from wattledger.plans import run
from wattledger.policy import ReadingPolicy
from wattledger.sources.contracts import ENERGY_CONTRACT


def test_first_and_last_arrival_policies_share_one_shuffle(
    spark, inputs, tmp_path, monkeypatch
):
    inputs.portfolio(1, {"M": 100})
    for kwh in (1, 2, 3):
        inputs.energy("M", at("2026-06-05 10:00"), kwh)
    last_wins = run.SettlementPipeline(
        inputs.tables(spark, tmp_path), feeds=[ENERGY_CONTRACT], audited=True
    )
    first_wins = last_wins.variant(
        policy=ReadingPolicy(last_arrival_wins=False),
        staged_by_feed=last_wins.staged_by_feed,
    )
    checkpointed_dfs = []
    original_checkpoint = run.checkpoint
    monkeypatch.setattr(
        run,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    last_wins.land_with(first_wins)
    assert [
        collect_sorted(get_actual_readings(pipeline.series), "kwh")
        for pipeline in (first_wins, last_wins)
    ] == [[(1,)], [(3,)]]
    assert [
        len(shuffle_write_metrics(df._jdf.queryExecution().executedPlan()))
        for df in checkpointed_dfs
    ] == [1]
