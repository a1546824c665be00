"""Test that work per task and shuffle bytes per line stay small as the fleet grows. All data is synthetic."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import array, explode, expr, lit

from tests.builders import at, collect_sorted
from tests.test_scaling import full_plans, physical_plan, pushed_filters
from tests.test_volumes import count_shuffles, staged
from wattledger import session
from wattledger.operators import resends, scaling
from wattledger.plans.ingest import canonical_readings
from wattledger.plans.run import IngestionPipeline
from wattledger.sources.contracts import ENERGY_CONTRACT
from wattledger.streaming.meters import FrozenRunsJob

__all__ = ["full_plans", "staged"]


@pytest.fixture(autouse=True)
def usual_task_counts(spark):
    """Unset the session configs set by ``scale_partitions`` after each test."""
    yield
    for key in (session._INITIAL_PARTITIONS_KEY, *session._MIN_PARTITIONS_KEYS):
        spark.conf.unset(key)


def shuffle_write_metrics(node) -> list[tuple[int, int]]:
    """Return the records and bytes written by each shuffle in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return shuffle_write_metrics(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return shuffle_write_metrics(node.plan())
    child_metrics = [
        m
        for i in range(node.children().size())
        for m in shuffle_write_metrics(node.children().apply(i))
    ]
    if node.nodeName() != "Exchange":
        return child_metrics
    return [
        tuple(
            node.metrics().apply(f"shuffle{unit}Written").value()
            for unit in ("Records", "Bytes")
        ),
        *child_metrics,
    ]


def test_partition_count_scales_with_line_count(spark, staged, monkeypatch):
    monkeypatch.setattr(session, "LINES_PER_TASK", 5)
    try:
        assert re.search(
            r"Exchange hashpartitioning\(.*, 20\)",
            physical_plan(resends.deduplicate_readings(staged)),
        )
        session.scale_partitions(spark, 1)
        assert re.search(
            r"Exchange hashpartitioning\(.*, 20\)",
            physical_plan(staged.groupBy("feed").count()),
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")


def test_backfill_compresses_inbox_and_batches_with_zstd(
    spark, inputs, tmp_path, monkeypatch
):
    inputs.portfolio(1, {"M": 100})
    inputs.energy("M", at("2026-06-05 10:00"), 1)
    job = FrozenRunsJob(inputs.tables(spark, tmp_path), str(tmp_path / "out"))
    batch_files = []
    monkeypatch.setattr(
        job, "process", lambda batch, batch_id: batch_files.extend(batch.inputFiles())
    )
    job.backfill()
    for paths in (
        batch_files,
        map(str, Path(job.out.table_path("inbox")).rglob("part-*.parquet")),
    ):
        assert {path.split(".")[-2] for path in paths} == {"zstd"}


def test_deduplicated_readings_are_contiguous_per_series(staged):
    meters = [row.meter_id for row in resends.deduplicate_readings(staged).collect()]
    assert len(meters) == 30
    assert sum(prev != curr for prev, curr in zip(meters, meters[1:])) == 2


@pytest.mark.parametrize("most_lines", [100, 30])
def test_get_latest_records_packs_lines_before_shuffle(staged, monkeypatch, most_lines):
    monkeypatch.setattr(resends, "MAX_SERIES_LINES", most_lines)
    latest = resends.get_latest_records(
        staged.withColumn("remark", expr("if(line_id = 31, 'x', NULL)")), ["remark"]
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*partial_collect_list", physical_plan(latest)
    )
    assert count_shuffles(latest) == (1 if most_lines == 100 else 2)
    assert latest.count() == 30
    assert collect_sorted(
        latest.filter("line_id IN (31, 33, 99)"), "line_id", "kwh", "copies", "remark"
    ) == [
        (31, None, 2, "x"),
        (33, 3, 2, None),
        (99, 99, 42, None),
    ]


def test_monthly_job_looks_up_each_affected_series_once(
    spark, inputs, staged, tmp_path, monkeypatch
):
    inputs.portfolio(1, {"M0": 100})
    job = FrozenRunsJob(inputs.tables(spark, tmp_path), str(tmp_path / "out"))
    lookup_sizes = []
    of_series = job.readings.of_series
    monkeypatch.setattr(
        job.readings,
        "of_series",
        lambda df: lookup_sizes.append(df.count()) or of_series(df),
    )
    job.update(
        staged.withColumn(
            "interval_end", expr("timestamp_seconds(1780300800 + 18000 * line_id)")
        ),
        0,
    )
    assert lookup_sizes == [3]


def test_skewed_series_filter_is_pushed_down_to_scan(
    spark, inputs, tmp_path, monkeypatch, full_plans
):
    monkeypatch.setattr(resends, "MAX_SERIES_LINES", 2)
    inputs.portfolio(1, {"M": 100})
    for meter in "MMMN":
        inputs.energy(meter, at("2026-06-05 10:00"), 1)
    resolved = IngestionPipeline(
        inputs.tables(spark, tmp_path), feeds=[ENERGY_CONTRACT]
    ).resolved
    assert (
        sum(
            "EqualTo(meter_serial,M)" in filters
            for filters in pushed_filters(resolved, "energy_feed")
        )
        == 1
    )
    assert collect_sorted(resolved, "meter_id", "copies") == [("M", 3), ("N", 1)]


def test_canonical_readings_select_feed_without_extra_shuffle(spark, inputs, tmp_path):
    inputs.portfolio(1, {"M": 100})
    inputs.energy("M", at("2026-06-05 10:00"), 1)
    inputs.power("M", "5/6/2026 10:00", 4)
    readings = canonical_readings(spark, inputs.write(tmp_path))
    assert count_shuffles(readings) == 0
    assert collect_sorted(
        readings.filter("kwh IS NOT NULL"), "feed", "feed_count", "kwh"
    ) == [("power", 2, 2)]


def test_repartition_packed_shuffles_under_three_bytes_per_line(spark):
    lines = spark.range(28_800, numPartitions=2).selectExpr(
        "id div 1440 AS key",
        "id AS line_id",
        "timestamp_seconds(1780300800 + 1800 * (id % 1440)) AS interval_end",
    )
    packed = scaling.repartition_packed(lines, ["key"])
    assert len(packed.collect()) == 28_800
    ((records_written, bytes_written),) = shuffle_write_metrics(
        packed._jdf.queryExecution().executedPlan()
    )
    assert records_written == 20 and bytes_written < 3 * 28_800


def test_repartition_packed_round_trips_extreme_timestamps_and_longs(spark):
    extremes = [
        -(2**63),
        -86_400_000_001,
        -86_400_000_000,
        -129,
        -128,
        -1,
        0,
        127,
        86_400_000_000,
        2**63 - 1,
        None,
    ]
    numbers = spark.range(1).select(
        explode(array(*[lit(x).cast("long") for x in extremes])).alias("number")
    )
    df = numbers.selectExpr(
        "number % 2 AS key", "number", "timestamp_micros(number) AS instant"
    )
    restored = (
        scaling.repartition_packed(df, ["key"])
        .selectExpr("number", "unix_micros(instant)")
        .collect()
    )
    assert len(restored) == len(extremes) and set(map(tuple, restored)) == {
        (x, x) for x in extremes
    }
