"""Scaling optimizations keep jobs parallel on large and skewed data without changing their results."""

from __future__ import annotations

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64

from tests.builders import RECEIVED_AT, at, collect_sorted
from tests.expected import SqlOracle, assert_same_rows
from wattledger.catalog import discover_jobs
from wattledger.operators import (
    allocation,
    portfolios,
    quality,
    resends,
    scaling,
    uploads,
)
from wattledger.operators.scaling import (
    LookupTable,
    find_hot_keys,
    running_total,
    salted_join,
)
from wattledger.plans.run import SettlementPipeline
from wattledger.sources.contracts import ENERGY_CONTRACT, FEED_CONTRACTS
from wattledger.sources.providers import ProviderContracts

# Simulate large inputs by disabling automatic broadcast joins and AQE partition coalescing.
AT_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_rows(df) -> int:
    return max(
        row_count
        for _, row_count in collect_sorted(df.groupBy(spark_partition_id()).count())
    )


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and all other keys are unique."""
    return spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_plain_join(spark, lopsided, how):
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS payload")
    salted_df = salted_join(
        lopsided, lookup_df, find_hot_keys(lopsided, ["key"], 10), ["id"], how
    )
    assert collect_sorted(salted_df) == collect_sorted(
        lopsided.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_evenly(spark, lopsided, settings):
    settings(AT_SCALE_CONF)
    joined_df = salted_join(
        lopsided,
        spark.range(3000).toDF("key"),
        find_hot_keys(lopsided, ["key"], 10),
        ["id"],
    )
    assert max_partition_rows(joined_df) < 1.5 * 3000 / 8


@pytest.mark.parametrize("within", [[], ["key"]])
def test_running_total_matches_window_sum(lopsided, settings, within):
    settings(AT_SCALE_CONF)
    df = lopsided.withColumn("place", xxhash64("id"))
    expected_df = df.withColumn(
        "total", F.sum("id").over(Window.partitionBy(*within).orderBy("place"))
    )
    assert collect_sorted(
        running_total(df, "total", col("id"), ["place"], within)
    ) == collect_sorted(expected_df)


@pytest.fixture
def nothing_is_small(settings, monkeypatch):
    settings(AT_SCALE_CONF)
    monkeypatch.setattr(scaling, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(portfolios, "SITES_PER_TASK", 2)


def test_lookup_too_large_to_broadcast_distributes_skewed_rows(
    spark, lopsided, nothing_is_small
):
    lines_df = lopsided.withColumnRenamed("id", "line_id")
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id")
    joined_df = LookupTable(lookup_df, ["key"]).join(lines_df, "left")
    assert collect_sorted(joined_df) == collect_sorted(
        lines_df.join(lookup_df, "key", "left")
    )
    assert "Broadcast" not in physical_plan(joined_df)
    assert max_partition_rows(joined_df) < 1.5 * 3000 / 8


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_skewed_portfolio_is_distributed_across_partitions(
    spark, lopsided, nothing_is_small, how
):
    sites_df = lopsided.selectExpr(
        "key AS portfolio_id", "id AS site_ord", "string(id % 2) AS billing_month"
    )
    months_df = spark.range(1, 6000).selectExpr(
        "id div 2 AS portfolio_id", "string(id % 2) AS billing_month"
    )
    joined_df = portfolios.SiteJoiner(sites_df).join(sites_df, months_df, how)
    assert collect_sorted(joined_df) == collect_sorted(
        sites_df.join(months_df, months_df.columns, how)
    )
    assert max_partition_rows(joined_df) < 1.5 * 2500 / 8


@pytest.mark.parametrize("job", ["customer_savings", "site_load_bounds"])
def test_site_reports_are_unchanged_when_large_portfolios_are_salted(
    spark, data_dir, expected, nothing_is_small, job
):
    assert_same_rows(discover_jobs()[job](spark, data_dir).toArrow(), expected[job])


@pytest.mark.parametrize("job", ["duplicate_audit"])
def test_corrections_are_unchanged_without_broadcast_joins(
    spark, data_dir, expected, nothing_is_small, job
):
    assert_same_rows(discover_jobs()[job](spark, data_dir).toArrow(), expected[job])


@pytest.mark.parametrize("job", ["duplicate_audit"])
def test_handles_single_reading_with_thousands_of_versions(
    spark, inputs, tmp_path, nothing_is_small, job
):
    inputs.portfolio(1, {"M": 100}, invoiced_at=RECEIVED_AT + timedelta(hours=1))
    rng = random.Random(3)
    for _ in range(5000):
        received_at = RECEIVED_AT + timedelta(minutes=20 * rng.randrange(12))
        inputs.energy(
            "M",
            at("2026-06-05 10:00"),
            rng.choice([5, 5, 7, None]),
            received=received_at,
        )
    input_dir = inputs.write(tmp_path)
    assert_same_rows(
        discover_jobs()[job](spark, input_dir).toArrow(), SqlOracle(input_dir)[job]
    )


def test_large_upload_is_read_in_parallel_and_preserves_line_order(
    spark, inputs, tmp_path, settings
):
    settings(AT_SCALE_CONF)
    inputs.upload(
        "energy_1.csv",
        "\n".join(
            [",".join(ENERGY_CONTRACT.columns), *(f"M,,{n}" for n in range(1, 40_001))]
        ),
    )
    tables = inputs.tables(spark, tmp_path)
    providers = ProviderContracts(tables["provider_contracts"])
    lines_df = uploads.scan_lines(
        uploads.inspect_uploads(tables["raw_uploads"], providers), providers
    )
    assert collect_sorted(lines_df, "line_no", "reading") == [
        (n, n) for n in range(1, 40_001)
    ]
    assert max_partition_rows(lines_df) <= 20_000


@pytest.mark.parametrize("feed", FEED_CONTRACTS, ids=lambda feed: feed.provider)
def test_assessment_plan_has_no_redundant_parsing_or_shuffles(
    spark, data_dir, settings, monkeypatch, feed
):
    settings(
        {
            "spark.sql.debug.maxToStringFields": "1000",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    pipeline = SettlementPipeline.of(spark, data_dir)
    plan = physical_plan(
        quality.flag_and_repair(pipeline.land(feed), pipeline.calendar)
    )

    (scanned_columns,) = re.findall(
        r"FileScan .*_feed\.parquet.*ReadSchema: (.*)", plan
    )
    assert "file_name" not in scanned_columns
    # The timestamp and value are each parsed once, and lines are partially aggregated before the shuffle.
    assert plan.count("RLIKE") == 2
    assert re.search(r"Exchange hashpartitioning.*\n.*partial_collect_list", plan)
    # That shuffle groups lines into series; deduplication, pairing, checks and repairs add no further shuffles.
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)

    # Oversized series are deduplicated map-side, before any shuffle.
    monkeypatch.setattr(resends, "MAX_SERIES_LINES", 10)
    skewed_plan = physical_plan(
        SettlementPipeline.of(spark, data_dir, feeds=[feed]).land(feed)
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*partial_max_by", skewed_plan)
    assert skewed_plan.count("Exchange hashpartitioning") == 2


def pushed_filters(df, table_name: str) -> list[str]:
    return re.findall(
        rf"FileScan .*{table_name}\.parquet.*PushedFilters: (.*), ReadSchema",
        physical_plan(df),
    )


@pytest.fixture
def full_plans(settings):
    settings(
        {
            "spark.sql.debug.maxToStringFields": "1000",
            "spark.sql.maxMetadataStringLength": "5000",
        }
    )


def test_accounted_pipeline_does_not_rescan_raw_feeds(spark, data_dir, full_plans):
    pipeline = SettlementPipeline.of(spark, data_dir, accounted=True)
    for df in (
        pipeline.land(ENERGY_CONTRACT),
        pipeline.quarantine,
        pipeline.conflicts,
        pipeline.lines,
    ):
        assert "_feed.parquet" not in physical_plan(df)


def test_rerun_pushes_down_month_filter_without_losing_rows(
    spark, data_dir, expected, full_plans
):
    for month in SettlementPipeline.of(spark, data_dir).calendar.months:
        staged_df = SettlementPipeline.of(
            spark, data_dir, months=[month], pruned=True
        ).staged.drop("cap_kwh")
        assert all(
            feed.label_column in pushed_filters(staged_df, feed.table)[0]
            for feed in FEED_CONTRACTS
        )
        expected_rows = expected.query(
            f"-- uses: stage_readings\nFROM stage_readings WHERE billing_month = '{month}'"
        )
        assert_same_rows(staged_df.toArrow(), expected_rows)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_with_key_counts_replicates_only_hot_keys(
    spark, nothing_is_small, monkeypatch, how
):
    monkeypatch.setattr(scaling, "LINES_PER_SALT", 100)
    lines_df = spark.range(9000).selectExpr(
        "id AS line_id", "if(id % 3 = 0, -1, id) AS key"
    )
    lookup_df = (
        lines_df.filter("key % 2 != 0")
        .groupBy("key")
        .agg(count("*").alias("copies"), F.max("line_id").alias("last"))
    )
    joined_df = (
        LookupTable(lookup_df, ["key"], "copies")
        .join(lines_df, how)
        .withColumn("task", spark_partition_id())
    )
    rows = joined_df.collect()
    expected_df = lines_df.join(lookup_df, "key", how)
    assert sorted((row.line_id, row.last) for row in rows) == collect_sorted(
        expected_df, "line_id", "last"
    )
    assert len({row.task for row in rows if row.key == -1}) > 4
    assert (
        count_generated_rows(joined_df._jdf.queryExecution().executedPlan())
        == 3000 + 3000 // 100
    )


def count_generated_rows(node) -> int:
    """Return the number of rows output by the Generate nodes of an executed plan."""
    if node.nodeName() == "Generate":
        return node.metrics().apply("numOutputRows").value()
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_generated_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_generated_rows(node.plan())
    return sum(
        count_generated_rows(node.children().apply(i))
        for i in range(node.children().size())
    )
