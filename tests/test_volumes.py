"""Rows are shuffled once, in packed form, and stored compressed. All test data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import collect_sorted
from tests.test_scaling import AT_SCALE_CONF, physical_plan
from wattledger.analytics import meters
from wattledger.operators import resends, scaling
from wattledger.operators.calendar import Calendar
from wattledger.session import written


def count_shuffles(df) -> int:
    return physical_plan(df).count("Exchange hashpartitioning")


@pytest.fixture
def staged(spark):
    """Return ten readings for each of three meters, all sent twice; the first meter's first reading appears 42 times."""
    return spark.range(100, numPartitions=3).selectExpr(
        "'energy' AS feed",
        "id AS line_id",
        "concat('M', if(id < 60, id % 3, 0)) AS meter_id",
        "if(id < 100, '2026-06', '2026-07') AS billing_month",
        "timestamp_seconds(1780300800 + 1800 * if(id < 60, id % 30 div 3, 0)) AS interval_end",
        "double(CASE WHEN id IN (1, 31, 32) THEN NULL WHEN id < 60 THEN id % 30 ELSE id END) AS kwh",
        "concat('file', id div 30) AS file_name",
        "timestamp_seconds(id div 7) AS received_at",
        "double(NULL) AS cap_kwh",
    )


def test_repartition_packed_preserves_rows_and_nulls(spark):
    df = spark.range(40, numPartitions=3).selectExpr(
        "nullif(id % 3, 0) AS key",
        "nullif(id % 4, 1) AS number",
        "if(id % 5 = 0, NULL, id / 7) AS amount",
        "elt(int(id % 3) + 1, '', NULL, '1970') AS text",
        "timestamp_micros(nullif(id % 6, 2)) AS instant",
        "date_from_unix_date(int(nullif(id % 7, 3))) AS day",
    )
    duplicated_df = df.union(df)
    assert collect_sorted(
        scaling.repartition_packed(duplicated_df, ["key"])
    ) == collect_sorted(duplicated_df)
    assert (
        count_shuffles(
            scaling.repartition_packed(duplicated_df, ["key"])
            .groupBy("key", "day")
            .count()
        )
        == 1
    )


@pytest.mark.parametrize("last_wins", [True, False])
def test_hot_series_deduplication_matches_regular_path(staged, monkeypatch, last_wins):
    expected = collect_sorted(resends.deduplicate_readings(staged, last_wins))
    monkeypatch.setattr(resends, "MAX_SERIES_LINES", 30)
    deduplicated_df = resends.deduplicate_readings(staged, last_wins)
    assert collect_sorted(deduplicated_df) == expected
    assert collect_sorted(
        deduplicated_df.filter("line_id % 30 < 3 OR line_id = 99"),
        "meter_id",
        "kwh",
        "copies",
        "kind",
    ) == [
        ("M0", 99 if last_wins else 0, 42, "conflict"),
        ("M1", None, 2, "blank"),
        ("M2", None if last_wins else 2, 2, "exact"),
    ]


def test_intermediate_tables_use_zstd_compression(staged):
    stored_df = written(staged)
    assert collect_sorted(stored_df) == collect_sorted(staged)
    assert {path.split(".")[-2] for path in stored_df.inputFiles()} == {"zstd"}


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_large_lookup_join_does_not_shuffle_unmatched_rows(
    spark, settings, monkeypatch, how
):
    settings(AT_SCALE_CONF)
    monkeypatch.setattr(scaling, "MAX_BROADCAST_BYTES", -1)
    lines_df = spark.range(300, numPartitions=1).selectExpr(
        "id AS line_id", "nullif(id, 7) AS key"
    )
    lookup_df = spark.range(0, 300, 100).selectExpr(
        "id AS key", "1L AS copies", "-id AS last"
    )
    joined_df = scaling.LookupTable(lookup_df, ["key"], "copies").join(lines_df, how)
    assert collect_sorted(joined_df) == collect_sorted(
        lines_df.join(lookup_df.drop("copies"), "key", how)
    )
    rows_with_partition_id = joined_df.withColumn(
        "task", spark_partition_id()
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.line_id % 100}) == 1


def test_backtest_does_not_sort_intervals(spark):
    # The load rises by 1 per half-hour. Only three intervals have readings in the first week, and one a week later.
    series = spark.range(1).selectExpr(
        "'2026-06' AS billing_month",
        "'M' AS meter_id",
        "transform(sequence(0, 1439), slot -> double(slot)) AS kwh",
        "transform(sequence(0, 1439), slot -> if(slot IN (0, 1, 2, 337), 0Y, 3Y)) AS flags",
    )
    errors = meters.backtest_fills(written(series), Calendar(spark, ["2026-06"], "UTC"))
    assert "Sort" not in physical_plan(errors).partition("BroadcastExchange")[0]
    assert collect_sorted(errors) == [("2026-06", "M", 1, 1, 0, 336)]
