"""Row counts per task stay small regardless of the session's partition size settings. All test data is synthetic."""

from __future__ import annotations

import pytest

from tests.test_growth import usual_task_counts
from tests.test_scaling import max_partition_rows
from wattledger import session
from wattledger.operators import resends

__all__ = ["usual_task_counts"]


@pytest.fixture
def many_lines(spark, settings, monkeypatch):
    """Return enough rows for eight 1,000-row tasks per core, and configure the session for large partitions."""
    monkeypatch.setattr(session, "LINES_PER_TASK", 1000)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "128m",
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        }
    )
    return spark.range(
        8000 * spark.sparkContext.defaultParallelism, numPartitions=2
    ).selectExpr(
        "'energy' AS feed",
        "id AS line_id",
        "concat('M', id div 20) AS meter_id",
        "if(id < 0, '2026-05', '2026-06') AS billing_month",
        "timestamp_seconds(1780300800 + 1800 * (id % 20)) AS interval_end",
        "double(id) AS kwh",
        "timestamp_seconds(id) AS received_at",
    )


def test_packed_rows_are_not_coalesced_into_large_partitions(many_lines):
    assert (
        max_partition_rows(session.checkpoint(resends.deduplicate_readings(many_lines)))
        < 3000
    )


def test_hot_series_preaggregation_scans_small_partitions(spark, many_lines, tmp_path):
    many_lines.write.option("parquet.block.size", 4096).parquet(str(tmp_path / "lines"))
    stored_df = spark.read.parquet(str(tmp_path / "lines"))
    assert (
        max_partition_rows(resends.preaggregate_hot_series(stored_df, lambda df: df))
        < 3000
    )
