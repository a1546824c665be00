"""Rows are written to monthly partitions without being sorted. All test data is synthetic."""

from __future__ import annotations

from pathlib import Path

from tests.builders import collect_sorted
from wattledger.session import apply_runtime_defaults, written


def test_write_partitioned_by_month_does_not_sort(spark, tmp_path):
    query = "SELECT id AS line_id, concat('2026-0', 5 + id % 2) AS shelf FROM range(0, 100, 1, 1)"
    storage_clause = f"USING parquet PARTITIONED BY (shelf) LOCATION '{tmp_path}'"
    apply_runtime_defaults(spark).sql(
        f"CREATE TABLE shelved (line_id bigint, shelf string) {storage_clause}"
    )
    try:
        plan = spark.sql(f"EXPLAIN INSERT INTO shelved {query}").first()[0]
    finally:
        spark.sql("DROP TABLE shelved")
    assert "WriteFiles" in plan and "Sort [" not in plan
    stored_df = written(spark.sql(query), "shelf")
    assert sorted(Path(path).parent.name for path in stored_df.inputFiles()) == [
        "shelf=2026-05",
        "shelf=2026-06",
    ]
    assert collect_sorted(stored_df.groupBy("shelf").count()) == [
        ("2026-05", 50),
        ("2026-06", 50),
    ]
