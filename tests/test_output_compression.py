"""Published Parquet tables use the same compression as intermediate tables."""

from __future__ import annotations

from wattledger.sources.sinks import OutputFolder


def test_parquet_tables_are_published_with_zstd(spark, tmp_path):
    df = spark.range(10).selectExpr("id", "'2026-06' AS billing_month")
    published_df = OutputFolder(spark, str(tmp_path)).write_months(
        "allocation", df, ["2026-06"]
    )
    assert {path.split(".")[-2] for path in published_df.inputFiles()} == {"zstd"}
    assert published_df.count() == 10
