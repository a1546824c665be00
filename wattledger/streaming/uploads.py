"""Streaming ingestion of whole files from the ``raw_uploads`` table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import uploads
from wattledger.session import run_concurrently, written
from wattledger.sources.providers import ProviderContracts
from wattledger.sources.sinks import OutputFolder
from wattledger.sources.store import StoredTable
from wattledger.sources.tables import InputTables
from wattledger.streaming.job import StreamJob


def upload_readings(output_folder: OutputFolder) -> StoredTable:
    """Return the table in ``output_folder`` that holds the latest reading per provider, series and interval."""
    schema = """provider string, series_id string, interval_end timestamp, kwh double, upload_id bigint,
        line_no bigint, received_at timestamp"""
    # Partition by week modulo 512 (about ten years) so that bad timestamps cannot create unbounded partitions.
    partition_expr = "pmod(floor(unix_seconds(interval_end) / (7 * 86400)), 512)"
    return StoredTable(
        output_folder.spark,
        output_folder.table_path("upload_readings"),
        schema,
        partition_expr,
        uploads.last_readings,
    )


class UploadIngestJob(StreamJob):
    """Upserts the latest reading per provider, series and interval as files arrive.

    Files are deduplicated by provider and content, so resending an old file cannot revert a
    correction. Files must be delivered to this job in arrival order.
    """

    inputs = ("raw_uploads",)

    def __init__(self, tables: InputTables, folder: str | None = None) -> None:
        super().__init__(tables, folder)
        self.providers = ProviderContracts(tables["provider_contracts"])
        self.table = upload_readings(self.out)

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return streams["raw_uploads"].withColumn("content_hash", uploads.content_hash())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        inspected_df = uploads.inspect_uploads(batch_df, self.providers)
        # The contents table records the first upload for each content key. A replayed batch finds
        # its own uploads there, so it ingests the same files as the original attempt.
        seen_df = self.out.append_new(
            "contents",
            uploads.get_first_uploads(inspected_df.filter("status = 'ok'")),
            uploads.CONTENT_KEY,
        )
        deduplicated_df = inspected_df.join(
            seen_df.select("upload_id"), "upload_id", "left_semi"
        )
        lines_df = written(
            uploads.normalize_lines(
                uploads.scan_lines(deduplicated_df, self.providers), self.providers
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.table.upsert(uploads.extract_readings(lines_df)),
            lambda: self.out.append_batch(
                "rejected_uploads", uploads.rejected_uploads(inspected_df), batch_id
            ),
            lambda: self.out.append_batch(
                "rejected_lines", uploads.rejected_lines(lines_df), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("received_at")


def stream_upload_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream raw uploads: skip duplicate files, quarantine invalid ones and upsert the latest readings."""
    return UploadIngestJob(InputTables(spark, data_dir), out_dir).backfill()
