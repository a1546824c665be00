"""Streaming ingestion of raw provider files from a landing directory."""

from __future__ import annotations

import hashlib
import logging
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from wattledger.errors import InputError, WattledgerError
from wattledger.functions.amounts import sum_or_zero
from wattledger.operators import uploads
from wattledger.session import (
    run_concurrently,
    temporary_work,
    apply_runtime_defaults,
    new_work_dir,
    written,
)
from wattledger.sources import files
from wattledger.sources.arrivals import (
    BY_ARRIVAL,
    ArrivalLedger,
    Identify,
    path_within,
    require_folder,
)
from wattledger.sources.providers import ProviderContracts
from wattledger.sources.sinks import OutputFolder
from wattledger.sources.store import StoredTable
from wattledger.streaming.uploads import upload_readings

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_UPLOAD_SCHEMA = "upload_id bigint, file_name string, received_at timestamp, provider string, status string"

# By default, Spark ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "100000d"


class LandingWatcher:
    """Recursively ingests a landing directory. Later files take precedence regardless of file name.

    The job maintains these tables in ``folder``: a ``ledger`` of when each file was first seen, a
    ``manifest`` of all files, the current ``readings``, ``rejected_files`` and ``rejected_lines``.
    A file that duplicates earlier content from the same provider is recorded in the manifest but not
    ingested, so resending it cannot revert a correction.

    The manifest is written last and marks files as processed. All other writes are idempotent, so the
    job can resume from any point, even against a copy of the landing directory. Files must appear
    atomically and remain unchanged; names starting with ``.`` or ``_`` are ignored to allow staging.
    A file may arrive late with an old timestamp, but an already ingested duplicate keeps its readings.

    Args:
        contracts: A DataFrame with the ``provider_contracts`` schema.
        folder: Directory for the job's tables and checkpoints. Must be outside the landing directory.
        one_file: Whether to require exactly one file per provider.
        identify: See ``ArrivalLedger``.
    """

    def __init__(
        self,
        contracts: DataFrame,
        folder: str | None = None,
        one_file: bool = False,
        identify: Identify | None = None,
    ) -> None:
        self.spark = apply_runtime_defaults(contracts.sparkSession)
        self.out = OutputFolder(self.spark, folder)
        self.providers = ProviderContracts(contracts)
        self._one_file = one_file
        self._fault: WattledgerError | None = None
        self.ledger = ArrivalLedger(self.spark, self.out.path, identify)
        self.readings = upload_readings(self.out)
        manifest_schema = f"{_UPLOAD_SCHEMA}, path string, size_bytes bigint, data_rows bigint, content_hash string"
        self.manifest = StoredTable(
            self.spark, self.out.table_path("manifest"), manifest_schema, BY_ARRIVAL
        )
        self.rejected_files = self._quarantine(
            "rejected_files", f"{_UPLOAD_SCHEMA}, missing_columns string, body string"
        )
        self.rejected_lines = self._quarantine(
            "rejected_lines",
            "upload_id bigint, line_no bigint, received_at timestamp, outcome string, line string",
        )

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_bytes: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if there is one.

        ``interval`` is the trigger interval; by default the query processes all available files and stops.
        ``max_bytes`` is a soft limit on the size of each micro-batch. The oldest files are processed first.
        """
        require_folder(self.spark, landing_dir)
        path_hash = hashlib.sha256(
            files.qualify_path(self.spark, landing_dir)[0].encode()
        ).hexdigest()[:16]
        checkpoint_dir = self.out.table_path(f"checkpoints/{path_hash}")
        rate_limit = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        source_df = reader.options(
            recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE, **rate_limit
        ).load(landing_dir)
        stream_df = source_df.selectExpr(
            "_metadata.file_path AS uri", "modificationTime AS modified_at", "content"
        )
        writer = stream_df.writeStream.foreachBatch(
            partial(self._on_batch, landing_dir, checkpoint_dir)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def watch(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_bytes: int | None = None,
    ) -> None:
        """Start the query and await termination, re-raising any ``WattledgerError`` without Spark's wrapper."""
        self._fault = None
        try:
            self.start(landing_dir, interval, max_bytes).awaitTermination()
        except StreamingQueryException as exc:
            raise self._fault or exc from None
        if self._one_file:
            self._require_file_counts(self.manifest.read(), "files != 1")

    def result(self) -> DataFrame:
        """Return the manifest with each file's ``resent`` flag and the count and sum of its current readings."""
        manifest_df = self.manifest.read()
        first_uploads_df = uploads.get_first_uploads(manifest_df).selectExpr(
            "upload_id", "true AS is_first"
        )
        totals_df = (
            self.readings.read()
            .groupBy("upload_id")
            .agg(count("*").alias("n"), sum_or_zero("kwh").alias("kwh"))
        )
        return (
            manifest_df.join(first_uploads_df, "upload_id", "left")
            .join(totals_df, "upload_id", "left")
            .selectExpr(
                "upload_id",
                "file_name",
                "received_at AS arrived_at",
                "provider",
                "status",
                "size_bytes",
                "data_rows",
                "provider IS NOT NULL AND is_first IS NULL AS resent",
                "coalesce(n, 0) AS current_readings",
                "coalesce(kwh, 0) AS current_kwh",
            )
        )

    def _quarantine(self, name: str, schema: str) -> StoredTable:
        return StoredTable(
            self.spark,
            self.out.table_path(name),
            schema,
            BY_ARRIVAL,
            lambda df: df.distinct(),
        )

    def _on_batch(
        self, landing_dir: str, checkpoint_dir: str, batch_df: DataFrame, batch_id: int
    ) -> None:
        with temporary_work(self.spark):
            staging_dir = new_work_dir(self.spark, "batch")
            batch_df.write.parquet(staging_dir)
            scanned_df = self.spark.read.schema(batch_df.schema).parquet(staging_dir)
            scanned_df, source_log_df = (
                df.withColumn("path", path_within(self.spark, landing_dir, "uri")).drop(
                    "uri"
                )
                for df in (scanned_df, self._files_of_batch(checkpoint_dir, batch_id))
            )
            empty_files_df = source_log_df.join(
                scanned_df, "path", "left_anti"
            ).withColumn("content", lit(b""))
            try:
                self._process(
                    written(
                        scanned_df.unionByName(empty_files_df).join(
                            self.manifest.read(), "path", "left_anti"
                        )
                    )
                )
            except WattledgerError as exc:
                self._fault = exc
                raise
        log.info("%s finished batch %d", type(self).__name__, batch_id)

    def _files_of_batch(self, checkpoint_dir: str, batch_id: int) -> DataFrame:
        """List a batch's files from the checkpoint's source log, which includes the zero-byte files that scans skip."""
        source_log_df = self.spark.read.schema(
            "path string, timestamp bigint, batchId bigint"
        ).json(f"{checkpoint_dir}/sources/0/{batch_id}{{,.compact}}")
        batch_files_df = source_log_df.filter(col("batchId") == batch_id)
        return batch_files_df.selectExpr(
            "path AS uri", "timestamp_millis(timestamp) AS modified_at"
        )

    def _process(self, new_files_df: DataFrame) -> None:
        if new_files_df.isEmpty():
            return
        uploads_df = new_files_df.join(
            self.ledger.record(new_files_df), "path"
        ).selectExpr(
            "upload_id",
            "file_name",
            "received_at",
            "path",
            "bigint(length(content)) AS size_bytes",
            "sha2(content, 256) AS content_hash",
            "make_valid_utf8(string(content)) AS body",
        )
        inspected_df = written(uploads.inspect_uploads(uploads_df, self.providers))
        all_uploads_df = self.manifest.read().unionByName(
            inspected_df.select(*self.manifest.schema.names)
        )
        if self._one_file:
            self._require_file_counts(all_uploads_df, "files > 1")

        deduplicated_df = inspected_df.join(
            uploads.get_first_uploads(all_uploads_df), "upload_id", "left_semi"
        )
        lines_df = written(
            uploads.normalize_lines(
                uploads.scan_lines(deduplicated_df, self.providers), self.providers
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.readings.upsert(uploads.extract_readings(lines_df)),
            lambda: self.rejected_files.upsert(inspected_df.filter("status != 'ok'")),
            lambda: self.rejected_lines.upsert(lines_df.filter("outcome != 'ok'")),
        )
        self.manifest.upsert(inspected_df)

    def _require_file_counts(
        self, manifest_df: DataFrame, error_condition: str
    ) -> None:
        counts_df = manifest_df.groupBy("provider").agg(count("*").alias("files"))
        provider_counts_df = self.providers.table.join(
            counts_df, "provider", "left"
        ).fillna(0, ["files"])
        if (
            invalid := provider_counts_df.filter(error_condition)
            .orderBy("provider")
            .first()
        ):
            raise InputError(
                f"{invalid.provider}: {invalid.files} files match {invalid.file_glob}, where exactly one should"
            )
