"""Batch jobs that process raw file uploads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct

from wattledger.analytics import inference
from wattledger.analytics.parallel_run import validate_meters
from wattledger.operators import regrid, uploads
from wattledger.operators.scaling import LookupTable, semi_join_lines, union_all
from wattledger.plans.run import IngestionPipeline
from wattledger.policy import DEFAULT_POLICY
from wattledger.session import run_concurrently, written
from wattledger.sources.contracts import ENERGY_CONTRACT, contracts_to_df
from wattledger.sources.providers import ProviderContracts
from wattledger.sources.sinks import OutputFolder
from wattledger.sources.tables import InputTables

# Use a fixed UTC offset for local time. A bad timestamp may fall in a year when the zone used
# local mean time, whose offset does not align with the half-hour grid.
_LOCAL_OFFSET = "+02:00"

_PROPOSAL_COLUMNS = (
    *("header", "field_delimiter", "status"),
    *("label_layout", "label_column", "clock_column", "interval_minutes"),
    *(
        "meter_column",
        "value_column",
        "decimal_mark",
        "unit",
        "convention",
        "zone_name",
    ),
    *("compared", "matches"),
)


def _load_and_inspect_uploads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ProviderContracts]:
    tables = InputTables(spark, data_dir)
    providers = ProviderContracts(tables["provider_contracts"])
    return uploads.inspect_uploads(tables["raw_uploads"], providers), providers


def upload_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each file to its provider, validate its header and count its rows; quarantine invalid files."""
    inspected, _ = _load_and_inspect_uploads(spark, data_dir)
    manifest = inspected.select(*uploads.MANIFEST_COLUMNS)
    out = OutputFolder(spark, out_dir)
    out.publish(
        upload_manifest=manifest, rejected_uploads=uploads.rejected_uploads(inspected)
    )
    return out.read("upload_manifest", manifest.schema)


def scan_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse lines of any CSV dialect by header name; quarantine invalid files and malformed lines."""
    inspected, providers = _load_and_inspect_uploads(spark, data_dir)
    lines = written(uploads.scan_lines(inspected, providers))
    OutputFolder(spark, out_dir).publish(
        rejected_uploads=uploads.rejected_uploads(inspected),
        malformed_lines=lines.filter("malformed").select(
            "upload_id", "line_no", "source", "line"
        ),
    )
    return lines.select(
        "upload_id",
        "line_no",
        "provider",
        "source",
        "meter_id",
        "label_text",
        "reading",
        "malformed",
    )


def normalize_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize each provider's lines to interval-end timestamps and kWh, using only its contract."""
    inspected, providers = _load_and_inspect_uploads(spark, data_dir)
    lines = written(
        uploads.normalize_lines(uploads.scan_lines(inspected, providers), providers)
    )
    id_columns = ["upload_id", "line_no", "provider", "meter_id"]
    OutputFolder(spark, out_dir).publish(
        staged_uploads=lines.filter("outcome = 'ok'").select(
            *id_columns, "interval_end", "kwh", "source", "received_at"
        ),
        rejected_lines=uploads.rejected_lines(lines),
    )
    return lines.select(*id_columns, "outcome", "interval_end", "kwh")


def archive_uploads(raw_uploads: DataFrame, archive: OutputFolder) -> DataFrame:
    """Archive file contents deduplicated by hash, plus a receipt per new upload; return the archive summary.

    Contents are written before receipts, so a failure between the writes never leaves an orphaned receipt.
    Deduplication shuffles only the hashes, regardless of how often a file has been re-sent.
    """
    receipts = written(
        raw_uploads.withColumn("content_hash", uploads.content_hash()).drop("body")
    )
    first_upload_ids = receipts.groupBy("content_hash").agg(
        F.min("upload_id").alias("upload_id")
    )
    bodies = raw_uploads.join(first_upload_ids, "upload_id").selectExpr(
        "content_hash",
        "bigint(octet_length(body)) AS size_bytes",
        "binary(body) AS content",
    )
    contents = archive.append_new("contents", bodies, ["content_hash"])
    return uploads.summarise_receipts(
        archive.append_new("receipts", receipts, ["upload_id"]), contents
    )


def archive_uploads_once(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the raw uploads, replay them to simulate a restart, and return the archive summary."""
    raw_uploads = InputTables(spark, data_dir)["raw_uploads"]
    archive = OutputFolder(spark, out_dir)
    archive_uploads(raw_uploads, archive)
    return archive_uploads(raw_uploads, archive)


def profile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format of each uploaded file: byte order marks, line endings, delimiter and ragged rows."""
    return uploads.profile_formats(InputTables(spark, data_dir)["raw_uploads"])


def feed_contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active contracts, their overrides of provider documentation, and providers with no uploads."""
    return uploads.audit_contracts(*_load_and_inspect_uploads(spark, data_dir))


class RegriddedUploads:
    """Resamples the ``inspected`` files to the half-hour grid.

    ``lines`` holds the normalized lines, and ``half_hours`` holds full months for each provider and series.
    Files are deduplicated by content hash, keeping the first arrival. Readings are deduplicated by
    interval, keeping the latest.
    """

    def __init__(
        self,
        inspected: DataFrame,
        providers: ProviderContracts,
        zone: str = _LOCAL_OFFSET,
    ) -> None:
        self.inspected = inspected
        valid_files = inspected.filter("status = 'ok'").withColumn(
            "content_hash", uploads.content_hash()
        )
        unique_files = valid_files.join(
            written(uploads.get_first_uploads(valid_files).select("upload_id")),
            "upload_id",
            "left_semi",
        )
        self.lines = written(
            uploads.normalize_lines(
                uploads.scan_lines(unique_files, providers), providers
            )
        )

        series_key = ["series_id", "provider"]
        order_columns = [*uploads.UPLOAD_ARRIVAL_ORDER, "line_no"]
        all_readings = uploads.extract_readings(self.lines).select(
            *series_key, "interval_end", "kwh", *order_columns
        )
        readings = providers.with_terms(
            uploads.last_readings(all_readings), "interval_minutes"
        )
        prorated = regrid.prorate_to_half_hours(
            readings.withColumn("seconds", col("interval_minutes") * 60), series_key
        )
        self.half_hours = written(
            regrid.pad_and_flag_half_hours(
                written(prorated), ["provider", "series_id"], zone
            )
        )

    def publish(
        self,
        out: OutputFolder,
        provider_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Write the half-hour readings, the partially covered half-hours, and the rejected files and lines.

        ``provider_filter`` optionally filters each of these tables by ``provider``.
        """
        half_hours = provider_filter(self.half_hours)
        months = [
            row[0] for row in half_hours.select("billing_month").distinct().collect()
        ]
        partly_covered = half_hours.filter("flag = 'estimated'")
        run_concurrently(
            out.spark,
            lambda: out.publish(
                months, half_hour_readings=half_hours, partly_covered=partly_covered
            ),
            lambda: out.write(
                "rejected_uploads",
                uploads.rejected_uploads(provider_filter(self.inspected)),
            ),
            lambda: out.write(
                "rejected_lines", uploads.rejected_lines(provider_filter(self.lines))
            ),
        )


def regrid_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resample every provider's files to the monthly half-hour grid, from any interval length and time zone."""
    regridded = RegriddedUploads(*_load_and_inspect_uploads(spark, data_dir))
    regridded.publish(OutputFolder(spark, out_dir))
    return regridded.half_hours


class _ContractTrial:
    """Infers contract ``proposals`` for the families in ``files`` and validates those that fit the reference feed.

    Each candidate's files are ``regridded`` using its proposed contract, with the family as the provider.
    ``checked`` holds the per-meter comparison against the energy feed. A contract is confirmed only by
    this parallel run, never by the estimated fit.
    """

    def __init__(
        self, tables: InputTables, files: DataFrame, known: ProviderContracts
    ) -> None:
        reference_series = self._present_series(tables, files)
        inferred = written(
            inference.propose_contracts(
                files, known, reference_series, DEFAULT_POLICY.zone
            )
        )
        candidates = inferred.filter("has_fit").withColumn(
            "documented_convention", expr("string(NULL)")
        )
        providers = ProviderContracts(
            candidates.withColumnRenamed("family", "provider")
        )
        candidate_files = LookupTable(candidates.select("family"), ["family"]).join(
            files, "left_semi", "upload_id"
        )
        matched_files = candidate_files.withColumn("fitting", array("family")).drop(
            "family", "header", "delimiter"
        )
        self.regridded = RegriddedUploads(
            uploads.inspect_lines(matched_files, providers), providers
        )
        half_hours = self.regridded.half_hours.withColumnRenamed(
            "series_id", "meter_id"
        )
        self.checked = written(validate_meters(half_hours, reference_series))
        self.proposals = written(inference.confirm_contracts(inferred, self.checked))

    @staticmethod
    def _present_series(tables: InputTables, files: DataFrame) -> DataFrame:
        """Return the energy feed's series for the meters referenced in ``files``, without shuffling other lines."""
        pipeline = IngestionPipeline(tables, feeds=[ENERGY_CONTRACT])
        serials = tables[ENERGY_CONTRACT.table].select(ENERGY_CONTRACT.meter_column)
        referenced_meters = written(
            inference.find_referenced_meters(files, serials.toDF("meter_id"))
        )
        pipeline.staged_by_feed = {
            ENERGY_CONTRACT.provider: semi_join_lines(
                pipeline.staged, referenced_meters, ["meter_id"]
            )
        }
        return pipeline.feed_series


def infer_feed_contracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer a contract for each family of onboarding or unmatched files, skipping those without timestamp labels.

    The ``proposed_contracts`` table also records the evidence for each, and the reason if it is unconfirmed.
    """
    tables, (inspected, providers) = InputTables(
        spark, data_dir
    ), _load_and_inspect_uploads(spark, data_dir)
    unmatched = inspected.filter("status = 'unmatched'").select(
        *tables["raw_uploads"].columns
    )
    source_dfs = [inference.assign_file_families(unmatched)]
    if "onboarding_uploads" in tables:
        source_dfs.append(
            inference.assign_file_families(
                tables["onboarding_uploads"], cells_span_lines=True
            )
        )
    # Upload IDs are only unique within each source table, so add the source index to the key.
    rekeyed_dfs = [
        df.withColumn("upload_id", struct("upload_id", lit(index)))
        for index, df in enumerate(source_dfs)
    ]
    trial = _ContractTrial(
        tables, written(union_all(rekeyed_dfs).filter("header IS NOT NULL")), providers
    )
    return (
        OutputFolder(spark, out_dir)
        .write("proposed_contracts", trial.proposals)
        .select(*_PROPOSAL_COLUMNS)
    )


def onboard_providers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Onboard new providers from their files: infer each contract, load the readings and validate every meter.

    A file family is onboarded if a parallel run against the energy feed confirms its contract.
    Confirmed contracts are written out, and files of other families are quarantined with a reason.
    """
    tables = InputTables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    files = written(
        inference.assign_file_families(
            tables["onboarding_uploads"], cells_span_lines=True
        )
    )
    trial = _ContractTrial(tables, files, ProviderContracts(contracts_to_df(spark, [])))
    contracts = trial.proposals.filter("status = 'confirmed'").withColumnRenamed(
        "family", "provider"
    )
    confirmed = LookupTable(
        contracts.select("provider", "header", "field_delimiter"), ["provider"]
    )
    reasons = LookupTable(
        trial.proposals.filter("reason IS NOT NULL").select("family", "reason"),
        ["family"],
    )

    def filter_confirmed(df: DataFrame) -> DataFrame:
        return confirmed.join(
            df,
            "left_semi",
            "upload_id" if "upload_id" in df.columns else "interval_end",
        )

    unconfirmed_uploads = reasons.join(files.drop("lines"), spread_by="upload_id")
    run_concurrently(
        spark,
        lambda: out.publish(
            contracts=contracts, unconfirmed_uploads=unconfirmed_uploads
        ),
        lambda: trial.regridded.publish(out, filter_confirmed),
    )
    meter_checks = confirmed.join(trial.checked, spread_by="meter_id")
    return meter_checks.select(
        "header", "field_delimiter", *trial.checked.drop("provider").columns
    )
