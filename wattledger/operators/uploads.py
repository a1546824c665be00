"""Ingest files from the inbox: match each to a provider, validate its header and parse its lines.

Contracts are joined to the files as data, so every dialect is handled in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    lit,
    min_by,
    sha2,
    struct,
    transform,
    when,
)

from wattledger.functions import clock, delimited, labels
from wattledger.functions.cells import is_blank, to_number
from wattledger.operators.resends import latest
from wattledger.operators.scaling import evaluate_once
from wattledger.session import written
from wattledger.sources.contracts import CONTRACT_FIELDS
from wattledger.sources.providers import ProviderContracts

MANIFEST_COLUMNS = (
    "upload_id",
    "file_name",
    "provider",
    "status",
    "missing_columns",
    "data_rows",
)

# Sort key for uploads in arrival order, earliest first.
UPLOAD_ARRIVAL_ORDER = ("received_at", "upload_id")

# Deduplication key: uploads with the same values are the same delivery.
CONTENT_KEY = ("provider", "content_hash")

# Candidate delimiters for a file of unknown format; ties go to the one listed first.
DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "bar": "|"}

_COLUMN_ROLES = ("meter", "label", "clock", "value")

_LINES_PER_CHUNK = 5000


def parse_headers(files: DataFrame, providers: ProviderContracts) -> DataFrame:
    """Locate the columns of the ``provider``'s contract in each file's ``header_line``.

    Adds ``absent``, the missing column names, and the ``layout`` that ``extract_cells`` needs.
    """
    contract_fields = [
        "field_delimiter",
        "columns",
        *[f"{role}_column" for role in _COLUMN_ROLES],
    ]
    names = delimited.split_cells(col("header_line"), col("field_delimiter"))
    parsed = evaluate_once(
        providers.with_terms(files, *contract_fields),
        header=transform(names, delimited.unquote),
    )
    positions = ", ".join(
        f"int(array_position(header, {role}_column)) - 1 AS {role}"
        for role in _COLUMN_ROLES
    )
    return parsed.selectExpr(
        *files.columns,
        "array_except(columns, header) AS absent",
        f"struct(field_delimiter AS delimiter, size(header) AS width, {positions}) AS layout",
    )


def extract_cells(lines: DataFrame) -> DataFrame:
    """Split each ``line`` by its file's ``layout`` into ``meter_cell``, ``label_cell`` and so on.

    Empty and missing cells are null. A line with too many cells or an unclosed quote is ``malformed``
    and all its cells are null: an unquoted ``1,140.5`` must not be parsed as 1.
    """
    line = col("line")
    tokenized = evaluate_once(
        lines, cells=delimited.split_cells(line, col("layout.delimiter"))
    )
    extracted = evaluate_once(
        tokenized,
        malformed=expr("size(cells) > layout.width") | delimited.has_open_quote(line),
        **{
            f"{role}_cell": expr(f"get(cells, layout.{role})") for role in _COLUMN_ROLES
        },
    )

    def clean(cell: Column) -> Column:
        return when(~col("malformed") & ~cell.isin("", '""'), delimited.unquote(cell))

    return extracted.withColumns(
        {f"{role}_cell": clean(col(f"{role}_cell")) for role in _COLUMN_ROLES}
    ).drop("cells")


def inspect_uploads(uploads: DataFrame, providers: ProviderContracts) -> DataFrame:
    """Add each upload's ``provider`` and a ``status`` indicating whether its lines can be parsed."""
    with_providers = uploads.join(
        written(providers.fitting(uploads)), "upload_id", "left"
    )
    return inspect_lines(
        evaluate_once(with_providers, lines=delimited.body_lines(col("body"))),
        providers,
    )


def inspect_lines(uploads: DataFrame, providers: ProviderContracts) -> DataFrame:
    """Like ``inspect_uploads``, for uploads that already have ``lines`` and matching providers in ``fitting``."""
    files = uploads.selectExpr(
        "*",
        "if(size(fitting) = 1, fitting[0], NULL) AS provider",
        "get(lines, 0) AS header_line",
    )
    status = """CASE
        WHEN fitting IS NULL THEN 'unmatched'
        WHEN size(fitting) > 1 THEN 'ambiguous'
        WHEN size(lines) = 0 THEN 'empty'
        WHEN size(absent) > 0 THEN 'missing_column'
        ELSE 'ok'
    END"""
    return (
        parse_headers(files, providers)
        .withColumn("status", expr(status))
        .selectExpr(
            *uploads.drop("fitting", "lines").columns,
            "provider",
            "status",
            "if(status = 'missing_column', array_join(absent, ','), NULL) AS missing_columns",
            "if(status = 'ok', size(lines) - 1L, NULL) AS data_rows",
            "layout",
            "lines",
        )
    )


def explode_data_lines(files: DataFrame, *passthrough: str) -> DataFrame:
    """Explode each upload's ``lines`` into one row per ``line`` after the header, with a 1-based ``line_no``.

    Files are split into chunks and repartitioned, so a large file is parsed by many tasks in parallel.
    """
    chunks = (
        files.withColumn(
            "skipped", expr(f"explode(sequence(0, size(lines), {_LINES_PER_CHUNK}))")
        )
        .selectExpr(
            "upload_id",
            *passthrough,
            "skipped",
            f"slice(lines, skipped + 1, {_LINES_PER_CHUNK}) AS lines",
        )
        .repartition("upload_id", "skipped")
    )
    lines = chunks.selectExpr(
        "upload_id", *passthrough, "skipped", "posexplode(lines) AS (position, line)"
    )
    return lines.selectExpr(
        "upload_id", *passthrough, "bigint(skipped + position) AS line_no", "line"
    ).filter("line_no > 0")


def scan_lines(inspected: DataFrame, providers: ProviderContracts) -> DataFrame:
    """Return one row per data line of each valid upload, with its cells and its raw ``line``."""
    metadata_cols = ["file_name", "received_at", "provider"]
    lines = explode_data_lines(
        inspected.filter("status = 'ok'"), *metadata_cols, "layout"
    )
    return providers.with_terms(extract_cells(lines), "decimal_mark").select(
        "upload_id",
        "line_no",
        *metadata_cols,
        expr("concat(provider, ':', file_name) AS source"),
        col("meter_cell").alias("meter_id"),
        expr(
            "if(layout.clock IS NULL, label_cell, concat(label_cell, ' ', clock_cell)) AS label_text"
        ),
        to_number(col("value_cell"), col("decimal_mark")).alias("reading"),
        "malformed",
        "line",
    )


def normalize_lines(scanned: DataFrame, providers: ProviderContracts) -> DataFrame:
    """Add each line's ``outcome`` and, if that is ``ok``, its ``interval_end`` and ``kwh``.

    Cumulative register lines do not hold interval energy, so they get the outcome ``running_total``.
    """
    contract_fields = (
        "label_layout",
        "zone_name",
        "is_plant",
        "is_cumulative",
        "seconds_to_end",
        "kwh_per_unit",
    )
    label = col("label_text")
    wall_time = col("wall")
    zone = col("zone_name")
    lines = evaluate_once(
        providers.with_terms(scanned, *contract_fields),
        wall=labels.label_wall_time(label, col("label_layout")),
    )
    outcome = (
        when(col("malformed"), "malformed")
        .when(wall_time.isNull(), "unreadable_label")
        .when(labels.label_is_ambiguous(label, wall_time, zone), "ambiguous_time")
        .when(is_blank("meter_id") & ~col("is_plant"), "no_meter")
        .when(col("is_cumulative"), "running_total")
        .otherwise("ok")
    )
    is_valid = col("outcome") == "ok"
    interval_end = clock.add_seconds(
        labels.label_instant(label, wall_time, zone), col("seconds_to_end")
    )
    return evaluate_once(lines, outcome=outcome).select(
        *scanned.columns,
        "outcome",
        when(is_valid, interval_end).alias("interval_end"),
        when(is_valid, expr("reading * kwh_per_unit")).alias("kwh"),
    )


def get_first_uploads(files: DataFrame) -> DataFrame:
    """Return the earliest ``upload_id`` for each ``provider`` and ``content_hash``."""
    first_upload_id = min_by("upload_id", struct(*UPLOAD_ARRIVAL_ORDER)).alias(
        "upload_id"
    )
    return files.groupBy(*CONTENT_KEY).agg(first_upload_id)


def extract_readings(normalized: DataFrame) -> DataFrame:
    """Return the valid lines with a ``series_id``: the meter ID, falling back to the file name."""
    return normalized.filter("outcome = 'ok'").withColumn(
        "series_id", coalesce("meter_id", "file_name")
    )


def last_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate ``extract_readings`` output per series and interval, keeping the latest upload's last line."""
    return latest(
        readings,
        ["interval_end", "series_id", "provider"],
        [*UPLOAD_ARRIVAL_ORDER, "line_no"],
    )


def rejected_uploads(inspected: DataFrame) -> DataFrame:
    """Return the files that cannot be parsed, with their full body and rejection reason."""
    return (
        inspected.filter("status != 'ok'")
        .select(*MANIFEST_COLUMNS, "received_at", "body")
        .drop("data_rows")
    )


def rejected_lines(normalized: DataFrame) -> DataFrame:
    """Return the lines that yield no reading, with their outcome and raw text."""
    return normalized.filter("outcome != 'ok'").select(
        "upload_id", "line_no", "source", "outcome", "line"
    )


def audit_contracts(manifest: DataFrame, providers: ProviderContracts) -> DataFrame:
    """Report each contract's fields, whether it overrides the documented convention, and file and row counts."""
    count_cols = ["files", "files_ok", "data_rows"]
    upload_counts = manifest.groupBy("provider").agg(
        count("*").alias("files"),
        count_if(col("status") == "ok").alias("files_ok"),
        F.sum("data_rows").alias("data_rows"),
    )
    severity = "CASE WHEN files_ok = 0 THEN 'error' WHEN overridden OR files_ok < files THEN 'warning' ELSE 'info' END"
    return (
        providers.table.select("provider", *CONTRACT_FIELDS, "overridden")
        .join(upload_counts, "provider", "left")
        .fillna(0, count_cols)
        .withColumn("severity", expr(severity))
    )


def sniff_dialect(uploads: DataFrame, multiline: bool = False) -> DataFrame:
    """Add each upload's ``lines`` and the most frequent ``delimiter`` in its header, if any."""
    header = get("lines", 0)
    candidates = [
        struct(
            array_size(delimited.split_cells(header, lit(delimiter))).alias("cells"),
            lit(-index).alias("preference"),
            lit(name).alias("name"),
            lit(delimiter).alias("mark"),
        )
        for index, (name, delimiter) in enumerate(DELIMITERS.items())
    ]
    with_lines = evaluate_once(
        uploads, lines=delimited.body_lines(col("body"), multiline)
    )
    return evaluate_once(with_lines, best=greatest(*candidates)).selectExpr(
        *with_lines.columns,
        "if(best.cells > 1, best.name, NULL) AS delimiter_name",
        "if(best.cells > 1, best.mark, NULL) AS delimiter",
        "bigint(coalesce(best.cells, 0)) AS header_cells",
    )


def profile_formats(uploads: DataFrame) -> DataFrame:
    """Profile each upload's byte order mark, line endings, delimiter and ragged lines, without using a contract."""
    widths = transform(
        "lines",
        lambda line: coalesce(
            array_size(delimited.split_cells(line, col("delimiter"))), lit(1)
        ),
    )
    body = col("body")
    has_crlf = body.contains("\r\n")
    has_lf = body.rlike(r"(?<!\r)\n")
    line_ending = (
        when(has_crlf & has_lf, "mixed")
        .when(has_crlf, "crlf")
        .when(has_lf, "lf")
        .otherwise("none")
    )
    return evaluate_once(sniff_dialect(uploads), widths=widths).select(
        "upload_id",
        body.startswith(delimited.BYTE_ORDER_MARK).alias("has_bom"),
        line_ending.alias("line_ending"),
        body.endswith("\n").alias("final_newline"),
        expr("bigint(size(lines)) AS line_count"),
        "delimiter_name",
        "header_cells",
        expr(
            "bigint(size(filter(widths, width -> width < header_cells))) AS short_lines"
        ),
        expr(
            "bigint(size(filter(widths, width -> width > header_cells))) AS long_lines"
        ),
    )


def content_hash() -> Column:
    """Return the SHA-256 of an upload's raw bytes, which identifies its content."""
    return sha2("body", 256)


def summarise_receipts(receipts: DataFrame, contents: DataFrame) -> DataFrame:
    """Return one row per archived content hash, with its size, first delivery and delivery count."""
    deliveries = receipts.groupBy("content_hash").agg(
        F.min(struct(*UPLOAD_ARRIVAL_ORDER, "file_name")).alias("first"),
        count("*").alias("deliveries"),
    )
    return contents.join(deliveries, "content_hash").selectExpr(
        "content_hash",
        "size_bytes",
        "first.upload_id AS first_upload_id",
        "first.file_name",
        "first.received_at AS first_received_at",
        "deliveries",
    )
