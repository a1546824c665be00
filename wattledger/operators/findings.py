"""Build the audit trail: the results of all checks, including passes, in a common schema.

A finding has a ``subject`` (a feed, meter or portfolio), a ``check_name``, a ``severity``, and an optional
time span and count ``n``. ``detail`` describes what was found and ``action`` how it was handled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    flatten,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    size,
    struct,
    transform,
    when,
)

from wattledger.functions.arrays import count_where, positions_where
from wattledger.functions.cells import is_blank, is_month
from wattledger.functions.clock import slot_end
from wattledger.operators.keys import ARRIVAL_ORDER, zone_columns
from wattledger.operators.quality import span_columns, warning_if
from wattledger.operators.scaling import running_total, union_all
from wattledger.operators.series import QualityFlag, count_flag, feed_rank
from wattledger.sources.contracts import FEED_CONTRACTS, FeedContract, contracts_to_df

FINDING_COLUMNS = (
    "billing_month",
    "subject",
    "check_name",
    "severity",
    "span_start",
    "span_end",
    "n",
)

SEVERITIES = ("error", "warning", "info")

# Check names for each stage, in report order.
_SHARE_CHECK = "allocation_pct_total"
_FEED_CHECKS = (
    "feed_read",
    "malformed_row",
    "unparseable_timestamp",
    "contract_override",
    "window",
    "duplicates",
    "partial_pair",
    "physical_bounds",
)
_UNCONFIGURED_METER_CHECK = "unconfigured_meter"
_METER_CHECK_RANKS = {
    "completeness": 1,
    "month_boundary": 2,
    "zero_run": 3,
    "frozen_reading": 3,
    "value_runs": 3,
    "gap": 4,
    "gaps": 4,
}

_NO_ACTION = "nothing to do"

# Maps each line fault to the (check name, description, action) of its warning.
_LINE_CHECKS = {
    "no_number": ("unparseable_value", "values that are no number", "taken as unknown"),
    "ambiguous_time": (
        "ambiguous_local_time",
        "labels that a clock change skips or repeats",
        "quarantined",
    ),
    "off_grid": ("off_grid", "labels between the half-hours", "quarantined"),
    "no_meter": ("missing_meter_id", "lines without a meter", "quarantined"),
}


def _finding_struct(
    check: Column | str,
    severity: Column | str,
    detail: Column | str,
    action: Column | str,
    start: Column | None = None,
    end: Column | None = None,
    n: Column | int | None = None,
) -> Column:
    return struct(
        lit(check).alias("check_name"),
        lit(severity).alias("severity"),
        lit(start).cast("timestamp").alias("span_start"),
        lit(end).cast("timestamp").alias("span_end"),
        lit(n).cast("long").alias("n"),
        lit(detail).alias("detail"),
        lit(action).alias("action"),
    )


def _explode_findings(
    df: DataFrame, subject_columns: Sequence[Column | str], *findings: Column
) -> DataFrame:
    """Explode the ``findings`` arrays to one row per finding, skipping null arrays and null elements."""
    return df.select(
        *subject_columns,
        inline(array_compact(flatten(array_compact(array(*findings))))),
    )


def _series_subject_columns(series: DataFrame) -> list[Column | str]:
    return ["billing_month", col("meter_id").alias("subject"), *zone_columns(series)]


def count_lines(lines: DataFrame) -> DataFrame:
    """Count the ``lines`` received per feed, in total and for each ``reason`` reported at feed level."""
    return lines.groupBy("feed").agg(
        count("*").alias("lines"),
        count_if(col("reason") == "malformed").alias("malformed"),
        count_if(col("reason") == "unreadable_label").alias("unreadable"),
        count_if(col("reason") == "outside_months").alias("outside"),
    )


def count_duplicates(deduplicated: DataFrame) -> DataFrame:
    """Count duplicated readings (``repeated``) and ``exact`` duplicates per feed, to supplement ``count_lines``."""
    duplicates_by_feed = deduplicated.filter("copies > 1").groupBy("feed")
    return duplicates_by_feed.agg(
        count("*").alias("repeated"), count_if(col("kind") == "exact").alias("exact")
    )


def line_warnings(lines: DataFrame) -> DataFrame:
    """Build a warning per month, feed, meter and fault in the classified ``lines``, citing the first affected line.

    A blank value is a valid null and produces no warning. Lines without a meter ID use their feed as the subject.
    """
    fault = coalesce(
        "reason", when(isnull("kwh") & ~is_blank("value_text"), "no_number")
    )
    lines_with_fault = lines.withColumns(
        {
            "fault": fault,
            "meter_id": when(is_blank("meter_id"), col("feed")).otherwise(
                col("meter_id")
            ),
        }
    )
    fault_counts = (
        lines_with_fault.filter(col("fault").isin(*_LINE_CHECKS))
        .groupBy("billing_month", "feed", "meter_id", "fault", *zone_columns(lines))
        .agg(
            count("*").alias("lines"),
            F.min("interval_end").alias("earliest"),
            F.max("interval_end").alias("latest"),
            F.min(struct(*ARRIVAL_ORDER, "file_name")).alias("first"),
        )
    )

    def build_warning(fault: str, check: str, description: str, action: str) -> Column:
        detail = format_string(
            f"%d {description}, first line_id %d in %s",
            "lines",
            "first.line_id",
            "first.file_name",
        )
        finding = _finding_struct(
            check, "warning", detail, action, *map(col, ("earliest", "latest", "lines"))
        )
        return when(col("fault") == fault, finding)

    warnings = array(
        *[
            build_warning(fault, *check_spec)
            for fault, check_spec in _LINE_CHECKS.items()
        ]
    )
    return _explode_findings(
        fault_counts, ["feed", *_series_subject_columns(fault_counts)], warnings
    )


def _feed_level_findings(
    line_counts: DataFrame, feed_series: DataFrame, contracts: Sequence[FeedContract]
) -> DataFrame:
    all_feeds = contracts_to_df(line_counts.sparkSession, contracts, "provider").toDF(
        "feed"
    )
    duplicate_counts = feed_series.select(
        "feed",
        size("resends").alias("repeated"),
        count_where("resends", lambda resend: resend["kind"] == "exact").alias("exact"),
    )
    count_columns = ["lines", "malformed", "unreadable", "outside", "repeated", "exact"]
    totals = (
        union_all([all_feeds, line_counts, duplicate_counts])
        .groupBy("feed")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .fillna(0, count_columns)
    )

    def build_finding(
        check: str, severity: str, count_column: str, description: str, action: str
    ) -> Column:
        return _finding_struct(
            check,
            severity,
            format_string(f"%d {description}", count_column),
            action,
            n=col(count_column),
        )

    feed_read = build_finding(
        "feed_read", "info", "lines", "lines received", "read by the feed's contract"
    )
    malformed = build_finding(
        "malformed_row",
        "warning",
        "malformed",
        "lines with stray cells or quotes",
        "not used",
    )
    unparseable = build_finding(
        "unparseable_timestamp",
        "warning",
        "unreadable",
        "unreadable labels",
        "not used",
    )
    out_of_window = build_finding(
        "window", "info", "outside", "lines outside the billing months", "not used"
    )
    exact_duplicates = build_finding(
        "duplicates", "info", "exact", "readings re-sent unchanged", "each counts once"
    )
    return _explode_findings(
        totals,
        ["feed", col("feed").alias("subject")],
        array(
            feed_read,
            when(expr("malformed > 0"), malformed),
            when(expr("unreadable > 0"), unparseable),
            when(expr("outside > 0"), out_of_window),
            when(expr("exact > 0 OR repeated = 0"), exact_duplicates),
        ),
    )


def _series_ingest_findings(
    feed_series: DataFrame, contracts: Sequence[FeedContract]
) -> DataFrame:
    flags = col("flags")

    def contract_has(attribute: str) -> Column:
        return col("feed").isin(
            [
                contract.provider
                for contract in contracts
                if getattr(contract, attribute)
            ]
        )

    def build_conflict_finding(resend: Column) -> Column:
        detail = format_string(
            "sent %d times with differing values, all listed under conflicts",
            resend["copies"],
        )
        kept_value = coalesce(
            concat(resend["kept_kwh"].cast("string"), lit(" kWh")), lit("no value")
        )
        action = format_string("%s kept, by order of arrival", kept_value)
        end = resend["interval_end"]
        return _finding_struct(
            "duplicates", "warning", detail, action, end, end, resend["copies"]
        )

    def build_partial_pair_finding(slot: Column) -> Column:
        detail = "only part of the half-hour has a value"
        action = "scaled up and flagged as estimated"
        return _finding_struct(
            "partial_pair", "warning", detail, action, slot_end(slot), slot_end(slot), 1
        )

    override_finding = _finding_struct(
        "contract_override",
        "warning",
        "the labels do not follow the convention that the provider documents",
        "read by the convention in the contract",
    )
    out_of_bounds_count = col("impossible")
    bounds_finding = _finding_struct(
        "physical_bounds",
        warning_if(out_of_bounds_count > 0),
        format_string(
            "%d half-hours below zero or above the nameplate", out_of_bounds_count
        ),
        when(out_of_bounds_count > 0, "kept and flagged as suspect").otherwise(
            _NO_ACTION
        ),
        n=out_of_bounds_count,
    )
    partial_slots = positions_where(
        flags, lambda slot: flags[slot] == QualityFlag.ESTIMATED.code
    )
    return _explode_findings(
        feed_series.withColumn(
            "impossible",
            when(contract_has("is_plant"), count_flag(QualityFlag.SUSPECT)),
        ),
        ["feed", *_series_subject_columns(feed_series)],
        array(
            when(contract_has("overridden"), override_finding),
            when(out_of_bounds_count.isNotNull(), bounds_finding),
        ),
        transform(
            F.filter("resends", lambda resend: resend["kind"] == "conflict"),
            build_conflict_finding,
        ),
        when(
            contract_has("is_subdivided"),
            transform(partial_slots, build_partial_pair_finding),
        ),
    )


def ingest_findings(
    line_counts: DataFrame, feed_series: DataFrame, contracts: Sequence[FeedContract]
) -> DataFrame:
    """Build the series-level and feed-level ingestion findings. Feed-level findings have a null month."""
    finding_dfs = [
        _series_ingest_findings(feed_series, contracts),
        _feed_level_findings(line_counts, feed_series, contracts),
    ]
    return union_all(finding_dfs)


def assessment_findings(assessed: DataFrame) -> DataFrame:
    """Build the completeness, month boundary, run and gap findings for each assessed series."""
    expected_count = size("flags")
    null_count = col("unknown")
    boundary_null_count = col("open_edges")
    series = assessed.withColumns(
        {
            "unknown": aggregate("gaps", lit(0), lambda acc, gap: acc + gap["length"]),
            "open_edges": count_where("gaps", lambda gap: gap["first"] == 0)
            + count_where(
                "gaps", lambda gap: gap["first"] + gap["length"] == expected_count
            ),
        }
    )
    completeness_finding = _finding_struct(
        "completeness",
        warning_if(null_count > 0),
        format_string(
            "%d of %d half-hours arrived without a value", null_count, expected_count
        ),
        when(null_count > 0, "handled gap by gap").otherwise(_NO_ACTION),
        slot_end(lit(0)),
        slot_end(expected_count - 1),
        null_count,
    )
    boundary_finding = _finding_struct(
        "month_boundary",
        warning_if(boundary_null_count > 0),
        format_string(
            "%d of the month's two outermost half-hours lack a value",
            boundary_null_count,
        ),
        when(boundary_null_count > 0, "handled as a gap").otherwise(_NO_ACTION),
        n=boundary_null_count,
    )

    def build_run_finding(run: Column) -> Column:
        detail = format_string(
            "%s kWh in each of %d half-hours", run["kwh"], run["length"]
        )
        return _finding_struct(
            run["kind"],
            "warning",
            detail,
            "kept and flagged as suspect",
            *span_columns(run),
        )

    def build_gap_finding(gap: Column) -> Column:
        severity = when(gap["decision"] == "refused", "error").otherwise("warning")
        action = (
            when(
                gap["decision"] == "interpolated", "interpolated between its neighbours"
            )
            .when(
                gap["decision"] == "estimated",
                "estimated from the meter's typical week",
            )
            .when(
                gap["refusal"] == "too_long",
                "left unknown and unbilled: too long to estimate",
            )
            .otherwise("left unknown and unbilled: no typical values to estimate from")
        )
        detail = format_string("%d half-hours without a value", gap["length"])
        return _finding_struct("gap", severity, detail, action, *span_columns(gap))

    no_runs_finding = _finding_struct(
        "value_runs", "info", "the meter never looks stuck", _NO_ACTION
    )
    no_gaps_finding = _finding_struct(
        "gaps", "info", "every half-hour has a value", _NO_ACTION
    )
    return _explode_findings(
        series,
        _series_subject_columns(series),
        array(completeness_finding, boundary_finding),
        array(
            when(size("runs") == 0, no_runs_finding),
            when(size("gaps") == 0, no_gaps_finding),
        ),
        transform("runs", build_run_finding),
        transform("gaps", build_gap_finding),
    )


def unconfigured_meter_findings(unconfigured: DataFrame) -> DataFrame:
    """Build a warning for each series whose meter is not configured in any portfolio for that month."""
    finding = _finding_struct(
        _UNCONFIGURED_METER_CHECK,
        "warning",
        "no portfolio lists this meter",
        "not billed",
    )
    return _explode_findings(
        unconfigured, _series_subject_columns(unconfigured), array(finding)
    )


def multi_feed_findings(series: DataFrame) -> DataFrame:
    """Build a warning for each series from ``select_preferred_feed`` that was supplied by multiple feeds."""
    detail = format_string("supplied by %d feeds", "feed_count")
    action = format_string("only the %s feed is used", "feed")
    finding = _finding_struct(
        "meter_in_two_feeds", "warning", detail, action, n=col("feed_count")
    )
    return _explode_findings(
        series.filter("feed_count > 1"),
        ["feed", *_series_subject_columns(series)],
        array(finding),
    )


def share_findings(shares: DataFrame) -> DataFrame:
    """Build a finding from the ``sum_shares`` result of each portfolio-month with a valid month."""
    detail = format_string(
        "%d sites hold %s%% of the output", "site_count", F.round("total_pct", 9)
    )
    finding = _finding_struct(
        _SHARE_CHECK, col("severity"), detail, "never rescaled", n=col("site_count")
    )
    return _explode_findings(
        shares.filter(is_month(col("billing_month"))),
        ["billing_month", col("portfolio_id").cast("string").alias("subject")],
        array(finding),
    )


def withheld_findings(status: DataFrame) -> DataFrame:
    """Build an error for each unbilled portfolio-month. A malformed month is nulled and appears only in ``detail``."""
    month = col("billing_month")
    detail = format_string("month '%s': %s (%d)", month, "status", "problems")
    finding = _finding_struct(
        "invoice_withheld", "error", detail, "no invoice is issued", n=col("problems")
    )
    subject_columns = [
        when(is_month(month), month).alias("billing_month"),
        col("portfolio_id").cast("string").alias("subject"),
    ]
    return _explode_findings(
        status.filter("status != 'billed'"), subject_columns, array(finding)
    )


def is_portfolio_finding() -> Column:
    """Return whether a finding's subject is a portfolio ID rather than a meter or feed."""
    return col("check_name") == _SHARE_CHECK


def rank_findings(
    findings: DataFrame, contracts: Sequence[FeedContract] = FEED_CONTRACTS
) -> DataFrame:
    """Assign each finding a 1-based ``position``, ordered by severity (highest first) and then pipeline stage.

    The stage order is share checks, feed checks (by feed, then check), unconfigured meters, and
    finally the remaining checks by meter.
    """
    check = col("check_name")
    has_feed = isnotnull("feed")
    meter_ranks = map_from_arrays(
        lit(list(_METER_CHECK_RANKS)), lit(list(_METER_CHECK_RANKS.values()))
    )
    stage = (
        when(is_portfolio_finding(), 1)
        .when(has_feed, 2)
        .when(check == _UNCONFIGURED_METER_CHECK, 3)
    )
    ranks = {
        "severity_rank": array_position(lit(list(SEVERITIES)), col("severity")),
        "stage_rank": stage.otherwise(4),
        "source_rank": when(
            is_portfolio_finding(), col("subject").try_cast("long")
        ).otherwise(feed_rank(contracts)),
        "feed_check_rank": array_position(lit(list(_FEED_CHECKS)), check),
    }
    sort_columns = [
        *ranks,
        "subject",
        "billing_month",
        "meter_check_rank",
        "span_start",
        *zone_columns(findings),
    ]
    with_sort_keys = findings.withColumns(
        {**ranks, "meter_check_rank": meter_ranks[check]}
    )
    return running_total(with_sort_keys, "position", lit(1), sort_columns).select(
        "position",
        "feed",
        *FINDING_COLUMNS,
        (col("severity") != "info").alias("is_issue"),
        "detail",
        "action",
        *zone_columns(findings),
    )
