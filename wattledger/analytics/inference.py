"""Infer contracts for files that match no known provider contract.

Files with the same delimiter and header form a *family*. Column roles and the interval length are
inferred by majority vote over all of a family's lines, independent of row order. The time zone, unit
and value column can rarely be inferred from a file alone. Where a parallel run exists, they come from
the reading rule that best matches the reference series, i.e. the current feed for the same meters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    mode,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    timestamp_seconds,
    transform,
    translate,
    unix_seconds,
    when,
)

from wattledger.analytics.parallel_run import READING_RULE_KEY, score_reading_rules
from wattledger.functions import clock, delimited, labels
from wattledger.functions.cells import is_blank, to_number
from wattledger.operators.scaling import LookupTable, evaluate_once
from wattledger.operators.uploads import (
    UPLOAD_ARRIVAL_ORDER,
    explode_data_lines,
    sniff_dialect,
)
from wattledger.policy import zone_names
from wattledger.session import run_concurrently, written
from wattledger.sources.providers import ProviderContracts

# Header patterns that indicate meter serial, energy and mean power columns.
_METER_HEADER_PATTERN = r"(?iu)meter|serial|device|point|zähler|\bid\b"
_ENERGY_HEADER_PATTERN = r"(?i)kwh|energy|units"
_POWER_HEADER_PATTERN = r"(?i)kw(?!h)|power|load|demand"

# Preferred time zones for breaking ties between equally good candidates.
_COMMON_ZONES = (
    "UTC",
    "Europe/London",
    "Europe/Berlin",
    "America/New_York",
    "America/Chicago",
    "America/Denver",
)

# Minimum count and percentage of matching half-hours for a parallel run to confirm a contract.
_LEAST_MATCHES, _LEAST_MATCH_PCT = 12, 30

_SECONDS_PER_HOUR = 3600

# A meter's clock may use a UTC offset that matches no named zone, so try -12:00 to +14:00 in 15-minute steps.
_FIXED_OFFSETS = [
    f"{'-' if mins < 0 else '+'}{abs(mins) // 60:02}:{abs(mins) % 60:02}"
    for mins in range(-720, 841, 15)
]


def assign_file_families(
    uploads: DataFrame, cells_span_lines: bool = False
) -> DataFrame:
    """Add ``lines``, ``header``, ``delimiter`` and ``family`` (a hash of the delimiter and header) to each upload."""
    return (
        sniff_dialect(uploads, cells_span_lines)
        .selectExpr(
            *uploads.columns,
            "lines",
            "get(lines, 0) AS header",
            "coalesce(delimiter, ',') AS delimiter",
        )
        .withColumn("family", expr("md5(to_json(struct(delimiter, header)))"))
    )


def _infer_cell_type(cell: Column) -> Column:
    def matches_layout(text: Column, layout: str) -> Column:
        return text.rlike(labels.LAYOUT_PATTERNS[layout])

    return (
        when(matches_layout(cell, "iso"), "iso")
        .when(matches_layout(cell, "year_first"), "year_first")
        .when(matches_layout(concat(cell, lit(" 0:00")), "day_first"), "day_first")
        .when(matches_layout(concat(lit("1/1/2000 "), cell), "day_first"), "clock")
        .when(to_number(translate(cell, ",", ".")).isNotNull(), "number")
        .otherwise("text")
    )


def _parse_cells(line_col: str) -> Column:
    return transform(
        delimited.split_cells(col(line_col), col("delimiter")), delimited.unquote
    )


def _split_lines(files: DataFrame) -> DataFrame:
    """Split data lines into ``cells``, dropping lines with more cells than the header has ``names``."""
    with_header = evaluate_once(
        files.filter("header IS NOT NULL"), names=_parse_cells("header")
    )
    lines = explode_data_lines(
        with_header, "received_at", "family", "delimiter", "names"
    )
    return (
        evaluate_once(lines, cells=_parse_cells("line"))
        .filter("size(cells) <= size(names)")
        .drop("line")
    )


def find_referenced_meters(files: DataFrame, meters: DataFrame) -> DataFrame:
    """Return the distinct ``meters`` whose ``meter_id`` appears in any cell of ``files``."""
    cells = _split_lines(files).select(explode("cells").alias("meter_id")).distinct()
    return meters.distinct().join(cells, "meter_id", "left_semi")


def _infer_label_columns(lines: DataFrame) -> DataFrame:
    """Select each family's ``label`` and optional ``clock`` column that parse the most lines; ties go to the leftmost."""

    def parseable_positions(layout: str, prefix: str = "", suffix: str = "") -> Column:
        def position_if_parseable(cell: Column, position: Column) -> Column:
            label = concat(lit(prefix), cell, lit(suffix))
            return when(labels.label_wall_time(label, layout).isNotNull(), position)

        return array_compact(transform("cells", position_if_parseable))

    def build_candidate(
        layout: str, label_positions: Column, clock_positions: Column
    ) -> Column:
        return struct(
            lit(layout).alias("kind"),
            label_positions.alias("positions"),
            clock_positions.alias("clocks"),
        )

    no_clock = lit([-1])
    candidates = array(
        build_candidate("iso", parseable_positions("iso"), no_clock),
        build_candidate("year_first", parseable_positions("year_first"), no_clock),
        build_candidate(
            "day_first",
            parseable_positions("day_first", suffix=" 0:00"),
            parseable_positions("day_first", prefix="1/1/2000 "),
        ),
    )
    return (
        lines.select("family", "names", inline(candidates))
        .withColumn("position", explode("positions"))
        .withColumn("clock", explode("clocks"))
        .withColumns(
            {"name": expr("names[position]"), "clock_name": expr("get(names, clock)")}
        )
        .groupBy("family", "position", "clock", "kind", "name", "clock_name")
        .count()
        .groupBy("family")
        .agg(
            expr("min(struct(-count, position, clock, kind, name, clock_name)) AS best")
        )
        .selectExpr(
            "family",
            "struct(best.position, best.name, best.kind) AS label",
            "struct(best.clock AS position, best.clock_name AS name) AS clock",
        )
    )


def _infer_meter_and_value_columns(
    lines: DataFrame, reference_series: DataFrame
) -> DataFrame:
    """Select each family's ``meter`` column and rank its candidate ``values`` columns, most likely first."""
    column_key = ["family", "position", "name"]
    known_serials = reference_series.select(
        col("meter_id").alias("cell"), lit(True).alias("is_serial")
    ).distinct()

    def count_cells_where(condition: str, alias: str) -> Column:
        return expr(f"sum(if({condition}, count, 0)) AS {alias}")

    column_stats = (
        lines.select("family", "names", posexplode("cells").alias("position", "cell"))
        .filter(~is_blank("cell"))
        .groupBy("family", "position", expr("names[position] AS name"), "cell")
        .count()
        .join(known_serials, "cell", "left")
        .groupBy(*column_key, _infer_cell_type(col("cell")).alias("kind"))
        .agg(
            F.sum("count").alias("votes"),
            count_cells_where("is_serial", "serials"),
            count_cells_where("contains(cell, ',')", "commas"),
            count_cells_where("contains(cell, '.')", "points"),
            count_cells_where("cell RLIKE '[0-9]'", "with_digits"),
        )
        .groupBy(*column_key)
        .agg(
            expr(
                "max(struct(votes, kind, serials, commas, points, with_digits)) AS usual"
            )
        )
        .selectExpr(
            *column_key,
            "usual.*",
            "2 * usual.votes > max(usual.votes) OVER (PARTITION BY family) AS filled",
        )
    )
    candidate = expr(
        "struct(position, name, kind, if(commas > points, ',', '.') AS decimal_mark) AS choice"
    )

    def rank_candidates(is_eligible: Column, *sort_keys: Column | str) -> Column:
        entry = when(is_eligible, struct(*sort_keys, -col("position"), candidate))
        return sort_array(collect_list(entry), asc=False)["choice"]

    kind, name = col("kind"), col("name")
    has_meter_header = name.rlike(_METER_HEADER_PATTERN)
    has_unit_header = name.rlike(_ENERGY_HEADER_PATTERN) | name.rlike(
        _POWER_HEADER_PATTERN
    )
    has_known_serials = expr("serials > 0 AND (kind = 'text' OR 2 * serials > votes)")
    is_meter_by_content = has_known_serials | expr(
        "filled AND kind = 'text' AND 2 * with_digits > votes"
    )
    is_meter_by_header = (
        kind.isin("text", "number")
        & has_meter_header
        & ~has_unit_header
        & expr("commas + points = 0")
    )
    return column_stats.groupBy("family").agg(
        get(
            rank_candidates(
                is_meter_by_content | is_meter_by_header,
                has_known_serials,
                "serials",
                has_meter_header,
            ),
            0,
        ).alias("meter"),
        rank_candidates(
            kind == "number",
            has_unit_header,
            ~has_meter_header,
            expr("commas + points"),
        ).alias("values"),
    )


def _parse_labels(lines: DataFrame, column_mapping: DataFrame) -> DataFrame:
    """Parse each line's ``meter_id``, ``numbers`` and ``wall`` time using ``column_mapping``.

    ``offset`` is the label's explicit UTC offset, if it has one.
    """

    def get_cell(column: Column) -> Column:
        return get("cells", column["position"])

    layout = col("label.kind")
    label = col("label_text")
    label_text = concat_ws(
        " ", get_cell(col("label")), when(layout == "day_first", get_cell(col("clock")))
    )
    labelled = evaluate_once(
        LookupTable(column_mapping, ["family"]).join(lines, spread_by="upload_id"),
        label_text=label_text,
    )
    return evaluate_once(labelled, wall=labels.label_wall_time(label, layout)).select(
        "family",
        *UPLOAD_ARRIVAL_ORDER,
        "line_no",
        get_cell(col("meter")).alias("meter_id"),
        "wall",
        when(isnotnull("wall"), labels.label_offset(label)).alias("offset"),
        transform(
            "values", lambda column: to_number(get_cell(column), column["decimal_mark"])
        ).alias("numbers"),
    )


def _profile_timestamps(parsed_lines: DataFrame, default_zone: str) -> DataFrame:
    """Infer each family's labelling ``convention``, whether its labels are ``absolute``, and its ``jumps``.

    A jump is a likely DST transition: a label where the clock appears to move forward or ``back`` an hour.
    """
    series_key = ["family", "upload_id", "meter_id"]
    time_window = Window.partitionBy(*series_key).orderBy("wall")
    with_steps = (
        parsed_lines.filter("wall IS NOT NULL")
        .groupBy(*series_key, "wall")
        .agg(count("*").alias("copies"), F.max("offset").alias("offset"))
        .withColumn("step", col("wall") - lag("wall").over(time_window))
        .withColumn("closes", isnull(lead("wall").over(time_window)))
        .withColumn(
            "back", (col("copies") > 1) & (lag("copies").over(time_window) == 1)
        )
    )
    # A file covers one day, so midnight is its first label if labels mark interval starts and its last
    # if they mark interval ends. Files with UTC labels may cover a local day in the default zone.
    local_time = clock.wall_time(
        timestamp_seconds(col("wall") - col("offset")), default_zone
    )
    is_midnight = (col("wall") % clock.DAY_SECONDS == 0) | (
        local_time % clock.DAY_SECONDS == 0
    )
    convention = when(is_midnight & isnull("step"), "beginning").when(
        is_midnight & col("closes"), "ending"
    )
    is_jump = isnull("offset") & (
        col("back") | col("step").between(_SECONDS_PER_HOUR + 1, 2 * _SECONDS_PER_HOUR)
    )
    return with_steps.groupBy("family").agg(
        mode(convention, deterministic=True).alias("convention"),
        expr("2 * count(offset) > count(*) AS absolute"),
        collect_set(
            when(
                is_jump & (col("wall") % _SECONDS_PER_HOUR == 0), struct("wall", "back")
            )
        ).alias("jumps"),
    )


def _all_zones(*extra_zones: str) -> Column:
    return split(lit(" ".join([*sorted(zone_names()), *extra_zones])), " ")


def _infer_zones_from_dst(time_profile: DataFrame) -> DataFrame:
    """Return each family's ``changing_zones``: the zones whose DST transitions match the most jumps."""
    wall, zone = col("wall"), col("zone")
    # Labels fall back to the start of a repeated hour, or jump to the end of a skipped one.
    is_ambiguous = clock.is_ambiguous(wall, zone)
    was_ambiguous = clock.is_ambiguous(wall - 1, zone)
    return (
        time_profile.select("family", inline("jumps"))
        .withColumn("zone", explode(_all_zones()))
        .filter(
            when(col("back"), is_ambiguous & ~was_ambiguous).otherwise(
                was_ambiguous & ~is_ambiguous
            )
        )
        .groupBy("family", "zone")
        .count()
        .groupBy("family", "count")
        .agg(sort_array(collect_list("zone")).alias("zones"))
        .groupBy("family")
        .agg(max_by("zones", "count").alias("changing_zones"))
    )


def _infer_interval_steps(parsed_lines: DataFrame) -> DataFrame:
    """Return each family's most common ``step`` of at least a minute between a file's distinct labels (default 30 min)."""
    time_window = Window.partitionBy("family", "upload_id").orderBy("label")
    instants = parsed_lines.filter("wall IS NOT NULL").selectExpr(
        "family", "upload_id", "wall - coalesce(offset, 0) AS label"
    )
    with_steps = instants.distinct().withColumn(
        "step", col("label") - lag("label").over(time_window)
    )
    modal_step = mode(when(col("step") >= 60, col("step")), deterministic=True)
    return with_steps.groupBy("family").agg(
        coalesce(modal_step, lit(clock.HALF_HOUR_SECONDS)).alias("step")
    )


def _select_best_fit(
    parsed_lines: DataFrame, time_profile: DataFrame, reference_series: DataFrame
) -> DataFrame:
    """Select each family's ``fit``: the reading rule and ``zones`` with the most parallel-run matches.

    Families with no matches are omitted. Ties go to the profiled convention, as the other only mimics a zone shift.
    """
    candidates = time_profile.filter(col("step") <= clock.DAY_SECONDS).selectExpr(
        "family",
        "step",
        "absolute",
        "explode(array('beginning', 'ending')) AS convention",
    )
    readings = (
        parsed_lines.filter("wall IS NOT NULL AND meter_id IS NOT NULL")
        .select("*", posexplode("numbers").alias("value", "number"))
        .groupBy(
            "family", "value", "meter_id", expr("wall - coalesce(offset, 0) AS wall")
        )
        .agg(max_by("number", struct(*UPLOAD_ARRIVAL_ORDER, "line_no")).alias("number"))
    )
    scores = written(
        score_reading_rules(
            LookupTable(candidates, ["family"]).join(readings, spread_by="wall"),
            reference_series,
        )
    )

    hour, zone = col("hour"), col("zone")
    zone_hours = (
        scores.select("hour")
        .distinct()
        .withColumn("zone", explode(_all_zones(*_FIXED_OFFSETS)))
    )
    offsets = zone_hours.filter(~clock.is_ambiguous(hour, zone)).withColumn(
        "offset", hour - unix_seconds(clock.to_instant(hour, zone))
    )
    named_zones_first = sort_array(
        collect_list(struct(zone.isin(_FIXED_OFFSETS), zone))
    )["zone"]
    fit_sql = "struct(matches, convention <=> shown AS as_shown, unit, -value AS first, convention, value, zones)"
    return (
        scores.join(offsets, ["hour", "offset"])
        .groupBy(*READING_RULE_KEY, "zone")
        .agg(F.sum("matches").alias("matches"))
        .groupBy(*READING_RULE_KEY, "matches")
        .agg(named_zones_first.alias("zones"))
        .join(time_profile.selectExpr("family", "convention AS shown"), "family")
        .groupBy("family")
        .agg(expr(f"max({fit_sql}) AS fit"))
    )


def _describe_files(files: DataFrame, known_contracts: ProviderContracts) -> DataFrame:
    """Return each family's file and row counts, most common file name glob, and whether that glob is already in use."""
    family_key = ["family", "header", "delimiter"]
    return (
        files.join(known_contracts.fitting(files), "upload_id", "left")
        .groupBy(
            *family_key,
            regexp_replace("file_name", r"[0-9][^.]*", "*").alias("file_glob"),
        )
        .agg(
            count("*").alias("files"),
            expr("sum(greatest(size(lines) - 1, 0)) AS data_rows"),
            expr("count(fitting) > 0 AS claimed"),
        )
        .groupBy(*family_key)
        .agg(
            expr("max(struct(files, file_glob, claimed)) AS usual"),
            *[F.sum(name).alias(name) for name in ("files", "data_rows")],
        )
        .withColumn(
            "glob_is_taken",
            expr("usual.claimed OR count(*) OVER (PARTITION BY usual.file_glob) > 1"),
        )
    )


def propose_contracts(
    files: DataFrame,
    known_contracts: ProviderContracts,
    reference_series: DataFrame,
    default_zone: str,
) -> DataFrame:
    """Return one row per family, with a proposed contract unless the family is unreadable.

    ``files`` is the materialized output of ``assign_file_families``. ``status`` is ``proposed``, or
    ``unreadable`` if no label can be parsed; ``reason`` explains why the contract is not confirmed.
    ``has_fit`` is true if any reading matches ``reference_series`` for the same meter. Those
    contracts are worth a trial run and can then be passed to ``confirm_contracts``.

    ``zone_basis`` is the source of the time zone: the labels' explicit ``offset``, the ``parallel_run``,
    a ``clock_change`` in the labels, a ``similar_provider`` or the ``default``. The evidence rarely
    identifies a single zone, so ``equal_zones`` lists all that fit equally well. ``resembles`` names a
    known provider with the same label column, whose contract supplies any fields that cannot be inferred.
    ``glob_is_taken`` means a known provider or another family uses the glob, so the files must be renamed
    first. ``readable_pct`` is the percentage of lines that the proposed contract can parse.
    """
    spark = files.sparkSession
    lines = written(_split_lines(files))
    column_mapping = written(
        _infer_label_columns(lines).join(
            _infer_meter_and_value_columns(lines, reference_series), "family"
        )
    )
    parsed_lines = written(_parse_labels(lines, column_mapping))
    time_profile = written(
        _profile_timestamps(parsed_lines, default_zone).join(
            _infer_interval_steps(parsed_lines), "family"
        )
    )
    best_fits, dst_zones = run_concurrently(
        spark,
        lambda: written(_select_best_fit(parsed_lines, time_profile, reference_series)),
        lambda: written(_infer_zones_from_dst(time_profile)),
    )

    numbers = parsed_lines.filter("wall IS NOT NULL").select(
        "family", posexplode("numbers").alias("value_no", "number")
    )
    parsed_counts = numbers.groupBy("family", "value_no").agg(
        count("number").alias("read")
    )
    similar_providers = known_contracts.table.groupBy("label_column").agg(
        F.min(struct("provider", "zone_name", "unit", "convention")).alias("similar")
    )
    families = _describe_files(files, known_contracts)
    for attributes in (
        column_mapping,
        time_profile.drop("jumps"),
        dst_zones,
        best_fits,
    ):
        families = families.join(attributes, "family", "left")
    return _build_proposals(
        families.withColumns(
            {
                "label_column": col("label.name"),
                "value_no": expr("coalesce(fit.value, 0)"),
            }
        )
        .join(similar_providers, "label_column", "left")
        .join(parsed_counts, ["family", "value_no"], "left"),
        default_zone,
    )


def _build_proposals(families: DataFrame, default_zone: str) -> DataFrame:
    """Build a contract proposal from each family's inferred attributes."""
    value_name = get("values", col("value_no"))["name"]
    header_unit = when(
        value_name.rlike(_POWER_HEADER_PATTERN) & ~value_name.rlike("(?i)kwh"), "kw"
    ).when(value_name.rlike(_ENERGY_HEADER_PATTERN), "kwh")
    unreadable_reason_sql = """CASE
        WHEN header IS NULL THEN 'the files are empty'
        WHEN label IS NULL THEN 'no column holds time labels'
    END"""
    unconfirmed_reason_sql = "if(size(values) = 0, 'no column holds numbers', 'no parallel run bears out its zone and unit')"
    matching_zones_sql = "coalesce(nullif(array_intersect(fit.zones, changing_zones), array()), fit.zones)"
    zones_sql = f"""CASE
        WHEN absolute THEN struct('offset' AS basis, array('UTC') AS names)
        WHEN fit IS NOT NULL THEN struct('parallel_run' AS basis, {matching_zones_sql} AS names)
        WHEN changing_zones IS NOT NULL THEN struct('clock_change' AS basis, changing_zones AS names)
        WHEN similar IS NOT NULL THEN struct('similar_provider' AS basis, array(similar.zone_name) AS names)
        ELSE struct('default' AS basis, array('{default_zone}') AS names)
    END"""
    preferred_zones = concat(
        array("similar.zone_name"), lit([default_zone, *_COMMON_ZONES]), "zones.names"
    )
    contract_fields = {
        "zone_name": get(array_intersect(preferred_zones, "zones.names"), 0),
        "interval_minutes": expr("try_cast(step div 60 AS int)"),
        "unit": coalesce(
            when(col("step") != _SECONDS_PER_HOUR, col("fit.unit")),
            header_unit,
            "similar.unit",
            lit("kwh"),
        ),
        "convention": expr(
            "coalesce(fit.convention, convention, similar.convention, 'ending')"
        ),
        "decimal_mark": expr("get(values, value_no).decimal_mark"),
        "register_kind": lit("interval"),
        "sign_rule": lit("positive"),
        "label_layout": col("label.kind"),
        "meter_column": col("meter.name"),
        "label_column": col("label_column"),
        "clock_column": expr("if(label.kind = 'day_first', clock.name, NULL)"),
        "value_column": value_name,
        "resembles": col("similar.provider"),
        "zone_basis": col("zones.basis"),
        "equal_zones": col("zones.names"),
    }
    return evaluate_once(
        families, fault=expr(unreadable_reason_sql), zones=expr(zones_sql)
    ).select(
        "family",
        "header",
        col("delimiter").alias("field_delimiter"),
        expr("if(fault IS NOT NULL, 'unreadable', 'proposed') AS status"),
        expr(f"coalesce(fault, {unconfirmed_reason_sql}) AS reason"),
        "usual.file_glob",
        *[
            when(isnull("fault"), value).alias(name)
            for name, value in contract_fields.items()
        ],
        "glob_is_taken",
        "files",
        "data_rows",
        expr("try_divide(100 * coalesce(read, 0), data_rows) AS readable_pct"),
        expr("fit IS NOT NULL AS has_fit"),
    )


def confirm_contracts(proposals: DataFrame, meter_checks: DataFrame) -> DataFrame:
    """Mark proposals that meet the match thresholds as ``confirmed``; ``meter_checks`` has the family as ``provider``.

    Confirmed rows have a null ``reason`` and include the ``compared`` and ``matches`` half-hour counts.
    """
    counts = meter_checks.groupBy(col("provider").alias("family")).agg(
        *[F.sum(name).alias(name) for name in ("compared", "matches")]
    )
    confirmed = counts.filter(
        f"matches >= {_LEAST_MATCHES} AND 100 * matches >= {_LEAST_MATCH_PCT} * compared"
    )
    status_updates = {
        "status": expr("if(matches IS NULL, status, 'confirmed')"),
        "reason": expr("if(matches IS NULL, reason, NULL)"),
    }
    return (
        proposals.join(confirmed, "family", "left")
        .withColumns(status_updates)
        .drop("has_fit")
    )
