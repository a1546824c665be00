"""Normalize feed lines to a common schema and record a quarantine reason for invalid ones."""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from datetime import MAXYEAR, MINYEAR, date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    left,
    lit,
    map_from_arrays,
    trunc,
    when,
)

from wattledger.functions import clock, labels
from wattledger.functions.cells import is_blank, to_number
from wattledger.operators.calendar import Calendar
from wattledger.operators.keys import PORTFOLIO_MONTH_KEY, zone_columns
from wattledger.operators.scaling import LookupTable, evaluate_once
from wattledger.sources.contracts import FeedContract

STAGED_COLUMNS = (
    "feed",
    "line_id",
    "meter_id",
    "billing_month",
    "interval_end",
    "kwh",
    "file_name",
    "received_at",
)


QUARANTINE_COLUMNS = (
    "feed",
    "line_id",
    "reason",
    "file_name",
    "label_text",
    "value_text",
)
QUARANTINE_SCHEMA = """feed string, line_id bigint, reason string, file_name string, label_text string,
    value_text string, received_at timestamp, cells map<string, string>"""

# Upper bound on the combined shift from a label's UTC offset, the time zone and the offset to the interval end.
_LABEL_MARGIN = timedelta(days=2)


def nameplate_kwh() -> Column:
    """Return the maximum kWh that a plant of ``capacity_mw`` can generate in a half-hour."""
    return col("capacity_mw") * 1000 * 0.5


def prefilter_by_months(
    feed: DataFrame, contract: FeedContract, months: Sequence[str]
) -> DataFrame:
    """Keep lines whose label could fall in ``months``, using string predicates that push down to the scan."""
    if not all(MINYEAR < int(month[:4]) < MAXYEAR for month in months):
        return feed
    label = col(f"`{contract.label_column}`")

    def padding_variants(number: int) -> set[str]:
        return {f"{number}", f"{number:02}"}

    def date_predicates(day: date, whole_month: bool) -> Iterator[Column]:
        for month_text in padding_variants(day.month):
            for day_text in [""] if whole_month else padding_variants(day.day):
                if contract.label_layout == "day_first":
                    yield label.contains(f"{day_text}/{month_text}/{day.year:04}")
                else:
                    yield label.startswith(f"{day.year:04}-{month_text}-{day_text}")

    def month_predicates(month: str) -> Iterator[Column]:
        first_day = date.fromisoformat(f"{month}-01")
        yield from date_predicates(first_day, whole_month=True)
        for start in (
            first_day - _LABEL_MARGIN,
            (first_day + timedelta(days=31)).replace(day=1),
        ):
            for offset in range(_LABEL_MARGIN.days):
                yield from date_predicates(
                    start + timedelta(days=offset), whole_month=False
                )

    return feed.filter(
        reduce(
            operator.or_,
            [reduce(operator.or_, month_predicates(m)) for m in months],
            lit(False),
        )
    )


def select_raw_cells(
    feed: DataFrame, contract: FeedContract, *passthrough_cols: Column | str
) -> DataFrame:
    """Select a provider's raw cells under standard column names, without parsing them.

    The columns are ``label_text``, ``value_text`` and ``meter_id``. A feed without a meter column has
    the ``portfolio_id`` of its landing folder instead.
    """

    def quoted_col(name: str) -> Column:
        return col(f"`{name}`")

    label = quoted_col(contract.label_column)
    if contract.clock_column:
        label = concat(label, lit(" "), quoted_col(contract.clock_column))
    return feed.select(
        lit(contract.provider).alias("feed"),
        "line_id",
        "file_name",
        "received_at",
        (
            "portfolio_id"
            if contract.is_plant
            else quoted_col(contract.meter_column).alias("meter_id")
        ),
        label.alias("label_text"),
        quoted_col(contract.value_column).alias("value_text"),
        *passthrough_cols,
    )


def with_label_timestamp(
    cells: DataFrame,
    contract: FeedContract,
    column: str = "label_text",
    zone: Column | str | None = None,
) -> DataFrame:
    """Add ``label_at`` (null if the label cannot be parsed) and a flag for labels ``ambiguous`` in ``zone``."""
    label, wall_time = col(column), col("wall")
    zone = contract.zone_name if zone is None else zone
    if contract.label_layout != "iso":
        label_at = clock.to_instant(wall_time, zone)
        ambiguous = clock.is_ambiguous(wall_time, zone)
    else:
        label_at = labels.label_instant(label, wall_time, zone)
        ambiguous = (
            lit(False)
            if contract.zone_name == "UTC"
            else labels.label_is_ambiguous(label, wall_time, zone)
        )
    parsed = evaluate_once(
        cells, wall=labels.label_wall_time(label, contract.label_layout)
    )
    return evaluate_once(parsed, label_at=label_at, ambiguous=ambiguous).drop("wall")


def _build_label_lookup(contract: FeedContract, calendar: Calendar) -> DataFrame:
    """Map each unambiguous calendar label, in canonical format, to its interval end and month."""
    zone_name = "UTC" if contract.label_layout == "iso" else contract.zone_name
    zone = calendar.label_zone(zone_name)
    label_at = clock.add_seconds("interval_end", -contract.seconds_to_end)
    steps = evaluate_once(
        calendar.steps(contract.interval_minutes * 60),
        wall=clock.wall_time(label_at, zone),
    )
    if zone_name != "UTC":
        steps = steps.filter(~clock.is_ambiguous(col("wall"), zone))
    return steps.select(
        *calendar.zone_key,
        labels.format_label(col("wall"), contract.label_layout).alias("label_text"),
        col("interval_end").alias("expected_end"),
        col("first_day").alias("expected_first_day"),
    )


def _with_interval_end(
    cells: DataFrame, contract: FeedContract, calendar: Calendar
) -> DataFrame:
    """Add each line's ``interval_end`` and the ``first_day`` of its local month.

    All meters send the same few thousand labels a month, and a lookup is several times cheaper
    than parsing. Only non-canonical labels and labels outside the calendar are parsed.
    """
    label_lookup = calendar.for_lookup(_build_label_lookup(contract, calendar))
    lines = cells.join(label_lookup, calendar.key("label_text"), "left").withColumn(
        "unexpected", expr("if(expected_end IS NULL, label_text, NULL)")
    )
    parsed_end = clock.add_seconds("label_at", contract.seconds_to_end)
    return evaluate_once(
        with_label_timestamp(
            lines, contract, "unexpected", calendar.label_zone(contract.zone_name)
        ),
        interval_end=coalesce("expected_end", parsed_end),
        first_day=coalesce(
            "expected_first_day",
            trunc(clock.local_day(parsed_end, calendar.zone), "month"),
        ),
    )


def _with_opening_readings(lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Assign a register reading on a month boundary to the new month, unless the prior month is in the calendar."""
    in_calendar = left(col("first_day").cast("string"), lit(7)).isin(calendar.months)
    opening_month = trunc(
        clock.date_of(clock.wall_time("interval_end", calendar.zone)), "month"
    )
    return evaluate_once(
        lines, first_day=when(in_calendar, col("first_day")).otherwise(opening_month)
    )


def classify_lines(
    feed: DataFrame,
    contract: FeedContract,
    portfolios: DataFrame,
    calendar: Calendar,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Parse and validate every line of a batch or streaming feed according to its contract.

    Each line gets its meter, its interval end timestamp, that timestamp's billing month, and its
    energy in kWh. ``reason`` is null if the line maps onto the grid, and otherwise names the first
    failed check. A non-numeric value is not a failure: it is staged as null, and so can retract an
    earlier reading. For a cumulative register, the interval end is the label's timestamp and the
    kWh is the running total.

    Plant lines get their meter and ``cap_kwh`` from their portfolio-month. For rejected lines,
    ``cells`` maps the feed's column names to all the raw values. The ``passthrough`` columns are
    unchanged, and must include the line's time zone if the calendar has several.
    """
    names = (
        ["portfolio_id", *contract.columns] if contract.is_plant else contract.columns
    )
    raw_cols = [
        col(f"`{name}`").alias(f"cell_{index}") for index, name in enumerate(names)
    ]
    cells = map_from_arrays(
        lit(names),
        array(*[expr(f"string(cell_{index})") for index in range(len(names))]),
    )
    lines = _with_interval_end(
        select_raw_cells(feed, contract, *raw_cols, *passthrough), contract, calendar
    )
    if contract.is_cumulative:
        lines = _with_opening_readings(lines, calendar)
    lines = lines.join(calendar.bounds(), calendar.key("first_day"), "left")

    if contract.is_plant:
        plants = portfolios.select(
            *PORTFOLIO_MONTH_KEY,
            col("generator_meter").alias("meter_id"),
            nameplate_kwh().alias("cap_kwh"),
        )
        lines = LookupTable(plants, PORTFOLIO_MONTH_KEY).join(lines, "left")
    else:
        lines = lines.withColumn("cap_kwh", lit(None).cast("double"))

    on_grid = f"(unix_seconds(interval_end) - unix_seconds(month_start)) % {clock.HALF_HOUR_SECONDS} = 0"
    reason = f"""CASE
        WHEN interval_end IS NULL THEN 'unreadable_label'
        WHEN billing_month IS NULL THEN 'outside_months'
        WHEN ambiguous THEN 'ambiguous_time'
        WHEN unmetered THEN 'no_meter'
        WHEN NOT ({contract.is_subdivided or contract.is_cumulative} OR {on_grid}) THEN 'off_grid'
    END AS reason"""
    decimal_mark = None if contract.decimal_mark == "." else lit(contract.decimal_mark)
    kwh = contract.to_kwh(to_number(col("value_text"), decimal_mark))
    classified = lines.withColumns(
        {"kwh": kwh, "unmetered": is_blank("meter_id"), "cells": cells}
    ).selectExpr(
        *STAGED_COLUMNS,
        "cap_kwh",
        reason,
        "label_text",
        "value_text",
        "cells",
        *passthrough,
    )
    return classified.withColumn("cells", expr("if(reason IS NULL, NULL, cells)"))


def prune_raw_text(lines: DataFrame) -> DataFrame:
    """Null out raw text in ``classify_lines`` output unless the quarantine or a warning needs it."""
    is_rejected = isnotnull("reason")
    keep_conditions = {
        "label_text": is_rejected,
        "value_text": is_rejected | isnull("kwh"),
    }
    return lines.withColumns(
        {
            name: when(condition, col(name))
            for name, condition in keep_conditions.items()
        }
    )


def placed(lines: DataFrame) -> DataFrame:
    """Return the *staged* lines: ``classify_lines`` rows that map onto the grid, including duplicates."""
    return lines.filter("reason IS NULL").selectExpr(
        *STAGED_COLUMNS, "cap_kwh", *zone_columns(lines)
    )


def quarantined(lines: DataFrame) -> DataFrame:
    """Return the rejected lines, with their reason and the columns needed to reprocess them."""
    return lines.filter("reason IS NOT NULL").select(
        *QUARANTINE_COLUMNS, "received_at", "cells", *zone_columns(lines)
    )


def to_source_schema(quarantine: DataFrame, contract: FeedContract) -> DataFrame:
    """Convert a feed's ``quarantined`` lines back to the schema of its source table."""
    source_cols = [col("cells")[name].alias(name) for name in contract.columns]
    if contract.is_plant:
        source_cols.append(
            col("cells")["portfolio_id"].cast("long").alias("portfolio_id")
        )
    return quarantine.filter(col("feed") == contract.provider).select(
        "line_id", "file_name", "received_at", *source_cols
    )
