"""Test the cell, label, clock, array and amount functions on hand-computed values. Invalid inputs are synthetic."""

from __future__ import annotations

import csv
import random
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from pyspark.sql.functions import array_repeat, col, lit

from tests.builders import at
from wattledger.functions import amounts, arrays, cells, clock, labels


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a single-column function on each of the given values."""

    def evaluate(function, values) -> list:
        df = spark.createDataFrame(pa.table({"x": list(values)}))
        return df.select(function(col("x")).alias("y")).toArrow()["y"].to_pylist()

    return evaluate


def test_to_number_parses_only_finite_decimals(apply):
    valid = {" 12.5 ": 12.5, "+.5": 0.5, "7.": 7.0, "-1E-2": -0.01}
    invalid = [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "12,5",
        "5d",
        "0x1p3",
        "5\n",
        ".",
        "1 2",
        "9" * 5000 + "x",
    ]
    assert apply(cells.to_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_to_number_rejects_point_when_decimal_separator_is_comma(apply):
    assert apply(
        lambda x: cells.to_number(x, lit(",")), ["12,5", "12.5", "12", "1.000,5"]
    ) == [12.5, None, 12, None]


def test_is_blank_matches_only_null_empty_or_spaces(apply):
    assert apply(cells.is_blank, [None, "", "  ", "\t", " a"]) == [
        True,
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("layout", "spellings", "unreadable"),
    [
        (
            "iso",
            [
                "2026-06-05T07:30:00Z",
                "2026-06-05T13:15:00+05:45",
                "2026-06-05T04:00:00-03:30",
                "2026-06-05T09:30:00",
            ],
            [
                "10:30",
                "2026-06-05 07:30:00",
                "2026-06-31T07:30:00Z",
                "2026-06-05T24:00:00Z",
                "2026-06-05T07:30Z",
            ],
        ),
        (
            "day_first",
            ["05/06/2026 09:30", "5/6/2026 9:30"],
            ["06/13/2026 09:30", "5/6/26 9:30", "5/6/2026 9:3"],
        ),
        (
            "year_first",
            ["2026-06-05 09:30", "2026-6-5 9:30"],
            ["2026-02-29 09:30", "2026-06-05 09:30 ", "junk", None],
        ),
    ],
)
def test_timestamp_labels_are_parsed_strictly(apply, layout, spellings, unreadable):
    def parse_timestamp(label):
        return labels.label_instant(
            label, labels.label_wall_time(label, layout), "Africa/Johannesburg"
        )

    assert set(apply(parse_timestamp, spellings)) == {at("2026-06-05 09:30")}
    assert set(apply(parse_timestamp, unreadable)) == {None}


@pytest.mark.parametrize(
    "zone", ["America/Denver", "Europe/London", "Australia/Lord_Howe", "Asia/Kathmandu"]
)
def test_is_ambiguous_flags_times_with_two_possible_utc_offsets(apply, zone):
    local_times = [
        datetime(2025, 1, 1, tzinfo=ZoneInfo(zone)) + timedelta(minutes=15 * n)
        for n in range(365 * 96)
    ]
    actual = apply(
        lambda x: clock.is_ambiguous(x, zone),
        [int(dt.replace(tzinfo=UTC).timestamp()) for dt in local_times],
    )
    assert actual == [
        dt.utcoffset() != dt.replace(fold=1).utcoffset() for dt in local_times
    ]


def test_interval_ending_at_midnight_belongs_to_previous_day(apply):
    ends = [at("2026-06-02 00:00"), at("2026-06-02 00:30")]
    assert apply(lambda x: clock.local_day(x, "Africa/Johannesburg"), ends) == [
        date(2026, 6, 1),
        date(2026, 6, 2),
    ]
    assert apply(lambda x: clock.slot_of_day(x, "Africa/Johannesburg"), ends) == [47, 0]


def test_overlay_spans_replaces_values_at_span_positions(apply):
    def mark_lengths(positions):
        spans = arrays.consecutive_runs(positions.cast("array<int>"))
        return arrays.overlay_spans(
            array_repeat(lit(0), 7),
            spans,
            lambda s: array_repeat(s["length"], s["length"]),
        )

    marked = apply(mark_lengths, [[], [0, 1, 3, 5, 6], [2, 3, 4]])
    assert marked == [[0] * 7, [2, 2, 0, 1, 0, 2, 2], [0, 0, 3, 3, 3, 0, 0]]


def test_least_or_null_propagates_null(apply):
    assert apply(lambda x: amounts.least_or_null(x, lit(5.0)), [3.0, 7.0, None]) == [
        3,
        5,
        None,
    ]


def test_to_invoice_rounds_half_to_even_despite_floating_point_error(apply):
    rounded = {
        0.125: 0.12,
        0.375: 0.38,
        1.015: 1.02,
        -0.125: -0.12,
        0.125 + 1e-12: 0.12,
        0.125001: 0.13,
        1e300: 1e300,
    }
    assert apply(amounts.to_invoice, rounded) == list(rounded.values())
