"""Tests for constant-value run detection and gap filling, with hand-calculated expected values."""

from __future__ import annotations

import pytest

from tests.builders import Inputs, collect_sorted
from wattledger.errors import IntegrityError
from wattledger.operators import quality
from wattledger.operators.series import unpack_series
from wattledger.plans.run import AssessmentPipeline
from wattledger.policy import ReadingPolicy
from wattledger.session import require_empty

SLOTS_PER_WEEK = 336


def usual(slot: int) -> float:
    """Return the baseline load, which is nonlinear within a week and increases by 10 each week."""
    return (slot % SLOTS_PER_WEEK) ** 2 + 10 * (slot // SLOTS_PER_WEEK)


def missing_slots(start: int, length: int) -> dict[int, None]:
    return dict.fromkeys(range(start, start + length))


def constant_slots(start: int, length: int, kwh: float) -> dict[int, float]:
    return dict.fromkeys(range(start, start + length), kwh)


# Per-meter overrides of the baseline load, keyed by slot.
DEFECTS = {
    "clean": {},
    "gap of 2": missing_slots(100, 2),
    "gap of 3": missing_slots(100, 3),
    "gap of 12": missing_slots(100, 12),
    "gap of 13": missing_slots(100, 13),
    "blank next to absent": missing_slots(100, 2) | {102: ""},
    "at the edge": missing_slots(0, 1),
    "no profile": missing_slots(100, 3)
    | {101 + SLOTS_PER_WEEK * week: None for week in (1, 2, 3)},
    "next to a run": constant_slots(94, 6, 42)
    | missing_slots(100, 1)
    | missing_slots(97 + SLOTS_PER_WEEK, 3),
    "runs": constant_slots(10, 5, 7)
    | constant_slots(20, 6, 7)
    | constant_slots(30, 7, 7)
    | missing_slots(33, 1)
    | constant_slots(1432, 8, 0),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory) -> AssessmentPipeline:
    inputs = Inputs()
    inputs.portfolio(1, dict.fromkeys(DEFECTS, 10))
    for meter, defects in DEFECTS.items():
        inputs.load_month(
            meter, lambda slot, defects=defects: defects.get(slot, usual(slot))
        )
    return AssessmentPipeline(
        inputs.tables(spark, tmp_path_factory.mktemp("quality")), audited=True
    )


def of(df, meter: str):
    return df.filter(df.meter_id == meter)


def values(pipeline: AssessmentPipeline, meter: str) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted(
            unpack_series(of(pipeline.assessed, meter)), "interval_end", "kwh", "flag"
        )
    ]


@pytest.mark.parametrize(
    ("meter", "length", "decision", "refusal"),
    [
        ("gap of 2", 2, "interpolated", None),
        ("gap of 3", 3, "estimated", None),
        ("gap of 12", 12, "estimated", None),
        ("gap of 13", 13, "refused", "too_long"),
        ("blank next to absent", 3, "estimated", None),
        ("at the edge", 1, "estimated", None),
        ("no profile", 3, "refused", "no_profile"),
    ],
)
def test_assigns_one_fill_decision_per_gap(run, meter, length, decision, refusal):
    gaps_df = quality.list_gaps(of(run.assessed, meter))
    assert collect_sorted(gaps_df, "intervals", "decision", "refusal")[-1] == (
        length,
        decision,
        refusal,
    )


def test_short_gap_is_linearly_interpolated(run):
    step = (102**2 - 99**2) / 3
    assert values(run, "gap of 2")[100:102] == [
        (99**2 + step, "interpolated"),
        (99**2 + 2 * step, "interpolated"),
    ]


def test_longer_gap_is_estimated_from_mean_of_other_weeks(run):
    assert values(run, "gap of 3")[100:103] == [
        (slot**2 + 20, "estimated") for slot in (100, 101, 102)
    ]


def test_refused_gap_stays_entirely_null(run):
    assert values(run, "no profile")[100:103] == [(None, "suspect")] * 3


def test_frozen_reading_is_used_for_interpolation_but_not_estimation(run):
    repaired = values(run, "next to a run")
    assert repaired[99:101] == [(42, "suspect"), ((42 + 101**2) / 2, "interpolated")]
    assert repaired[97 + SLOTS_PER_WEEK] == (97**2 + 25, "estimated")


def test_constant_run_requires_six_measured_values(run):
    runs_df = quality.list_runs(of(run.assessed, "runs"))
    assert collect_sorted(runs_df, "intervals", "kwh", "kind") == [
        (6, 7, "frozen_reading"),
        (8, 0, "zero_run"),
    ]
    assert (
        values(run, "runs")[30:37]
        == [(7, "actual")] * 3 + [(7, "interpolated")] + [(7, "actual")] * 3
    )


def test_thresholds_are_configurable_via_reading_policy(run):
    strict_df = quality.flag_and_repair(
        run.configured,
        run.calendar,
        ReadingPolicy(interpolate_max=1, estimate_max=2, run_min=5),
    )
    gaps_df = quality.list_gaps(
        strict_df.filter("meter_id IN ('gap of 2', 'gap of 3')")
    )
    assert collect_sorted(gaps_df, "intervals", "decision") == [
        (2, "estimated"),
        (3, "refused"),
    ]
    assert collect_sorted(quality.list_runs(of(strict_df, "runs")), "intervals") == [
        (5,),
        (6,),
        (8,),
    ]


def test_completeness_distinguishes_missing_lines_from_blank_values(run):
    completeness_df = quality.measure_completeness(run.configured).drop("billing_month")
    assert collect_sorted(
        completeness_df.filter(
            "meter_id IN ('at the edge', 'blank next to absent', 'clean')"
        )
    ) == [
        ("at the edge", 1440, 1, 0, 1439, False, True, "warning"),
        ("blank next to absent", 1440, 2, 1, 1437, True, True, "warning"),
        ("clean", 1440, 0, 0, 1440, True, True, "info"),
    ]


def test_clean_meter_is_unchanged_and_passed_checks_are_recorded(run):
    assert values(run, "clean") == [(usual(slot), "actual") for slot in range(1440)]
    assert collect_sorted(
        run.meter_findings.filter("subject = 'clean'"), "check_name", "severity"
    ) == [
        (check, "info")
        for check in ("completeness", "gaps", "month_boundary", "value_runs")
    ]


def test_unreconciled_flag_counts_raise_integrity_error(run):
    unrepaired_df = quality.reconcile_intervals(of(run.configured, "gap of 2"))
    with pytest.raises(IntegrityError, match="gap of 2"):
        require_empty(
            quality.find_unreconciled_series(unrepaired_df, run.calendar),
            "flag counts do not add up",
        )
