"""Test every job that has a SQL equivalent on a small fleet of edge cases."""

from __future__ import annotations

import pytest

from tests.awkward import build_edge_case_fleet
from tests.expected import SqlOracle
from tests.jobs import run_selected_jobs


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return build_edge_case_fleet().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def expected(data_dir) -> SqlOracle:
    return SqlOracle(data_dir)


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    yield from run_selected_jobs(request, spark, data_dir)


@pytest.mark.parametrize(
    ("relation", "column", "outcomes"),
    [
        (
            "quarantine_lines",
            "reason",
            {"unreadable_label", "outside_months", "no_meter", "off_grid"},
        ),
        ("gap_decisions", "decision", {"interpolated", "estimated", "refused"}),
        (
            "register_to_intervals",
            "kind",
            {"regular", "irregular", "rollover", "reset"},
        ),
        (
            "upload_manifest",
            "status",
            {"ok", "unmatched", "ambiguous", "empty", "missing_column"},
        ),
        (
            "normalize_uploads",
            "outcome",
            {"ok", "malformed", "unreadable_label", "ambiguous_time", "no_meter"},
        ),
        (
            "document_verdicts",
            "verdict",
            {
                "ok",
                "json",
                "month",
                "timezone",
                "generator",
                "sites",
                "periods",
                "rates",
            },
        ),
    ],
)
def test_fleet_covers_every_outcome(expected, relation, column, outcomes):
    assert set(expected[relation][column].to_pylist()) == outcomes
