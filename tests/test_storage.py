"""Tests for output tables, append-only ledgers, intermediate tables and the shared directory."""

from __future__ import annotations

import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.builders import at, collect_sorted
from wattledger.errors import ConfigurationError
from wattledger.session import (
    run_concurrently,
    get_shared_dir,
    locked_cached_property,
    temporary_work,
    written,
)
from wattledger.sources import files
from wattledger.sources.sinks import OutputFolder

SCHEMA = "day string, id int, arrival int, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    texts = [
        ' a, "b" ',
        "Süd|☀",
        "",
        None,
        "two\nlines",
        "cr\r\nlf",
        "back\\slash\\",
        "#",
        "null",
        '"',
    ]
    values = [
        ("2026-06", text, 0.1 + index / 3, at("2026-06-01 00:30:00.000001"))
        for index, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        values, "billing_month string, site string, kwh double, at timestamp"
    )
    assert collect_sorted(
        OutputFolder(spark, str(tmp_path), "csv").write_months("t", df, ["2026-06"])
    ) == collect_sorted(df)


def test_append_new_inserts_new_keys_and_keeps_existing_rows(spark, tmp_path, rows):
    output = OutputFolder(spark, str(tmp_path))
    output.append_new("ledger", rows(("mon", 1, 1, "issued")), ["id"])
    ledger = output.append_new(
        "ledger", rows(("mon", 1, 2, "rewritten"), ("mon", 2, 2, "new")), ["id"]
    )
    assert collect_sorted(ledger, "id", "value") == [(1, "issued"), (2, "new")]


def mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock(
        **{
            "conf.get.return_value": checkpoint_dir,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    return session


def test_shared_dir_is_required_outside_local_mode():
    assert get_shared_dir(mock_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    assert Path(get_shared_dir(mock_session("local[2]", None))).is_dir()
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session("yarn", None))


def test_temporary_work_deletes_only_its_own_tables(spark):
    outer_df = written(spark.range(3))
    with temporary_work(spark):
        (temp_file,) = run_concurrently(
            spark, lambda: written(spark.range(3)).inputFiles()[0]
        )
        assert files.exists(spark, temp_file)
    assert not files.exists(spark, temp_file)
    assert outer_df.count() == 3


def test_locked_cached_property_computes_once_and_does_not_cache_failures(spark):
    class FakePipeline:
        outcomes = Mock(side_effect=[OSError, "done"])

        @locked_cached_property
        def stage(self):
            time.sleep(0.2)
            return self.outcomes()

    pipeline = FakePipeline()
    with pytest.raises(OSError):
        run_concurrently(spark, lambda: pipeline.stage)
    assert run_concurrently(spark, *[lambda: pipeline.stage] * 3) == ["done"] * 3
