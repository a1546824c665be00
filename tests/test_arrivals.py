"""Test that files in a landing folder are applied in arrival order. All files are synthetic."""

from __future__ import annotations

import os
import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import RECEIVED_AT, collect_sorted
from tests.test_landing import write
from wattledger.cli import main
from wattledger.sources.contracts import ENERGY_CONTRACT, contracts_to_df
from wattledger.streaming.landing import LandingWatcher


def land(path: Path, day_offset: int, *lines: str) -> None:
    mtime = (RECEIVED_AT + timedelta(days=day_offset)).timestamp()
    os.utime(write(path, *lines), (mtime, mtime))


def reading(kwh: int) -> list[str]:
    return [
        ",".join(ENERGY_CONTRACT.columns),
        f"M,2026-06-01T08:00:00Z,{kwh}",
        "M,never,1",
    ]


def copy_folder(folder: Path) -> Path:
    return shutil.copytree(
        folder, folder.parent / "deeper" / "a copy", copy_function=shutil.copyfile
    )


def test_watcher_resumes_from_copied_folder_after_mid_batch_failure(
    spark, tmp_path, monkeypatch
):
    def create_watcher() -> LandingWatcher:
        return LandingWatcher(
            contracts_to_df(spark, [ENERGY_CONTRACT]), f"{tmp_path}/state"
        )

    folder = tmp_path / "landing"
    land(folder / "energy_z.csv", 0, *reading(5))
    land(folder / "a+b c/notes.txt", 40, "for the desk")
    create_watcher().watch(str(folder))

    land(folder / "energy_m.csv", 1, *reading(6))
    land(folder / "a+b c/energy_empty.csv", 2)
    failing_watcher = create_watcher()
    monkeypatch.setattr(failing_watcher.manifest, "upsert", lambda rows: 1 / 0)
    with pytest.raises(StreamingQueryException):
        failing_watcher.watch(str(folder))

    copied_folder = copy_folder(folder)
    land(copied_folder / "energy_a.csv", 3, *reading(5))
    resumed = create_watcher()
    resumed.watch(str(copied_folder))
    columns = (
        "arrived_at",
        "file_name",
        "status",
        "size_bytes",
        "data_rows",
        "resent",
        "current_kwh",
    )
    size = len("\r\n".join(reading(5)))
    assert [
        ((arrived - RECEIVED_AT).days, *rest)
        for arrived, *rest in collect_sorted(resumed.result(), *columns)
    ] == [
        (0, "energy_z.csv", "ok", size, 2, False, 0),
        (1, "energy_m.csv", "ok", size, 2, False, 6),
        (2, "energy_empty.csv", "empty", 0, None, False, 0),
        (3, "energy_a.csv", "ok", size, 2, True, 0),
        (40, "notes.txt", "unmatched", 12, None, False, 0),
    ]
    assert collect_sorted(resumed.rejected_files.read(), "body") == [
        ("",),
        ("for the desk",),
    ]
    assert collect_sorted(resumed.rejected_lines.read(), "line") == [("M,never,1",)] * 2


@pytest.mark.parametrize("files", [0, 2])
def test_one_file_option_requires_exactly_one_file(spark, tmp_path, caplog, files):
    (tmp_path / "landing").mkdir()
    for day in range(files):
        land(tmp_path / f"landing/energy_{day}.csv", day)
    assert (
        main(
            [
                "watch",
                "--data",
                f"{tmp_path}/landing",
                "--out",
                f"{tmp_path}/state",
                "--one-file",
            ]
        )
        == 2
    )
    assert f"energy: {files} files match" in caplog.text
