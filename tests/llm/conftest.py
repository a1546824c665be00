"""Fixtures for the corpus tests."""

from __future__ import annotations

import pytest

from wattledger.llm import rows, tiles


@pytest.fixture
def split_early(monkeypatch, settings):
    """Force large-table code paths on small inputs: salted keys, no prefilter, multiple blocks, tiles spanning batches."""
    monkeypatch.setattr(rows, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(rows, "MAX_SIEVE_KEYS", 0)
    monkeypatch.setattr(tiles, "BLOCK_WEIGHT", 16)
    monkeypatch.setattr(tiles, "CROWD_BLOCKS", 1)
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "25",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
