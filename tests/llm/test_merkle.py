"""Tests for the Merkle manifest against a pure-Python reference. All rows, including corrupted ones, are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    with_conflicting_columns,
    random_text,
    has_python_operator,
    table,
)
from tests.llm.trees import digest, reference_entries, folded, reference_leaf_hash
from wattledger.errors import ConfigurationError
from wattledger.llm import merkle
from wattledger.llm.merkle import Manifest

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
        "text": pa.string(),
    }
)

# The last two sources sort in opposite orders in UTF-8 and UTF-16.
SOURCE_SIZES = {
    None: 2,
    "": 1,
    "+": 3,
    "Web": 4,
    "books": 10,
    "web": 82,
    "～": 9,
    "😀": 1,
}

EDGE_CASE_ROWS = [
    *[
        (7 * n - 20, source, "en", n, f"text {n}")
        for source, size in SOURCE_SIZES.items()
        for n in range(size)
    ],
    (None, "odd", None, None, None),
    (1, "odd", "", 0, ""),
    (1, "odd", "-", -1, "-"),
    (2, "odd", "fr", 5, random_text(50_000, "long")),
    *[(3, "odd", "de", 4, "süß\n")] * 30,
]


def make_dataset(spark, rows):
    conflicting_columns = {
        name: lit("extra")
        for name in ("tree", "place", "leaf", "root", "proof", "block")
    }
    return with_conflicting_columns(table(spark, rows, SCHEMA)).withColumns(
        conflicting_columns
    )


@pytest.mark.parametrize(
    ("fanout", "block_nodes"), [(3, 1000), (3, 10), (2, 20), (5, 1)]
)
def test_entries_match_reference_for_any_block_size(
    spark, monkeypatch, fanout, block_nodes
):
    monkeypatch.setattr(merkle, "BLOCK_NODES", block_nodes)
    manifest = Manifest(make_dataset(spark, EDGE_CASE_ROWS), fanout=fanout)
    expected = reference_entries(EDGE_CASE_ROWS, fanout)
    assert manifest.entries().orderBy("source", "position").collect() == expected
    assert manifest.root == expected[0][5]


def test_single_row_root_equals_leaf_hash(spark):
    docs = make_dataset(spark, [(12, "é", None, 0, "")])
    leaf = digest("2:12", "2:é", "-", "1:0", "0:")
    result_df = Manifest(docs).verify(docs)
    assert result_df.collect() == [(12, "é", 0, leaf, leaf, leaf, [], leaf, True)]
    assert not has_python_operator(result_df)


def test_detects_changed_missing_and_added_rows(spark, split_early):
    rows = [
        *[(n, "web", "en", 1, f"line\n{n}") for n in range(10, 30)],
        *[row for row in EDGE_CASE_ROWS if row[1] == "odd"],
    ]
    changed = (10, "web", "en", 1, "line10")
    moved = (11, "odd", "en", 1, "line\n11")
    corrupted_rows = [changed, moved, *rows[3:], (99, "web", "en", 1, "new")]
    results = (
        Manifest(make_dataset(spark, rows))
        .verify(make_dataset(spark, corrupted_rows))
        .collect()
    )

    proofs = {entry[0]: entry[-1] for entry in reference_entries(rows)}
    assert len(results) == len(rows) + 1
    assert {row.doc_id: row.folded_root for row in results if not row.verified} == {
        10: folded(reference_leaf_hash(changed), proofs[10]),
        11: folded(reference_leaf_hash(moved), proofs[11]),
        12: None,
        99: None,
    }


def test_empty_table_has_no_root(spark):
    manifest = Manifest(make_dataset(spark, []))
    assert manifest.root is None
    assert manifest.verify(make_dataset(spark, [])).collect() == []


def test_rejects_fanout_of_one(spark):
    with pytest.raises(ConfigurationError):
        Manifest(make_dataset(spark, []), fanout=1)
