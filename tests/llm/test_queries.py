"""Tests for the deduplication queries with production settings, run on a directory of synthetic tables."""

from __future__ import annotations

import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    VECTOR_SCHEMA,
    replace_words,
    random_text,
    table,
)
from wattledger.llm import queries

ORIGINAL_TEXT = random_text(300, "original")
QUOTING_TEXT = " ".join(
    [
        random_text(200, "before"),
        *ORIGINAL_TEXT.split()[100:160],
        random_text(200, "after"),
    ]
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = [ORIGINAL_TEXT, replace_words(ORIGINAL_TEXT, 2, 0), QUOTING_TEXT, None]
    table(spark, list(enumerate(texts)), DOCUMENT_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    vectors = [[1.0, 0.0], [1.0, 0.3], [1.0, -0.4], None]
    table(spark, list(enumerate(vectors)), VECTOR_SCHEMA).write.parquet(
        f"{path}/embeddings.parquet"
    )
    return str(path)


def test_removes_duplicate_substrings(spark, folder):
    rows = sorted(queries.substring_dedup(spark, folder).collect())
    assert [row.removed_spans for row in rows] == [[], [(0, 300)], [(200, 260)], []]


def test_clusters_near_duplicate_documents(spark, folder):
    rows = sorted(queries.jaccard_classes(spark, folder).collect())
    assert rows == [(0, 0, 1, True), (1, 0, 1, False), (2, 2, 0, True), (3, 3, 0, True)]


def test_clusters_near_duplicate_vectors(spark, folder):
    rows = sorted(queries.embedding_duplicates(spark, folder).collect())
    assert rows == [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True), (3, 0, 3, True)]
