"""Tests for link counts in large near-duplicate clusters against a brute-force reference."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    documents,
    replace_words,
    random_text,
    shingles,
    similar_pairs,
    reference_components,
    table,
    make_vectors_df,
)
from wattledger.llm import minhash, tiles
from wattledger.llm.embedding_dedup import near_duplicate_vectors
from wattledger.llm.jaccard import jaccard_join


@pytest.fixture
def spared(monkeypatch) -> list[int]:
    """Record, for each tiling call, how many members skip pairwise comparison with each other."""
    counts, original_in_tiles = [], tiles._in_tiles

    def in_tiles_spy(members, compare):
        counts.append(members.filter("settled").count())
        return original_in_tiles(members, compare)

    monkeypatch.setattr(tiles, "_in_tiles", in_tiles_spy)
    return counts


def classes_and_links(num_nodes: int, pairs: list) -> list[tuple[int, int, int]]:
    roots = reference_components(range(num_nodes), pairs)
    degrees = Counter(node for pair in pairs for node in pair)
    return [(node, roots[node], degrees[node]) for node in range(num_nodes)]


def test_skips_comparisons_for_highly_similar_texts_and_matches_brute_force(
    spark, split_early, spared
):
    original = random_text(300, "original")
    near_duplicates = [replace_words(original, 3, seed) for seed in range(50)]
    texts = [
        *near_duplicates,
        *near_duplicates[:5],
        *[replace_words(original, 4 + seed % 5, -seed) for seed in range(1, 21)],
    ]
    result_df = jaccard_join(documents(spark, list(enumerate(texts)))).select(
        "doc_id", "class_id", "n_links"
    )
    assert sorted(result_df.collect()) == classes_and_links(
        len(texts), similar_pairs([shingles(text) for text in texts])
    )
    assert spared[-1] >= len(near_duplicates)


def test_skips_comparisons_for_highly_similar_vectors_and_matches_brute_force(
    spark, split_early, spared
):
    rng = np.random.default_rng(0)
    noise = np.array([0.06] * 50 + [0.2, 0.25, 0.3, 0.35] * 5)
    matrix = rng.normal(size=32) + noise[:, None] * rng.normal(size=(len(noise), 32))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    pairs = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)).tolist()
    scales = rng.choice([1e-200, 1.0, 1e200], size=(len(noise), 1))
    result_df = near_duplicate_vectors(
        make_vectors_df(spark, list(enumerate((matrix * scales).tolist())))
    )
    assert sorted(
        result_df.select("vec_id", "component_id", "n_links").collect()
    ) == classes_and_links(len(noise), pairs)
    assert spared[-1] >= 50


def test_consensus_requires_strict_majority(spark):
    rows = [
        ([[1, 2], [2, 3], [3, 2, 4]],),
        ([[1, 2], [2, 3]],),
        ([[1], [2]],),
        ([[7, 5]],),
    ]
    sets_df = table(spark, rows, pa.schema({"sets": pa.list_(pa.list_(pa.int64()))}))
    assert [
        row[0] for row in sets_df.select(minhash.consensus(col("sets"))).collect()
    ] == [[2, 3], [2], [], [5, 7]]
