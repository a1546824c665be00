"""Tests for threshold-based top-k search against brute-force scoring of all pairs."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from tests.llm.corpus import make_vectors_df
from wattledger.llm import queries
from wattledger.llm.top_k import quantize_vectors, top_k


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(64 * value) for value in vector] for vec_id, vector in rows
    }
    results = []
    for query_id in (vec_id for vec_id in quantized if vec_id % 5 == 0):
        candidate_ids = (vec_id for vec_id in quantized if vec_id != query_id)
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(quantized[query_id], quantized[vec_id])),
                vec_id,
            )
            for vec_id in candidate_ids
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def run_top_k(spark, rows: list[tuple], k: int, **options) -> list:
    candidates = quantize_vectors(make_vectors_df(spark, rows))
    return sorted(
        top_k(candidates.filter("vec_id % 5 = 0"), candidates, k, **options).collect()
    )


@pytest.mark.parametrize("lists", [2, 3])
def test_matches_brute_force_with_ties_negative_scores_and_duplicates(spark, lists):
    rng = np.random.default_rng(lists)
    vectors = [
        *rng.normal(size=(200, 7)),
        *rng.integers(-1, 2, (150, 7)) / 64,
        *np.ones((100, 7)),
    ]
    vectors += [
        *np.zeros((20, 7)),
        *rng.normal(size=(20, 2)),
        *np.zeros((10, 0)),
        *rng.normal(0, 2e6, (10, 7)),
    ]
    rows = [
        (int(vec_id) - 50, vector.tolist())
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    assert run_top_k(
        spark, rows, 6, lists=lists, block_queries=40, block_rows=100
    ) == brute_force_top_k(rows, 6)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, -0.01]),
        (1, [-1.0, 2.0]),
        (1, [-1.0, 2.0]),
        (2, [0.5, 0.5]),
    ]
    invalid_rows = [
        (5, None),
        (10, [1.0, None]),
        (15, [math.nan, 1.0]),
        (3, [math.inf]),
        (None, [1.0, 1.0]),
    ]
    assert run_top_k(spark, valid_rows + invalid_rows, 20, block_rows=1) == [
        (0, 1, 2, 2016),
        (0, 2, 1, -4224),
    ]
    assert run_top_k(spark, [], 20) == []


def test_scores_large_magnitude_vectors_exactly(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [2e7, 0.0]), (20, [2e7, 1.0])]
    assert len(brute_force_top_k(rows, 20)) == 6
    assert run_top_k(spark, rows, 20) == brute_force_top_k(rows, 20)


def test_overflow_raises_only_for_returned_scores(spark):
    rows = [(0, [1.0, 1.0, 1.0]), (1, [1e30, 3.0, -1e30]), (2, [1.0]), (3, [-1e30])]
    assert run_top_k(spark, rows, 2) == [(0, 1, 1, 3 * 4096), (0, 2, 2, 4096)]
    with pytest.raises(SparkRuntimeException, match="score of 3 for 0"):
        run_top_k(spark, rows, 3)


def test_sample_embeddings_match_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'")
        expected = conn.execute(queries.NEAREST_VECTORS_SQL).fetchall()
    assert expected and sorted(
        queries.nearest_vectors(spark, data_dir).collect()
    ) == sorted(expected)
