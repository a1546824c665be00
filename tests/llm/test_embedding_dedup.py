"""Test sorted-projection embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np

from tests.llm.corpus import reference_components, make_vectors_df
from wattledger.llm.embedding_dedup import near_duplicate_vectors, passes_needed


def vector_at_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return 3 * (
        cosine * unit
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    )


def test_components_and_degrees_match_brute_force(spark, split_early):
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(1200, 32)))
    vectors += [
        vector_at_cosine(vectors[i], 0.9501 if i % 2 else 0.9499, rng)
        for i in range(1, 200)
    ]
    vectors += [vector_at_cosine(vectors[0], 0.975, rng) for _ in range(120)] + [
        vectors[300]
    ] * 60
    for _ in range(10):
        vectors.append(vector_at_cosine(vectors[-1], 0.96, rng))
    unit_vectors = np.array([vector / np.linalg.norm(vector) for vector in vectors])
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    ids = rng.permutation(len(vectors)).tolist()
    components = reference_components(
        ids, [(ids[i], ids[j]) for i, j in np.argwhere(adjacency)]
    )

    vectors_df = make_vectors_df(
        spark,
        [
            (vec_id, vector.tolist())
            for vec_id, vector in zip(ids, vectors, strict=True)
        ],
    )
    expected = [
        (vec_id, degree, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(1).tolist())
    ]
    assert sorted(near_duplicate_vectors(vectors_df, window=32).collect()) == sorted(
        expected
    )


def test_finds_near_duplicates_in_dense_cluster(spark):
    rng = np.random.default_rng(1)
    centroid = rng.normal(size=64)
    vectors = [vector_at_cosine(centroid, math.sqrt(0.88), rng) for _ in range(1500)]
    vectors += [
        vector_at_cosine(vector, 0.955, rng) for vector in vectors[:500]
    ] + list(rng.normal(size=(4000, 64)))
    unit_vectors = np.array([vector / np.linalg.norm(vector) for vector in vectors])
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_components(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )

    vectors_df = make_vectors_df(
        spark, [(vec_id, vector.tolist()) for vec_id, vector in enumerate(vectors)]
    )
    expected = [
        (vec_id, degree, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in enumerate(adjacency.sum(1).tolist())
    ]
    assert sorted(near_duplicate_vectors(vectors_df, window=4).collect()) == expected


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
        (22, [1.0, 2.0, 0.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22]]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    actual = near_duplicate_vectors(make_vectors_df(spark, rows)).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_components(spark):
    assert near_duplicate_vectors(make_vectors_df(spark, [])).collect() == []


def test_pass_count_increases_with_row_count():
    pass_counts = [
        passes_needed(row_count, 0.95, 128, 1e-4)
        for row_count in (0, 10**4, 10**6, 10**9)
    ]
    assert pass_counts == sorted(set(pass_counts)) and pass_counts[-1] < 150
