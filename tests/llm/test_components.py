"""Test connected components against a union-find reference implementation."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_components, table
from wattledger.llm.components import connected_components, find_local_roots

LINK_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})


@settings(deadline=None, database=None, derandomize=True)
@given(
    nodes=st.permutations(range(-5, 25)),
    edges=st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))),
)
def test_local_roots_match_union_find(nodes, edges):
    expected = reference_components(nodes, [(nodes[i], nodes[j]) for i, j in edges])
    roots = find_local_roots(np.array(nodes), *np.array(edges, int).reshape(-1, 2).T)
    assert roots.tolist() == [expected[node] for node in nodes]


def test_handles_chains_hubs_and_duplicate_edges(spark, split_early):
    edges = [
        *pairwise(range(20)),
        *pairwise(random.Random(0).sample(range(100, 130), 30)),
    ]
    edges += [(999, leaf) for leaf in range(200, 300)] + [
        (leaf, -1) for leaf in range(300, 400)
    ] * 2
    actual = connected_components(
        table(spark, [*edges, (5000, 5000)], LINK_SCHEMA)
    ).collect()
    assert sorted(actual) == sorted(
        reference_components({node for edge in edges for node in edge}, edges).items()
    )
