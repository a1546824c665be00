"""Test the n-gram Jaccard join against brute-force comparison, and check the statistics used for pruning."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    replace_words,
    random_text,
    shingles,
    similar_pairs,
    reference_components,
)
from wattledger.errors import ConfigurationError
from wattledger.llm import jaccard
from wattledger.llm.batches import to_binary_array
from wattledger.llm.minhash import tune_banding
from wattledger.llm.tiles import Tile
from wattledger.llm.words import Shingles

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "a",
    "A",
    "é",
    "É",
    "\x00",
    " ",
    "eightlet",
]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
    ),
    st.booleans(),
)
def test_shingle_hashes_match_iff_words_match(texts, by_line):
    segments = [
        (i, segment)
        for i, text in enumerate(texts)
        for segment in (text.split("\n") if by_line else [text])
    ]
    expected = [
        (i, shingles(segment, 3)) for i, segment in segments if shingles(segment)
    ]
    actual = Shingles(pa.array(texts), 3, by_line)
    hash_sets = [
        set(actual.hashes[start:stop].tolist())
        for start, stop in pairwise(actual.offsets)
    ]
    assert actual.owners.tolist() == [i for i, _ in expected]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for _, a in expected for _, b in expected
    ]
    assert (
        len(to_binary_array(actual.digests())),
        len(to_binary_array(actual.signatures(4))),
    ) == (len(expected),) * 2


def test_minhash_match_counts_have_binomial_mean_and_variance():
    word_lists = [random_text(104, seed).split() for seed in range(1000)]
    texts = [" ".join(words[:length]) for words in word_lists for length in (104, 84)]
    signatures = Shingles(pa.array(texts), 5, by_line=False).signatures(175)
    match_counts = (signatures[::2] == signatures[1::2]).sum(1)
    assert match_counts.mean() == pytest.approx(175 * 0.8, rel=0.01)
    assert match_counts.var() == pytest.approx(175 * 0.8 * 0.2, rel=0.15)


def test_banding_meets_target_recall():
    for threshold, max_miss_rate in (
        (0.8, 1e-3),
        (0.8, 1e-6),
        (0.5, 1e-2),
        (1.0, 1e-6),
    ):
        bands, rows_per_band = tune_banding(threshold, max_miss_rate, 128)
        assert (
            bands * rows_per_band <= 128
            and (1 - threshold**rows_per_band) ** bands <= max_miss_rate
        )
    with pytest.raises(ConfigurationError):
        tune_banding(0.01, 1e-6, 128)


def test_posterior_tail_probability_matches_beta_distribution():
    similarities = (np.arange(100_000) + 0.5) / 100_000
    density = similarities**20 * (1 - similarities) ** 12
    assert jaccard.posterior_tail_probability(0.8, 20, 32) == pytest.approx(
        density[80_000:].sum() / density.sum(), rel=1e-4
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_borderline_pairs():
    words = random_text(204, 0).split()
    signatures = Shingles(
        pa.array([" ".join(words[:n]) for n in (204, 164, 150, 60)]), 5, False
    ).signatures(175)
    tile = Tile(
        pa.record_batch({"signature": to_binary_array(signatures)}),
        slice(0, 1),
        slice(1, 4),
    )
    candidate_mask = jaccard.survivors(
        jaccard.pruning_steps(175, 0.8, 1e-6), tile, np.ones((1, 3), bool)
    )
    assert candidate_mask.tolist() == [[True, True, False]]


def test_join_matches_brute_force(spark, split_early):
    chain_words = random_text(400, "chain").split()
    boundary_words = random_text(104, "edge").split()
    long_text = random_text(60_000, "long")
    texts = [replace_words(random_text(200, "hot"), i % 5, i) for i in range(150)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 15)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
    ]
    texts += [
        f"{random_text(20, 'common')}\n{random_text(seed % 9, seed)}"
        for seed in range(60)
    ]
    texts += [random_text(50, seed) for seed in range(100, 130)]
    texts += [
        long_text,
        replace_words(long_text, 500, 0),
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "words two",
    ]
    ids = [(i * 37) % 499 - 100 for i in range(len(texts))]
    edges = [
        (ids[i], ids[j]) for i, j in similar_pairs([shingles(text) for text in texts])
    ]
    components = reference_components(ids, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)

    actual = jaccard.jaccard_join(
        documents(spark, list(zip(ids, texts, strict=True)))
    ).collect()
    assert sorted(actual) == sorted(
        (doc_id, components[doc_id], degrees[doc_id], components[doc_id] == doc_id)
        for doc_id in ids
    )


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    a, b, c, d = (random_text(200, seed) for seed in "abcd")
    rows = [
        (1, a),
        (1, a),
        (None, a),
        (1, b),
        (None, c),
        (None, replace_words(c, 1, 0)),
        (3, d),
        (2, d),
        (4, None),
        (5, None),
    ]
    docs = documents(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    row_counts = Counter(
        (row.doc_id, row.text if row.doc_id else "either")
        for row in deduplicated_df.collect()
    )
    assert row_counts == Counter(
        [(1, a), (1, b), (None, "either"), (2, d), (4, None), (5, None)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert jaccard.jaccard_join(documents(spark, [])).collect() == []
