"""Similarity self-join of documents on the Jaccard similarity of their word n-grams, with Bayesian pruning.

Exact duplicates collapse into a single shingle set. Sets that collide in a MinHash band are candidates.
Their MinHash values are compared incrementally, and a pair is pruned as soon as the posterior
probability that it reaches the threshold falls below a tolerance; see Satuluri and Parthasarathy,
"Bayesian Locality Sensitive Hashing for Fast Similarity Search" (2012). Surviving pairs are not
materialized, since their number is quadratic in the size of a near-duplicate group. They only link sets into
connected components, whose shingles are then fetched once to verify every surviving pair exactly. Jaccard
distance is a metric, so in a large component the sets close to the consensus set are verified in bulk.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, struct

from wattledger.llm import minhash, tiles
from wattledger.llm.batches import text_bytes
from wattledger.llm.components import (
    group_into_nodes,
    connected_components,
    assign_classes,
)
from wattledger.llm.minhash import exact_jaccard
from wattledger.llm.rows import MAX_ID, ROW_KEY, with_row_key, sanitize_text
from wattledger.llm.scratch import stored
from wattledger.llm.tiles import Tile
from wattledger.session import written

_MAX_MINHASH_VALUES = 192
_VALUES_PER_STEP = 32
_PAIR_BATCH_SIZE = 2**15

# Prevents rounding error from accepting a set that lies just outside a core.
_EPSILON = 1e-9


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Find near duplicates and return ``doc_id``, ``class_id``, ``n_links`` and ``kept`` per input row.

    Two documents are linked if their sets of lowercased ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. There are no false positives. A pair exactly at the threshold is
    missed by LSH banding with probability below ``tolerance``, and by pruning about as rarely.
    ``n_links`` is the number of other directly linked rows, ``class_id`` is the smallest id in the
    connected component, and the row with that id is kept.

    A text with fewer words forms a single shingle; null or blank text is never linked. Null ids sort
    last, so ``class_id`` is null only if the class has no other id. Rows with a duplicate id are
    compared like any others, with the row hash as the tie-breaker for which is kept; identical
    rows are linked and get the same result. Long texts are not truncated, and empty input
    gives empty output.
    """
    classes = _classes(docs, threshold, shingle_words, tolerance)
    class_id = nullif(col("class_first.row_id"), lit(MAX_ID)).alias("class_id")
    return classes.select(
        "doc_id",
        class_id,
        "n_links",
        (col("place") == col("class_first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return the row that ``jaccard_join`` keeps for each class, unchanged. Identical rows are deduplicated."""
    kept_keys = (
        _classes(docs, threshold, shingle_words, tolerance)
        .filter("place = class_first")
        .select("place.*")
    )
    return (
        with_row_key(docs)
        .dropDuplicates(ROW_KEY)
        .join(kept_keys, ROW_KEY, "left_semi")
        .select("row.*")
    )


def posterior_tail_probability(
    threshold: float, num_matches: int, num_compared: int
) -> float:
    """Return the posterior probability that the similarity is at least ``threshold``, under a uniform prior.

    The posterior is a beta distribution, whose upper tail equals this binomial sum.
    """
    trials = num_compared + 1
    return sum(
        comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(num_matches + 1)
    )


def pruning_steps(
    num_hashes: int, threshold: float, tolerance: float
) -> list[tuple[slice, int]]:
    """Return each step's slice of MinHash values and the minimum cumulative matches a pair needs to pass it."""
    sizes = [
        min(_VALUES_PER_STEP, num_hashes - start)
        for start in range(0, num_hashes, _VALUES_PER_STEP)
    ]

    def min_matches(num_compared: int) -> int:
        passing = (
            m
            for m in range(num_compared)
            if posterior_tail_probability(threshold, m, num_compared) >= tolerance
        )
        return next(passing, num_compared)

    return [
        (slice(stop - size, stop), min_matches(stop))
        for size, stop in zip(sizes, accumulate(sizes), strict=True)
    ]


def survivors(
    steps: list[tuple[slice, int]], tile: Tile, pairs: np.ndarray
) -> np.ndarray:
    """Return a mask of the tile's ``pairs`` that pass all ``steps``. Each step skips pairs already pruned."""
    signatures = (
        text_bytes(tile.rows["signature"])[0]
        .view(np.uint16)
        .reshape(len(tile.rows), -1)
    )
    left = signatures[tile.left]
    right = signatures[tile.right]
    survivor_mask = np.zeros_like(pairs)
    candidates = np.flatnonzero(pairs)
    for start in range(0, len(candidates), _PAIR_BATCH_SIZE):
        left_idx, right_idx = np.divmod(
            candidates[start : start + _PAIR_BATCH_SIZE], pairs.shape[1]
        )
        match_counts = np.zeros(len(left_idx), np.int16)
        for hash_slice, min_matches in steps:
            match_counts += (
                left[left_idx, hash_slice] == right[right_idx, hash_slice]
            ).sum(1, dtype=np.int16)
            passed = match_counts >= min_matches
            left_idx = left_idx[passed]
            right_idx = right_idx[passed]
            match_counts = match_counts[passed]
        survivor_mask[left_idx, right_idx] = True
    return survivor_mask


@stored
def _classes(
    docs: DataFrame, threshold: float, shingle_words: int, tolerance: float
) -> DataFrame:
    """Return each row's ``doc_id``, row key (``place``), minimum class row key (``class_first``) and ``n_links``."""
    banding = minhash.tune_banding(threshold, tolerance, _MAX_MINHASH_VALUES)
    num_hashes = banding.bands * banding.rows
    steps = pruning_steps(num_hashes, threshold, tolerance)
    prune, (_, min_matches) = partial(survivors, steps), steps[-1]

    def has_enough_matches(left: Column, right: Column) -> Column:
        return minhash.signature_similarity(left, right) >= min_matches / num_hashes

    def is_in_core(shingles: Column, centre: Column) -> Column:
        return minhash.jaccard(shingles, centre) >= (1 + threshold) / 2 + _EPSILON

    def verify(tile: Tile, pairs: np.ndarray) -> np.ndarray:
        return exact_jaccard(tile, prune(tile, pairs)) >= threshold

    texts = with_row_key(docs).select(
        *ROW_KEY, "row.doc_id", sanitize_text("row.text").alias("text")
    )
    rows = written(
        minhash.compute_signatures(texts, shingle_words, banding, by_line=False)
    )
    rows = rows.withColumn("place", struct(*ROW_KEY))
    nodes = group_into_nodes(
        rows, "signature", first=F.min("place"), holder=F.min("row_hash")
    )

    signatures = nodes.select(
        "node", "digest", "copies", "signature", lit(1).alias("weight")
    )
    candidates = minhash.find_candidate_groups(nodes, banding).join(signatures, "node")
    candidate_edges = tiles.build_spanning_edges(
        candidates, "signature", has_enough_matches, prune
    )
    linked_nodes = nodes.join(
        connected_components(candidate_edges).withColumnRenamed("component", "group"),
        "node",
    )

    shingled = minhash.with_shingles(linked_nodes, texts, shingle_words, by_line=False)
    members = written(
        shingled.select("group", "node", "copies", "weight", "signature", "shingles")
    )
    links = written(
        tiles.count_links(
            members, tiles.GroupCore("shingles", minhash.consensus, is_in_core), verify
        )
    )
    return assign_classes(
        rows.select("doc_id", "place", "digest"),
        nodes,
        connected_components(links),
        links,
    )
