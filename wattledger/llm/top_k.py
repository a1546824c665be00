"""Exact top-k search by inner product, using the three-phase uniform threshold (TPUT) algorithm.

Dimensions are assigned round-robin to a few lists, so a score is the sum of one partial score per
list, and each list of each candidate block is scanned by a separate task. See Cao and Wang,
"Efficient Top-K Query Calculation in Distributed Networks" (2004).

1. Every list emits its top ``k`` entries. The k-th highest of their total scores is a safe cutoff.
2. The cutoff is sent to all lists. A total can only reach it if some partial score reaches
   ``cutoff / lists``, so each list emits only the entries that meet that uniform threshold.
3. Entries whose upper bound is below the cutoff are pruned, and the rest are scored exactly.

Partial scores can be negative, so a partial sum is not a lower bound, and the first phase also
computes exact totals. The number of queries grows with the data, so queries and their cutoffs are
sent to the lists in blocks.

A *wide* vector has a norm so large that its sums may overflow 64 bits. It is excluded from the
lists, and all its scores are computed with arbitrary-precision integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    struct,
    transform,
    when,
)

from wattledger.errors import ConfigurationError
from wattledger.llm.batches import to_list_array, to_padded_matrix, lengths_to_offsets
from wattledger.llm.scratch import stored
from wattledger.session import written

# For vectors with a squared norm below this limit, every score and partial sum fits in 64 bits.
_MAX_SQUARED_NORM = 2.0**60

# Scores of this magnitude or greater are clipped to this value and cannot be returned.
_OVERFLOW_SENTINEL = 2**63 - 2

_TILE_KEY = ["query_block", "row_block"]
_ENTRIES_SCHEMA = "query_id long, query_block int, row_block int, vec_ids array<long>, partials array<long>"
_PAIR_BATCH_SIZE = 2**12
_SCORE_BATCH_SIZE = 2**22


def quantize_vectors(vectors_df: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and the quantized ``vector``, ``floor(scale * x)``, computed and stored as doubles.

    Vectors that are null, or that have a null or non-finite element after scaling, are dropped.
    """
    scaled = transform("embedding", lambda value: value.cast("double") * scale)
    floored = transform(
        scaled, lambda x: when(F.abs(x) < 2**53, floor(x).cast("double")).otherwise(x)
    )
    return vectors_df.filter(forall(scaled, lambda x: F.abs(x) < math.inf)).select(
        "vec_id", floored.alias("vector")
    )


class _TileLayout(NamedTuple):
    k: int
    lists: int
    query_blocks: int
    row_blocks: int


@stored
def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    lists: int = 2,
    block_queries: int = 8192,
    block_rows: int = 16384,
) -> DataFrame:
    """Return the top ``k`` candidates per query, or all if there are fewer: ``query_id, rank, vec_id, score``.

    Both inputs must be in the format returned by ``quantize_vectors``. Ties go to the smaller id,
    and a candidate with the same id as the query is skipped. Shorter vectors are treated as
    zero-padded. Rows with a null id are ignored, and duplicate ids keep the minimum vector. If
    either input is empty, so is the result. Vectors may have any magnitude, but an error is raised
    if a score in the result overflows 64 bits.
    """
    if min(k, lists, block_queries, block_rows) < 1:
        raise ConfigurationError(
            "k, the number of lists and the block sizes must be 1 or more"
        )
    queries = written(
        _deduplicate_vectors(queries).withColumnRenamed("vec_id", "query_id")
    )
    # Among identical vectors only the first k can be returned, plus one in case the query is one of them.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = written(
        _deduplicate_vectors(candidates)
        .withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )
    layout = _TileLayout(
        k,
        lists,
        _count_blocks(queries, block_queries),
        _count_blocks(candidates, block_rows),
    )

    last_ranked = F.max(struct("rank", "score", "vec_id"))
    first_pass_by_query = _compute_top_k(queries, candidates, layout).groupBy(
        "query_id"
    )
    cutoffs_df = first_pass_by_query.agg(
        last_ranked["score"].alias("cutoff"), last_ranked["vec_id"].alias("cutoff_id")
    )
    top_k_df = _compute_top_k(
        written(queries.join(cutoffs_df, "query_id")), candidates, layout
    )
    overflow_error = raise_error(
        format_string(
            "the score of %d for %d does not fit 64 bits", "vec_id", "query_id"
        )
    )
    return top_k_df.withColumn(
        "score",
        when(F.abs("score") < _OVERFLOW_SENTINEL, col("score")).otherwise(
            overflow_error
        ),
    )


def _deduplicate_vectors(vectors_df: DataFrame) -> DataFrame:
    grouped_by_id = vectors_df.filter("vec_id IS NOT NULL").groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    return grouped_by_id.agg(F.min("vector").alias("vector")).withColumn(
        "wide", squared_norm >= _MAX_SQUARED_NORM
    )


def _count_blocks(df: DataFrame, block_size: int) -> int:
    return max(math.ceil(df.count() / block_size), 1)


def _compute_top_k(
    queries: DataFrame, candidates: DataFrame, layout: _TileLayout
) -> DataFrame:
    """Scan the lists, applying the queries' cutoffs if present, and rank the entries by exact score."""

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def hash_bucket(col_name: str, num_buckets: int) -> Column:
        return pmod(F.hash(col_name), lit(num_buckets))

    def assign_query_tiles(df: DataFrame) -> DataFrame:
        blocked_df = df.withColumn(
            "query_block", hash_bucket("query_id", layout.query_blocks)
        )
        return blocked_df.withColumn("row_block", explode_range(layout.row_blocks))

    def assign_candidate_tiles(df: DataFrame) -> DataFrame:
        blocked_df = df.withColumn(
            "row_block", hash_bucket("vec_id", layout.row_blocks)
        )
        return blocked_df.withColumn("query_block", explode_range(layout.query_blocks))

    def split_into_lists(df: DataFrame) -> DataFrame:
        subvector = F.filter(
            "vector", lambda _, dimension: dimension % layout.lists == col("list_no")
        )
        return (
            df.filter("NOT wide")
            .withColumn("list_no", explode_range(layout.lists))
            .withColumn("vector", subvector)
        )

    lists = assign_candidate_tiles(split_into_lists(candidates)).groupBy(
        *_TILE_KEY, "list_no"
    )
    query_groups = assign_query_tiles(split_into_lists(queries)).groupBy(
        *_TILE_KEY, "list_no"
    )
    entries_df = query_groups.cogroup(lists).applyInArrow(
        partial(_scan_partial_scores, layout), _ENTRIES_SCHEMA
    )

    gathered = (
        assign_query_tiles(queries)
        .unionByName(entries_df, allowMissingColumns=True)
        .groupBy(*_TILE_KEY)
    )
    scores_df = gathered.cogroup(
        assign_candidate_tiles(candidates).groupBy(*_TILE_KEY)
    ).applyInArrow(
        partial(_resolve_tile_scores, layout), "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= layout.k
    )


def _to_aligned_matrices(
    queries: pa.Table, candidates: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors of both tables as matrices, truncated to their common dimensions."""
    left, right = (
        to_padded_matrix(table["vector"].combine_chunks(), np.float64)
        for table in (queries, candidates)
    )
    width = min(left.shape[1], right.shape[1])
    return left[:, :width], right[:, :width]


def _min_required_score(
    queries: pa.Table, query_idx: np.ndarray, vec_ids: np.ndarray
) -> np.ndarray:
    """Return the minimum score a candidate needs to rank no lower than the entry that set the cutoff."""
    return queries["cutoff"].to_numpy()[query_idx] + (
        vec_ids > queries["cutoff_id"].to_numpy()[query_idx]
    )


def _scan_partial_scores(
    layout: _TileLayout, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Return one list's entries for each query. Tiles are large to reduce shuffling, so queries are scored in batches."""
    left, right = _to_aligned_matrices(queries, candidates)
    score_bound = (
        int(np.abs(left).max(initial=0))
        * int(np.abs(right).max(initial=0))
        * left.shape[1]
    )
    if score_bound >= 2**53:
        left, right = left.astype(np.int64), right.astype(np.int64)
    vec_ids = candidates["vec_id"].to_numpy()
    batch_size = _SCORE_BATCH_SIZE // (len(candidates) + 1) + 1
    batches = (
        slice(start, start + batch_size)
        for start in range(0, max(len(queries), 1), batch_size)
    )
    return pa.concat_tables(
        _select_top_entries(
            layout, queries[batch], vec_ids, (left[batch] @ right.T).astype(np.int64)
        )
        for batch in batches
    )


def _select_top_entries(
    layout: _TileLayout,
    queries: pa.Table,
    vec_ids: np.ndarray,
    partial_scores: np.ndarray,
) -> pa.Table:
    """Select each query's top ``k`` partial scores or, if it has a cutoff, all that meet the uniform threshold."""
    if "cutoff" in queries.column_names:
        thresholds = -(-queries["cutoff"].to_numpy() // layout.lists)
        query_idx, row_idx = np.nonzero(partial_scores >= thresholds[:, None])
        meets_threshold = partial_scores[query_idx, row_idx] >= -(
            -_min_required_score(queries, query_idx, vec_ids[row_idx]) // layout.lists
        )
        query_idx = query_idx[meets_threshold]
        row_idx = row_idx[meets_threshold]
    else:
        top_n = min(layout.k + 1, len(vec_ids))
        query_idx = np.repeat(np.arange(len(queries)), top_n)
        row_idx = (
            np.argpartition(partial_scores, -top_n, axis=1)[:, -top_n:].ravel()
            if top_n
            else query_idx
        )

    not_self_match = vec_ids[row_idx] != queries["query_id"].to_numpy()[query_idx]
    query_idx = query_idx[not_self_match]
    row_idx = row_idx[not_self_match]
    offsets = lengths_to_offsets(np.bincount(query_idx, minlength=len(queries)))
    entries = queries.select(["query_id", *_TILE_KEY]).append_column(
        "vec_ids", to_list_array(vec_ids[row_idx], offsets)
    )
    return entries.append_column(
        "partials", to_list_array(partial_scores[query_idx, row_idx], offsets)
    )


def _resolve_tile_scores(
    layout: _TileLayout, gathered: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Sum a tile's partial scores, compute exact scores for incomplete pairs that survive pruning, and keep the top ``k``."""
    queries = gathered.filter(gathered["vector"].is_valid()).sort_by("query_id")
    entries = gathered.filter(gathered["vector"].is_null())
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["query_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()

    entry_vec_ids, partial_scores = (
        entries[name].combine_chunks() for name in ("vec_ids", "partials")
    )
    query_idx = np.repeat(
        np.searchsorted(query_ids, entries["query_id"].to_numpy()),
        entry_vec_ids.value_lengths().to_numpy(),
    )
    pair_keys = query_idx * len(vec_ids) + np.searchsorted(
        vec_ids, entry_vec_ids.flatten().to_numpy()
    )
    pair_keys, pair_idx, list_counts = np.unique(
        pair_keys, return_inverse=True, return_counts=True
    )
    (query_idx, row_idx), scores = np.divmod(pair_keys, len(vec_ids)), np.zeros(
        len(pair_keys), np.int64
    )
    np.add.at(scores, pair_idx, partial_scores.flatten().to_numpy())

    keep_mask = np.ones(len(pair_keys), bool)
    if "cutoff" in queries.column_names:
        min_scores = _min_required_score(queries, query_idx, vec_ids[row_idx]).clip(
            -(2**62), 2**62
        )
        keep_mask = (
            scores + (layout.lists - list_counts) * ((min_scores - 1) // layout.lists)
            >= min_scores
        )

    left, right = _to_aligned_matrices(queries, candidates)
    unresolved_idx = np.flatnonzero(keep_mask & (list_counts < layout.lists))
    for start in range(0, len(unresolved_idx), _PAIR_BATCH_SIZE):
        batch = unresolved_idx[start : start + _PAIR_BATCH_SIZE]
        scores[batch] = np.einsum(
            "pd,pd->p",
            left[query_idx[batch]].astype(np.int64),
            right[row_idx[batch]].astype(np.int64),
        )

    scored_pairs = [
        (query_idx[keep_mask], row_idx[keep_mask], scores[keep_mask]),
        *_score_wide_vectors(queries, candidates, left, right, layout.k),
    ]
    query_idx, row_idx, scores = map(np.concatenate, zip(*scored_pairs, strict=True))
    top_idx = np.flatnonzero(query_ids[query_idx] != vec_ids[row_idx])
    if "cutoff" in queries.column_names:
        top_idx = top_idx[
            scores[top_idx]
            >= _min_required_score(
                queries, query_idx[top_idx], vec_ids[row_idx[top_idx]]
            )
        ]
    top_idx = top_idx[
        np.lexsort((row_idx[top_idx], -scores[top_idx], query_idx[top_idx]))
    ]
    top_idx = top_idx[
        np.arange(len(top_idx))
        - np.searchsorted(query_idx[top_idx], query_idx[top_idx])
        < layout.k
    ]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_idx]],
            "vec_id": vec_ids[row_idx[top_idx]],
            "score": scores[top_idx],
        }
    )


def _score_wide_vectors(
    queries: pa.Table, candidates: pa.Table, left: np.ndarray, right: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query, yield the tile's top pairs that involve a wide vector: query indices, row indices and scores."""
    is_wide_query = queries["wide"].to_numpy()
    wide_row_idx = np.flatnonzero(candidates["wide"].to_numpy())
    to_python_ints = np.frompyfunc(int, 1, 1)
    for query_idx in (
        range(len(queries)) if len(wide_row_idx) else np.flatnonzero(is_wide_query)
    ):
        row_idx = (
            np.arange(len(candidates)) if is_wide_query[query_idx] else wide_row_idx
        )
        scores = (to_python_ints(right[row_idx]) * to_python_ints(left[query_idx])).sum(
            axis=1, initial=0
        )
        scores = scores.clip(-_OVERFLOW_SENTINEL, _OVERFLOW_SENTINEL).astype(np.int64)
        top_idx = np.argsort(-scores, kind="stable")[: k + 1]
        yield np.full(len(top_idx), query_idx), row_idx[top_idx], scores[top_idx]
