"""Deduplicate text across documents using paragraph-level MinHash LSH.

Candidate paragraphs with colliding bands are verified by exact Jaccard similarity and clustered into
connected components. Each cluster's paragraphs are kept in the earliest document and removed from the
rest. This misses passages quoted inside longer, otherwise dissimilar paragraphs, so the remaining text
is then checked for exact word-for-word matches.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    inline,
    lit,
    size,
    when,
)

from wattledger.llm import minhash, tiles
from wattledger.llm.components import (
    group_into_nodes,
    connected_components,
    with_component_min,
)
from wattledger.llm.minhash import exact_jaccard
from wattledger.llm.passages import find_duplicate_windows
from wattledger.llm.rows import (
    ROW_KEY,
    skew_join_with_counts,
    with_row_key,
    select_keyed_texts,
    replace_row_text,
)
from wattledger.llm.scratch import stored
from wattledger.llm.spans import SPANS_SCHEMA, merge_spans, remove_spans
from wattledger.llm.tiles import Tile
from wattledger.operators.scaling import evaluate_once
from wattledger.session import written

_MAX_VALUES = 64


def remove_duplicate_spans(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss: float = 1e-3,
) -> DataFrame:
    """Remove spans of ``text`` that also occur in a document with a smaller id, and report the removed spans.

    Each line is a paragraph. Two paragraphs match if their sets of ``shingle_words``-word shingles
    have a Jaccard similarity of at least ``threshold``. The bands are tuned for a false negative rate
    of at most ``miss`` for pairs exactly at the threshold. Duplicate paragraphs are removed only if,
    alone or consecutively, they total at least ``min_words``, so common short lines are kept. Text
    that repeats only within one document is also kept. Any other sequence of ``min_words`` words is
    removed if it occurs in an earlier document, as determined by a 64-bit hash. Matching ignores case
    and whitespace differences, and long texts are not truncated.

    All rows are returned, with ``removed_spans`` (zero-based word offsets, ``stop`` exclusive) and their
    total length as ``removed_words``. Rows with nothing removed, including null and empty texts, are
    unchanged; otherwise ``n_chars`` is recomputed if present. Rows with the same id count as one
    document, and rows with a null id count as the last. Empty input returns an empty result.
    """
    removed_words = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    annotated_row = (
        col("row")
        .withField("removed_words", removed_words)
        .withField("removed_spans", col("spans"))
    )
    return (
        _strip_duplicate_spans(docs, min_words, threshold, shingle_words, miss)
        .select(annotated_row.alias("row"))
        .select("row.*")
    )


def deduplicate_substrings(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss: float = 1e-3,
) -> DataFrame:
    """Like ``remove_duplicate_spans``, but drop rows that had every word removed and keep the input schema."""
    stripped_df = _strip_duplicate_spans(
        docs, min_words, threshold, shingle_words, miss
    )
    return stripped_df.filter("size(spans) = 0 OR row.text != ''").select("row.*")


def _strip_duplicate_spans(
    docs: DataFrame, min_words: int, threshold: float, shingle_words: int, miss: float
) -> DataFrame:
    """Return each ``row`` as a struct with duplicate text removed, and the removed ``spans`` as a separate column."""
    duplicate_spans = _repeated_spans(
        select_keyed_texts(docs), min_words, threshold, shingle_words, miss
    )
    spans = coalesce("spans", array().cast(SPANS_SCHEMA))
    joined_df = (
        with_row_key(docs)
        .join(duplicate_spans.hint("shuffle_hash"), ROW_KEY, "left")
        .withColumn("spans", spans)
    )
    stripped_df = evaluate_once(
        joined_df, remainder=remove_spans(col("row.text"), col("spans"))
    )
    row = when(size("spans") > 0, replace_row_text(docs, col("remainder"))).otherwise(
        col("row")
    )
    return evaluate_once(stripped_df, row=row)


@stored
def _repeated_spans(
    texts: DataFrame, min_words: int, threshold: float, shingle_words: int, miss: float
) -> DataFrame:
    paragraph_spans = repeated_paragraphs(
        texts, min_words, threshold, shingle_words, miss
    )
    window_spans = find_duplicate_windows(texts, paragraph_spans, min_words)
    return merge_spans(
        paragraph_spans.select(*ROW_KEY, inline("spans")).unionByName(window_spans)
    )


@stored
def repeated_paragraphs(
    texts: DataFrame, min_words: int, threshold: float, shingle_words: int, miss: float
) -> DataFrame:
    """Return each document's row key and the ``spans`` of paragraphs whose cluster first occurs in an earlier document."""

    def is_similar(left: Column, right: Column) -> Column:
        return minhash.jaccard(left, right) >= threshold

    def verify_pairs(tile: Tile, pair_mask: np.ndarray) -> np.ndarray:
        return exact_jaccard(tile, pair_mask) >= threshold

    banding = minhash.tune_banding(threshold, miss, _MAX_VALUES)
    paragraphs = written(
        minhash.compute_signatures(texts, shingle_words, banding, by_line=True)
    )
    nodes = group_into_nodes(
        paragraphs, "signature", first=F.min("row_id"), holder=F.min("row_hash")
    )

    candidate_groups = written(minhash.find_candidate_groups(nodes, banding))
    candidate_nodes = nodes.select("node", "digest", "copies", "holder").join(
        candidate_groups, "node", "left_semi"
    )
    shingled_nodes = minhash.with_shingles(
        candidate_nodes, texts, shingle_words, by_line=True
    ).drop("holder")
    clusters = connected_components(
        tiles.build_spanning_edges(
            candidate_groups.join(shingled_nodes, "node"),
            "shingles",
            is_similar,
            verify_pairs,
        )
    )

    duplicate_nodes = with_component_min(nodes, clusters).filter(
        "copies > 1 OR class_first < first"
    )
    duplicate_digests = written(
        duplicate_nodes.select("digest", "copies", "class_first")
    )
    duplicate_paragraphs = skew_join_with_counts(
        paragraphs, duplicate_digests, "digest", "copies", ["row_hash", "start"]
    ).filter("row_id > class_first")
    return merge_spans(
        duplicate_paragraphs.select(*ROW_KEY, "start", "stop"), min_words
    )
