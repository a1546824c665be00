"""Near-duplicate vector detection using sorted random-projection signatures.

Each pass computes a 64-bit SimHash signature per vector from the signs of random projections and sorts
by it, which places similar vectors close together (Charikar, "Similarity Estimation Techniques from
Rounding Algorithms", 2002). Each vector is compared with a bounded window of its successors. When a
bucket of vectors sharing a signature prefix exceeds the window, the whole bucket is compared, so the
probability of finding a pair does not depend on the local density.

Verified pairs from all passes are merged into connected components, and the links within each component
are then counted exactly. Angular distance is a metric, so in a large component the vectors close to the
mean direction are counted in bulk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    ceil,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    lit,
    nullif,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wattledger.errors import ConfigurationError
from wattledger.llm import tiles
from wattledger.llm.batches import to_padded_matrix
from wattledger.llm.components import (
    group_into_nodes,
    connected_components,
    find_local_roots,
    assign_classes,
)
from wattledger.llm.expressions import let
from wattledger.llm.rows import MAX_ID, skew_join_with_counts, id_sort_key
from wattledger.llm.scratch import stored
from wattledger.llm.tiles import Tile
from wattledger.operators.scaling import running_total, union_all
from wattledger.session import written

_WINDOWS_PER_SEGMENT = 16

# Every pass shuffles all vectors, so limit how many passes have shuffle data on disk at once.
_PASSES_PER_SHUFFLE = 8

# Prevents rounding error from accepting a vector just outside a core or just below the threshold.
_EPSILON = 1e-9


@stored
def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    window: int = 128,
    miss: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Find near duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per input row.

    A candidate pair is linked only if its double-precision cosine similarity is at least ``threshold``.
    ``n_links`` is the number of other directly linked rows, ``component_id`` is the smallest id in the
    connected component, and the row with that id is kept. For any distribution of vectors, a pair at or
    above the threshold is missed with probability at most ``miss``.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Vectors
    of different lengths are not linked to each other. Duplicate rows are linked and get the same
    result. Null ids sort last. Empty input gives empty output.
    """
    if not (0 < threshold < 1 and 0 < miss < 1 and window > 0):
        raise ConfigurationError(
            "the threshold and the share to miss must lie between 0 and 1, the window above 0"
        )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    digest = when(
        is_valid, struct(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    )
    rows = vectors.select(
        "vec_id",
        "embedding",
        id_sort_key("vec_id").alias("place"),
        digest.alias("digest"),
    )
    nodes = group_into_nodes(rows, "embedding", first=F.min("place"))

    def verify(tile: Tile, pairs: np.ndarray) -> np.ndarray:
        normalized = _unit_vectors(tile.rows["embedding"])
        return pairs & (normalized[tile.left] @ normalized[tile.right].T >= threshold)

    def is_similar(embedding: Column, other: Column) -> Column:
        return (
            _dot(_l2_normalize(embedding), _l2_normalize(other)) > threshold + _EPSILON
        )

    num_nodes = nodes.count()
    num_passes = passes_needed(num_nodes, threshold, window, miss)
    ranked = written(
        _rank_signatures(nodes, num_passes, _num_prefix_bits(num_nodes, window), seed)
    )
    edge_dfs = [
        written(
            _compare_windows(
                ranked.filter(col("pass_no").isin(*pass_numbers)),
                nodes,
                threshold,
                window,
            )
        )
        for pass_numbers in batched(range(num_passes), _PASSES_PER_SHUFFLE)
    ]
    edge_dfs += [
        _connect_crowds(buckets, is_similar, verify)
        for buckets in _find_oversized_buckets(
            ranked, nodes, num_nodes, num_passes, window
        )
    ]
    components = connected_components(union_all(edge_dfs))

    def is_in_core(embedding: Column, centre: Column) -> Column:
        cos_half_angle = math.cos(math.acos(threshold) / 2) + _EPSILON
        return _dot(_l2_normalize(embedding), centre) > cos_half_angle * sqrt(
            _dot(centre, centre)
        )

    linked_nodes = nodes.join(
        components.withColumnRenamed("component", "group"), "node"
    )
    members = written(
        linked_nodes.select(
            "group", "node", "copies", "embedding", lit(1).alias("weight")
        )
    )
    link_counts = tiles.count_links(
        members, tiles.GroupCore("embedding", _sum_unit_vectors, is_in_core), verify
    )
    return assign_classes(
        rows.drop("embedding"), nodes, components, link_counts
    ).select(
        "vec_id",
        "n_links",
        nullif(col("class_first"), lit(MAX_ID)).alias("component_id"),
        (col("place") == col("class_first")).alias("kept"),
    )


def passes_needed(vectors: int, threshold: float, window: int, miss: float) -> int:
    """Return the number of passes needed to miss an isolated pair at ``threshold`` with probability <= ``miss``.

    A pass finds the pair whenever their signature prefixes collide, which depends only on their angle.
    """
    collision_prob = (1 - math.acos(threshold) / math.pi) ** _num_prefix_bits(
        vectors, window
    )
    return math.ceil(math.log(miss) / math.log1p(-collision_prob))


def _num_prefix_bits(vectors: int, window: int) -> int:
    """Return the prefix length that splits uniformly distributed vectors into buckets of half a window."""
    return math.ceil(math.log2(max(2 * vectors / window, 2)))


def _unit_vectors(embeddings: pa.Array) -> np.ndarray:
    matrix = to_padded_matrix(embeddings, np.float64)
    matrix = matrix / np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(embedding: Column) -> Column:
    """Normalize a valid ``embedding`` to unit length. It is rescaled first to avoid overflow and underflow."""

    def divide(vector: Column, divisor: Column) -> Column:
        return let(
            divisor.cast("double"),
            lambda scale: transform(vector, lambda x: x.cast("double") / scale),
        )

    scaled = divide(embedding, greatest(array_max(embedding), -array_min(embedding)))
    return let(scaled, lambda vector: divide(vector, sqrt(_dot(vector, vector))))


def _sum_unit_vectors(embeddings: Column) -> Column:
    def add_normalized(acc: Column, embedding: Column) -> Column:
        return zip_with(acc, _l2_normalize(embedding), lambda x, y: x + y)

    return aggregate(
        embeddings, array_repeat(lit(0.0), size(embeddings[0])), add_normalized
    )


def _rank_signatures(
    nodes: DataFrame, num_passes: int, prefix_bits: int, seed: int
) -> DataFrame:
    """Compute each node's ``rank`` and signature ``prefix`` per pass. Only signatures are sorted, not vectors."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                same_length = batch.filter(lengths == length)
                normalized = _unit_vectors(same_length["embedding"])
                keys = same_length.drop_columns("embedding")
                for pass_no in range(num_passes):
                    hyperplanes = np.random.default_rng([seed, pass_no]).normal(
                        size=(length, 64)
                    )
                    signatures = (
                        np.packbits(normalized @ hyperplanes > 0, axis=1)
                        .view(">i8")
                        .ravel()
                        .astype(np.int64)
                    )
                    with_pass_no = keys.append_column(
                        "pass_no", pa.array(np.full(len(keys), pass_no, np.int32))
                    )
                    yield with_pass_no.append_column("code", pa.array(signatures))

    keyed = nodes.select(
        "node",
        size("embedding").alias("length"),
        xxhash64("digest").alias("lot"),
        "embedding",
    )
    signatures_df = written(
        keyed.mapInArrow(
            compute_signatures,
            "node long, length int, lot long, pass_no int, code long",
        )
    )
    ranked = running_total(
        signatures_df, "rank", lit(1), order=["pass_no", "length", "code", "lot"]
    )
    return ranked.withColumn(
        "prefix", shiftrightunsigned("code", 64 - prefix_bits)
    ).drop("code", "lot")


def _find_oversized_buckets(
    ranked: DataFrame, nodes: DataFrame, num_nodes: int, num_passes: int, window: int
) -> Iterator[DataFrame]:
    """Yield the members of prefix buckets larger than a window, one ``group`` per bucket, batched by pass."""
    keyed = ranked.select(
        "node", "rank", struct("pass_no", "length", "prefix").alias("crowd")
    )
    bucket_sizes = keyed.groupBy("crowd").agg(
        count("*").alias("members"), F.min("rank").alias("group")
    )
    oversized = written(bucket_sizes.filter(col("members") > window + 1))

    shuffle_rows = (
        oversized.agg(
            F.sum(col("members") * ceil(col("members") / tiles.BLOCK_WEIGHT))
        ).first()[0]
        or 0
    )
    num_batches = min(
        math.ceil(shuffle_rows / max(_PASSES_PER_SHUFFLE * num_nodes, 1)), num_passes
    )
    for batch_no in range(num_batches):
        in_batch = col("crowd.pass_no") % num_batches == batch_no
        members = skew_join_with_counts(
            keyed.filter(in_batch),
            oversized.filter(in_batch),
            "crowd",
            "members",
            ["node"],
        )
        yield members.join(nodes, "node").select(
            "group", "node", "digest", "copies", "embedding", lit(1).alias("weight")
        )


@stored
def _connect_crowds(
    crowds: DataFrame,
    resembles: Callable[[Column, Column], Column],
    verify: tiles.TileComparator,
) -> DataFrame:
    """Return (``node``, ``root``) edges that connect all verified pairs within each oversized bucket."""
    return tiles.build_spanning_edges(crowds, "embedding", resembles, verify).filter(
        "node != root"
    )


def _compare_windows(
    ranked: DataFrame, nodes: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return (``node``, ``root``) edges that connect the verified pairs at most ``window`` ranks apart.

    The sorted rows are split into segments, each overlapping the next by one window.
    """

    def compare_segment(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("rank")
        normalized = _unit_vectors(segment["embedding"].combine_chunks())
        node_ids = segment["node"].to_numpy()
        pairs = []
        for start in range(0, len(normalized), window):
            is_similar = (
                normalized[start : start + window]
                @ normalized[start : start + 2 * window].T
                >= threshold
            )
            pairs.append(start + np.argwhere(is_similar))
        src, dst = np.concatenate(pairs).T
        in_window = (src < dst) & (dst - src <= window)
        roots = find_local_roots(node_ids, src[in_window], dst[in_window])
        return pa.table(
            {"node": node_ids[roots != node_ids], "root": roots[roots != node_ids]}
        )

    segment_size = _WINDOWS_PER_SEGMENT * window
    segment_ids = expr(
        f"sequence(greatest(rank - {window}, 0) div {segment_size}, rank div {segment_size})"
    )
    segmented = ranked.drop("prefix").withColumn("stretch", explode(segment_ids))
    with_embeddings = segmented.join(nodes.select("node", "embedding"), "node")
    return with_embeddings.groupBy("pass_no", "length", "stretch").applyInArrow(
        compare_segment, "node long, root long"
    )
