"""Tiled pairwise comparison within groups of any size, without materializing the pairs.

Each group is split into blocks of bounded weight, and each pair of blocks forms a tile that is
processed in one task. A tile emits one row per linked member rather than per link: its link count in
the tile and the smallest member it is connected to, which is enough to compute connected components.

The number of tiles is quadratic in the group size, so pairs already known to be linked are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from wattledger.llm.components import find_local_roots
from wattledger.llm.rows import skew_join_with_counts, get_shuffle_partitions
from wattledger.session import written

BLOCK_WEIGHT = 1024

# Up to this many blocks, comparing all tiles is cheaper than finding a group's core. Both give the same links.
CROWD_BLOCKS = 4

# Members sampled to estimate a group's centre. Any centre gives the same links; a good one needs fewer tiles.
_CENTRE_SAMPLE_SIZE = 15


class Tile(NamedTuple):
    """The ``rows`` of a pair of blocks. For tiles on a group's diagonal, both blocks are the same."""

    rows: pa.RecordBatch
    left: slice
    right: slice


# Takes a tile and a boolean mask of the pairs to compare, and returns a mask of those that are linked.
TileComparator = Callable[[Tile, np.ndarray], np.ndarray]


class GroupCore(NamedTuple):
    """Defines a group's core: the members whose ``payload`` is within half the distance threshold of its centre.

    By the triangle inequality, all core members are linked to each other. ``centre`` computes a centre
    from an array of payloads, and ``holds`` checks whether a payload is within that radius of a centre.
    """

    payload: str
    centre: Callable[[Column], Column]
    holds: Callable[[Column, Column], Column]


def count_links(
    members: DataFrame, core: GroupCore, compare: TileComparator
) -> DataFrame:
    """Count all links within each ``group`` of a materialized table with a unique ``node``, ``copies`` and ``weight``.

    Returns ``node``, a ``root`` it is connected to, and ``n_links``. Summed over a node's rows,
    ``n_links`` equals the total copies of its neighbours. In large groups, links within the ``core``
    are counted without pairwise comparison, so near-duplicates are processed in linear time.
    """
    group_sizes = members.groupBy("group").agg(
        count("*").alias("members"), F.sum("weight").alias("weight")
    )
    large_groups = group_sizes.filter(
        (col("weight") > CROWD_BLOCKS * BLOCK_WEIGHT)
        & (col("members") > _CENTRE_SAMPLE_SIZE)
    )
    if large_groups.isEmpty():
        return _in_tiles(members.withColumn("settled", lit(False)), compare)

    members_with_centre = skew_join_with_counts(
        members,
        written(_compute_group_centres(members, large_groups, core)),
        "group",
        "members",
        ["node"],
    )
    core_members = written(
        members_with_centre.filter(core.holds(col(core.payload), col("centre"))).select(
            "group", "node", "copies"
        )
    )

    core_flags = core_members.select("node", lit(True).alias("settled"))
    flagged_members = members.join(core_flags, "node", "left").fillna(
        {"settled": False}
    )
    return _count_clique_links(core_members).unionByName(
        _in_tiles(flagged_members, compare)
    )


def _compute_group_centres(
    members: DataFrame, large_groups: DataFrame, core: GroupCore
) -> DataFrame:
    """Return each large ``group`` with its ``members`` count and a ``centre`` estimated from a sample."""
    sample_rank = row_number().over(
        Window.partitionBy("group").orderBy(xxhash64("node"))
    )
    sampled_members = members.select("group", "node", sample_rank.alias("draw")).filter(
        col("draw") <= _CENTRE_SAMPLE_SIZE
    )
    large_group_samples = written(
        sampled_members.join(large_groups, "group").select("group", "members", "node")
    )
    grouped_payloads = (
        members.select("node", core.payload)
        .join(large_group_samples, "node")
        .groupBy("group", "members")
    )
    collected_payloads = grouped_payloads.agg(collect_list(core.payload).alias("votes"))
    return collected_payloads.select(
        "group", "members", core.centre(col("votes")).alias("centre")
    )


def _count_clique_links(members: DataFrame) -> DataFrame:
    """Compute the ``count_links`` result for groups in which every pair of members is linked."""
    group_totals = members.groupBy("group").agg(
        count("*").alias("members"),
        F.sum("copies").alias("all_copies"),
        F.min("node").alias("root"),
    )
    linked_members = skew_join_with_counts(
        members, group_totals.filter("members > 1"), "group", "members", ["node"]
    )
    return linked_members.select(
        "node", "root", (col("all_copies") - col("copies")).alias("n_links")
    )


def build_spanning_edges(
    members: DataFrame,
    payload_col: str,
    resembles: Callable[[Column, Column], Column],
    compare: TileComparator,
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as the links within the groups.

    Each member is first compared on ``payload_col`` with its group's pivot, the member with the most
    copies. Members that match the pivot are already connected and are not compared with each other, so
    a large group of near-duplicates is processed in linear time.
    """
    members = written(members)
    pivot = F.min(
        struct((-col("copies")).alias("rarity"), "digest", "node", payload_col)
    ).alias("pivot")
    pivots = written(members.groupBy("group").agg(count("*").alias("members"), pivot))
    flagged_members = written(
        skew_join_with_counts(members, pivots, "group", "members", ["node"]).select(
            *members.columns,
            col("pivot.node").alias("root"),
            resembles(col(payload_col), col("pivot")[payload_col]).alias("settled"),
        )
    )
    tile_edges = _in_tiles(flagged_members.drop("digest", "root"), compare)
    return (
        flagged_members.filter("settled")
        .select("node", "root")
        .unionByName(tile_edges.drop("n_links"))
    )


def _in_tiles(members: DataFrame, compare: TileComparator) -> DataFrame:
    """Compare all pairs within each group, skipping pairs in which both members are ``settled``."""
    is_settled = col("settled")
    num_open_blocks = col("open_blocks")
    num_settled_blocks = col("settled_blocks")

    def count_blocks(condition: Column) -> Column:
        weight = when(condition, least("weight", lit(BLOCK_WEIGHT))).otherwise(0)
        return ceil(F.sum(weight) / BLOCK_WEIGHT)

    group_sizes = members.groupBy("group").agg(
        count("*").alias("members"),
        count_blocks(~is_settled).alias("open_blocks"),
        count_blocks(is_settled).alias("settled_blocks"),
    )
    members_with_sizes = skew_join_with_counts(
        members,
        group_sizes.filter("members > 1 AND open_blocks > 0"),
        "group",
        "members",
        ["node"],
    )
    node_hash = xxhash64("node")
    block = when(
        is_settled, num_open_blocks + pmod(node_hash, num_settled_blocks)
    ).otherwise(pmod(node_hash, num_open_blocks))
    partner_blocks = sequence(
        lit(0), num_open_blocks + when(is_settled, 0).otherwise(num_settled_blocks) - 1
    )
    tiled_members = (
        members_with_sizes.select(
            *members.columns,
            block.alias("block"),
            explode(partner_blocks).alias("partner"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .repartition(get_shuffle_partitions(members), "group", "low", "high")
        .sortWithinPartitions("group", "low", "high", "block")
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for summaries in batched(
            (_summarise_tile(tile, compare) for tile in _iter_tiles(batches)), 256
        ):
            yield pa.record_batch(
                list(np.hstack(summaries)), names=["node", "root", "n_links"]
            )

    return tiled_members.mapInArrow(compare_tiles, "node long, root long, n_links long")


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Tile]:
    """Split sorted batches into tiles, which is much cheaper than a separate UDF call for each small tile."""

    def iter_keyed_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack(
                [batch[name].to_numpy() for name in ("group", "low", "high")]
            )
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield keys[start].tolist(), batch[start:stop]

    for (_, low, high), keyed_slices in groupby(iter_keyed_slices(), key=itemgetter(0)):
        rows = pa.concat_batches([batch_slice for _, batch_slice in keyed_slices])
        low_block_size = int(np.count_nonzero(rows["block"].to_numpy() == low))
        yield Tile(
            rows,
            slice(0, low_block_size),
            slice(0 if low == high else low_block_size, len(rows)),
        )


def _summarise_tile(tile: Tile, compare: TileComparator) -> np.ndarray:
    """Return a three-row array with the node, root and link count of each linked member of the tile."""
    nodes = tile.rows["node"].to_numpy()
    copies = tile.rows["copies"].to_numpy()
    indices = np.arange(len(nodes))
    adjacency = compare(tile, indices[tile.left, None] < indices[None, tile.right])
    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[tile.left] += adjacency @ copies[tile.right]
    link_counts[tile.right] += copies[tile.left] @ adjacency
    left, right = np.nonzero(adjacency)
    return np.stack(
        [nodes, find_local_roots(nodes, left, right + tile.right.start), link_counts]
    )[:, link_counts > 0]
