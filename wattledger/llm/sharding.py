"""Balanced sharding using a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points on the ring, and a row maps to the first point clockwise from its key's
hash. Once a shard is full, its remaining rows overflow clockwise to the next shard with capacity. See
Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    from_json,
    lag,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from wattledger.errors import ConfigurationError
from wattledger.llm.rows import row_hash, with_cumulative_offset
from wattledger.operators.scaling import union_all
from wattledger.session import new_work_dir

_RING_BITS = 62

# The ring depends only on the parameters and is broadcast to every task (about 100 MB at this limit).
MAX_RING_POINTS = 2**20


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 512,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based ``shard`` to each row, and a contiguous zero-based ``slot`` within that shard.

    Without ``slack``, shard row counts differ by at most one. With it, no shard exceeds
    ``1 + slack`` times the mean, rounded up, and fewer rows overflow from their preferred shard.
    Adding a shard or some rows reassigns few of the existing rows.

    Every row gets a unique, deterministic slot. Null keys, duplicate keys and even identical rows
    hash to the same ring position and overflow like any other rows. Text content only affects the
    order in which a shard accepts rows. Empty input returns an empty result.
    """
    if (
        num_shards < 1
        or slack < 0
        or not 0 < num_shards * virtual_nodes <= MAX_RING_POINTS
    ):
        raise ConfigurationError(
            f"a ring needs a shard, a slack of 0 or more, and 1 to {MAX_RING_POINTS} points"
        )
    spark, total_rows = df.sparkSession, df.count()
    total_capacity = math.ceil(total_rows * (1 + slack))
    capacities = [
        total_capacity // num_shards + (shard < total_capacity % num_shards)
        for shard in range(num_shards)
    ]
    loads = [0] * num_shards

    position = _ring_position(col(key)).alias("position")
    pending_df = df.select(
        struct("*").alias("row"), position, row_hash(df).alias("ticket")
    )
    assigned_dfs = []
    # Any iteration that leaves rows unassigned fills at least one shard, and usually about half of those available.
    while not assigned_dfs or sum(loads) < total_rows:
        routed_df = _assign_next_shard_on_ring(
            pending_df,
            _get_available_shards(spark, loads, capacities),
            virtual_nodes,
            num_shards,
        )
        ranked_df = with_cumulative_offset(
            routed_df, "ahead", lit(1), within="shard", order_hash="ticket"
        )
        slotted_df = ranked_df.withColumn("slot", col("load") + col("ahead"))
        accepted_df, overflow_df = _materialize_and_split(
            slotted_df, col("slot") < col("capacity")
        )
        for shard, count in accepted_df.groupBy("shard").count().collect():
            loads[shard] += count
        assigned_dfs.append(accepted_df)
        pending_df = overflow_df.select(*pending_df.columns)

    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return union_all(assigned_dfs).select(row.alias("row")).select("row.*")


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new directory, partitioned by shard and sorted by slot."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _ring_position(*columns: Column) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - _RING_BITS)


def _get_available_shards(
    spark: SparkSession, loads: Sequence[int], capacities: Sequence[int]
) -> DataFrame:
    """Return the ``shard``, ``load`` and ``capacity`` of each shard that is not yet full."""

    def lookup_by_shard(values: Sequence[int]) -> Column:
        return from_json(lit(str(list(values))), "array<bigint>")[col("shard")]

    shard_ids = spark.range(len(loads), numPartitions=1).select(
        col("id").cast("int").alias("shard")
    )
    return shard_ids.withColumns(
        {"load": lookup_by_shard(loads), "capacity": lookup_by_shard(capacities)}
    ).filter("load < capacity")


def _assign_next_shard_on_ring(
    pending_df: DataFrame,
    available_shards: DataFrame,
    virtual_nodes: int,
    num_shards: int,
) -> DataFrame:
    """Assign each row to the available shard that owns the first ring point at or after its position.

    The range join is binned: the ring is split into roughly one equal-width cell per point, so each
    row is only compared with the few arcs that overlap its cell.
    """
    ring_size = 2**_RING_BITS
    cell_bits = _RING_BITS - (num_shards * virtual_nodes).bit_length()
    nodes = available_shards.withColumn(
        "node", explode(sequence(lit(1), lit(virtual_nodes)))
    )
    point = _ring_position(col("shard"), col("node"))
    unrolled_ring = nodes.withColumn("point", explode(array(point, point + ring_size)))
    previous_point = lag("point", default=-1).over(Window.orderBy("point", "shard"))
    arcs = unrolled_ring.withColumns(
        {"first": previous_point + 1, "last": least("point", lit(ring_size - 1))}
    )
    cells = sequence(shiftright("first", cell_bits), shiftright("last", cell_bits))
    ring = arcs.filter("first <= last").withColumn("cell", explode(cells))
    return (
        pending_df.withColumn("cell", shiftright("position", cell_bits))
        .join(broadcast(ring), "cell")
        .filter(col("position").between(col("first"), col("last")))
        .select(*pending_df.columns, *available_shards.columns)
    )


def _materialize_and_split(
    df: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` once, partitioned by ``condition``, so matching and non-matching rows can be read separately."""
    spark = df.sparkSession
    flagged_df = df.withColumn("side", condition.cast("int"))
    path = new_work_dir(spark, "shards")
    flagged_df.write.partitionBy("side").parquet(path)
    materialized_df = spark.read.schema(flagged_df.schema).parquet(path)
    return materialized_df.filter("side = 1"), materialized_df.filter("side = 0")
