"""Tests for sharding: load balance, contiguous slots, limited reassignment and agreement with a reference hash ring."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tests.llm.corpus import documents, random_text, has_python_operator
from wattledger.errors import ConfigurationError
from wattledger.llm import queries
from wattledger.llm.rows import row_hash
from wattledger.llm.sharding import assign_shards, write_shards


def assert_balanced_shards(rows: list, num_shards: int) -> None:
    loads = Counter(row.shard for row in rows)
    assert max(loads.values()) - min(loads[shard] for shard in range(num_shards)) <= 1
    assignments = sorted((row.shard, row.slot) for row in rows)
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(loads[shard])
    ]


def test_overflow_rows_go_to_next_available_shard_on_ring(spark):
    num_shards = 5
    virtual_nodes = 3
    docs = spark.range(203).toDF("doc_id")
    ring_df = spark.sql(
        f"""SELECT shiftrightunsigned(xxhash64(shard, node), 2), shard
        FROM explode(sequence(0, {num_shards - 1})) AS s(shard), explode(sequence(1, {virtual_nodes})) AS n(node)"""
    )
    ring = sorted(ring_df.collect())
    unassigned = sorted(
        docs.select(
            row_hash(docs), shiftrightunsigned(xxhash64("doc_id"), 2), "doc_id"
        ).collect()
    )
    capacity = [41, 41, 41, 40, 40]
    loads = [0] * num_shards
    expected = {}
    while unassigned:
        available_nodes = [
            (point, shard) for point, shard in ring if loads[shard] < capacity[shard]
        ]
        for _, position, doc_id in unassigned:
            shard = next(
                (shard for point, shard in available_nodes if point >= position),
                available_nodes[0][1],
            )
            if loads[shard] < capacity[shard]:
                expected[doc_id] = (shard, loads[shard])
                loads[shard] += 1
        unassigned = [row for row in unassigned if row.doc_id not in expected]
    assigned = assign_shards(
        docs.repartition(4), num_shards, virtual_nodes=virtual_nodes
    ).collect()
    assert {row.doc_id: (row.shard, row.slot) for row in assigned} == expected


def test_adding_shard_reassigns_few_rows(spark):
    docs = spark.range(20_000).toDF("doc_id")
    before, after = (
        dict(assign_shards(docs, num_shards, slack=0.05).drop("slot").collect())
        for num_shards in (10, 11)
    )
    assert max(Counter(before.values()).values()) <= 2100
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 1.3 * 20_000 / 11


def test_assigns_slots_to_hot_keys_and_edge_case_rows(spark, tmp_path):
    rows = (
        [(None, None)] * 30
        + [(7, random_text(3, i)) for i in range(30)]
        + [(1, ""), (2, random_text(100_000, 1))]
    )
    docs = documents(spark, rows).withColumn("shard", lit("replaced"))
    assigned_df = assign_shards(docs, 3)
    assert assigned_df.columns == [*docs.columns, "slot"]
    write_shards(assigned_df, f"{tmp_path}/shards")
    stored_rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert_balanced_shards(stored_rows, 3)
    assert Counter((row.doc_id, row.text) for row in stored_rows) == Counter(rows)


def test_handles_fewer_rows_than_shards(spark):
    assert_balanced_shards(
        assign_shards(documents(spark, [(1, "a"), (2, "b")]), 40).collect(), 40
    )
    assert assign_shards(documents(spark, []), 40).collect() == []
    with pytest.raises(ConfigurationError):
        assign_shards(documents(spark, []), 0)


def test_builds_shard_manifest_for_sample_documents(spark, data_dir):
    manifest_df = queries.ring_shards(spark, data_dir)
    assert not has_python_operator(manifest_df)
    rows = manifest_df.collect()
    assert_balanced_shards(rows, 40)
    docs = queries.read_table(spark, data_dir, "documents").collect()
    texts = {row.doc_id: (row.text or "").encode() for row in docs}
    assert {
        row.doc_id: (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    } == {
        doc_id: (len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }
