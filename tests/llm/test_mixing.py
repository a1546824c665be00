"""Tests for source mixing.

Targets are checked against iterative budget redistribution, and blocks against the per-document accounting.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, expr, lit

from tests.llm.corpus import documents, has_python_operator, table
from wattledger.llm import queries
from wattledger.llm.mixing import SourceMix, assign_cyclic_weights, permute_index

BLOCK, SHARD = 16, 40


def numbered_text(doc_id: int, num_words: int) -> str:
    """Return a text in which each word encodes its document ID and position."""
    return "".join(f"{doc_id}:{i}" + " \n\t"[i % 3] for i in range(num_words))


SOURCES = ["hot"] * 6 + ["b", "B", "é", None, "hot", "b"]
ROWS = [
    (i, numbered_text(i, i * 7 % 45), SOURCES[i % len(SOURCES)]) for i in range(150)
]
ROWS += [
    (150, numbered_text(150, 3000), "long"),
    (151, None, "b"),
    (152, " \r\n", "wordless"),
]


def reference_targets(sizes: dict, budget: float = 1.5, max_epochs: float = 2) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while weights:
        words_per_weight = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name
            for name, weight in weights.items()
            if words_per_weight * weight > max_epochs * sizes[name]
        ]
        for name in capped or list(weights):
            targets[name] = min(
                words_per_weight * weights.pop(name), max_epochs * sizes[name]
            )
    return targets


def assert_valid_accounting(accounting_rows: list, texts: dict) -> None:
    sizes, sampled_words = Counter(), Counter()
    for row in accounting_rows:
        assert row.size == len(
            re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        )
        assert 0 <= row.taken <= 2 * row.size
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_targets(sizes)
    assert all(row.source_size == sizes[row.source] for row in accounting_rows)
    assert {row.source: row.target for row in accounting_rows} == pytest.approx(targets)
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5001)


def make_small_mix(docs) -> SourceMix:
    return SourceMix(
        docs,
        assign_cyclic_weights(docs, (5, 2, 1)),
        budget=1.5,
        block_words=BLOCK,
        shard_blocks=SHARD,
    )


@pytest.fixture(scope="module")
def mix(spark) -> SourceMix:
    return make_small_mix(documents(spark, ROWS))


def test_permutation_is_bijective_for_any_size(spark):
    sizes_df = spark.range(1, 70).select(col("id").alias("size"))
    indices_df = sizes_df.select(
        "size", explode(expr("sequence(0, size - 1)")).alias("index")
    )
    rows = indices_df.select(
        "size", "index", permute_index(col("index"), col("size"), lit(3))
    ).collect()
    assert sorted((size, permuted) for size, _, permuted in rows) == sorted(
        (size, index) for size, index, _ in rows
    )
    assert sum(index == permuted for _, index, permuted in rows) < 0.05 * len(rows)


def test_every_source_meets_its_target(mix):
    accounting_rows = mix.account().collect()
    assert len(accounting_rows) == len(ROWS)
    assert_valid_accounting(accounting_rows, {doc_id: text for doc_id, text, _ in ROWS})


def test_blocks_and_documents_match_accounting(spark, mix):
    blocks = mix.blocks().collect()
    sampled_df = mix.documents()
    word_counts = Counter(word for block in blocks for word in block.text.split(" "))
    assert max(word_counts.values()) == 2
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == {
        row.doc_id: row.taken for row in mix.account().collect() if row.taken
    }
    assert sampled_df.columns == documents(spark, []).columns
    assert (
        Counter(word for row in sampled_df.collect() for word in row.text.split())
        == word_counts
    )

    assert all(block.words == len(block.text.split(" ")) <= BLOCK for block in blocks)
    assert (
        max(
            Counter(
                (block.source, block.epoch) for block in blocks if block.words < BLOCK
            ).values()
        )
        == 1
    )
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(i, SHARD) for i in range(len(blocks))
    ]
    sources_by_shard = defaultdict(set)
    for block in blocks:
        sources_by_shard[block.shard].add(block.source)
    assert all(
        len(sources_by_shard[shard]) >= 3 for shard in range(len(blocks) // SHARD)
    )


def test_mix_is_independent_of_partitioning(spark, mix, settings):
    settings({"spark.sql.shuffle.partitions": "3"})
    assert sorted(
        make_small_mix(documents(spark, ROWS[::-1])).blocks().collect()
    ) == sorted(mix.blocks().collect())


def test_handles_duplicate_rows_null_ids_and_unweighted_sources(spark):
    docs = documents(
        spark,
        [
            (1, "a b c", "x"),
            (1, "a b c", "x"),
            (None, "d e", "x"),
            (2, "f", "y"),
            (3, "g", "z"),
        ],
    )
    weights = table(
        spark,
        [("x", 1.0), ("y", 0.0)],
        pa.schema({"source": pa.string(), "weight": pa.float64()}),
    )
    source_mix = SourceMix(docs, weights, budget=10, max_epochs=2, block_words=2)
    actual = sorted(
        (row.doc_id or 0, row.target, row.taken)
        for row in source_mix.account().collect()
    )
    assert actual == [(0, 16, 4), (1, 16, 6), (1, 16, 6), (2, 0, 0), (3, 0, 0)]
    assert Counter(row.text for row in source_mix.documents().collect()) == {
        "a b c": 4,
        "d e": 2,
    }


def test_empty_table_returns_empty_mix(spark):
    source_mix = make_small_mix(documents(spark, []))
    assert (
        source_mix.account().isEmpty()
        and source_mix.blocks().isEmpty()
        and source_mix.documents().isEmpty()
    )


def test_mixes_sample_documents_without_python_udfs(spark, data_dir):
    accounting_df = queries.source_mix(spark, data_dir)
    assert not has_python_operator(accounting_df)
    texts = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_valid_accounting(accounting_df.collect(), texts)
