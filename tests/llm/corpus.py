"""Data builders and reference implementations for the corpus tests. All texts and vectors are synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})

# Names that the operators use for temporary columns, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "row_id",
    "row_hash",
    "node",
    "salt",
    "slice",
    "start",
    "size",
    "count",
    "key",
    "a.b",
    "c`d",
)


def random_text(num_words: int, seed: Hashable) -> str:
    """Generate a line of synthetic words that shares no word sequence with text from another seed."""
    rng = random.Random(repr(seed))
    syllables = [
        "an",
        "ber",
        "co",
        "dé",
        "el",
        "fo",
        "gu",
        "hi",
        "in",
        "jo",
        "ka",
        "lü",
        "mi",
        "no",
        "or",
        "pe",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text: str, num_edits: int, seed: Hashable) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(repr(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.getrandbits(32):x}"
    return " ".join(words)


def table(spark: SparkSession, rows: Sequence[tuple], schema: pa.Schema) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing trailing values with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns likely to cause name collisions, and repartition ``df`` into several partitions."""
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    ).repartition(3)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, plus the conflicting columns."""
    return with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))


def make_vectors_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame of ``(vec_id, embedding)`` rows, plus the conflicting columns."""
    return with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan of ``df`` contains a Python operator."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(operator in plan for operator in ("Python", "InPandas", "InArrow"))


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in parent}


def shingles(text: str | None, length: int = 5) -> frozenset[tuple[bytes, ...]]:
    """Return the lowercase word shingles of ``text``: one if it has fewer than ``length`` words, none if it has no words."""
    words = (text or "").lower().encode().split()
    return frozenset(
        tuple(words[i : i + length])
        for i in range(max(len(words) - length + 1, 1))
        if words
    )


def similar_pairs(
    sets: Sequence[frozenset], threshold: float = 0.8
) -> list[tuple[int, int]]:
    """Return the index pairs of all ``sets`` with a Jaccard similarity of at least ``threshold``."""
    return [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if (intersection_size := len(sets[i] & sets[j]))
        and intersection_size / len(sets[i] | sets[j]) >= threshold
    ]
