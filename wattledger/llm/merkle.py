"""Merkle manifest of a dataset: one overall root, a subroot per source and an inclusion proof per row.

Digests are lower-case hex SHA-256, and parents hash that hex text. Each tree level is computed as a
pivot: one conditional aggregate per slot puts a parent's children into ``fanout`` columns. The parent is
the hash of the concatenated columns, and a child's siblings are all the columns except its own.

Adjacent nodes are partitioned into blocks of a few hundred, within which several levels can be computed
without another shuffle. Only each block's root is passed up to the next *tier*, and only the remainder of its
proof is joined back. As a result, no task has to hold a whole source, and only digests are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_insert,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from wattledger.errors import ConfigurationError
from wattledger.llm.rows import skew_join
from wattledger.operators.scaling import running_total
from wattledger.session import written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Target block size. A block spans as many full tree levels as fit in this many nodes, and at least one.
BLOCK_NODES = 1000

_PROOF_SCHEMA = "array<struct<slot: int, siblings: array<string>>>"
_ENTRY_COLUMNS = ("doc_id", "source", "position", "leaf", "subroot", "root", "proof")


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's ``fields``, serialising each as ``<bytes>:<value>``, or ``-`` if null."""
    return sha2(
        concat(
            *[
                _length_prefixed(col("`" + name.replace("`", "``") + "`"))
                for name in fields
            ]
        ),
        256,
    )


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a ``leaf`` and its ``proof``. Returns null if either is null."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(
            array_join(array_insert(step["siblings"], step["slot"] + 1, node), ""), 256
        )

    return when(leaf.isNotNull(), aggregate(proof, leaf, hash_parent))


class Manifest:
    """Merkle tree over a table with ``doc_id``, ``source`` and the hashed ``fields``. Built eagerly on construction.

    Each source's leaves are sorted by id. Until one node remains, every group of ``fanout`` consecutive nodes is
    hashed into a parent, as is a smaller final group, even of one node. The remaining node is the source's
    subroot. Subroots are combined into the root in the same way, in byte order of their source.

    Null is a valid source and sorts first. Null ids sort first within their source, duplicate ids are ordered by
    leaf hash, and each duplicate row gets its own leaf. Texts are hashed in full, and an empty string hashes
    differently from null. Other columns are ignored. An empty table has no entries and no root.
    """

    def __init__(
        self, docs: DataFrame, fields: Sequence[str] = FIELDS, fanout: int = 3
    ) -> None:
        if fanout < 2 or not fields:
            raise ConfigurationError(
                "a manifest needs a field to hash, and a fanout of 2 or more"
            )
        self._fields = fields
        self._trees = _MerkleForest(fanout)
        tree_key = coalesce(concat(lit("+"), col("source").cast("string")), lit(""))
        leaves = written(
            docs.select(
                "doc_id",
                "source",
                tree_key.alias("tree"),
                leaf_hash(fields).alias("node"),
            )
        )
        self._source_tiers = self._trees.grow(
            _with_node_index(leaves, ["doc_id", "node"])
        )
        subroots = self._source_tiers[-1].selectExpr(
            "tree AS subtree", "'' AS tree", "node", "node AS subroot"
        )
        self._root_tiers = self._trees.grow(_with_node_index(subroots, ["subtree"]))

    @property
    def root(self) -> str | None:
        """The root digest of the dataset, or None if it is empty."""
        root_row = self._root_tiers[-1].first()
        return root_row and root_row.node

    def entries(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``position``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        ``position`` is the row's index within its source. A proof has one step per level from leaf to root: the
        node's ``slot`` among its parent's children, and its ``siblings`` from left to right.
        """
        return self._with_proofs(self._source_tiers[0]).select(*_ENTRY_COLUMNS)

    def verify(self, copy: DataFrame) -> DataFrame:
        """Verify a ``copy`` of the dataset, returning ``entries`` with ``folded_root`` and a ``verified`` flag.

        ``folded_root`` is recomputed from the entry's proof and the leaf hash of the copy's row with the same id.
        If several rows share that id, an unchanged one is preferred, then the one with the smallest leaf hash.
        A row missing from the copy gets a null ``folded_root``, and an id found only in the copy gets a row of
        nulls; both fail verification.
        """
        join_key = _length_prefixed(col("doc_id")).alias("key")
        leaves = self._source_tiers[0]
        copy_leaves = written(
            copy.select("doc_id", join_key, leaf_hash(self._fields).alias("node"))
        )
        min_leaf_by_id = copy_leaves.groupBy("key").agg(F.min("node").alias("least"))
        copy_hashes = copy_leaves.selectExpr("node", "node AS same").distinct()
        joined_df = skew_join(
            leaves.select("*", join_key),
            min_leaf_by_id,
            "key",
            ["tree", "place"],
            "left",
        )
        joined_df = skew_join(
            written(joined_df), copy_hashes, "node", ["tree", "place"], "left"
        )

        computed_root = root_from_proof(coalesce("same", "least"), col("proof")).alias(
            "folded_root"
        )
        extra_ids = (
            copy_leaves.select("doc_id", "key")
            .distinct()
            .join(leaves.select(join_key).distinct(), "key", "left_anti")
        )
        result_df = (
            self._with_proofs(joined_df)
            .select(*_ENTRY_COLUMNS, computed_root)
            .unionByName(extra_ids.drop("key"), True)
        )
        return result_df.withColumn(
            "verified", expr("coalesce(folded_root = root, false)")
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        *lower_tiers, top_tier = self._root_tiers
        root_df = top_tier.withColumns(
            {"root": col("node"), "proof": array().cast(_PROOF_SCHEMA)}
        )
        source_proofs = self._trees.prove(lower_tiers, root_df, ["root"]).selectExpr(
            "subtree AS tree", "subroot", "root", "proof"
        )
        *lower_tiers, top_tier = (
            leaves.selectExpr("*", "place AS position", "node AS leaf"),
            *self._source_tiers[1:],
        )
        return self._trees.prove(
            lower_tiers, top_tier.join(source_proofs, "tree"), ["subroot", "root"]
        )


def _length_prefixed(value: Column) -> Column:
    text = value.cast("string")
    return coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))


def _with_node_index(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, each node's zero-based index within its tree."""
    return running_total(nodes, "place", lit(1), order, ["tree"]).withColumn(
        "place", col("place") - 1
    )


class _MerkleForest:
    """Builds many Merkle trees at once from rows of ``tree``, a contiguous index ``place`` and the digest ``node``."""

    def __init__(self, fanout: int) -> None:
        self._levels = max(int(math.log(BLOCK_NODES, fanout)), 1)
        self._block = expr(f"place div {fanout**self._levels}")
        self._parent = expr(f"place div {fanout}")
        self._slot = expr(f"int(place % {fanout})")
        self._pivot = {
            f"slot_{slot}": F.max(when(self._slot == slot, col("node")))
            for slot in range(fanout)
        }
        # A single node in the first group is its tree's root, so it passes through unchanged while taller trees finish.
        self._is_top = expr("parent = 0 AND slot_1 IS NULL")
        parent_hash = when(self._is_top, col("slot_0")).otherwise(
            sha2(concat_ws("", *self._pivot), 256)
        )
        self._level_up = {"place": col("parent"), "node": parent_hash}

    def grow(self, leaves: DataFrame) -> list[DataFrame]:
        """Build and materialise the tiers, from the ``leaves`` up to one root node per tree."""
        tiers = [written(leaves)]
        while not tiers[-1].filter("place > 0").isEmpty():
            nodes = (
                tiers[-1].withColumn("block", self._block).repartition("tree", "block")
            )
            for _ in range(self._levels):
                by_parent = nodes.groupBy("tree", "block", self._parent.alias("parent"))
                pivoted_df = by_parent.agg(
                    *[child.alias(name) for name, child in self._pivot.items()]
                )
                nodes = pivoted_df.withColumns(self._level_up)
            tiers.append(written(nodes.select("tree", "place", "node")))
        return tiers

    def prove(
        self,
        tiers: Sequence[DataFrame],
        upper_tier: DataFrame,
        inherited_cols: Sequence[str],
    ) -> DataFrame:
        """Propagate ``inherited_cols`` from ``upper_tier`` down to ``tiers[0]``, extending ``proof`` at each tier."""
        for nodes in reversed(tiers):
            block_roots = upper_tier.selectExpr(
                "tree", "place AS block", "proof AS rest", *inherited_cols
            ).hint("merge")
            df = nodes.withColumns({"block": self._block, "start": col("place")}).join(
                block_roots, ["tree", "block"]
            )
            step_cols = [f"step_{level}" for level in range(self._levels)]
            for step_col in step_cols:
                df = self._climb(df, step_col)
            proof = concat(array_compact(array(*step_cols)), "rest").alias("proof")
            upper_tier = df.withColumn("place", col("start")).select(
                *nodes.drop("node").columns, *inherited_cols, proof
            )
        return upper_tier

    def _climb(self, df: DataFrame, step_col: str) -> DataFrame:
        """Move each row up to its parent node and record the proof step in ``step_col``."""
        parent_window = Window.partitionBy("tree", "block", "parent")
        pivoted_df = df.withColumn("parent", self._parent).withColumns(
            {name: child.over(parent_window) for name, child in self._pivot.items()}
        )
        siblings = array(
            *[
                when(self._slot != slot, col(name))
                for slot, name in enumerate(self._pivot)
            ]
        )
        proof_step = struct(
            self._slot.alias("slot"), array_compact(siblings).alias("siblings")
        )
        return pivoted_df.withColumns(
            {step_col: when(~self._is_top, proof_step), **self._level_up}
        )
