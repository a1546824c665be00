"""Group rows into duplicate classes: collapse exact duplicates into nodes, then find connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
)

from wattledger.llm.rows import skew_join_with_counts, get_shuffle_partitions, skew_join
from wattledger.llm.scratch import stored
from wattledger.session import written


def group_into_nodes(
    df: DataFrame, content_col: str, **aggregates: Column
) -> DataFrame:
    """Return one row per non-null ``digest``, with its content, a ``copies`` count and a unique ``node`` id."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    deduped = (
        df.filter("digest IS NOT NULL")
        .groupBy("digest", content_col)
        .agg(count("*").alias("copies"), *agg_exprs)
    )
    # The generated ids are nondeterministic, so materialize them before any downstream use.
    return written(deduped.withColumn("node", monotonically_increasing_id()))


def find_local_roots(nodes: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each of a task's ``nodes`` to the smallest node in its component. ``src`` and ``dst`` index ``nodes``."""
    order = np.argsort(nodes)
    ranks = np.argsort(order)
    roots = np.arange(len(nodes))
    src, dst = ranks[src], ranks[dst]
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return nodes[order[roots[ranks]]]


@stored
def connected_components(links: DataFrame) -> DataFrame:
    """Label every non-isolated ``node`` with its ``component``, the smallest node id connected to it.

    ``links`` is an edge list of ``node`` and ``root``. The large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), alternate until the graph is a star forest.
    Neither step increases the edge count, and long paths halve in length.
    """
    oriented = links.filter("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS lower"
    )
    edges = written(_small_star(oriented))
    while not _is_star_forest(edges):
        edges = written(_small_star(_large_star(edges)))
    return edges.select(
        explode(array("node", "lower")).alias("node"), col("lower").alias("component")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    parents = edges.groupBy("node").agg(F.min("lower")).toDF("lower", "parent")
    with_parents = skew_join(edges, parents, "lower", ["node"], "left")
    return with_parents.select("node", coalesce("parent", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them. A salted first pass handles skew."""
    for num_salts in (get_shuffle_partitions(edges), 1):
        salt = pmod(F.hash("lower"), lit(num_salts))
        stars = edges.groupBy("node", salt).agg(collect_set("lower").alias("lowers"))
        with_min = stars.withColumn("lower", array_min("lowers"))
        edges = with_min.select(
            explode(array_append("lowers", col("node"))).alias("node"), "lower"
        )
        edges = edges.filter("node != lower")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has exactly one star centre. A node with larger neighbours is its own centre."""
    centres = edges.select(explode(array("node", "lower")).alias("node"), "lower")
    return (
        centres.groupBy("node")
        .agg((F.min("lower") < F.max("lower")).alias("torn"))
        .filter("torn")
        .count()
        == 0
    )


def with_component_min(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``class_first``, the minimum of ``first`` over each node's component."""
    linked_nodes = nodes.select("node", "first").join(components, "node")
    component_mins = linked_nodes.groupBy("component").agg(
        F.min("first").alias("class_first")
    )
    node_mins = skew_join(components, component_mins, "component", ["node"]).drop(
        "component"
    )
    return nodes.join(node_mins, "node", "left").withColumn(
        "class_first", coalesce("class_first", "first")
    )


def assign_classes(
    df: DataFrame, nodes: DataFrame, components: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Add each row's ``class_first`` and ``n_links``, the number of linked rows including exact duplicates.

    A row with a null digest has no links and uses its own ``place`` as ``class_first``.
    """
    link_totals = link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    classes = with_component_min(nodes, components).join(link_totals, "node", "left")
    n_links = (col("copies") - 1 + coalesce("n_links", lit(0))).alias("n_links")
    linked_nodes = written(
        classes.select("digest", "copies", "class_first", n_links).filter("n_links > 0")
    )
    joined = skew_join_with_counts(
        df.filter("digest IS NOT NULL"),
        linked_nodes,
        "digest",
        "copies",
        ["place"],
        "left",
    )
    return joined.unionByName(
        df.filter("digest IS NULL"), allowMissingColumns=True
    ).select(
        *df.columns,
        coalesce("class_first", "place").alias("class_first"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
