"""Root resolution and connected components for graphs with bigint node IDs.

All joins are between stored tables, which lets adaptive query execution split the skewed partitions
caused by high-degree nodes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtally.session import create_empty_df, runs_in_tasks
from cabtally.workspace import store

COMPONENTS_SCHEMA = "node bigint, component bigint"


def resolve_roots(parent_pointers: DataFrame) -> DataFrame:
    """Resolve each `node`'s `target` to the root of its tree by pointer jumping, and count the `hops` to it.

    A root is its own target, and there must be no other cycles. Each join doubles the distance
    covered, so a path of n edges takes about log2(n) joins, and each writes only the nodes that
    were still unresolved. Other columns are preserved.
    """
    is_root = F.col("node") == F.col("target")
    current = store(
        parent_pointers.withColumns(
            {"hops": (~is_root).cast("int"), "arrived": is_root}
        )
    )
    resolved = current.where("arrived")
    while not (unresolved := current.where(~F.col("arrived"))).isEmpty():
        all_nodes = resolved.union(unresolved)
        next_hops = all_nodes.select(
            F.col("node").alias("via"),
            F.struct("target", "hops", "arrived").alias("onward"),
        )
        updated = unresolved.join(
            next_hops, F.col("target") == F.col("via")
        ).withColumns(
            {
                "target": F.col("onward.target"),
                "hops": F.col("hops") + F.col("onward.hops"),
                "arrived": F.col("onward.arrived"),
            }
        )
        current = store(updated.select(*unresolved.columns))
        resolved = resolved.union(current.where("arrived"))
    return resolved.drop("arrived")


def connected_components_by_group(
    edges: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Label each `node` with its `component` (the minimum node ID), independently for each group of `edges`.

    Each group is processed by a single task, so the caller must bound its size.
    """
    return (
        edges.select(*group_cols, "node", "neighbour")
        .groupBy(*group_cols)
        .applyInArrow(label_components, COMPONENTS_SCHEMA)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component` (the minimum node ID), omitting nodes that only have self-loops.

    Every node is contracted into its smallest neighbour until no edges remain, which at least halves
    the node count every two iterations.
    """
    edges = store(
        edges.where(F.col("node") != F.col("neighbour"))
        .select("node", "neighbour")
        .distinct()
    )
    if edges.isEmpty():
        return create_empty_df(edges.sparkSession, COMPONENTS_SCHEMA)

    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    parent_pointers = symmetric_edges.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("target")
    )
    roots = resolve_roots(parent_pointers).select("node", "target")
    contracted_edges = edges.join(roots, "node").join(
        roots.toDF("neighbour", "other"), "neighbour"
    )
    root_components = connected_components(
        contracted_edges.select("target", "other").toDF("node", "neighbour")
    )
    labelled = roots.join(
        root_components.withColumnRenamed("node", "target"), "target", "left"
    )
    return labelled.select("node", F.coalesce("component", "target").alias("component"))


@runs_in_tasks
def label_components(edges: pa.Table) -> pa.Table:
    """Label each `node` with its `component` using union-find. The edges must fit in one task's memory."""
    endpoints = np.stack([edges["node"].to_numpy(), edges["neighbour"].to_numpy()])
    nodes, node_indexes = np.unique(endpoints.ravel(), return_inverse=True)
    left, right = node_indexes.reshape(endpoints.shape)
    parent = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    return pa.table({"node": nodes, "component": nodes[parent]})
