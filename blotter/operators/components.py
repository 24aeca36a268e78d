"""Compute the connected components of a graph from its edge list.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each node is relabelled with its minimum neighbour under a random ordering, and
the resulting self-loops are dropped. Each step shrinks the graph by a constant factor on average,
regardless of its diameter, and fully contracted components need no further work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import join_lookup
from blotter.storage import cut_lineage

# Once the graph has shrunk to this many edges, the remainder is labelled in a single task.
MAX_TASK_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node linked to another; ``edges`` has bigint columns ``a`` and ``b``.

    A component's ID is the ID of one of its nodes.
    """
    label_maps = []
    edges = _simplify_edges(edges)
    while edges.count() > MAX_TASK_EDGES:
        label_maps.append(_min_neighbours(edges, step=len(label_maps)))
        edges = _simplify_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", label_maps[-1]), "b", label_maps[-1]
            )
        )

    components = _label_in_single_task(edges)
    for label_map in reversed(label_maps):
        components = cut_lineage(_relabel_nodes(label_map, "component", components))
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return cut_lineage(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    # The first step orders by node ID, which immediately collapses a star centred on its smallest node.
    sort_key = f"xxhash64(other, {step})" if step else "other"
    neighbours = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, other)")
    return cut_lineage(
        neighbours.groupBy("node").agg(
            F.expr(f"min_by(other, {sort_key}) AS component")
        )
    )


def _relabel_nodes(rows: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their new labels, leaving unmapped nodes unchanged."""
    joined = join_lookup(
        rows,
        label_map.selectExpr(f"node AS {column}", "component AS new_name"),
        [column],
        "left",
    )
    return joined.withColumn(column, F.coalesce("new_name", column)).select(
        rows.columns
    )


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def label_components(table: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            np.concatenate([table["a"], table["b"]]), return_inverse=True
        )
        a, b = np.split(endpoints, 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.table({"node": nodes, "component": nodes[root]})

    return cut_lineage(
        edges.groupBy().applyInArrow(label_components, "node bigint, component bigint")
    )
