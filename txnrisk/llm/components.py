"""Connected components, computed in memory for graphs that fit in a task and on Spark for graphs of any size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import skew_join_aggregate, checkpoint_and_clean_shuffle
from txnrisk.workspace import release


def spanning_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a graph to one (node, root) edge per non-root node, where the root is the component's minimum node."""
    codes, nodes = pd.factorize(np.concatenate([left, right]), sort=True)
    edges = codes.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges.compress(edges[0] != edges[1], axis=1)).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[non_roots], nodes[parent[non_roots]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return skew_join_aggregate(edges, min_neighbours, "root", how="left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = skew_join_aggregate(
        edges, edges.groupBy("node").agg(F.min("root").alias("least")), "node"
    )
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_greater", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_greater").alias("is_greater"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("is_greater") == 1) & (F.col("degree") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from `node` to a smaller `root`, map each non-minimum node to its component's minimum as `root`.

    Uses the alternating large-star/small-star algorithm of Kiveris et al. (2014), which converges in a logarithmic
    number of iterations in practice. Neighbours are aggregated or joined, never collected, so huge components are safe.
    """
    edges = checkpoint_and_clean_shuffle(edges.distinct())
    while not _is_star_forest(edges):
        edges, previous_edges = (
            checkpoint_and_clean_shuffle(_small_star(_large_star(edges))),
            edges,
        )
        release(previous_edges)
    return edges
