"""Isolation forest persistence: one row per tree, with nodes referencing their children by array index."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.errors import MissingInputError, TxnRiskError
from txnrisk.operators.forest import Forest
from txnrisk.sources.tables import read_table_at

# Forests are broadcast. These limits cap the size at about 100 MB; a default forest takes about 1 MB.
MAX_TREES = 2000
MAX_DEPTH = 10


def _number_nodes(
    tree_no: int, nodes: list[dict], index: int = 0, node_no: int = 1
) -> Iterator[tuple]:
    if node_no.bit_length() - 1 > MAX_DEPTH:
        raise TxnRiskError(f"A saved tree is more than {MAX_DEPTH} splits deep.")
    node = nodes[index]
    yield tree_no, node_no, node["split_feature"], node["split_value"], node["n_rows"]
    if node["split_feature"] is not None:
        yield from _number_nodes(tree_no, nodes, node["left_node"], 2 * node_no)
        yield from _number_nodes(tree_no, nodes, node["right_node"], 2 * node_no + 1)


def to_saved_trees(nodes: DataFrame) -> DataFrame:
    """Convert the nodes from `grow_forest` to the `saved_trees` schema."""

    def find_node_index(node_no: Column) -> Column:
        return F.nullifzero(F.array_position("nodes.node_no", node_no)).cast("int") - 1

    def to_saved_node(node: Column) -> Column:
        return F.struct(
            node["feature_no"].alias("split_feature"),
            node["split_value"].alias("split_value"),
            find_node_index(2 * node["node_no"]).alias("left_node"),
            find_node_index(2 * node["node_no"] + 1).alias("right_node"),
            node["n_rows"].alias("n_rows"),
        )

    sorted_nodes = F.sort_array(
        F.collect_list(F.struct("node_no", "feature_no", "split_value", "n_rows"))
    )
    trees = nodes.groupBy(F.col("tree_no").cast("bigint").alias("tree_id")).agg(
        sorted_nodes.alias("nodes")
    )
    return trees.withColumn("nodes", F.transform("nodes", to_saved_node))


def load_forest(spark: SparkSession, path: str) -> Forest:
    """Load a forest from a `saved_trees` table."""
    trees = (
        read_table_at(spark, path, "saved_trees")
        .limit(MAX_TREES + 1)
        .toArrow()
        .sort_by("tree_id")
    )
    if not trees.num_rows:
        raise MissingInputError(f"There are no trees at {path}.")
    if trees.num_rows > MAX_TREES:
        raise TxnRiskError(f"{path} holds more than {MAX_TREES} trees.")
    indexed_trees = enumerate(trees["nodes"].to_pylist())
    return Forest.of(
        node
        for tree_no, nodes in indexed_trees
        for node in _number_nodes(tree_no, nodes)
    )
