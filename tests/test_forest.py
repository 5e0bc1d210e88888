import math
from collections import defaultdict

import numpy as np
import pytest
from txnrisk.queries import anomalies
from txnrisk.queries.inputs import read_scorable_history
from txnrisk.schema import column_of


def group_nodes_by_tree(nodes) -> dict[int, dict]:
    trees = defaultdict(dict)
    for node in nodes.collect():
        trees[node.tree_no][node.node_no] = node
    return trees


def validate_subtree(
    tree: dict, payments: dict, depth_limit: int, node_no: int = 1
) -> list[int]:
    """Assert that a subtree satisfies the isolation tree invariants and return its transaction IDs."""
    node = tree[node_no]
    at_max_depth = node_no.bit_length() - 1 == depth_limit
    if node.feature is None:
        ids = node.txn_ids
        assert ids == sorted(ids) and node.split_value is None
        assert at_max_depth or len({payments[txn_id][2:-1] for txn_id in ids}) == 1
    else:
        left, right = (
            validate_subtree(tree, payments, depth_limit, 2 * node_no + side)
            for side in (0, 1)
        )
        left_values, right_values = (
            [payments[txn_id][column_of(node.feature)] for txn_id in side]
            for side in (left, right)
        )
        assert (
            max(left_values) <= node.split_value < min(right_values)
            and node.txn_ids is None
            and not at_max_depth
        )
        ids = left + right
    assert node.n_rows == len(ids) == len(set(ids))
    return ids


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_trees_are_valid_and_independently_sampled(spark, request, data):
    data_dir = request.getfixturevalue(data)
    payments = {
        row.txn_id: row for row in read_scorable_history(spark, data_dir).collect()
    }
    trees = group_nodes_by_tree(anomalies.iforest_fit(spark, data_dir))
    samples = [
        validate_subtree(trees[tree_no], payments, depth_limit=8)
        for tree_no in range(100)
    ]
    assert {len(sample) for sample in samples} == {256}

    inclusion_counts = np.bincount(
        np.concatenate(samples), minlength=max(payments) + 1
    )[list(payments)]
    inclusion_prob = 256 / len(payments)
    assert inclusion_counts.var() == pytest.approx(
        100 * inclusion_prob * (1 - inclusion_prob), rel=0.2
    )
    assert abs(np.corrcoef(list(payments), inclusion_counts)[0, 1]) < 4 / math.sqrt(
        len(payments)
    )


def test_approximate_cutoff_is_within_rank_error_tolerance(spark, small_data):
    scores = np.sort(anomalies.iforest_score(spark, small_data).toArrow()["score"])
    n_rows, cutoff, n_anomalies = anomalies.anomaly_cutoff_approx(
        spark, small_data
    ).first()
    assert (n_rows, n_anomalies) == (len(scores), (scores > cutoff).sum())
    assert (
        np.abs(np.flatnonzero(scores == cutoff) + 1 - 0.95 * n_rows).min()
        <= 0.001 * n_rows + 1
    )


def test_empty_input_returns_no_nodes_and_null_cutoff(spark, empty_data):
    assert anomalies.iforest_fit(spark, empty_data).collect() == []
    assert tuple(anomalies.anomaly_cutoff_approx(spark, empty_data).first()) == (
        0,
        None,
        0,
    )
