"""Batch evaluation of trees with shared splits matches node-by-node traversal."""

import numpy as np
import pytest

from hoopmill.ml import forest
from hoopmill.ml.forest import Forest, build_node_table


def make_binned_trees(depth):
    """Build ten trees with few distinct splits: one single leaf and nine with a leaf at node 5."""
    rng, node_ids = np.random.default_rng(3), np.arange(1, 2 << depth)
    node_ids = node_ids[
        [not f"{node_id // 2:b}".startswith("101") for node_id in node_ids]
    ]
    tree_no = np.append(np.repeat(np.arange(9), len(node_ids)), 9)
    node_no = np.append(np.tile(node_ids, 9), 1)
    is_leaf = (node_no >= 1 << depth) | (node_no == 5) | (tree_no == 9)
    feature_no = np.where(is_leaf, -1, rng.integers(0, 4, len(node_no)))
    threshold = rng.integers(0, 9, len(node_no)) / 2
    estimate = rng.normal(size=len(node_no))
    return build_node_table(
        list("abcd"), tree_no, node_no, feature_no, threshold, estimate
    )


@pytest.mark.parametrize("depth, n_rows", [(3, 0), (3, 1), (6, 64), (11, 333)])
def test_predictions_match_tree_traversal(monkeypatch, depth, n_rows):
    values = [*range(5), 1.5, np.nan, np.inf, -np.inf]
    inputs = np.random.default_rng(4).choice(values, (n_rows, 4))
    predictions = Forest(make_binned_trees(depth)).predict(inputs)
    monkeypatch.setattr(forest, "_MOST_TOP_LEVELS", 0)
    assert (
        predictions.tolist()
        == Forest(make_binned_trees(depth)).predict(inputs).tolist()
    )


def test_levels_with_few_distinct_splits_skip_traversal(monkeypatch):
    monkeypatch.delattr(Forest, "_child")
    assert np.isfinite(Forest(make_binned_trees(6)).predict(np.ones((5, 4)))).all()
