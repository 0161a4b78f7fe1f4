"""Vectorized tree traversal matches row-by-row traversal."""

import numpy as np
import pytest

from hoopmill.ml.forest import Forest, build_node_table
from hoopmill.ml.model import load_model
from hoopmill.sources.tables import read_table
from tests.builders import nth_day, load_points_model, table


@pytest.fixture(scope="module")
def nodes(spark, data_dir):
    return load_model(read_table(spark, data_dir, "saved_models")).nodes


def test_predictions_match_row_by_row_traversal(nodes):
    forest = Forest(nodes)
    inputs = np.random.default_rng(10).normal(size=(20, len(forest.features)))
    nodes_by_key = {
        (node["tree_no"], node["node_no"]): node for node in nodes.to_pylist()
    }

    def predict_tree(tree_no, row):
        node = nodes_by_key[tree_no, 1]
        while node["feature"]:
            goes_right = row[forest.features.index(node["feature"])] > node["threshold"]
            node = nodes_by_key[tree_no, 2 * node["node_no"] + goes_right]
        return node["estimate"]

    trees = nodes["tree_no"].unique().to_pylist()
    expected = [
        np.mean([predict_tree(tree_no, row) for tree_no in trees]) for row in inputs
    ]
    assert forest.predict(inputs) == pytest.approx(expected)
    assert forest.predict(inputs[:1])[0] == forest.predict(inputs)[0]


def test_prediction_deltas_match_rescoring_with_one_feature_replaced(nodes):
    forest = Forest(nodes)
    inputs, substitutes = np.random.default_rng(11).normal(
        size=(2, 200, len(forest.features))
    )
    deltas = forest.changes(inputs, substitutes)
    for column in range(len(forest.features)):
        perturbed = inputs.copy()
        perturbed[:, column] = substitutes[:, column]
        expected = forest.predict(perturbed) - forest.predict(inputs)
        assert deltas[:, column] == pytest.approx(expected, abs=1e-9)


def test_value_equal_to_threshold_takes_left_branch(spark):
    forest = Forest(load_points_model(spark).nodes)
    assert list(forest.predict(np.array([[0.0], [1e-12], [5.0], [5.1]]))) == [
        1,
        2,
        2,
        3,
    ]


def test_load_model_rejects_missing_or_empty_model(spark):
    with pytest.raises(ValueError, match="No model"):
        load_model(table(spark, "saved_models", []))
    empty_model = {"run_id": "r", "saved_at": nth_day(0), "features": [], "nodes": []}
    with pytest.raises(ValueError, match="nodes"):
        load_model(table(spark, "saved_models", [empty_model]))


@pytest.mark.parametrize("depths", [(0,), (0, 1, 3, 8, 10)])
def test_batched_prediction_deltas_match_rescoring_at_any_tree_depth(depths):
    rng = np.random.default_rng(12)
    node_specs = [
        (tree, n, n < 2**d) for tree, d in enumerate(depths) for n in range(1, 2 << d)
    ]
    tree_no, node_no, is_split = map(np.array, zip(*node_specs))
    feature_indices = np.where(is_split, rng.integers(0, 6, len(node_specs)), -1)
    thresholds, estimates = rng.normal(size=(2, len(node_specs))).round(1)
    forest = Forest(
        build_node_table(
            list("abcdef"), tree_no, node_no, feature_indices, thresholds, estimates
        )
    )

    values = rng.normal(size=(4, 300, len(forest.features))).round(1)
    values[rng.random(values.shape) < 0.02] = np.nan
    inputs, batch = values[0], values[1:]
    for substitutes, deltas in zip(batch, forest.changes(inputs, batch), strict=True):
        for column in range(len(forest.features)):
            perturbed = inputs.copy()
            perturbed[:, column] = substitutes[:, column]
            expected = forest.predict(perturbed) - forest.predict(inputs)
            assert deltas[:, column] == pytest.approx(expected, abs=1e-9)
