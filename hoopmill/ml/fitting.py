"""Distributed training of the player-impact random forest.

MLlib updates every tree's histograms for each row, which is slow once they no longer fit in the CPU
cache. It is therefore used for small datasets and very deep or wide forests, and ``large_forest``
handles the rest. Both use the same settings, but their bootstrap samples and bin edges differ.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, get, lit, when, xxhash64

from hoopmill.functions.columns import quoted
from hoopmill.ml import large_forest
from hoopmill.ml.features import LABEL
from hoopmill.ml.forest import build_node_table
from hoopmill.ml.model import DEFAULT_SETTINGS, ForestSettings, ImpactModel
from hoopmill.ml.scaler import Scaler
from hoopmill.ml.tree_levels import stored_form
from hoopmill.runtime import (
    cached,
    run_concurrently,
    heap_mb_per_task,
    new_scratch_path,
)

# Each task shuffles one histogram per node, so small datasets train faster with fewer tasks.
_FIRST_TASKS, _ROWS_PER_FIRST_TASK = 8, 20_000
_ROWS_PER_TASK = 500_000
# Each running task keeps one pass's histograms in memory. A smaller budget only adds passes.
_MAX_HISTOGRAM_MB = 256
_HEAP_PER_HISTOGRAM_MB = 6


@dataclass(frozen=True)
class _FittedForest:
    scaler: Scaler
    borders: dict[str, np.ndarray]
    nodes: np.ndarray


@dataclass
class WarmStartCache:
    """Cache of the latest large forest for each training DataFrame and settings.

    A fit on a subset of the features warm-starts from it and regrows only branches that can differ.
    """

    growths: dict[tuple[DataFrame, ForestSettings], _FittedForest] = field(
        default_factory=dict
    )

    def covering(
        self, training: DataFrame, settings: ForestSettings, features: Sequence[str]
    ) -> _FittedForest | None:
        """Return the cached forest if it was fitted on a superset of ``features``, else None."""
        forest = self.growths.get((training, settings))
        return (
            forest if forest and set(features) <= set(forest.scaler.features) else None
        )


def fit_impact_model(
    training: DataFrame,
    features: Sequence[str],
    settings: ForestSettings = DEFAULT_SETTINGS,
    run_id: str | None = None,
    earlier: WarmStartCache | None = None,
) -> ImpactModel:
    """Fit a scaler and a random forest on all rows of the given training matrix.

    Constant features can't be split on, so they are excluded from the fit and get importance 0.
    Training is deterministic for the same data and settings, regardless of the number of cores.
    """
    [model] = fit_impact_models(training, features, [settings], earlier)
    return replace(model, run_id=run_id) if run_id else model


def fit_impact_models(
    training: DataFrame,
    features: Sequence[str],
    grid: Sequence[ForestSettings],
    earlier: WarmStartCache | None = None,
) -> list[ImpactModel]:
    """Fit one model per entry in ``grid``, as ``fit_impact_model`` does, reusing shared work."""
    earlier = earlier or WarmStartCache()
    warm_start = grid and earlier.covering(training, grid[0], features)
    scaler = (
        warm_start.scaler.only(features)
        if warm_start and features
        else Scaler.fit(training, features)
    )
    if not scaler.n_rows:
        raise ValueError("There are no training rows or no features to fit a model on")
    inputs = [name for name in features if name not in scaler.constant] or list(
        features
    )

    large_grid = [
        params
        for params in grid
        if large_forest.suits(scaler.n_rows, len(inputs), params)
    ]
    small_grid = [params for params in grid if params not in large_grid]
    fit_jobs = [
        partial(_fit_small_forest, training, scaler, inputs, params)
        for params in small_grid
    ]
    fitted = dict(
        zip(small_grid, run_concurrently(training.sparkSession, fit_jobs, at_once=2))
    )
    group_key = attrgetter("seed", "max_bins")
    for _, group in groupby(sorted(large_grid, key=group_key), group_key):
        fitted |= _fit_large_forests(training, scaler, inputs, list(group), earlier)
    return [
        ImpactModel(
            scaler, nodes, {name: importances.get(name, 0.0) for name in features}
        )
        for nodes, importances in map(fitted.get, grid)
    ]


def _fit_large_forests(
    training: DataFrame,
    scaler: Scaler,
    inputs: list[str],
    grid: list[ForestSettings],
    earlier: WarmStartCache,
) -> dict[ForestSettings, tuple[pa.Table, dict[str, float]]]:
    """Fit forests that differ only in tree count and depth with a single training run.

    A split does not depend on other trees or on deeper levels, so each forest is exactly the
    largest forest truncated to its own tree count and depth.
    """
    if non_finite := [name for name in inputs if not math.isfinite(scaler.means[name])]:
        raise ValueError(
            f"The features of a forest must be finite, unlike {non_finite}"
        )
    n_trees = max(params.n_trees for params in grid)
    max_depth = max(params.max_depth for params in grid)
    max_params = replace(grid[0], n_trees=n_trees, max_depth=max_depth)
    warm_start = earlier.covering(training, max_params, scaler.features)
    if warm_start and warm_start.borders.keys() >= set(inputs):
        bin_edges = [warm_start.borders[name] for name in inputs]
        initial_nodes = large_forest.narrowed(
            warm_start.nodes, list(warm_start.borders), inputs
        )
    else:
        bin_edges = large_forest.bin_borders(
            training, scaler, inputs, max_params.max_bins
        )
        initial_nodes = None
    row_hash = xxhash64(lit(max_params.seed), *map(quoted, training.columns))
    scaled_cols = [scaler.scaled(training, name) for name in inputs]
    nodes = large_forest.grow_trees(
        training,
        row_hash,
        col(LABEL),
        scaled_cols,
        bin_edges,
        max_params,
        initial_nodes,
    )
    earlier.growths[training, max_params] = _FittedForest(
        scaler, dict(zip(inputs, bin_edges)), nodes
    )
    feature_bins = list(enumerate(bin_edges))
    return {
        params: stored_form(
            large_forest.cut_to(nodes, params), inputs, feature_bins, params.max_depth
        )
        for params in grid
    }


def _fit_small_forest(
    training: DataFrame, scaler: Scaler, inputs: list[str], settings: ForestSettings
) -> tuple[pa.Table, dict[str, float]]:
    spark = training.sparkSession
    regressor = RandomForestRegressor(
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        seed=settings.seed,
        featureSubsetStrategy="all",
        maxMemoryInMB=min(
            _MAX_HISTOGRAM_MB, heap_mb_per_task(spark) // _HEAP_PER_HISTOGRAM_MB
        ),
        cacheNodeIds=True,
    )
    labelled_points = _build_labelled_points(
        training, scaler, inputs, _count_tasks(scaler.n_rows)
    )
    with cached(labelled_points, merge=False) as points:
        model = regressor.fit(points)
        nodes = _extract_nodes(model, inputs, points)
    return nodes, dict(zip(inputs, model.featureImportances.toArray().tolist()))


def _count_tasks(n_rows: int) -> int:
    """Derive the partition count from the row count alone, because MLlib samples per partition."""
    base_tasks = min(math.ceil(n_rows / _ROWS_PER_FIRST_TASK) + 1, _FIRST_TASKS)
    return max(base_tasks, math.ceil(n_rows / _ROWS_PER_TASK))


def _build_labelled_points(
    training: DataFrame, scaler: Scaler, inputs: list[str], n_tasks: int
) -> DataFrame:
    """Return the scaled rows, partitioned and sorted by content so that sampling is reproducible."""
    row_hash = xxhash64(*map(quoted, training.columns)).alias("_lot")
    partitioned = (
        training.select(row_hash, LABEL, *map(quoted, inputs))
        .repartition(n_tasks, "_lot")
        .sortWithinPartitions(LABEL, "_lot")
    )
    return partitioned.select(
        array_to_vector(scaler.vector(partitioned, inputs)).alias("features"),
        col(LABEL).cast("double").alias("label"),
    )


def _extract_nodes(
    model: RandomForestRegressionModel, inputs: list[str], points: DataFrame
) -> pa.Table:
    """Read the tree nodes from the saved MLlib model, the only way to access them all from Python.

    With very few rows, a tree's bootstrap sample may be empty. That tree predicts the mean label.
    """
    path = new_scratch_path(points.sparkSession, "forest")
    model.save(path)
    nodes_df = points.sparkSession.read.parquet(f"{path}/data").select(
        "treeID",
        "nodeData.id",
        "nodeData.leftChild",
        "nodeData.rightChild",
        "nodeData.split.featureIndex",
        get("nodeData.split.leftCategoriesOrThreshold", 0),
        when(col("nodeData.impurityStats")[0] > 0, col("nodeData.prediction")),
    )
    sorted_nodes = nodes_df.toArrow().sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    )
    tree_id, node_id, left, right, feature_idx, threshold, prediction = (
        column.to_numpy() for column in sorted_nodes.columns
    )
    if np.isnan(prediction).any():
        prediction = np.nan_to_num(prediction, nan=points.agg(avg("label")).first()[0])

    tree_start = np.arange(len(node_id)) - node_id
    heap_idx = np.ones(len(node_id), np.int64)
    level = np.flatnonzero(node_id == 0)
    while (parents := level[left[level] >= 0]).size:
        level = np.concatenate(
            [tree_start[parents] + children[parents] for children in (left, right)]
        )
        heap_idx[level] = np.concatenate(
            [2 * heap_idx[parents], 2 * heap_idx[parents] + 1]
        )
    return build_node_table(
        inputs, tree_id, heap_idx, feature_idx, threshold, prediction
    )
