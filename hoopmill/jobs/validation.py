"""Random forest jobs for tuning, cross-validation, backtesting and feature selection."""

import itertools
import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import col, lag, lit

from hoopmill.functions.accuracy import accuracy_metrics
from hoopmill.jobs.training import (
    DEFAULT_RUN,
    OUTCOME_SCHEMA,
    UNMEASURED,
    RunSpec,
    as_runs,
    held_out_part,
    model_outcome,
    save_model,
    split_examples,
    training_part,
)
from hoopmill.jobs.workspace import Workspace
from hoopmill.ml.features import LABEL, get_feature_names
from hoopmill.ml.fitting import WarmStartCache, fit_impact_model, fit_impact_models
from hoopmill.ml.model import DEFAULT_SETTINGS, ForestSettings, ImpactModel, utc_now
from hoopmill.ml.scoring import PREDICTION, compute_accuracy, score
from hoopmill.ml.splits import TEST_PERCENT, hash_bucket
from hoopmill.operators.joins import look_up
from hoopmill.operators.lines import LINE_KEY
from hoopmill.runtime import run_concurrently, materialize, create_small_df

VALIDATION_PERCENT = 20
TUNING_SUFFIX = "_tuning"
_TUNING_SCHEMA = (
    "n_trees int, max_depth int, n_fit bigint, n_validation bigint, validation_r2 double,"
    " chosen boolean, test_r2 double"
)
_PRUNING_SCHEMA = (
    "round_no int, n_features int, features array<string>, importances array<double>,"
    " test_r2 double"
)


def tune_forest(
    box_scores: DataFrame,
    workspace: Workspace,
    spec: RunSpec = DEFAULT_RUN,
    tree_counts: Sequence[int] = (50, 100),
    depths: Sequence[int] = (5, 10),
) -> DataFrame:
    """Grid search tree count and depth on validation rows, and refit the best on all training rows.

    Each trial is recorded as a run in a separate experiment with the ``_tuning`` suffix, so trials
    never affect drift detection for the main experiment. The best model is saved. Ties go to the
    simpler configuration.
    """
    spark, start_time = workspace.spark, utc_now()
    param_grid = [
        replace(spec.settings, n_trees=n_trees, max_depth=depth)
        for depth, n_trees in itertools.product(sorted(depths), sorted(tree_counts))
    ]
    with split_examples(box_scores) as examples:
        features = get_feature_names(examples)
        train_df = training_part(examples)
        is_validation = col("bucket_no") < TEST_PERCENT + VALIDATION_PERCENT
        models = fit_impact_models(
            train_df.filter(~is_validation), features, param_grid
        )
        n_fit = models[0].scaler.n_rows
        trials = _evaluate_models(train_df.filter(is_validation), models)
        scores = [-math.inf if trial.r2 is None else trial.r2 for trial in trials]
        best_index = scores.index(max(scores))
        models[best_index] = fit_impact_model(
            train_df, features, param_grid[best_index]
        )
        [test_metrics] = _evaluate_models(held_out_part(examples), [models[best_index]])
    save_model(models[best_index], workspace)

    runs, summary = [], []
    for i, (settings, model, trial) in enumerate(zip(param_grid, models, trials)):
        outcome = model_outcome(model, test_metrics if i == best_index else UNMEASURED)
        outcome["validation_r2"] = trial.r2
        outcome_df = create_small_df(
            spark, [outcome], f"{OUTCOME_SCHEMA}, validation_r2 double"
        )
        trial_spec = replace(
            spec, settings=settings, experiment=spec.experiment + TUNING_SUFFIX
        )
        runs.append(as_runs(outcome_df, trial_spec, start_time))
        split_sizes = {"n_fit": n_fit, "n_validation": trial.n_rows}
        summary.append(
            vars(settings) | outcome | split_sizes | {"chosen": i == best_index}
        )
    workspace.runs.upsert(reduce(DataFrame.unionByName, runs))
    return create_small_df(spark, summary, _TUNING_SCHEMA)


def cross_validate(
    box_scores: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS, n_folds: int = 3
) -> DataFrame:
    """Return out-of-fold predictions and each fold's R2, using folds grouped by match."""
    with split_examples(box_scores) as examples:
        with_folds = examples.withColumn(
            "fold_no", hash_bucket(n_folds, ["match_id"], settings.seed) + 1
        )
        non_empty_folds = with_folds.select("fold_no").distinct().collect()
        fold_filters = [col("fold_no") == fold_no for (fold_no,) in non_empty_folds]
        scored = _predict_held_out(
            with_folds, [(~in_fold, in_fold) for in_fold in fold_filters], settings
        )
        predictions = materialize(
            scored.select(*LINE_KEY, "fold_no", LABEL, PREDICTION)
        )
    fold_metrics = predictions.groupBy("fold_no").agg(*accuracy_metrics())
    return look_up(
        predictions,
        fold_metrics.select("fold_no", col("r2").alias("fold_r2")),
        ["fold_no"],
    )


def backtest_seasons(
    box_scores: DataFrame, workspace: Workspace, spec: RunSpec = DEFAULT_RUN
) -> DataFrame:
    """Predict each season from the earlier ones, store the predictions, and flag drops in R2."""
    season = col("season")
    with split_examples(box_scores.filter(season.isNotNull()), "season") as examples:
        season_counts = sorted(examples.groupBy("season").count().collect())
        splits = [(season < name, season == name) for name, _ in season_counts[1:]]
        scored = _predict_held_out(examples, splits, spec.settings)
        predictions = workspace.table("backtest_predictions", *LINE_KEY).replace(
            scored.select(*LINE_KEY, "season", LABEL, PREDICTION)
        )

    cumulative_counts = itertools.accumulate(count for _, count in season_counts)
    train_sizes = [
        {"season": name, "n_train": n}
        for (name, _), n in zip(season_counts[1:], cumulative_counts)
    ]
    previous_r2 = lag("r2").over(Window.orderBy("season"))
    return (
        predictions.groupBy("season")
        .agg(*accuracy_metrics())
        .join(
            create_small_df(
                workspace.spark, train_sizes, "season string, n_train bigint"
            ),
            "season",
        )
        .withColumn("drift", spec.gates.has_fallen(col("r2"), previous_r2))
        .withColumnsRenamed({"n_rows": "n_test", "r2": "test_r2"})
        .select("season", "n_train", "n_test", "test_r2", "mae", "drift")
    )


def prune_features(
    box_scores: DataFrame,
    settings: ForestSettings = DEFAULT_SETTINGS,
    n_rounds: int = 4,
) -> DataFrame:
    """Run recursive feature elimination, scoring each round and keeping the more important half."""
    results = []
    with split_examples(box_scores) as examples:
        features, train_df = get_feature_names(examples), training_part(examples)
        warm_start_cache = WarmStartCache()
        for round_no in range(1, n_rounds + 1):
            model = fit_impact_model(
                train_df, features, settings, earlier=warm_start_cache
            )
            [test_metrics] = _evaluate_models(held_out_part(examples), [model])
            ranked = sorted(
                model.importances.items(), key=lambda item: (-item[1], item[0])
            )
            names, importances = map(list, zip(*ranked))
            results.append(
                {
                    "round_no": round_no,
                    "n_features": len(names),
                    "features": names,
                    "importances": importances,
                    "test_r2": test_metrics.r2,
                }
            )
            features = names[: math.ceil(len(names) / 2)]
    return create_small_df(box_scores.sparkSession, results, _PRUNING_SCHEMA)


def _evaluate_models(examples: DataFrame, models: Sequence[ImpactModel]) -> list[Row]:
    metrics_by_run_id = {
        row.run_id: row for row in compute_accuracy(examples, models).collect()
    }
    return [metrics_by_run_id.get(model.run_id, UNMEASURED) for model in models]


def _predict_held_out(
    examples: DataFrame,
    splits: Sequence[tuple[Column, Column]],
    settings: ForestSettings,
) -> DataFrame:
    """For each (train, test) pair of filters, fit on the training rows and score the test rows."""
    fit = partial(
        fit_impact_model, features=get_feature_names(examples), settings=settings
    )
    fit_tasks = [partial(fit, examples.filter(is_train)) for is_train, _ in splits]
    models = run_concurrently(examples.sparkSession, fit_tasks, at_once=2)
    scored = [
        score(examples.filter(is_test), model)
        for (_, is_test), model in zip(splits, models)
    ]
    empty_df = examples.filter(lit(False)).withColumn(PREDICTION, lit(0.0))
    return reduce(DataFrame.unionByName, scored, empty_df)
