"""Jobs that select which saved models to serve."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when

from hoopmill.functions.columns import null_to_zero
from hoopmill.functions.grading import DEFAULT_THRESHOLDS, Gates
from hoopmill.jobs.training import (
    DEFAULT_RUN,
    RunSpec,
    held_out_part,
    split_examples,
    train_on_examples,
)
from hoopmill.jobs.workspace import Workspace
from hoopmill.ml.features import build_training_matrix
from hoopmill.ml.model import iter_model_batches, load_model
from hoopmill.ml.scoring import compute_accuracy
from hoopmill.runtime import materialize


def compare_models(
    box_scores: DataFrame,
    saved_models: DataFrame,
    thresholds: Gates = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Evaluate every model on every season and rank by MAE; ties go to the newer model."""
    examples = build_training_matrix(
        box_scores.filter(col("season").isNotNull()), "season"
    )
    metrics = _compute_accuracy_by_model(examples, saved_models, "season")
    sort_order = [col("mae"), desc("saved_at"), desc("run_id")]
    return metrics.join(saved_models.select("run_id", "saved_at"), "run_id").select(
        *metrics.columns,
        thresholds.is_ready(col("r2")).alias("meets_threshold"),
        row_number()
        .over(Window.partitionBy("season").orderBy(*sort_order))
        .alias("rank_no"),
    )


def retrain_on_drift(
    box_scores: DataFrame,
    saved_models: DataFrame,
    workspace: Workspace,
    spec: RunSpec = DEFAULT_RUN,
) -> DataFrame:
    """Evaluate each model on the latest season's test rows, and train one candidate if any drifts.

    The stored result maps each existing model to its ``serving_run_id``. No model is deleted.
    """
    thresholds = spec.gates
    has_drift = col("drift")
    new_run_id = None
    new_r2 = None
    with split_examples(box_scores, "season") as examples:
        test_df = held_out_part(examples)
        latest_season = test_df.agg(F.max("season")).first()[0]
        latest_test_df = test_df.filter(col("season") == lit(latest_season))
        drift_checks = (
            saved_models.select("run_id")
            .join(
                _compute_accuracy_by_model(latest_test_df, saved_models),
                "run_id",
                "left",
            )
            .select(
                "run_id",
                null_to_zero("n_rows").alias("n_check"),
                col("r2").alias("old_r2"),
                thresholds.is_drifting(col("r2")).alias("drift"),
            )
        )
        if not drift_checks.filter(has_drift).isEmpty():
            new_run_id = train_on_examples(examples, workspace, spec).run_id
            candidate_model = load_model(workspace.models.read(), new_run_id)
            new_r2 = compute_accuracy(latest_test_df, [candidate_model]).first().r2

    should_replace = thresholds.is_ready(col("new_r2"))
    decision = (
        when(~has_drift, "keep")
        .when(should_replace, "replace")
        .otherwise("needs_tuning")
    )
    serving_run_id = when(should_replace, lit(new_run_id)).otherwise(col("run_id"))
    return workspace.table("serving_models", "run_id").upsert(
        drift_checks.withColumn("new_r2", when(has_drift, lit(new_r2).cast("double")))
        .withColumn("decision", decision)
        .withColumn("serving_run_id", serving_run_id)
    )


def _compute_accuracy_by_model(
    examples: DataFrame, saved_models: DataFrame, *group_columns: str
) -> DataFrame:
    batch_metrics = [
        materialize(compute_accuracy(examples, batch, *group_columns))
        for batch in iter_model_batches(saved_models)
    ]
    if not batch_metrics:
        raise ValueError("No model has been saved")
    return reduce(DataFrame.unionByName, batch_metrics)
