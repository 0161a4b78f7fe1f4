"""Jobs that maintain the run history and alert on model drift."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from hoopmill.functions.grading import DEFAULT_THRESHOLDS, Gates
from hoopmill.jobs.workspace import Workspace
from hoopmill.operators import prediction_log, run_history

_METRIC_COLUMNS = ["train_r2", "test_r2", "mae"]


def has_experiment_drift(
    runs: DataFrame, allowed_fall: float = Gates.allowed_fall
) -> bool:
    """Check whether any experiment's latest run lost over ``allowed_fall`` of the prior score."""
    drift_checks = run_history.check_current_drift(
        runs, Gates(allowed_fall=allowed_fall)
    )
    return not drift_checks.filter("drift").isEmpty()


def store_new_alerts(alerts: DataFrame, workspace: Workspace) -> DataFrame:
    """Append alerts for runs that have none yet, and return all stored alerts."""
    existing_alerts = workspace.alerts.read(alerts.schema)
    workspace.alerts.upsert(alerts.join(existing_alerts, "run_id", "left_anti"))
    return workspace.alerts.read(alerts.schema)


def backfill_run_history(
    runs: DataFrame, workspace: Workspace, thresholds: Gates = DEFAULT_THRESHOLDS
) -> None:
    """Insert past runs into the run history with a quality status, skipping existing runs."""
    graded_runs = run_history.nullify_nan_scores(runs).withColumns(
        {"origin": lit("kept"), "status": thresholds.status(col("test_r2"))}
    )
    existing_ids = workspace.runs.read(runs.select("run_id").schema)
    workspace.runs.upsert(graded_runs.join(existing_ids, "run_id", "left_anti"))


def upsert_logged_metrics(
    logged_predictions: DataFrame,
    box_scores: DataFrame,
    workspace: Workspace,
    thresholds: Gates = DEFAULT_THRESHOLDS,
) -> None:
    """Upsert the metrics recomputed from the prediction log into the run history.

    A metric that can't be recomputed keeps its existing value, as do a run's other columns.
    """
    recomputed = prediction_log.compute_run_metrics(logged_predictions, box_scores)
    existing_runs = workspace.runs.read()
    was_inserted = (
        col("origin") == "inserted" if "origin" in existing_runs.columns else lit(False)
    )
    existing_runs = existing_runs.withColumn(
        "origin", when(was_inserted, "inserted").otherwise("updated")
    )
    workspace.runs.upsert(
        recomputed.select("run_id", struct(*_METRIC_COLUMNS).alias("_new"))
        .join(existing_runs, "run_id", "left")
        .withColumns(
            {name: coalesce(col("_new")[name], name) for name in _METRIC_COLUMNS}
        )
        .withColumn("status", thresholds.status(col("test_r2")))
        .fillna({"origin": "inserted"})
        .drop("_new")
    )
