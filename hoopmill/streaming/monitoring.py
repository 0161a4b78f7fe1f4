"""Streaming monitors for training runs and their logged predictions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from hoopmill.functions.grading import DEFAULT_THRESHOLDS, Gates
from hoopmill.jobs.workspace import Workspace
from hoopmill.operators.joins import filter_by_keys
from hoopmill.operators.lines import LINE_KEY, get_rated_lines
from hoopmill.operators.prediction_log import compute_daily_errors, select_logged_rows
from hoopmill.operators.run_history import RUN_ORDER, drift_verdicts
from hoopmill.runtime import cached
from hoopmill.sources.keyed_table import KeyedTable
from hoopmill.streaming.memory import IS_NEW, with_adjacent_rows
from hoopmill.streaming.runner import upsert_stream, deduplicate_stream, for_each_batch
from hoopmill.streaming.sources import stage_stream


def monitor_drift(
    runs: DataFrame, workspace: Workspace, thresholds: Gates = DEFAULT_THRESHOLDS
) -> KeyedTable:
    """Classify each new run's drift against the previous run by start time, not arrival order.

    Streaming state supplies the previous and next run, so a micro-batch reads neither the stored
    results nor its experiments' full history. Only new runs and their successors are upserted.
    """
    table = workspace.table("drift_verdicts", "run_id", bucket_by="experiment")

    def upsert_drift(batch: DataFrame) -> None:
        with cached(batch, merge=False):
            new_run_ids = batch.filter(IS_NEW).select(col("run_id").alias("cause"))
            drift_df = drift_verdicts(batch.dropDuplicates(["run_id"]), thresholds)
            exploded_df = drift_df.withColumn(
                "cause", explode(array("run_id", "previous_run_id"))
            )
            changed_df = exploded_df.join(new_run_ids, "cause", "left_semi").drop(
                "cause"
            )
            table.upsert(changed_df.dropDuplicates(["run_id"]))

    scores = runs.select("run_id", "experiment", "start_time", "test_r2")
    adjacent_runs = with_adjacent_rows(scores, "experiment", *RUN_ORDER)
    for_each_batch(adjacent_runs, table, upsert_drift, progress="_neighbours_progress")
    return table


def monitor_prediction_error(
    prediction_log: DataFrame, box_scores: DataFrame, workspace: Workspace
) -> KeyedTable:
    """Maintain each run's daily error by comparing streamed predictions with current box scores.

    Labels are computed only for the matches in each micro-batch. A second streaming query
    aggregates the errors.
    """
    table = workspace.table("daily_prediction_errors", "run_id", "score_date")

    def with_labels(batch: DataFrame) -> DataFrame:
        labels = get_rated_lines(
            filter_by_keys(box_scores, batch, "match_id"), "player_impact"
        )
        return batch.join(labels, LINE_KEY, "left").drop(*LINE_KEY)

    predictions = deduplicate_stream(
        select_logged_rows(prediction_log, "scored_at"), ["run_id", *LINE_KEY]
    )
    errors = compute_daily_errors(
        stage_stream(predictions, workspace, "labelled_predictions", with_labels)
    )
    for_each_batch(errors, table, table.upsert, progress="_errors_progress")
    return table
