"""Queries that score data with saved models and evaluate model predictions."""

from pyspark.sql import DataFrame, SparkSession

from hoopmill.jobs import monitoring, reporting, serving
from hoopmill.jobs.training import DEFAULT_RUN, RunSpec
from hoopmill.jobs.workspace import Workspace
from hoopmill.ml.model import load_model
from hoopmill.ml.scoring import compute_permutation_errors
from hoopmill.operators import bootstrap, prediction_log
from hoopmill.plans.shared_sql import (
    LOGGED_CTE,
    RATED_CTE,
    RUNS_CTE,
    accuracy_sql,
    build_scored_cte,
)
from hoopmill.sources.tables import read_table, read_tables


def score_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Predict the impact of every rated player row with a saved model, the latest by default."""
    box_scores, saved_models = read_tables(
        spark, data_dir, "box_scores", "saved_models"
    )
    model = load_model(saved_models, run_id)
    return reporting.score_and_store(box_scores, model, Workspace(spark, output_dir))


SCORE_SAVED_MODEL_SQL = f"""
WITH RECURSIVE {RATED_CTE}, {build_scored_cte()}
SELECT match_id, team_key, row_pos, run_id, impact_pred FROM scored
"""


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and rank every saved model on each season, to help select the serving model."""
    return serving.compare_models(
        *read_tables(spark, data_dir, "box_scores", "saved_models")
    )


COMPARE_SAVED_MODELS_SQL = f"""
WITH RECURSIVE {RATED_CTE}, {build_scored_cte("saved_models")},
measured AS (
    SELECT run_id, season, count(*) AS n_rows, {accuracy_sql("impact_pred")}
    FROM scored WHERE season IS NOT NULL GROUP BY ALL
)
SELECT measured.*, coalesce(r2 >= 0.7, false) AS meets_threshold,
    row_number() OVER (PARTITION BY season ORDER BY mae, saved_at DESC, run_id DESC)::INT AS rank_no
FROM measured JOIN saved_models USING (run_id)
"""


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: RunSpec = DEFAULT_RUN,
) -> DataFrame:
    """Evaluate saved models on the latest season, and train a replacement for any that drifted."""
    box_scores, saved_models = read_tables(
        spark, data_dir, "box_scores", "saved_models"
    )
    workspace = Workspace(spark, output_dir)
    decisions_df = serving.retrain_on_drift(box_scores, saved_models, workspace, spec)
    return decisions_df.drop("serving_run_id")


def permutation_importance(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Measure the increase in a saved model's error when each feature is shuffled across players."""
    box_scores, saved_models = read_tables(
        spark, data_dir, "box_scores", "saved_models"
    )
    return compute_permutation_errors(box_scores, load_model(saved_models, run_id))


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared and mean absolute error per run and split from the prediction log."""
    return prediction_log.evaluate(
        *read_tables(spark, data_dir, "prediction_log", "box_scores")
    )


EVALUATE_PREDICTIONS_SQL = f"""
WITH {RATED_CTE}, {LOGGED_CTE}
SELECT run_id, split, count(player_impact) AS n_rows,
    count(*) - count(player_impact) AS n_skipped, {accuracy_sql("logged_pred")}
FROM logged GROUP BY ALL
"""


def record_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert metrics recomputed from the log, update run statuses and return the run history."""
    workspace = Workspace(spark, output_dir)
    log_df, box_scores = read_tables(spark, data_dir, "prediction_log", "box_scores")
    monitoring.backfill_run_history(
        read_table(spark, data_dir, "model_runs"), workspace
    )
    monitoring.upsert_logged_metrics(log_df, box_scores, workspace)
    output_cols = [
        "run_id",
        "origin",
        "experiment",
        "train_r2",
        "test_r2",
        "mae",
        "status",
    ]
    return workspace.runs.read().select(*output_cols)


RECORD_RUN_METRICS_SQL = f"""
WITH {RUNS_CTE},
recomputed AS (
    SELECT run_id, max(r2) FILTER (split = 'train') AS new_train_r2,
        max(r2) FILTER (split = 'test') AS new_test_r2, max(mae) FILTER (split = 'test') AS new_mae
    FROM ({EVALUATE_PREDICTIONS_SQL}) GROUP BY run_id
)
SELECT *, CASE WHEN test_r2 >= 0.7 THEN 'production_ready' ELSE 'needs_tuning' END AS status
FROM (
    SELECT run_id,
        CASE WHEN runs.run_id IS NULL THEN 'inserted' WHEN recomputed.run_id IS NULL THEN 'kept'
            ELSE 'updated' END AS origin,
        experiment, coalesce(new_train_r2, train_r2) AS train_r2,
        coalesce(new_test_r2, test_r2) AS test_r2, coalesce(new_mae, mae) AS mae
    FROM runs FULL JOIN recomputed USING (run_id)
)
"""


def model_decay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deployed model's monthly live accuracy with its test score at training time."""
    tables = read_tables(spark, data_dir, "prediction_log", "box_scores", "model_runs")
    return prediction_log.compute_monthly_decay(*tables)


MODEL_DECAY_BY_MONTH_SQL = f"""
WITH {RATED_CTE}, {LOGGED_CTE}, {RUNS_CTE},
months AS (
    SELECT run_id, date_trunc('month', scored_at)::DATE AS month_start, count(*) AS n_rows,
        {accuracy_sql("logged_pred")}
    FROM usable WHERE split = 'live' GROUP BY ALL
)
SELECT months.*, test_r2 AS trained_r2, coalesce(r2 < test_r2 * 0.9::DOUBLE, false) AS decayed
FROM months LEFT JOIN runs USING (run_id)
"""


def top_three_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each run's predicted top three players match the actual top three."""
    log_df, box_scores = read_tables(spark, data_dir, "prediction_log", "box_scores")
    return prediction_log.compute_top_k_agreement(log_df, box_scores)


TOP_THREE_AGREEMENT_SQL = f"""
WITH {RATED_CTE}, {LOGGED_CTE},
places AS (
    SELECT run_id, match_id,
        row_number() OVER (game ORDER BY logged_pred DESC, team_key, row_pos) AS predicted,
        row_number() OVER (game ORDER BY player_impact DESC, team_key, row_pos) AS actual
    FROM usable WINDOW game AS (PARTITION BY run_id, match_id)
),
compared AS (
    SELECT run_id, bool_or(predicted = 1 AND actual = 1) AS same_best,
        count(*) FILTER (predicted <= 3 AND actual <= 3) AS shared
    FROM places GROUP BY run_id, match_id HAVING count(*) >= 3
)
SELECT run_id, count(*) AS n_matches, count(*) FILTER (same_best) AS n_same_best,
    count(*) FILTER (shared = 3) AS n_same_three, avg(shared) AS mean_overlap
FROM compared GROUP BY run_id
"""


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's bias and error on out-of-sample rows, binned by predicted impact."""
    return prediction_log.compute_calibration(
        *read_tables(spark, data_dir, "prediction_log", "box_scores")
    )


PREDICTION_CALIBRATION_SQL = f"""
WITH {RATED_CTE}, {LOGGED_CTE}
SELECT run_id, floor(logged_pred / 5) * 5 AS band_from, count(*) AS n_rows,
    avg(logged_pred) AS mean_prediction, avg(logged_pred - player_impact) AS bias,
    avg(abs(logged_pred - player_impact)) AS mae
FROM usable WHERE split <> 'train' GROUP BY ALL
"""


def r2_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's test R-squared is significantly above the promotion threshold."""
    log_df, box_scores = read_tables(spark, data_dir, "prediction_log", "box_scores")
    return bootstrap.compute_r2_intervals(log_df, box_scores)
