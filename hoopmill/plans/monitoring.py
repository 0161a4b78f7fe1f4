"""Model monitoring queries over the training run history."""

from pyspark.sql import DataFrame, SparkSession

from hoopmill.functions.grading import DEFAULT_THRESHOLDS, Gates
from hoopmill.jobs.monitoring import store_new_alerts
from hoopmill.jobs.workspace import Workspace
from hoopmill.operators import run_history
from hoopmill.plans.shared_sql import RUNS_CTE
from hoopmill.sources.tables import read_table, read_tables


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent training runs with their evaluation metrics."""
    return run_history.get_latest_runs(read_table(spark, data_dir, "model_runs"))


LATEST_RUNS_SQL = f"""
WITH {RUNS_CTE}
SELECT run_id, row_number() OVER (ORDER BY start_time DESC, run_id DESC)::INT AS rank_no,
    experiment, start_time, test_r2, mae
FROM runs QUALIFY rank_no <= 10
"""


def run_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each run's display and report names from ``run_name`` or its start time."""
    return run_history.run_labels(read_table(spark, data_dir, "model_runs"))


RUN_LABELS_SQL = """
SELECT run_id,
    coalesce(nullif(run_name, ''), CASE WHEN launcher = 'scheduler'
        THEN strftime(start_time, 'airflow_run_%Y%m%d')
        ELSE strftime(start_time, 'pipeline_run_%Y%m%d_%H%M%S') END) AS run_label,
    CASE WHEN launcher = 'scheduler' THEN strftime(start_time, 'report_%Y%m%d_%H%M%S.txt')
        ELSE 'report_' || run_label || '.txt' END AS report_name
FROM model_runs
"""


def run_quality_gates(
    spark: SparkSession, data_dir: str, gates: Gates = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Evaluate each run's promotion status, quality tier, absolute drift and pass/fail result."""
    return run_history.apply_quality_gates(
        read_table(spark, data_dir, "model_runs"), gates
    )


RUN_QUALITY_GATES_SQL = f"""
WITH {RUNS_CTE}
SELECT run_id, test_r2,
    CASE WHEN test_r2 >= 0.7 THEN 'production_ready' ELSE 'needs_tuning' END AS status,
    CASE WHEN test_r2 < 0.7 THEN 'QUALITY_FAIL' WHEN test_r2 < 0.8 THEN 'QUALITY_WARNING'
        WHEN test_r2 >= 0.8 THEN 'QUALITY_EXCELLENT' END AS quality_tier,
    CASE WHEN test_r2 < 0.7 THEN 'drift' WHEN test_r2 < 0.75 THEN 'warning'
        WHEN test_r2 >= 0.75 THEN 'ok' END AS drift_level,
    coalesce(test_r2 < 0.7, false) AS send_alert, coalesce(test_r2 >= 0.7, false) AS passed
FROM runs
"""


def relative_drift(
    spark: SparkSession, data_dir: str, gates: Gates = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compare each run with the previous run in its experiment to detect drops in test R-squared."""
    runs = read_table(spark, data_dir, "model_runs")
    return run_history.drift_verdicts(runs, gates).drop("start_time")


_IN_ORDER = "WINDOW in_order AS (PARTITION BY experiment ORDER BY start_time, run_id)"
RELATIVE_DRIFT_SQL = f"""
WITH {RUNS_CTE}
SELECT run_id, experiment, test_r2, lag(run_id) OVER in_order AS previous_run_id,
    lag(test_r2) OVER in_order AS previous_r2,
    coalesce(test_r2 < previous_r2 * 0.9::DOUBLE, false) AS relative_drift,
    coalesce(test_r2 < 0.7, false) AS absolute_drift
FROM runs {_IN_ORDER}
"""


def check_model_drift(
    spark: SparkSession, data_dir: str, allowed_fall: float = Gates.allowed_fall
) -> DataFrame:
    """Check each experiment's latest run for drift relative to its previous run.

    A run has drifted if its test R-squared dropped by more than ``allowed_fall`` (10% by default).
    """
    runs = read_table(spark, data_dir, "model_runs")
    return run_history.check_current_drift(runs, Gates(allowed_fall=allowed_fall))


CHECK_MODEL_DRIFT_SQL = f"""
WITH {RUNS_CTE}
SELECT experiment, count(*) OVER in_order AS n_runs, run_id AS latest_run_id, test_r2 AS latest_r2,
    lag(run_id) OVER in_order AS previous_run_id, lag(test_r2) OVER in_order AS previous_r2,
    coalesce(test_r2 < previous_r2 * 0.9::DOUBLE, false) AS drift
FROM runs {_IN_ORDER} QUALIFY lead(run_id) OVER in_order IS NULL
"""


def drift_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return one alert for each run that scored below the drift threshold."""
    alerts = run_history.build_drift_alerts(read_table(spark, data_dir, "model_runs"))
    return store_new_alerts(alerts, Workspace(spark, output_dir))


DRIFT_ALERTS_SQL = f"""
WITH {RUNS_CTE}
SELECT run_id, experiment, start_time, test_r2,
    last_value(CASE WHEN test_r2 >= 0.7 THEN run_id END IGNORE NULLS) OVER in_order
        AS last_good_run_id,
    printf('Model drift: test R-squared is %.6f, below the threshold of 0.7', test_r2) AS message
FROM runs {_IN_ORDER} QUALIFY test_r2 < 0.7
"""


def drift_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each experiment's consecutive below-threshold runs into episodes with recovery times."""
    return run_history.drift_episodes(read_table(spark, data_dir, "model_runs"))


DRIFT_EPISODES_SQL = f"""
WITH {RUNS_CTE},
marked AS (
    SELECT *, coalesce(lag(test_r2) OVER in_order >= 0.7, true) AS opens,
        lead(start_time) OVER in_order AS next_start
    FROM runs WHERE test_r2 IS NOT NULL {_IN_ORDER}
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER in_order::INT AS episode_no
    FROM marked WHERE test_r2 < 0.7 {_IN_ORDER}
)
SELECT experiment, episode_no, first(run_id ORDER BY start_time, run_id) AS first_run_id,
    min(start_time) AS started_at, count(*) AS n_runs, min(test_r2) AS worst_r2,
    last(next_start ORDER BY start_time, run_id) AS recovered_at
FROM numbered GROUP BY ALL
"""


def production_run_for_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each report request to the latest production-ready run as of the request time."""
    requests, runs = read_tables(spark, data_dir, "report_requests", "model_runs")
    return run_history.asof_join_serving_runs(requests, runs)


PRODUCTION_RUN_FOR_REQUEST_SQL = f"""
WITH {RUNS_CTE},
releases AS (
    SELECT * FROM runs WHERE test_r2 >= 0.7 AND end_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment, end_time ORDER BY run_id DESC) = 1
)
SELECT request_id, asked.experiment, run_id, test_r2,
    (requested_at::DATE - end_time::DATE)::INT AS age_days
FROM (SELECT DISTINCT * FROM report_requests) asked
ASOF LEFT JOIN releases ON releases.experiment = asked.experiment AND requested_at >= end_time
"""


def hyperparameter_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's random forest hyperparameter combinations by best test R-squared."""
    return run_history.settings_leaderboard(read_table(spark, data_dir, "model_runs"))


HYPERPARAMETER_LEADERBOARD_SQL = f"""
WITH {RUNS_CTE}
SELECT experiment, n_estimators, max_depth, count(*) AS n_runs,
    count(*) FILTER (test_r2 >= 0.7) AS n_ready, avg(test_r2) AS mean_r2, max(test_r2) AS best_r2,
    last(run_id ORDER BY test_r2, start_time, run_id) AS best_run_id,
    rank() OVER (PARTITION BY experiment ORDER BY max(test_r2) DESC)::INT AS rank_no
FROM runs WHERE n_estimators IS NOT NULL AND max_depth IS NOT NULL AND test_r2 IS NOT NULL
GROUP BY experiment, n_estimators, max_depth
"""


def importance_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in feature importances between consecutive runs of each experiment."""
    return run_history.importance_shift(read_table(spark, data_dir, "model_runs"))


IMPORTANCE_SHIFT_SQL = f"""
WITH weights AS (
    SELECT run_id, feature, sum(weight) AS weight
    FROM (SELECT run_id, unnest(importances, recursive := true) FROM model_runs)
    WHERE feature IS NOT NULL AND NOT isnan(weight) GROUP BY ALL
),
steps AS (
    SELECT run_id, experiment, lag(run_id) OVER in_order AS previous_run_id
    FROM model_runs SEMI JOIN weights USING (run_id) {_IN_ORDER}
    QUALIFY previous_run_id IS NOT NULL
),
changes AS (
    SELECT *, coalesce(later, 0) - coalesce(earlier, 0) AS change
    FROM (SELECT steps.*, feature, weight AS later FROM steps JOIN weights USING (run_id))
    FULL JOIN (
        SELECT steps.*, feature, weight AS earlier
        FROM steps JOIN weights ON weights.run_id = previous_run_id
    ) USING (run_id, experiment, previous_run_id, feature)
)
SELECT run_id, experiment, previous_run_id, sum(abs(change)) / 2 AS total_shift,
    first(feature ORDER BY abs(change) DESC, feature) AS top_feature,
    first(change ORDER BY abs(change) DESC, feature) AS top_change,
    (count(*) - count(earlier))::INT AS n_added, (count(*) - count(later))::INT AS n_removed
FROM changes GROUP BY ALL
"""
