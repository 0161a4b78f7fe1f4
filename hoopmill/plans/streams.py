"""Queries that replay input tables through the streaming jobs and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from hoopmill.functions.metrics import points
from hoopmill.jobs.workspace import Workspace
from hoopmill.ml.model import load_model
from hoopmill.operators.generation import DRY_RUN_WRITER, ReportWriter
from hoopmill.plans.ingest import DOCUMENT_ROW
from hoopmill.plans.monitoring import RELATIVE_DRIFT_SQL
from hoopmill.plans.reports import MATCH_INSIGHTS_SQL
from hoopmill.plans.shared_sql import (
    LOGGED_CTE,
    RATED_CTE,
    build_processed_ctes,
    build_scored_cte,
)
from hoopmill.sources.tables import read_table, table_path
from hoopmill.streaming import box_scores, match_files, monitoring, requests
from hoopmill.streaming.sources import replay_table


def incremental_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the box-score table incrementally, with corrected files replacing earlier versions."""
    workspace = Workspace(spark, output_dir)
    file_stream = _replay_input_table(workspace, data_dir, "match_files")
    box_scores_df = match_files.ingest_match_stream(file_stream, workspace).read()
    return box_scores_df.select(*DOCUMENT_ROW, points(box_scores_df).alias("points"))


INCREMENTAL_INGEST_SQL = f"""
WITH {build_processed_ctes()} SELECT {", ".join(DOCUMENT_ROW)}, points FROM processed
"""


def stream_match_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    writer: ReportWriter = DRY_RUN_WRITER,
) -> DataFrame:
    """Generate a coaching report per incoming match, regenerating it when a correction arrives."""
    model = load_model(read_table(spark, data_dir, "saved_models"), run_id)
    workspace = Workspace(spark, output_dir)
    file_stream = _replay_input_table(workspace, data_dir, "match_files")
    reports_df = match_files.update_match_reports(
        file_stream, model, workspace, writer
    ).read()
    return reports_df.select(
        "match_id", "file_id", "run_id", "top3", "key_stats", "report", "error"
    )


def stream_score_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score deduplicated, rated player rows on arrival with the latest saved model."""
    model = load_model(read_table(spark, data_dir, "saved_models"))
    workspace = Workspace(spark, output_dir)
    box_score_stream = _replay_input_table(workspace, data_dir, "box_scores")
    return box_scores.score_box_score_stream(box_score_stream, model, workspace).read()


STREAM_SCORE_PLAYERS_SQL = f"""
WITH RECURSIVE {RATED_CTE}, {build_scored_cte()}
SELECT match_id, team_key, row_pos, possessions, off_efficiency, player_impact, run_id, impact_pred
FROM scored
"""


def stream_match_insights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each match's top three players and key figures as its rows arrive."""
    model = load_model(read_table(spark, data_dir, "saved_models"))
    workspace = Workspace(spark, output_dir)
    box_score_stream = _replay_input_table(workspace, data_dir, "box_scores")
    return box_scores.update_insights(box_score_stream, model, workspace).read()


STREAM_MATCH_INSIGHTS_SQL = MATCH_INSIGHTS_SQL


def stream_player_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each player's season totals as box scores arrive."""
    workspace = Workspace(spark, output_dir)
    box_score_stream = _replay_input_table(workspace, data_dir, "box_scores")
    return box_scores.update_player_totals(box_score_stream, workspace).read()


STREAM_PLAYER_TOTALS_SQL = f"""
WITH {RATED_CTE}
SELECT season, player_id, count(*) AS n_games, sum(spoints) AS points,
    sum(player_impact) AS total_impact, max(player_impact) AS best_impact,
    last(match_id ORDER BY played_at, match_id) FILTER (played_at IS NOT NULL) AS last_match_id
FROM rated WHERE season IS NOT NULL AND player_id IS NOT NULL GROUP BY ALL
"""


def stream_team_weekly_efficiency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate team totals by week played, counting rows loaded over a week late separately."""
    workspace = Workspace(spark, output_dir)
    box_score_stream = _replay_input_table(workspace, data_dir, "box_scores")
    return box_scores.update_team_weeks(box_score_stream, workspace).read()


STREAM_TEAM_WEEKLY_EFFICIENCY_SQL = f"""
WITH {RATED_CTE},
sides AS (
    SELECT *, loaded_at <= played_at + INTERVAL 168 HOURS AS on_time FROM enriched
    WHERE row_pos = -1 AND team IS NOT NULL AND played_at IS NOT NULL AND tot_spoints IS NOT NULL
        AND possessions > 0
)
SELECT team, date_trunc('week', played_at)::DATE AS week_start,
    count(*) FILTER (on_time) AS n_games, count(*) FILTER (NOT on_time) AS n_late,
    coalesce(sum(tot_spoints) FILTER (on_time), 0) AS points,
    coalesce(sum(possessions) FILTER (on_time), 0) AS possessions,
    coalesce(sum(tot_sturnovers) FILTER (on_time), 0) AS turnovers,
    sum(tot_spoints) FILTER (on_time) / sum(possessions) FILTER (on_time) AS off_efficiency
FROM sides GROUP BY 1, 2
"""


def stream_drift_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each run for drift against the previous one, recomputing on out-of-order arrivals."""
    workspace = Workspace(spark, output_dir)
    run_stream = _replay_input_table(workspace, data_dir, "model_runs")
    drift_table = monitoring.monitor_drift(run_stream, workspace)
    return drift_table.read().drop("start_time")


STREAM_DRIFT_MONITOR_SQL = RELATIVE_DRIFT_SQL


def stream_prediction_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each run's daily prediction error as its logged predictions arrive."""
    workspace = Workspace(spark, output_dir)
    prediction_stream = _replay_input_table(workspace, data_dir, "prediction_log")
    box_scores_df = read_table(spark, data_dir, "box_scores")
    return monitoring.monitor_prediction_error(
        prediction_stream, box_scores_df, workspace
    ).read()


STREAM_PREDICTION_ERROR_SQL = f"""
WITH {RATED_CTE}, {LOGGED_CTE}
SELECT run_id, scored_at::DATE AS score_date, count(player_impact) AS n_rows,
    count(*) - count(player_impact) AS n_skipped, avg(abs(logged_pred - player_impact)) AS mae,
    max(abs(logged_pred - player_impact)) AS max_error
FROM logged GROUP BY ALL
"""


def stream_requests_await_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each report request, waiting up to 24 hours for its match's box score."""
    workspace = Workspace(spark, output_dir)
    request_stream, box_score_stream = (
        _replay_input_table(workspace, data_dir, t)
        for t in ("report_requests", "box_scores")
    )
    outcomes_table = requests.await_match_data(
        request_stream, box_score_stream, workspace
    )
    return outcomes_table.read().drop("requested_at", "waiting")


STREAM_REQUESTS_AWAIT_DATA_SQL = f"""
WITH {RATED_CTE}, ready AS (SELECT match_id, min(loaded_at) AS ready_at FROM rated GROUP BY match_id)
SELECT request_id, match_id,
    CASE WHEN ready_at <= requested_at THEN 'immediate'
        WHEN ready_at <= requested_at + INTERVAL 24 HOURS THEN 'waited'
        ELSE 'no_data' END AS outcome,
    CASE outcome WHEN 'immediate' THEN requested_at WHEN 'waited' THEN ready_at
        ELSE requested_at + INTERVAL 24 HOURS END AS answered_at
FROM (SELECT DISTINCT * FROM report_requests) LEFT JOIN ready USING (match_id)
"""


def _replay_input_table(workspace: Workspace, data_dir: str, name: str) -> DataFrame:
    return replay_table(workspace, table_path(data_dir, name), name)
