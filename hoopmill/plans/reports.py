"""Queries that build match insights and generate, store and validate coaching reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hoopmill.jobs import publishing, reporting
from hoopmill.jobs.workspace import Workspace
from hoopmill.ml.model import load_model
from hoopmill.operators import insights, report_checks
from hoopmill.operators.generation import (
    DRY_RUN_WRITER,
    OFFLINE_WRITER,
    ReportWriter,
    build_prompts,
)
from hoopmill.operators.lines import deduplicate_players, get_rated_rows
from hoopmill.plans.shared_sql import INSIGHTS_CTE, DEDUPED_CTE, LOGGED_CTE
from hoopmill.sources.tables import read_table, read_tables


def dedupe_players(
    spark: SparkSession, data_dir: str, identity: Sequence[str] = ("name",)
) -> DataFrame:
    """Keep the first rated row per match and ``identity`` key, and count the duplicates dropped."""
    box_scores = read_table(spark, data_dir, "box_scores")
    rows = get_rated_rows(box_scores, "player_id", "name", "spoints", *identity)
    return deduplicate_players(rows, identity)


DEDUPE_PLAYERS_SQL = """
SELECT match_id, team_key, row_pos, player_id, name, spoints,
    count(*) OVER (PARTITION BY match_id, name) - 1 AS n_dropped
FROM box_scores WHERE spoints IS NOT NULL AND NOT coalesce(contains(name, 'tot_s'), false)
QUALIFY row_number() OVER (PARTITION BY match_id, name ORDER BY team_key, row_pos) = 1
"""


def match_key_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each match's mean player turnovers and efficiency, as numbers and formatted text."""
    return insights.compute_key_figures(
        insights.get_match_lines(read_table(spark, data_dir, "box_scores"))
    )


MATCH_KEY_STATS_SQL = f"""
WITH {DEDUPED_CTE}
SELECT *, 'Turnovers avg: ' || coalesce(printf('%.1f', turnovers_avg), 'nan')
    || ', Off Eff: ' || coalesce(printf('%.2f', off_eff_avg), 'nan') AS key_stats
FROM key_figures
"""


def match_insights(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    match_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return each match's key figures and top three players by a saved model's predicted impact."""
    box_scores, saved_models = read_tables(
        spark, data_dir, "box_scores", "saved_models"
    )
    return insights.match_insights(
        box_scores, load_model(saved_models, run_id), match_ids
    )


MATCH_INSIGHTS_SQL = f"""
WITH RECURSIVE {INSIGHTS_CTE}
SELECT match_id, rank_no, team_key, row_pos, name, impact_pred, spoints, sreboundstotal,
    n_players, turnovers_avg, off_eff_avg
FROM insights
"""


def explain_top_players(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Compute feature contributions to the predicted impact of each match's top three players."""
    box_scores, saved_models = read_tables(
        spark, data_dir, "box_scores", "saved_models"
    )
    return insights.compute_top_player_contributions(
        box_scores, load_model(saved_models, run_id)
    )


EXPLAIN_TOP_PLAYERS_SQL = f"""
WITH RECURSIVE {INSIGHTS_CTE},
credits AS (
    SELECT line_no, parent.feature,
        sum(child.estimate - parent.estimate ORDER BY child.tree, child.node_no)
            / (SELECT count(*) FROM nodes WHERE node_no = 1) AS contribution
    FROM walk SEMI JOIN insights USING (line_no)
    JOIN nodes child USING (tree, node_no)
    JOIN nodes parent ON parent.tree = child.tree AND parent.node_no = child.node_no // 2
    GROUP BY line_no, parent.feature
)
SELECT match_id, rank_no, feature, name, contribution,
    (SELECT avg(estimate) FROM nodes WHERE node_no = 1) AS baseline, impact_pred,
    row_number() OVER (PARTITION BY line_no ORDER BY contribution DESC, feature)::INT AS reason_no
FROM insights JOIN credits USING (line_no)
"""


def top_predicted_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three players per run and match by logged prediction, as structs and JSON."""
    prediction_log, box_scores = read_tables(
        spark, data_dir, "prediction_log", "box_scores"
    )
    return insights.get_top_logged_players(prediction_log, box_scores)


TOP_PREDICTED_PLAYERS_SQL = f"""
WITH {DEDUPED_CTE}, {LOGGED_CTE}
SELECT run_id, match_id, count(*) AS n_scored,
    list({{name: name, impact_pred: logged_pred, spoints: spoints, sreboundstotal: sreboundstotal}}
        ORDER BY logged_pred DESC, team_key, row_pos)[:3] AS top3,
    to_json(list_transform(top3, lambda p: {{name: p.name, impact_pred: p.impact_pred,
        sPoints: p.spoints, sReboundsTotal: p.sreboundstotal}}))::VARCHAR AS payload
FROM usable JOIN kept USING (match_id, team_key, row_pos) GROUP BY run_id, match_id
"""


def lookup_match_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its match's key figures, with a no-data message if there are none."""
    return insights.answer_requests(
        *read_tables(spark, data_dir, "report_requests", "box_scores")
    )


LOOKUP_MATCH_INSIGHTS_SQL = f"""
WITH {DEDUPED_CTE}
SELECT request_id, match_id, CASE WHEN n_players > 0 THEN 'ok' ELSE 'no_data' END AS status,
    coalesce(n_players, 0) AS n_players, turnovers_avg, off_eff_avg,
    CASE WHEN status = 'no_data' THEN '{insights.NO_DATA_MESSAGE}' END AS message
FROM (SELECT DISTINCT * FROM report_requests) LEFT JOIN key_figures USING (match_id)
"""


def build_report_prompts(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    template: str = DRY_RUN_WRITER.template,
) -> DataFrame:
    """Build a coaching prompt for each match in the archive, for batch generation."""
    box_scores, saved_models = read_tables(
        spark, data_dir, "box_scores", "saved_models"
    )
    briefs = insights.build_match_briefs(box_scores, load_model(saved_models, run_id))
    prompts = build_prompts(box_scores, briefs, template)
    return prompts.select("match_id", "n_top", "ml_insights", "key_stats", "prompt")


def coaching_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    writer: ReportWriter = DRY_RUN_WRITER,
) -> DataFrame:
    """Generate and store a report for each request. The default generator echoes its prompt."""
    requests, box_scores = read_tables(spark, data_dir, "report_requests", "box_scores")
    model = load_model(read_table(spark, data_dir, "saved_models"), run_id)
    workspace = Workspace(spark, output_dir)
    return reporting.process_report_requests(
        requests, box_scores, model, workspace, writer
    )


def generate_report_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    writer: ReportWriter = OFFLINE_WRITER,
) -> DataFrame:
    """Generate a French-language review of each match.

    The default generator runs offline and labels its output accordingly.
    """
    box_scores, saved_models = read_tables(
        spark, data_dir, "box_scores", "saved_models"
    )
    model = load_model(saved_models, run_id)
    return reporting.generate_match_reviews(
        box_scores, model, Workspace(spark, output_dir), writer
    )


def write_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert and export generated reports, keeping the latest per report name and match."""
    texts = read_table(spark, data_dir, "report_texts")
    reports = reporting.upsert_and_export_reports(texts, Workspace(spark, output_dir))
    return reports.select("report_name", "match_id", "report_id", "n_replaced", "body")


WRITE_REPORTS_SQL = """
SELECT 'report_' || coalesce(nullif(run_name, ''), strftime(created_at, '%Y%m%d_%H%M%S'))
        AS report_name,
    match_id, report_id, count(*) OVER (PARTITION BY report_name, match_id) - 1 AS n_replaced,
    rtrim(body, chr(13) || chr(10)) AS body
FROM report_texts WHERE body IS NOT NULL AND match_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY report_name, match_id ORDER BY created_at DESC, report_id DESC) = 1
"""


def report_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answered, failed and open report requests per day, with mean and maximum latency."""
    requests, texts = read_tables(spark, data_dir, "report_requests", "report_texts")
    return report_checks.compute_turnaround(requests, texts)


REPORT_TURNAROUND_SQL = """
SELECT requested_at::DATE AS request_date, count(seconds) AS n_answered,
    count(*) FILTER (n_replies > 0 AND seconds IS NULL) AS n_failed,
    count(*) FILTER (n_replies = 0) AS n_open,
    avg(seconds) AS mean_wait_seconds, max(seconds) AS longest_wait_seconds
FROM (
    SELECT request_id, requested_at, count(report_id) AS n_replies,
        min(epoch(created_at - requested_at)) FILTER (body <> '') AS seconds
    FROM report_requests LEFT JOIN report_texts USING (request_id) GROUP BY ALL
)
GROUP BY 1
"""


def report_grounding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each generated report mentions players from its match's roster."""
    return report_checks.check_grounding(
        *read_tables(spark, data_dir, "report_texts", "box_scores")
    )


REPORT_GROUNDING_CHECK_SQL = """
WITH roster AS (
    SELECT DISTINCT match_id, lower(trim(name, ' ')) AS player FROM box_scores WHERE player <> ''
)
SELECT report_id, count(player) AS n_names,
    count(*) FILTER (contains(lower(body), player)) AS n_mentioned,
    CASE WHEN coalesce(body, '') = '' THEN 'no_report' WHEN n_names = 0 THEN 'no_data'
        WHEN n_mentioned = 0 THEN 'ungrounded' WHEN n_mentioned < least(3, n_names) THEN 'partial'
        ELSE 'grounded' END AS verdict
FROM report_texts LEFT JOIN roster USING (match_id) GROUP BY report_id, body
"""


def report_fact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the names and numbers in generated reports against the box scores."""
    return report_checks.fact_check(
        *read_tables(spark, data_dir, "report_texts", "box_scores")
    )


def publish_checked_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    writer: ReportWriter = DRY_RUN_WRITER,
) -> DataFrame:
    """Publish each request's latest response that passes the fact check, or generate a new one."""
    responses, box_scores = read_tables(spark, data_dir, "report_texts", "box_scores")
    model = load_model(read_table(spark, data_dir, "saved_models"), run_id)
    workspace = Workspace(spark, output_dir)
    published = publishing.publish_reports(
        responses, box_scores, model, workspace, writer
    )
    return published.drop("prompt", "written_by")
