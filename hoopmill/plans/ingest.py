"""Queries that transform raw match documents into box scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, map_values

from hoopmill.functions.columns import array_sum
from hoopmill.functions.metrics import METRICS, points
from hoopmill.jobs import ingest, lineage
from hoopmill.jobs.workspace import Workspace
from hoopmill.operators import deliveries, documents, versions
from hoopmill.operators.lines import LINE_KEY, with_metrics
from hoopmill.operators.widening import statistic_coverage
from hoopmill.plans import shared_sql
from hoopmill.sources.tables import read_table, read_tables

DOCUMENT_ROW = "match_id season team_key row_pos row_kind file_id team player_id name shirt n_stats".split()


def match_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List match files with the match, season and version derived from name and arrival time."""
    files = read_table(spark, data_dir, "match_files")
    documents.require_match_files(files)
    return deliveries.catalog_deliveries(files)


MATCH_FILE_CATALOG_SQL = f"""
WITH {shared_sql.FILE_CATALOG_CTE}
SELECT file_id, file_name, match_id, season, last_token,
    row_number() OVER (PARTITION BY match_id ORDER BY arrived_at, file_id)::INT AS version_no
FROM catalog
"""


def quarantine_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid match files and return each with its first validation error."""
    files = read_table(spark, data_dir, "match_files")
    quarantined = ingest.quarantine(files, Workspace(spark, output_dir))
    return quarantined.select("file_id", "file_name", "reason")


QUARANTINE_DOCUMENTS_SQL = f"""
WITH {shared_sql.build_documents_ctes()}
SELECT file_id, file_name, reason FROM judged WHERE reason IS NOT NULL
"""


def unresolved_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches that need redelivery because their latest file was rejected."""
    return deliveries.find_unresolved_rejections(
        read_table(spark, data_dir, "match_files")
    )


UNRESOLVED_REJECTIONS_SQL = f"""
WITH {shared_sql.build_documents_ctes()}
SELECT match_id,
    CASE WHEN match_id IN (SELECT match_id FROM latest) THEN 'outdated' ELSE 'missing' END AS state,
    count(reason) OVER versions AS n_rejected, arrived_at, file_id, file_name, reason
FROM judged WINDOW versions AS (PARTITION BY match_id)
QUALIFY row_number() OVER (versions ORDER BY arrived_at DESC, file_id DESC) = 1
    AND reason IS NOT NULL
"""


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered, ignored, rejected and accepted files, and ingested matches, per day."""
    return deliveries.daily_summary(read_table(spark, data_dir, "match_files"))


INGEST_SUMMARY_SQL = f"""
WITH {shared_sql.build_documents_ctes()},
accepted AS (
    SELECT file_id, match_id, min(arrived_at::DATE) OVER (PARTITION BY match_id) AS first_date
    FROM judged WHERE reason IS NULL
)
SELECT files.arrived_at::DATE AS arrival_date, count(*) AS n_files,
    count(*) - count(judged.file_name) AS n_ignored, count(reason) AS n_rejected,
    count(accepted.match_id) AS n_accepted, count(DISTINCT accepted.match_id) AS n_matches,
    count(DISTINCT accepted.match_id) FILTER (first_date = files.arrived_at::DATE) AS n_new_matches
FROM match_files files LEFT JOIN judged USING (file_id) LEFT JOIN accepted USING (file_id)
GROUP BY 1
"""


def extract_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all numeric totals found in the documents, one row per match, team and statistic."""
    return (
        _load_box_score_rows(spark, data_dir)
        .filter(col("row_kind") == "team")
        .select("*", explode("stats").alias("stat", "stat_value"))
        .select("match_id", "team_key", "stat", "team", "stat_value")
    )


EXTRACT_TEAM_TOTALS_SQL = f"""
WITH {shared_sql.build_documents_ctes("['1', '2']")}
SELECT match_id, team_key, stat, team, stat_value
FROM latest JOIN lines USING (file_id) JOIN numbers USING (file_id, team_key, row_pos)
WHERE row_pos = -1
"""


def explode_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player rows of both teams, numbered in document order."""
    players = _load_box_score_rows(spark, data_dir).filter(col("row_kind") == "player")
    return players.select(
        *LINE_KEY,
        *("team", "player_id", "name", "shirt", "n_stats"),
        array_sum(map_values("stats")).alias("stat_sum"),
        col("stats")["sPoints"].alias("points"),
    )


EXPLODE_PLAYERS_SQL = f"""
WITH {shared_sql.build_processed_ctes("['1', '2']")}
SELECT match_id, team_key, row_pos, team, player_id, name, shirt, n_stats, stat_sum, points
FROM processed WHERE row_pos >= 0
"""


def widen_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a wide table with one column per statistic and return each statistic's coverage."""
    files = read_table(spark, data_dir, "match_files")
    return statistic_coverage(
        ingest.store_matches(files, Workspace(spark, output_dir)).rows
    )


WIDEN_STATS_SQL = f"""
WITH {shared_sql.build_documents_ctes()},
wide AS (
    SELECT *, count(*) OVER (PARTITION BY row_kind) AS n_of_kind
    FROM latest JOIN lines USING (file_id)
)
SELECT stat, row_kind, count(*) AS n_values, max(n_of_kind) - count(*) AS n_missing,
    count(DISTINCT match_id) AS n_matches, min(season) AS first_season,
    min(stat_value) AS min_value, max(stat_value) AS max_value
FROM wide JOIN numbers USING (file_id, team_key, row_pos) GROUP BY stat, row_kind
"""


def match_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff player statistics between consecutive document versions to audit corrections."""
    return deliveries.diff_revisions(read_table(spark, data_dir, "match_files"))


MATCH_REVISION_DIFF_SQL = f"""
WITH {shared_sql.build_documents_ctes()},
revisions AS (
    SELECT file_id, match_id,
        lag(file_id) OVER (PARTITION BY match_id ORDER BY arrived_at, file_id) AS previous_file_id
    FROM judged WHERE reason IS NULL QUALIFY previous_file_id IS NOT NULL
),
earlier AS (
    SELECT revisions.*, player_id, stat, stat_value AS old_value
    FROM revisions JOIN numbers ON numbers.file_id = previous_file_id WHERE row_pos >= 0
),
later AS (
    SELECT revisions.*, player_id, stat, stat_value AS new_value
    FROM revisions JOIN numbers USING (file_id) WHERE row_pos >= 0
)
SELECT file_id, player_id, stat, match_id, previous_file_id, old_value, new_value
FROM earlier FULL JOIN later USING (file_id, match_id, previous_file_id, player_id, stat)
WHERE old_value IS DISTINCT FROM new_value
"""


def process_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sides: Sequence[str] = documents.HOME_SIDE,
) -> DataFrame:
    """Write and return the enriched box scores, also writing CSV exports and quarantined files."""
    files = read_table(spark, data_dir, "match_files")
    workspace = Workspace(spark, output_dir)
    rows = ingest.process_matches(files, workspace, ingest.Intake(sides=sides)).rows
    return rows.select(*DOCUMENT_ROW, points(rows).alias("points"), *METRICS)


PROCESS_MATCHES_SQL = f"""
WITH {shared_sql.build_processed_ctes()}
SELECT {", ".join([*DOCUMENT_ROW, "points", *METRICS])} FROM processed
"""


def process_selected_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: str = "2023",
) -> DataFrame:
    """Reprocess files whose name contains ``selection``, then read back and summarize the CSVs."""
    workspace = Workspace(spark, output_dir)
    files = read_table(spark, data_dir, "match_files")
    result = ingest.process_matches(
        files, workspace, ingest.Intake(selection), merge=False
    )
    source_files = result.rows.select("match_id", "file_id").distinct()
    return source_files.join(
        ingest.describe_exports(result.exports, workspace), "match_id"
    ).select("match_id", "file_id", "export_name", "n_rows", "n_rated", "total_impact")


PROCESS_SELECTED_MATCHES_SQL = f"""
WITH {shared_sql.build_processed_ctes(selection="2023")}
SELECT match_id, file_id, 'match_' || match_id AS export_name, count(*) AS n_rows,
    count(player_impact) AS n_rated, sum(player_impact) AS total_impact
FROM processed GROUP BY match_id, file_id
"""


def upsert_corrected_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected box scores by match and team, and return the full archive."""
    workspace = Workspace(spark, output_dir)
    ingest.initialize_archive(read_table(spark, data_dir, "box_scores"), workspace)
    ingest.merge_into_archive(read_table(spark, data_dir, "match_files"), workspace)
    archive = with_metrics(workspace.archive.read())
    info_cols = ["origin", "season", "team", "player_id", "name"]
    return archive.select(
        *LINE_KEY, *info_cols, points(archive).alias("points"), "player_impact"
    )


UPSERT_CORRECTED_MATCHES_SQL = f"""
WITH {shared_sql.build_processed_ctes()}, {shared_sql.RATED_CTE}
SELECT match_id, team_key, row_pos, 'kept' AS origin, season, team, player_id, name,
    coalesce(tot_spoints, spoints) AS points, player_impact
FROM enriched ANTI JOIN processed USING (match_id, team_key)
UNION ALL
SELECT match_id, team_key, row_pos, coalesce(origin, 'inserted'), season, team, player_id, name,
    points, player_impact
FROM processed
LEFT JOIN (SELECT DISTINCT match_id, team_key, 'replaced' AS origin FROM box_scores)
    USING (match_id, team_key)
"""


def run_data_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the data as of each training run's start, with changes since the previous run."""
    files, runs = read_tables(spark, data_dir, "match_files", "model_runs")
    return versions.build_run_lineage(
        lineage.record_versions(files, Workspace(spark, output_dir)), runs
    )


RUN_DATA_LINEAGE_SQL = f"""
WITH {shared_sql.build_processed_ctes(files="(FROM judged WHERE reason IS NULL)")},
totals AS (
    SELECT file_id, count(player_impact) AS n_lines, sum(player_impact) AS impact FROM processed
    WHERE NOT coalesce(contains(name, 'tot_s'), false) GROUP BY file_id
),
versions AS (
    SELECT arrived_at, n_lines, impact, lead(arrived_at) OVER own AS replaced_at,
        row_number() OVER own AS version_no
    FROM totals JOIN catalog USING (file_id)
    WINDOW own AS (PARTITION BY match_id ORDER BY arrived_at, file_id)
),
runs AS (
    SELECT run_id, start_time, lag(run_id) OVER own AS previous_run_id,
        lag(start_time) OVER own AS previous_start
    FROM model_runs WINDOW own AS (PARTITION BY experiment ORDER BY start_time, run_id)
),
seen AS (
    SELECT *, coalesce(replaced_at > start_time, true) AS holds,
        coalesce(arrived_at > previous_start, true) AS is_recent
    FROM runs LEFT JOIN versions ON arrived_at <= start_time
)
SELECT run_id, previous_run_id, count(arrived_at) FILTER (holds) AS n_matches,
    coalesce(sum(n_lines) FILTER (holds), 0)::BIGINT AS n_rated,
    sum(impact) FILTER (holds) / nullif(n_rated, 0) AS impact_avg,
    count(*) FILTER (is_recent AND version_no = 1) AS n_new,
    count(*) FILTER (is_recent AND version_no > 1) AS n_redelivered
FROM seen GROUP BY run_id, previous_run_id
"""


def _load_box_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    files = documents.list_match_files(read_table(spark, data_dir, "match_files"))
    parsed = documents.parse_documents(files, documents.BOTH_SIDES)
    return documents.explode_box_score_rows(documents.get_latest_versions(parsed))
