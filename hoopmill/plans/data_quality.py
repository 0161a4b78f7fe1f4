"""Queries that profile and audit the archive before it is used for training."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from hoopmill.operators import audits, profiling
from hoopmill.plans.shared_sql import MATRIX_CTE, PLAYER_FEATURES, RATED_CTE
from hoopmill.sources.tables import PLAYER_STATISTICS, TEAM_STATISTICS, read_table


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, distinct and rated rows, matches and teams, per season and overall."""
    return profiling.dataset_summary(read_table(spark, data_dir, "box_scores"))


DATASET_SUMMARY_SQL = """
SELECT CASE WHEN grouping(label) = 1 THEN 'all' ELSE 'season' END AS scope,
    coalesce(label, 'all') AS season, count(*) AS n_rows, count(DISTINCT line) AS n_distinct_rows,
    count(DISTINCT line) FILTER (row_pos = -1) AS n_team_rows,
    count(DISTINCT line) FILTER (
        spoints IS NOT NULL AND NOT coalesce(contains(name, 'tot_s'), false)) AS n_rated_rows,
    count(DISTINCT match_id) AS n_matches, count(DISTINCT team) AS n_teams
FROM (
    SELECT *, coalesce(season, 'unknown') AS label, (match_id, team_key, row_pos) AS line
    FROM box_scores
)
GROUP BY ROLLUP (label)
"""


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and summary statistics for each player feature and metric by season."""
    return profiling.feature_profile(read_table(spark, data_dir, "box_scores"))


FEATURE_PROFILE_SQL = f"""
WITH {RATED_CTE}
SELECT season, feature, count(x) AS n_values, count(*) - count(x) AS n_missing,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS sd_value,
    median(x) AS median_value
FROM rated UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(PLAYER_FEATURES)}, player_impact))
WHERE season IS NOT NULL GROUP BY ALL
"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the model's features and its target, player impact."""
    return profiling.feature_correlations(read_table(spark, data_dir, "box_scores"))


_CORRELATIONS = [
    f"{{feature_a: '{a}', feature_b: '{b}', n_rows: count(*),"
    f" correlation: nullif(corr({a}, {b}), 'NaN'::DOUBLE)}}"
    for a, b in itertools.combinations(sorted([*PLAYER_FEATURES, "player_impact"]), 2)
]
FEATURE_CORRELATIONS_SQL = f"""
WITH {MATRIX_CTE}
SELECT unnest([{", ".join(_CORRELATIONS)}], recursive := true) FROM matrix
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in each feature's distribution between consecutive seasons."""
    return profiling.feature_drift(read_table(spark, data_dir, "box_scores"))


FEATURE_DRIFT_SQL = f"""
WITH {MATRIX_CTE},
cells AS (
    SELECT season AS seen_in, feature, x, count(*) AS n
    FROM matrix UNPIVOT (x FOR feature IN ({", ".join(PLAYER_FEATURES)})) GROUP BY ALL
),
seasons AS (
    SELECT season, lag(season) OVER (ORDER BY season) AS previous_season, count(*) AS n_rows,
        lag(count(*)) OVER (ORDER BY season) AS n_previous
    FROM matrix WHERE season IS NOT NULL GROUP BY season QUALIFY previous_season IS NOT NULL
),
gaps AS (
    SELECT season, feature, previous_season, n_rows, n_previous,
        abs(sum(if(seen_in = season, n, 0)) OVER up_to * n_previous
            - sum(if(seen_in = season, 0, n)) OVER up_to * n_rows)
            / (n_rows * n_previous) AS gap
    FROM (SELECT *, unnest([season, previous_season]) AS seen_in FROM seasons)
    JOIN cells USING (seen_in)
    WINDOW up_to AS (PARTITION BY season, feature ORDER BY x)
)
SELECT * EXCLUDE (gap), max(gap) AS distance, max(gap) > 0.1 AS drifted FROM gaps GROUP BY ALL
"""


def box_score_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player rows with invalid or inconsistent statistics."""
    return audits.find_line_violations(read_table(spark, data_dir, "box_scores"))


BOX_SCORE_VIOLATIONS_SQL = f"""
SELECT DISTINCT match_id, team_key, row_pos, violation, player_id
FROM (
    SELECT *,
        least({", ".join(s for s in PLAYER_STATISTICS if s != "splusminuspoints")}) < 0
            AS negative_count,
        sfieldgoalsmade > sfieldgoalsattempted OR sthreepointersmade > sthreepointersattempted
            OR sfreethrowsmade > sfreethrowsattempted AS made_over_attempted,
        sreboundstotal <> sreboundsoffensive + sreboundsdefensive AS rebound_sum,
        spoints <> 2 * sfieldgoalsmade + sthreepointersmade + sfreethrowsmade AS point_sum
    FROM box_scores WHERE row_pos >= 0
) UNPIVOT (is_broken FOR violation IN (negative_count, made_over_attempted, rebound_sum, point_sum))
WHERE is_broken
"""


def reconcile_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team totals that differ from the sum of the team's player rows."""
    return audits.find_unreconciled_totals(read_table(spark, data_dir, "box_scores"))


_TOTALS_AND_PARTS = [
    f"{{stat: '{total[4:]}', total: {total}, part: {total[4:]}}}"
    for total in TEAM_STATISTICS
]
RECONCILE_TEAM_TOTALS_SQL = f"""
SELECT match_id, team_key, stat, max(total) FILTER (row_pos = -1) AS team_value,
    coalesce(sum(part) FILTER (row_pos <> -1), 0) AS player_sum,
    team_value - player_sum AS difference, count(*) FILTER (row_pos <> -1) AS n_players,
    count(*) FILTER (row_pos <> -1 AND part IS NULL) AS n_missing
FROM (
    SELECT match_id, team_key, row_pos, unnest([{", ".join(_TOTALS_AND_PARTS)}], recursive := true)
    FROM (SELECT DISTINCT * FROM box_scores)
)
GROUP BY match_id, team_key, stat HAVING team_value <> player_sum
"""


def player_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit names as a player key, counting spelling variants and rows lost to name collisions."""
    return audits.audit_player_names(read_table(spark, data_dir, "box_scores"))


PLAYER_NAME_AUDIT_SQL = f"""
WITH {RATED_CTE}
SELECT player_id, count(*) AS n_lines, count(DISTINCT name) AS n_spellings,
    first(name ORDER BY n_uses DESC, name) FILTER (name IS NOT NULL) AS usual_name,
    count(DISTINCT replace(replace(lower(name), ' ', ''), chr(160), '')) AS n_folded,
    count(*) FILTER (place > 1) AS n_lines_lost
FROM (
    SELECT *, count(*) OVER (PARTITION BY player_id, name) AS n_uses,
        row_number() OVER (PARTITION BY match_id, name ORDER BY team_key, row_pos) AS place
    FROM rated
)
WHERE player_id IS NOT NULL GROUP BY player_id
"""


def approx_efficiency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate impact and efficiency percentiles per season and team, for use as baselines."""
    return profiling.metric_quantiles(read_table(spark, data_dir, "box_scores"))


def approx_archive_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of loaded matches and players."""
    return profiling.archive_growth(read_table(spark, data_dir, "box_scores"))
