"""Player and team performance queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoopmill.functions.metrics import METRICS
from hoopmill.jobs import player_models
from hoopmill.jobs.workspace import Workspace
from hoopmill.ml.profiles import PROFILE_STATISTICS, build_season_profiles
from hoopmill.operators import players, ratings, teams
from hoopmill.operators.lines import LINE_KEY, drop_copies, with_metrics
from hoopmill.operators.neighbours import nearest_neighbours
from hoopmill.plans.shared_sql import RATED_CTE
from hoopmill.sources.tables import read_table


def box_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute possessions, offensive efficiency and player impact for each team and player row."""
    enriched = with_metrics(read_table(spark, data_dir, "box_scores"))
    return drop_copies(enriched.select(*LINE_KEY, *METRICS))


BOX_SCORE_METRICS_SQL = f"""
WITH {RATED_CTE}
SELECT match_id, team_key, row_pos, possessions, off_efficiency, player_impact FROM enriched
"""


def top_impact_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's top five players by impact, with their offensive efficiency."""
    return players.top_impact_players(read_table(spark, data_dir, "box_scores"))


_IMPACT_RANK = "row_number() OVER (PARTITION BY match_id ORDER BY player_impact DESC, team_key, row_pos)"
TOP_IMPACT_PLAYERS_SQL = f"""
WITH {RATED_CTE}
SELECT match_id, {_IMPACT_RANK}::INT AS rank_no, team_key, row_pos, name, player_impact,
    off_efficiency
FROM rated QUALIFY rank_no <= 5
"""


def player_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's totals, impact and efficiency by season and team."""
    return players.season_summary(read_table(spark, data_dir, "box_scores"))


PLAYER_SEASON_SUMMARY_SQL = f"""
WITH {RATED_CTE}
SELECT season, team, player_id, count(*) AS n_games, sum(spoints) AS points,
    coalesce(sum(sreboundstotal), 0) AS rebounds, coalesce(sum(sassists), 0) AS assists,
    coalesce(sum(sturnovers), 0) AS turnovers, avg(player_impact) AS mean_impact,
    max(player_impact) AS best_impact,
    sum(spoints) FILTER (possessions > 0) / sum(possessions) FILTER (possessions > 0)
        AS off_efficiency
FROM rated WHERE season IS NOT NULL AND team IS NOT NULL AND player_id IS NOT NULL GROUP BY ALL
"""


def season_impact_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten players by mean impact, with their top-five match counts."""
    return players.impact_leaders(read_table(spark, data_dir, "box_scores"))


SEASON_IMPACT_LEADERS_SQL = f"""
WITH {RATED_CTE},
regulars AS (
    SELECT season, player_id, count(*) AS n_games, avg(player_impact) AS mean_impact,
        count(*) FILTER (place <= 5) AS n_top5
    FROM (SELECT *, {_IMPACT_RANK} AS place FROM rated)
    WHERE season IS NOT NULL AND player_id IS NOT NULL GROUP BY ALL HAVING n_games >= 5
)
SELECT season, row_number() OVER (
        PARTITION BY season ORDER BY mean_impact DESC, n_games DESC, player_id)::INT AS rank_no,
    player_id, n_games, mean_impact, n_top5
FROM regulars QUALIFY rank_no <= 10
"""


def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player row's impact with the trailing five-game average and prior maximum."""
    form = players.rolling_form(read_table(spark, data_dir, "box_scores"))
    return form.select(
        *LINE_KEY, "player_id", "game_no", "player_impact", "form_before", "best_before"
    )


PLAYER_ROLLING_FORM_SQL = f"""
WITH {RATED_CTE}
SELECT match_id, team_key, row_pos, player_id, row_number() OVER career::INT AS game_no,
    player_impact,
    avg(player_impact) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS form_before,
    max(player_impact) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
FROM rated WHERE player_id IS NOT NULL AND played_at IS NOT NULL
WINDOW career AS (PARTITION BY player_id ORDER BY played_at, match_id, team_key, row_pos)
"""


def turnover_training_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute players' turnover percentiles per season and flag the top quartile for coaching."""
    return players.turnover_percentiles(read_table(spark, data_dir, "box_scores"))


TURNOVER_TRAINING_FOCUS_SQL = f"""
WITH {RATED_CTE},
regulars AS (
    SELECT season, player_id, count(*) AS n_games, avg(sturnovers) AS turnovers_avg,
        CASE WHEN sum(sturnovers) > 0 THEN coalesce(sum(sassists), 0) / sum(sturnovers) END
            AS assists_per_turnover
    FROM rated WHERE season IS NOT NULL AND player_id IS NOT NULL AND sturnovers IS NOT NULL
    GROUP BY ALL HAVING n_games >= 5
)
SELECT *, share_below >= 0.75 AS needs_focus FROM (
    SELECT *, (rank() OVER (PARTITION BY season ORDER BY turnovers_avg) - 1)
        / count(*) OVER (PARTITION BY season) AS share_below
    FROM regulars
)
"""


def team_season_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's win-loss record, pace, and offensive/defensive efficiency per season."""
    return teams.season_efficiency(read_table(spark, data_dir, "box_scores"))


_OPPOSITE_SIDE = (
    "other.team_key = CASE own.team_key WHEN '1' THEN '2' WHEN '2' THEN '1' END"
)
TEAM_SEASON_EFFICIENCY_SQL = f"""
WITH {RATED_CTE},
sides AS (
    SELECT * FROM enriched
    WHERE row_pos = -1 AND team IS NOT NULL AND tot_spoints IS NOT NULL AND possessions > 0
)
SELECT own.season, own.team, count(*) AS n_games,
    count(*) FILTER (own.tot_spoints > other.tot_spoints) AS wins,
    count(*) FILTER (own.tot_spoints < other.tot_spoints) AS losses,
    avg(own.possessions) AS pace,
    sum(own.tot_spoints) / sum(own.possessions) AS off_efficiency,
    sum(other.tot_spoints) / sum(other.possessions) AS def_efficiency,
    sum(own.tot_sturnovers) / sum(own.possessions) AS turnover_rate
FROM sides own JOIN sides other
    ON other.match_id = own.match_id AND other.season = own.season AND {_OPPOSITE_SIDE}
GROUP BY ALL
"""


def match_post_mortem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's match statistics with its opponent and its season-to-date averages."""
    return teams.compare_to_season_average(read_table(spark, data_dir, "box_scores"))


MATCH_POST_MORTEM_SQL = f"""
WITH {RATED_CTE}, sides AS (SELECT * FROM enriched WHERE row_pos = -1)
SELECT own.match_id, own.team_key, own.season, own.team,
    own.tot_spoints - other.tot_spoints AS margin, own.tot_sturnovers AS turnovers,
    own.off_efficiency, count(*) OVER history AS n_before,
    avg(own.tot_sturnovers) OVER history AS turnovers_before,
    avg(own.off_efficiency) OVER history AS efficiency_before
FROM sides own LEFT JOIN sides other ON other.match_id = own.match_id AND {_OPPOSITE_SIDE}
WHERE own.season IS NOT NULL AND own.team IS NOT NULL AND own.played_at IS NOT NULL
WINDOW history AS (PARTITION BY own.season, own.team ORDER BY own.played_at
    GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def opponent_adjusted_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's opponent-adjusted offensive and defensive efficiency per season."""
    return ratings.compute_adjusted_efficiency(
        read_table(spark, data_dir, "box_scores")
    )


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five nearest neighbours by profile within a season, for scouting."""
    profiles, _ = build_season_profiles(read_table(spark, data_dir, "box_scores"))
    col_map = {"group": "season", "id": "player_id", "vector": "profile"}
    vectors = profiles.select(
        *(col(source).alias(name) for name, source in col_map.items())
    )
    return nearest_neighbours(vectors, len(PROFILE_STATISTICS), k=5).withColumnsRenamed(
        col_map
    )


def player_archetypes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster player seasons into four archetypes so advice can be tailored to playing style."""
    box_scores = read_table(spark, data_dir, "box_scores")
    assignments = player_models.cluster_player_archetypes(
        box_scores, Workspace(spark, output_dir)
    )
    return assignments.select("season", "player_id", "n_games", "archetype", "distance")


def forecast_next_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest impact forecasts on the latest season, using only data available before each game."""
    box_scores = read_table(spark, data_dir, "box_scores")
    forecasts = player_models.forecast_latest_season(
        box_scores, Workspace(spark, output_dir)
    )
    return forecasts.select(
        *LINE_KEY, "player_id", "player_impact", "form_before", "impact_forecast"
    )
