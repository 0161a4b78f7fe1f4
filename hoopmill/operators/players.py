"""Cross-match player analytics: season totals, leaderboards, rolling form and training focus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, struct, when

from hoopmill.functions.columns import null_to_zero
from hoopmill.operators.joins import look_up
from hoopmill.operators.lines import LINE_KEY, top_k_per_match, get_rated_lines
from hoopmill.operators.ranking import top_k
from hoopmill.operators.sequences import (
    RunningAggregate,
    count_before,
    with_lower_count,
    with_running_aggregates,
    max_before,
    with_trailing_mean,
)
from hoopmill.runtime import materialize

# Minimum number of games in a season for a player to qualify for rankings.
MIN_GAMES = 5
FORM_GAMES = 5
CAREER_ORDER = ["played_at", *LINE_KEY]
PLAYER_SEASON_KEY = ["season", "player_id"]


def top_impact_players(box_scores: DataFrame, k: int = 5) -> DataFrame:
    """Return each match's top ``k`` stat lines by impact, across both teams, with efficiency."""
    output_cols = ["name", "player_impact", "off_efficiency"]
    top_lines = top_k_per_match(
        get_rated_lines(box_scores, *output_cols), "player_impact", k
    )
    return top_lines.select("match_id", "rank_no", "team_key", "row_pos", *output_cols)


def season_summary(box_scores: DataFrame) -> DataFrame:
    """Aggregate each player's totals, impact and efficiency per season and team.

    Efficiency is total points divided by total possessions, over games with possessions > 0.
    """
    group_cols = ["season", "team", "player_id"]
    sum_cols = {
        "points": "spoints",
        "rebounds": "sreboundstotal",
        "assists": "sassists",
        "turnovers": "sturnovers",
    }

    def sum_if_has_possessions(name: str) -> Column:
        return F.sum(when(col("possessions") > 0, col(name)))

    return (
        get_rated_lines(
            box_scores, *group_cols, *sum_cols.values(), "possessions", "player_impact"
        )
        .dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_games"),
            *(
                null_to_zero(F.sum(source)).alias(name)
                for name, source in sum_cols.items()
            ),
            avg("player_impact").alias("mean_impact"),
            F.max("player_impact").alias("best_impact"),
            (
                sum_if_has_possessions("spoints")
                / sum_if_has_possessions("possessions")
            ).alias("off_efficiency"),
        )
    )


def season_totals(lines: DataFrame) -> DataFrame:
    """Aggregate games, points, impact and the latest match per season and player, across teams.

    Expects deduplicated rated lines, as a batch or streaming DataFrame.
    """
    match_sort_key = when(col("played_at").isNotNull(), struct("played_at", "match_id"))
    return (
        lines.dropna(subset=PLAYER_SEASON_KEY)
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            count("*").alias("n_games"),
            F.sum("spoints").alias("points"),
            F.sum("player_impact").alias("total_impact"),
            F.max("player_impact").alias("best_impact"),
            F.max(match_sort_key)["match_id"].alias("last_match_id"),
        )
    )


def impact_leaders(box_scores: DataFrame, k: int = 10) -> DataFrame:
    """Return each season's top ``k`` qualified players by mean impact, with top-five counts."""
    lines = get_rated_lines(box_scores, *PLAYER_SEASON_KEY, "player_impact")
    # Mask instead of filtering: a filter would be pushed down to this branch's scan only,
    # preventing the two branches from reusing the same shuffle.
    has_keys = col("season").isNotNull() & col("player_id").isNotNull()
    games = lines.withColumn("player_impact", when(has_keys, col("player_impact")))
    top_five_lines = top_k_per_match(lines, "player_impact", 5).select(
        *PLAYER_SEASON_KEY, "rank_no"
    )
    qualified_players = (
        games.unionByName(top_five_lines, allowMissingColumns=True)
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            count("player_impact").alias("n_games"),
            avg("player_impact").alias("mean_impact"),
            count("rank_no").alias("n_top5"),
        )
        .filter(col("n_games") >= MIN_GAMES)
    )
    order_by = [desc("mean_impact"), desc("n_games"), "player_id"]
    return top_k(qualified_players, ["season"], order_by, k).select(
        "season", "rank_no", "player_id", "n_games", "mean_impact", "n_top5"
    )


def rolling_form(
    box_scores: DataFrame, *extra_cols: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Compute each line's career game number and the trailing mean and maximum of prior impact.

    ``extra_cols`` are passed through, and additional ``aggregates`` are computed in the same pass.
    """
    lines = materialize(
        get_rated_lines(
            box_scores, "player_id", "played_at", "player_impact", *extra_cols
        ).dropna(subset=["player_id", "played_at"])
    )
    career_lines = with_running_aggregates(
        lines,
        ["player_id"],
        CAREER_ORDER,
        game_no=count_before(),
        best_before=max_before(col("player_impact")),
        **aggregates,
    ).withColumn("game_no", (null_to_zero("game_no") + 1).cast("int"))
    return with_trailing_mean(
        career_lines,
        ["player_id"],
        "game_no",
        "player_impact",
        FORM_GAMES,
        "form_before",
    )


def turnover_percentiles(
    box_scores: DataFrame, focus_threshold: float = 0.75
) -> DataFrame:
    """Compute each qualified player's turnovers per game and percentile rank within the season.

    The rank is the fraction of qualified players with a strictly lower average.
    """
    total_turnovers = F.sum("sturnovers")
    qualified_players = materialize(
        get_rated_lines(box_scores, *PLAYER_SEASON_KEY, "sturnovers", "sassists")
        .dropna(subset=[*PLAYER_SEASON_KEY, "sturnovers"])
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            count("*").alias("n_games"),
            avg("sturnovers").alias("turnovers_avg"),
            when(
                total_turnovers > 0, null_to_zero(F.sum("sassists")) / total_turnovers
            ).alias("assists_per_turnover"),
        )
        .filter(col("n_games") >= MIN_GAMES)
    )
    ranked = with_lower_count(qualified_players, ["season"], "turnovers_avg", "n_below")
    percentile = col("n_below") / col("count")
    return look_up(
        ranked, qualified_players.groupBy("season").count(), ["season"]
    ).select(
        *qualified_players.columns,
        percentile.alias("share_below"),
        (percentile >= focus_threshold).alias("needs_focus"),
    )
