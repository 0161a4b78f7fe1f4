"""Data quality checks for invalid lines, unreconciled totals and inconsistent player names."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    lower,
    struct,
    translate,
    when,
)

from hoopmill.functions.columns import (
    numeric_columns,
    null_to_zero,
    quoted,
    get_statistic,
)
from hoopmill.operators.lines import (
    LINE_KEY,
    TEAM_ROW_POS,
    drop_copies,
    deduplicate_players,
    get_player_statistic_names,
    get_rated_rows,
)

_SHOT_TYPES = ("sFieldGoals", "sThreePointers", "sFreeThrows")
_SPACES = " \N{NO-BREAK SPACE}"


def find_line_violations(box_scores: DataFrame) -> DataFrame:
    """Return one row per player line and violated rule. Comparisons with null are not violations."""

    def stat(name: str) -> Column:
        return get_statistic(box_scores, name)

    count_cols = [
        name
        for name in get_player_statistic_names(box_scores)
        if name.lower() != "splusminuspoints"
    ]
    expected_points = (
        2 * stat("sFieldGoalsMade")
        + stat("sThreePointersMade")
        + stat("sFreeThrowsMade")
    )
    expected_rebounds = stat("sReboundsOffensive") + stat("sReboundsDefensive")
    rules = {
        "negative_count": reduce(operator.or_, [stat(name) < 0 for name in count_cols]),
        "made_over_attempted": reduce(
            operator.or_,
            [stat(f"{shot}Made") > stat(f"{shot}Attempted") for shot in _SHOT_TYPES],
        ),
        "rebound_sum": stat("sReboundsTotal") != expected_rebounds,
        "point_sum": stat("sPoints") != expected_points,
    }
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return (
        box_scores.filter(col("row_pos") >= 0)
        .select(*LINE_KEY, explode(violations).alias("violation"), "player_id")
        .filter(col("violation").isNotNull())
        .distinct()
    )


def find_unreconciled_totals(box_scores: DataFrame) -> DataFrame:
    """Return one row per match, team and statistic whose team total differs from the player sum."""
    numeric_cols = numeric_columns(box_scores)
    stats = [
        name
        for name in get_player_statistic_names(box_scores)
        if f"tot_{name}" in numeric_cols
    ]
    is_team = col("row_pos") == TEAM_ROW_POS
    stats_df = box_scores.select(
        *LINE_KEY,
        *(
            when(is_team, quoted(f"tot_{s}")).otherwise(quoted(s)).alias(s)
            for s in stats
        ),
    )

    def build_comparison(name: str) -> Column:
        player_value = when(~is_team, quoted(name))
        return struct(
            lit(name).alias("stat"),
            F.max(when(is_team, quoted(name))).alias("team_value"),
            null_to_zero(F.sum(player_value)).alias("player_sum"),
            count(player_value).alias("n_values"),
        )

    return (
        drop_copies(stats_df, together=["match_id", "team_key"])
        .groupBy("match_id", "team_key")
        .agg(
            count_if(~is_team).alias("n_players"),
            array(*map(build_comparison, stats)).alias("all"),
        )
        .select("match_id", "team_key", "n_players", inline("all"))
        .filter(col("team_value") != col("player_sum"))
        .select(
            "match_id",
            "team_key",
            "stat",
            "team_value",
            "player_sum",
            (col("team_value") - col("player_sum")).alias("difference"),
            "n_players",
            (col("n_players") - col("n_values")).alias("n_missing"),
        )
    )


def audit_player_names(box_scores: DataFrame) -> DataFrame:
    """Count each player's name spellings and the lines deduplication drops due to name collisions."""
    rated_df = get_rated_rows(box_scores, "player_id", "name")
    distinct_df = rated_df.distinct().select(
        "player_id", "name", lit(False).alias("is_kept")
    )
    deduplicated_df = deduplicate_players(rated_df).select(
        "player_id", "name", lit(True).alias("is_kept")
    )
    spellings_df = (
        distinct_df.unionByName(deduplicated_df)
        .filter(col("player_id").isNotNull())
        .groupBy("player_id", "name")
        .agg(
            count_if(~col("is_kept")).alias("n_lines"),
            count_if("is_kept").alias("n_kept"),
        )
    )
    frequency_sort_key = when(col("name").isNotNull(), struct(-col("n_lines"), "name"))
    return spellings_df.groupBy("player_id").agg(
        F.sum("n_lines").alias("n_lines"),
        count("name").alias("n_spellings"),
        F.min(frequency_sort_key)["name"].alias("usual_name"),
        count_distinct(translate(lower("name"), _SPACES, "")).alias("n_folded"),
        F.sum(col("n_lines") - col("n_kept")).alias("n_lines_lost"),
    )
