"""Team aggregates, and comparisons with opponents and season-to-date averages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    make_dt_interval,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)

from hoopmill.functions.columns import null_to_zero
from hoopmill.operators.joins import look_up
from hoopmill.operators.lines import get_team_rows
from hoopmill.operators.sequences import with_running_aggregates, sum_before
from hoopmill.runtime import materialize

TEAM_SEASON_KEY = ["season", "team"]


def pair_opponents(box_scores: DataFrame) -> DataFrame:
    """Return one row per team and match, with ``season`` and the structs ``own`` and ``opponent``.

    A match is included only if both teams have a season, a name, points and possessions.
    """
    team_stats = struct(
        "team",
        col("tot_spoints").alias("points"),
        col("tot_sturnovers").alias("turnovers"),
        "possessions",
    )

    def get_team_stats(team_key: str) -> Column:
        """Select one team's stats. Duplicate rows are identical, so ``max`` deduplicates them."""
        return F.max(when(col("team_key") == team_key, team_stats))

    def build_matchup(own_col: str, opponent_col: str) -> Column:
        return struct(col(own_col).alias("own"), col(opponent_col).alias("opponent"))

    return (
        get_team_rows(
            box_scores, *TEAM_SEASON_KEY, "tot_spoints", "tot_sturnovers", "possessions"
        )
        .dropna(subset=[*TEAM_SEASON_KEY, "tot_spoints"])
        .filter(col("possessions") > 0)
        .groupBy("match_id", "season")
        .agg(get_team_stats("1").alias("home"), get_team_stats("2").alias("away"))
        .dropna(subset=["home", "away"])
        .select(
            "season",
            inline(array(build_matchup("home", "away"), build_matchup("away", "home"))),
        )
    )


def season_efficiency(box_scores: DataFrame) -> DataFrame:
    """Compute each team's record, pace, and points scored and allowed per possession by season."""
    possessions = F.sum("own.possessions")
    return (
        pair_opponents(box_scores)
        .groupBy("season", "own.team")
        .agg(
            count("*").alias("n_games"),
            count_if(col("own.points") > col("opponent.points")).alias("wins"),
            count_if(col("own.points") < col("opponent.points")).alias("losses"),
            avg("own.possessions").alias("pace"),
            (F.sum("own.points") / possessions).alias("off_efficiency"),
            (F.sum("opponent.points") / F.sum("opponent.possessions")).alias(
                "def_efficiency"
            ),
            (F.sum("own.turnovers") / possessions).alias("turnover_rate"),
        )
    )


def compare_to_season_average(box_scores: DataFrame) -> DataFrame:
    """Return each team's margin, turnovers and efficiency per match, with season-to-date averages.

    Matches with the same tip-off time must not count toward each other's averages, so rows are
    aggregated by tip-off before the running totals are computed.
    """
    tip_off_key = [*TEAM_SEASON_KEY, "played_at"]
    team_rows_df = materialize(
        get_team_rows(
            box_scores, *tip_off_key, "tot_spoints", "tot_sturnovers", "off_efficiency"
        )
        .withColumnRenamed("tot_sturnovers", "turnovers")
        .distinct()
    )
    valid_df = team_rows_df.dropna(subset=tip_off_key)

    aggregates = {
        "n_before": count("*"),
        "turnover_sum": F.sum("turnovers"),
        "turnover_count": count("turnovers"),
        "efficiency_sum": F.sum("off_efficiency"),
        "efficiency_count": count("off_efficiency"),
    }
    tip_off_totals_df = valid_df.groupBy(*tip_off_key).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    history_df = with_running_aggregates(
        tip_off_totals_df,
        TEAM_SEASON_KEY,
        ["played_at"],
        **{name: sum_before(col(name)) for name in aggregates},
    )

    team_key = col("team_key")
    conceded_df = team_rows_df.select(
        "match_id",
        when(team_key == "1", "2").when(team_key == "2", "1").alias("team_key"),
        col("tot_spoints").alias("conceded"),
    )
    return look_up(
        valid_df.join(conceded_df, ["match_id", "team_key"], "left"),
        history_df,
        tip_off_key,
    ).select(
        "match_id",
        "team_key",
        *TEAM_SEASON_KEY,
        (col("tot_spoints") - col("conceded")).alias("margin"),
        "turnovers",
        "off_efficiency",
        null_to_zero("n_before").alias("n_before"),
        try_divide("turnover_sum", "turnover_count").alias("turnovers_before"),
        try_divide("efficiency_sum", "efficiency_count").alias("efficiency_before"),
    )


def get_dated_sides(box_scores: DataFrame, late_after_hours: int = 168) -> DataFrame:
    """Return team rows with a name, tip-off time, points and possessions, flagging late arrivals."""
    required_cols = ["team", "played_at", "tot_spoints"]
    deadline = col("played_at") + make_dt_interval(hours=lit(late_after_hours))
    return (
        get_team_rows(
            box_scores, *required_cols, "loaded_at", "tot_sturnovers", "possessions"
        )
        .dropna(subset=required_cols)
        .filter(col("possessions") > 0)
        .withColumn("is_late", col("loaded_at") > deadline)
    )


def weekly_totals(team_rows_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated ``get_dated_sides`` rows by team and week, starting on Monday.

    Late-arriving rows are counted in ``n_late`` but excluded from the totals.
    """
    is_on_time = ~col("is_late")

    def sum_on_time(name: str) -> Column:
        return F.sum(when(is_on_time, col(name)).otherwise(0.0))

    return team_rows_df.groupBy(
        "team", trunc(to_date("played_at"), "week").alias("week_start")
    ).agg(
        count_if(is_on_time).alias("n_games"),
        count_if("is_late").alias("n_late"),
        sum_on_time("tot_spoints").alias("points"),
        sum_on_time("possessions").alias("possessions"),
        sum_on_time("tot_sturnovers").alias("turnovers"),
        try_divide(sum_on_time("tot_spoints"), sum_on_time("possessions")).alias(
            "off_efficiency"
        ),
    )
