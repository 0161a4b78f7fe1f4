"""Incrementally update scores, insights and totals from a stream of box-score rows.

Rows may be out of order, duplicated or months late. These jobs set no watermark, so late data is
never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hoopmill.functions.metrics import METRICS
from hoopmill.jobs.workspace import Workspace
from hoopmill.ml.model import ImpactModel
from hoopmill.ml.scoring import PREDICTION, score_rows
from hoopmill.operators import teams
from hoopmill.operators.insights import LINE_COLUMNS, rank_insights
from hoopmill.operators.lines import (
    LINE_KEY,
    drop_copies,
    deduplicate_players,
    get_rated_rows,
)
from hoopmill.operators.players import PLAYER_SEASON_KEY, season_totals
from hoopmill.runtime import cached, run_concurrently
from hoopmill.sources.keyed_table import KeyedTable
from hoopmill.streaming.memory import emit_updated_groups
from hoopmill.streaming.runner import upsert_stream, deduplicate_stream, for_each_batch


def score_box_score_stream(
    box_scores_df: DataFrame, model: ImpactModel, workspace: Workspace
) -> KeyedTable:
    """Upsert each rated stat line with its metrics and predicted impact.

    A duplicate in a later micro-batch overwrites an identical row, so the stream needs no state.
    """
    table = workspace.table("scored_lines", *LINE_KEY)
    scored_df = score_rows(box_scores_df, model, *METRICS).select(
        *LINE_KEY, *METRICS, lit(model.run_id).alias("run_id"), PREDICTION
    )
    upsert_stream(scored_df, table, drop_copies)
    return table


def update_insights(
    box_scores_df: DataFrame, model: ImpactModel, workspace: Workspace
) -> KeyedTable:
    """Recompute and upsert insights for the matches affected by each micro-batch.

    Stat lines are scored on arrival and kept in the state store, because a later line can replace
    one with the same player name and move any other player into the top three. No stored table is
    read.
    """
    table = workspace.table("match_insights", "match_id")
    updated_keys_df = get_rated_rows(box_scores_df).select("match_id")
    match_lines_df = emit_updated_groups(
        score_rows(box_scores_df, model, *LINE_COLUMNS), updated_keys_df
    )

    def upsert_insights(batch_df: DataFrame) -> None:
        with cached(batch_df, merge=False) as lines_df:
            table.upsert(rank_insights(deduplicate_players(lines_df)))

    for_each_batch(
        match_lines_df,
        table,
        upsert_insights,
        progress="_lines_progress",
        mode="append",
    )
    return table


def update_player_totals(box_scores_df: DataFrame, workspace: Workspace) -> KeyedTable:
    """Maintain each player's season totals, writing only those that a micro-batch changes."""
    table = workspace.table("player_totals", *PLAYER_SEASON_KEY)
    lines_df = get_rated_rows(
        box_scores_df, *PLAYER_SEASON_KEY, "played_at", "spoints", "player_impact"
    )
    upsert_stream(season_totals(deduplicate_stream(lines_df, LINE_KEY)), table)
    return table


def update_team_weeks(box_scores_df: DataFrame, workspace: Workspace) -> KeyedTable:
    """Maintain each team's weekly totals, and write late-arriving rows to a separate table."""
    weekly_table = workspace.table("team_weeks", "team", "week_start")
    late_table = workspace.table("late_team_rows", "match_id", "team_key")
    sides_df = teams.get_dated_sides(box_scores_df)
    run_concurrently(
        workspace.spark,
        [
            lambda: upsert_stream(
                teams.weekly_totals(deduplicate_stream(sides_df, late_table.keys)),
                weekly_table,
            ),
            lambda: upsert_stream(sides_df.filter("is_late"), late_table, drop_copies),
        ],
    )
    return weekly_table
