"""Opponent-adjusted offensive and defensive ratings.

A team's offensive rating measures its scoring relative to its opponents' defensive ratings, and its
defensive rating measures what it conceded relative to their offensive ratings. Both are averaged
over its games plus ``PRIOR_GAMES`` pseudo-games at the season mean. Expressed as an offset ``x``
from that mean, each rating satisfies one equation:

    (n_games + PRIOR_GAMES) * x + sum(games * x of each opponent's opposite rating)
        = total efficiency - n_games * season_mean

The system is symmetric and diagonally dominant, so the conjugate gradient method converges quickly,
and each rating's error is bounded by the maximum absolute residual divided by ``PRIOR_GAMES``.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, explode, lit, when

from hoopmill.operators.joins import look_up
from hoopmill.operators.teams import TEAM_SEASON_KEY, pair_opponents
from hoopmill.runtime import materialize

PRIOR_GAMES = 5
_ROLES = ("offense", "defense")
_RATING_SCHEMA = (
    "season string, team string, n_games bigint,"
    " season_mean double, adj_offense double, adj_defense double"
)


def compute_adjusted_efficiency(
    box_scores: DataFrame, tolerance: float = 1e-10, pairings_per_task: int = 500_000
) -> DataFrame:
    """Compute each team's ratings per season, within ``tolerance`` of the exact solution.

    Games are first aggregated to one row per season, team and opponent. A season with at most
    ``pairings_per_task`` such rows is solved in a single task; larger ones use iterative joins.
    """
    pairings = materialize(
        pair_opponents(box_scores)
        .groupBy("season", "own.team", col("opponent.team").alias("rival"))
        .agg(
            count("*").alias("games"),
            F.sum(col("own.points") / col("own.possessions")).alias("offense"),
            F.sum(col("opponent.points") / col("opponent.possessions")).alias(
                "defense"
            ),
        )
    )

    def solve_season(season_pdf: pd.DataFrame) -> pd.DataFrame:
        return _solve_in_task(season_pdf, tolerance)

    large_seasons = (
        pairings.groupBy("season").count().where(col("count") > pairings_per_task)
    )
    if large_seasons.isEmpty():
        return pairings.groupBy("season").applyInPandas(solve_season, _RATING_SCHEMA)
    small_season_groups = look_up(
        pairings, large_seasons, ["season"], "left_anti"
    ).groupBy("season")
    return small_season_groups.applyInPandas(solve_season, _RATING_SCHEMA).unionByName(
        _solve_by_joins(
            materialize(look_up(pairings, large_seasons, ["season"], "left_semi")),
            tolerance,
        )
    )


def _solve_in_task(pairings: pd.DataFrame, tolerance: float) -> pd.DataFrame:
    team_idx, teams = pd.factorize(pairings["team"], sort=True)
    opponent_idx = teams.get_indexer(pairings["rival"])
    pair_games = pairings["games"].to_numpy()
    n_games = np.bincount(team_idx, pair_games)
    diagonal = n_games + PRIOR_GAMES
    mean = pairings["offense"].sum() / pair_games.sum()

    residual = np.stack(
        [np.bincount(team_idx, pairings[role]) - mean * n_games for role in _ROLES]
    )
    offset, direction, prev_rho = (
        np.zeros_like(residual),
        np.zeros_like(residual),
        np.inf,
    )
    while np.abs(residual).max() > tolerance * PRIOR_GAMES:
        rho = (residual**2 / diagonal).sum()
        direction = residual / diagonal + rho / prev_rho * direction
        opponent_sums = np.stack(
            [
                np.bincount(team_idx, pair_games * opposite[opponent_idx])
                for opposite in direction[::-1]
            ]
        )
        matvec = diagonal * direction + opponent_sums
        step_size = rho / (direction * matvec).sum()
        offset, residual, prev_rho = (
            offset + step_size * direction,
            residual - step_size * matvec,
            rho,
        )

    columns = {
        "season": pairings["season"].iloc[0],
        "team": teams,
        "n_games": n_games.astype(int),
    }
    ratings = {f"adj_{role}": mean + values for role, values in zip(_ROLES, offset)}
    return pd.DataFrame(columns | {"season_mean": mean} | ratings)


def _solve_by_joins(pairings: DataFrame, tolerance: float) -> DataFrame:
    """Run distributed conjugate gradient on one row per rating, materializing each iteration."""
    rating_key = [*TEAM_SEASON_KEY, "attacks"]
    diagonal = col("n_games") + PRIOR_GAMES
    residual = col("residual")
    offset = col("offset")
    direction = col("direction")
    matvec = col("effect")

    state = materialize(_initialize_ratings(pairings))
    prev_rho = float("inf")
    while True:
        rho, max_residual = state.agg(
            F.sum(residual**2 / diagonal), F.max(F.abs(residual))
        ).first()
        if max_residual <= tolerance * PRIOR_GAMES:
            break
        state = state.withColumn(
            "direction", residual / diagonal + rho / prev_rho * direction
        )
        opponent_directions = state.select(
            "season",
            col("team").alias("rival"),
            (~col("attacks")).alias("attacks"),
            direction,
        )
        opponent_sums = (
            look_up(pairings, opponent_directions, ["season", "rival"], "inner")
            .groupBy(*rating_key)
            .agg(F.sum(col("games") * direction).alias("effect"))
        )
        state = materialize(
            state.join(opponent_sums, rating_key).withColumn(
                "effect", diagonal * direction + matvec
            )
        )
        step_size = rho / state.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "offset": offset + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        state = state.withColumns(updates).drop("effect")
        prev_rho = rho

    rating = col("season_mean") + offset
    return state.groupBy(*TEAM_SEASON_KEY, "n_games", "season_mean").agg(
        F.max(when(col("attacks"), rating)).alias("adj_offense"),
        F.max(when(~col("attacks"), rating)).alias("adj_defense"),
    )


def _initialize_ratings(pairings: DataFrame) -> DataFrame:
    """Initialize each rating to its season mean, so its residual equals the right-hand side."""
    season_means = pairings.groupBy("season").agg(
        (F.sum("offense") / F.sum("games")).alias("season_mean")
    )
    team_totals = pairings.groupBy(*TEAM_SEASON_KEY).agg(
        F.sum("games").alias("n_games"),
        create_map(lit(True), F.sum("offense"), lit(False), F.sum("defense")).alias(
            "sums"
        ),
    )
    return (
        look_up(team_totals, season_means, ["season"])
        .select(
            *TEAM_SEASON_KEY,
            "n_games",
            "season_mean",
            explode("sums").alias("attacks", "total"),
        )
        .withColumn("residual", col("total") - col("season_mean") * col("n_games"))
        .withColumns({"offset": lit(0.0), "direction": lit(0.0)})
        .drop("total")
    )
