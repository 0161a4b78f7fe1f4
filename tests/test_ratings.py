"""Tests that opponent-adjusted ratings match a direct linear solve on every execution path."""

import random

import numpy as np
import pytest

from hoopmill.operators.ratings import compute_adjusted_efficiency
from tests.builders import table, make_team_row
from tests.comparison import assert_same_rows


def solve_reference_ratings(season, games):
    team_games = [
        *games,
        *((away, home, allowed, scored) for home, away, scored, allowed in games),
    ]
    teams = sorted({team for team, *_ in team_games})
    n_teams = len(teams)
    mean = np.mean([scored / 75 for _, _, scored, _ in team_games])
    matrix = 5.0 * np.eye(2 * n_teams)
    rhs = np.full(2 * n_teams, 5 * mean)
    for team, opponent, scored, allowed in team_games:
        team_idx = teams.index(team)
        opp_idx = teams.index(opponent)
        for row, column, points in (
            (team_idx, n_teams + opp_idx, scored),
            (n_teams + team_idx, opp_idx, allowed),
        ):
            matrix[row, row] += 1
            matrix[row, column] += 1
            rhs[row] += mean + points / 75
    ratings = np.linalg.solve(matrix, rhs).tolist()
    return [
        {
            "season": season,
            "team": team,
            "n_games": sum(game[0] == team for game in team_games),
            "season_mean": float(mean),
            "adj_offense": ratings[i],
            "adj_defense": ratings[n_teams + i],
        }
        for i, team in enumerate(teams)
    ]


@pytest.mark.parametrize(
    "teams, pairings_per_task", [("aaaabcdefghA", 1_000), ("aab", 2)]
)
def test_ratings_match_reference_solution(spark, teams, pairings_per_task):
    rng = random.Random(7)
    seasons = {
        "2023": [
            (*rng.choices(teams, k=2), rng.randint(50, 110), rng.randint(50, 110))
            for _ in range(300)
        ],
        "2024": [("a", "b", 70, 70)],
    }
    rows = [
        make_team_row("unpaired", "1", "a", 200),
        make_team_row("unpaired", "2", None, 1),
    ]
    for season, games in seasons.items():
        for i, (home, away, home_points, away_points) in enumerate(games):
            rows += [
                make_team_row(f"{season}-{i}", "1", home, home_points, season=season)
            ] * 2
            rows += [
                make_team_row(f"{season}-{i}", "2", away, away_points, season=season)
            ]

    box_scores = table(spark, "box_scores", rows)
    expected = [
        row
        for season, games in seasons.items()
        for row in solve_reference_ratings(season, games)
    ]
    assert_same_rows(
        compute_adjusted_efficiency(box_scores, pairings_per_task=pairings_per_task),
        expected,
    )
