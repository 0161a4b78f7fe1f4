"""Tests for archive queries against hand-calculated results.

A player row with only points has an impact of half its points. Each team row has 75 possessions.
"""

from math import sqrt

from hoopmill.plans import data_quality, performance
from tests.builders import nth_day, make_player_row, make_team_row
from tests.comparison import assert_rows


def make_player_games(name, *points, **overrides):
    return [
        make_player_row(f"{name}{n}", 0, name, p, played_at=nth_day(n), **overrides)
        for n, p in enumerate(points)
    ]


def test_player_season_summary(ask):
    shot_stats = {
        "sfieldgoalsattempted": 7,
        "sfreethrowsattempted": 0,
        "sreboundsoffensive": 1,
    }
    rows = [
        make_player_row("1", 0, "A", 10, sturnovers=2, sassists=3, **shot_stats),
        make_player_row("2", 0, "A", 4),
    ] * 2
    assert_rows(
        ask(
            performance.player_season_summary,
            box_scores=[*rows, make_player_row("3", 0, "A", None)],
        ),
        "player_id n_games points rebounds assists turnovers mean_impact best_impact"
        " off_efficiency",
        ("A", 2, 14.0, 0.0, 3.0, 2.0, 4.0, 6.0, 10 / 8),
    )


def test_season_leaders_require_five_games_and_break_ties_by_game_count(ask):
    rows = (
        make_player_games("A", *[8] * 5)
        + make_player_games("B", *[8] * 6)
        + make_player_games("C", *[50] * 4)
    )
    rows += [make_player_row("A0", n, f"Star {n}", 30) for n in range(1, 6)]
    assert_rows(
        ask(performance.season_impact_leaders, box_scores=rows),
        "rank_no player_id n_games mean_impact n_top5",
        (1, "B", 6, 4.0, 6),
        (2, "A", 5, 4.0, 4),
    )


def test_rolling_form_uses_previous_five_games(ask):
    form_df = ask(
        performance.player_rolling_form,
        box_scores=make_player_games("A", 20, 2, 4, 6, 8, 10, 0),
    )
    assert_rows(
        form_df.filter("game_no IN (1, 3, 7)"),
        "game_no player_impact form_before best_before",
        (1, 10.0, None, None),
        (3, 2.0, 5.5, 10.0),
        (7, 0.0, 3.0, 10.0),
    )


def test_turnover_focus(ask):
    turnovers_by_player = {"A": 0, "B": 1, "C": 1, "D": 4}
    rows = [
        r
        for name, n in turnovers_by_player.items()
        for r in make_player_games(name, *[1] * 5, sturnovers=n, sassists=2)
    ]
    assert_rows(
        ask(performance.turnover_training_focus, box_scores=rows),
        "player_id turnovers_avg assists_per_turnover share_below needs_focus",
        ("A", 0.0, None, 0.0, False),
        ("B", 1.0, 2.0, 0.25, False),
        ("C", 1.0, 2.0, 0.25, False),
        ("D", 4.0, 0.5, 0.75, True),
    )


HEAD_TO_HEAD_ROWS = [
    make_team_row("1", "1", "X", 90),
    make_team_row("1", "2", "Y", 60),
    make_team_row("2", "1", "Y", 75, played_at=nth_day(1)),
    make_team_row("2", "2", "X", 75, played_at=nth_day(1)),
    make_team_row("unpaired", "1", "X", 30, played_at=nth_day(1)),
]


def test_team_season_efficiency(ask):
    assert_rows(
        ask(performance.team_season_efficiency, box_scores=HEAD_TO_HEAD_ROWS * 2),
        "team n_games wins losses pace off_efficiency def_efficiency turnover_rate",
        ("X", 2, 1, 0, 75.0, 1.1, 0.9, 14 / 75),
        ("Y", 2, 0, 1, 75.0, 0.9, 1.1, 14 / 75),
    )


def test_post_mortem_history_excludes_simultaneous_matches(ask):
    assert_rows(
        ask(performance.match_post_mortem, box_scores=HEAD_TO_HEAD_ROWS).filter(
            "team = 'X'"
        ),
        "match_id margin off_efficiency n_before turnovers_before efficiency_before",
        ("1", 30.0, 1.2, 0, None, None),
        ("2", 0.0, 1.0, 1, 14.0, 1.2),
        ("unpaired", None, 0.4, 1, 14.0, 1.2),
    )


def test_dataset_summary(ask):
    rows = [make_player_row("1", 0, "A", 2)] * 2 + [
        make_team_row("1", "1", "Home", 9),
        make_player_row("1", 1, "tot_s", 2),
    ]
    assert_rows(
        ask(
            data_quality.dataset_summary,
            box_scores=[*rows, make_player_row("01", 0, "A", 2, season=None)],
        ),
        "scope season n_rows n_distinct_rows n_team_rows n_rated_rows n_matches n_teams",
        ("season", "2024", 4, 3, 1, 1, 1, 1),
        ("season", "unknown", 1, 1, 0, 1, 1, 1),
        ("all", "all", 5, 4, 1, 2, 2, 1),
    )


def test_feature_profile(ask):
    profile_df = ask(
        data_quality.feature_profile, box_scores=make_player_games("A", 0, 2, 4, 10)
    )
    assert_rows(
        profile_df.filter("feature IN ('spoints', 'sblocks')"),
        "feature n_values n_missing min_value max_value mean_value sd_value median_value",
        ("spoints", 4, 0, 0.0, 10.0, 4.0, sqrt(14), 3.0),
        ("sblocks", 0, 4, None, None, None, None, None),
    )


def test_feature_correlations(ask):
    rows = [
        make_player_row(str(n), 0, "A", n, ssteals=steals)
        for n, steals in enumerate([None, 2, 1])
    ]
    correlations_df = ask(data_quality.feature_correlations, box_scores=rows)
    assert_rows(
        correlations_df.filter(
            "feature_a = 'spoints' AND feature_b IN ('ssteals', 'starter')"
        ),
        "feature_b n_rows correlation",
        ("ssteals", 3, 0.5),
        ("starter", 3, None),
    )


def test_feature_drift(ask):
    rows = make_player_games("A", 1, 2, 3, 4, season="2021") + make_player_games(
        "B", 3, 9
    )
    assert_rows(
        ask(data_quality.feature_drift, box_scores=rows).filter(
            "feature IN ('spoints', 'sblocks')"
        ),
        "feature season previous_season n_rows n_previous distance drifted",
        ("spoints", "2024", "2021", 2, 4, 0.5, True),
        ("sblocks", "2024", "2021", 2, 4, 0.0, False),
    )


def test_box_score_violations(ask):
    shots_made = {"sfieldgoalsmade": 2, "sthreepointersmade": 1, "sfreethrowsmade": 0}
    rows = [
        make_player_row(
            "1", 0, "A", 5, splusminuspoints=-3, sreboundstotal=1, **shots_made
        ),
        make_player_row("1", 1, "B", 6, sfieldgoalsattempted=1, **shots_made),
        make_player_row(
            "1",
            2,
            "C",
            -1,
            sreboundstotal=3,
            sreboundsoffensive=1,
            sreboundsdefensive=1,
        ),
    ]
    assert_rows(
        ask(data_quality.box_score_violations, box_scores=rows * 2),
        "player_id violation",
        ("B", "made_over_attempted"),
        ("B", "point_sum"),
        ("C", "negative_count"),
        ("C", "rebound_sum"),
    )


def test_reconcile_team_totals(ask):
    rows = [
        make_team_row("1", "1", "Home", 9),
        make_player_row("1", 0, "A", 4, sturnovers=5),
        make_player_row("1", 1, "B", 5),
    ]
    assert_rows(
        ask(data_quality.reconcile_team_totals, box_scores=rows * 2),
        "stat team_value player_sum difference n_players n_missing",
        ("sturnovers", 14.0, 5.0, 9.0, 2, 1),
        ("sfieldgoalsattempted", 60.0, 0.0, 60.0, 2, 2),
        ("sfreethrowsattempted", 25.0, 0.0, 25.0, 2, 2),
        ("sreboundsoffensive", 10.0, 0.0, 10.0, 2, 2),
    )


def test_player_name_audit(ask):
    spellings = ["É. Roy", "É. Roy", "é.\xa0roy", "E. Roy"]
    rows = [
        make_player_row(str(n), 1, name, 2, player_id="roy")
        for n, name in enumerate(spellings)
    ]
    rows.append(make_player_row("0", 0, "É. Roy", 2, player_id="twin"))
    assert_rows(
        ask(data_quality.player_name_audit, box_scores=rows),
        "player_id n_lines n_spellings usual_name n_folded n_lines_lost",
        ("roy", 4, 3, "É. Roy", 2, 1),
        ("twin", 1, 1, "É. Roy", 1, 0),
    )
