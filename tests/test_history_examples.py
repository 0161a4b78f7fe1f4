"""Run, prediction and request queries, checked against hand-computed results."""

import json

from hoopmill.plans import evaluation, monitoring, reports
from tests.builders import (
    nth_day,
    make_player_row,
    make_prediction_row,
    report,
    make_request_row,
    run,
    make_points_model_row,
)
from tests.comparison import assert_rows

NAN = float("nan")
# The player impacts are 1, 3, 5 and 7. The last row has the same name as the first.
PLAYER_ROWS = [
    make_player_row("7", n, name, 2 + 4 * n, sturnovers=0)
    for n, name in enumerate(["Al", "Bo", "Cy", "Al"])
]


def make_prediction_rows(run_id, *values, **overrides):
    return [
        make_prediction_row(run_id, "7", row_pos, value, **overrides)
        for row_pos, value in enumerate(values)
    ]


def test_latest_runs(ask):
    runs = [run(f"r{n:02}", 0.5, on=n) for n in range(11)] + [run("tied", NAN, on=10)]
    expected = [(f"r{n:02}", 12 - n, 0.5) for n in range(2, 11)]
    latest_df = ask(monitoring.latest_runs, model_runs=runs)
    assert_rows(latest_df, "run_id rank_no test_r2", ("tied", 1, None), *expected)


def test_run_labels(ask):
    runs = [
        run("a", None, 0.75, launcher="scheduler", run_name=""),
        run("b", None, 0.75),
        run("c", None, 0.75, run_name=" "),
    ]
    assert_rows(
        ask(monitoring.run_labels, model_runs=runs),
        "run_id run_label report_name",
        ("a", "airflow_run_20240101", "report_20240101_180000.txt"),
        (
            "b",
            "pipeline_run_20240101_180000",
            "report_pipeline_run_20240101_180000.txt",
        ),
        ("c", " ", "report_ .txt"),
    )


def test_drift_episodes(ask):
    runs = [run(str(n), r2, on=n) for n, r2 in enumerate([0.6, NAN, 0.5, 0.7, 0.69])]
    assert_rows(
        ask(monitoring.drift_episodes, model_runs=runs),
        "episode_no first_run_id started_at n_runs worst_r2 recovered_at",
        (1, "0", nth_day(0), 2, 0.5, nth_day(3)),
        (2, "4", nth_day(4), 1, 0.69, None),
    )


def test_production_run_for_request(ask):
    runs = [run("first", 0.7), run("poor", 0.6, on=1), run("second", 0.9, on=3)]
    requests = [
        make_request_row(n, "7", day, experiment="e")
        for n, day in enumerate([0.2, 3.2, 3.25])
    ]
    assert_rows(
        ask(
            monitoring.production_run_for_request,
            model_runs=runs,
            report_requests=requests * 2,
        ),
        "request_id run_id test_r2 age_days",
        (0, None, None, None),
        (1, "first", 0.7, 3),
        (2, "second", 0.9, 0),
    )


def test_hyperparameter_leaderboard(ask):
    trials = [
        ("5", 0.8),
        ("5", 0.5),
        ("5", 0.8),
        ("None", 0.8),
        ("9", 0.1),
        ("9", NAN),
        (None, 1.0),
    ]
    runs = [
        run(str(n), r2, n, n_estimators="9", max_depth=d)
        for n, (d, r2) in enumerate(trials)
    ]
    assert_rows(
        ask(monitoring.hyperparameter_leaderboard, model_runs=runs),
        "max_depth n_runs n_ready mean_r2 best_r2 best_run_id rank_no",
        ("5", 3, 2, 0.7, 0.8, "2", 1),
        ("None", 1, 1, 0.8, 0.8, "3", 1),
        ("9", 1, 0, 0.1, 0.1, "4", 3),
    )


def test_importance_shift(ask):
    importances = [
        [("a", 0.5), ("b", 0.25), ("a", 0.25)],
        [("a", NAN)],
        [("b", 0.5), ("c", 0.5)],
    ]
    runs = [
        run(str(n), None, n, importances=weights)
        for n, weights in enumerate(importances)
    ]
    assert_rows(
        ask(monitoring.importance_shift, model_runs=runs),
        "run_id previous_run_id total_shift top_feature top_change n_added n_removed",
        ("2", "0", 0.75, "a", -0.75, 1, 1),
    )


def test_tied_saved_models_rank_newest_first(ask):
    models = [make_points_model_row("old"), make_points_model_row("new", on=1)]
    assert_rows(
        ask(
            evaluation.compare_saved_models, box_scores=PLAYER_ROWS, saved_models=models
        ),
        "run_id n_rows r2 mae meets_threshold rank_no",
        ("new", 4, 1 - 35 / 20, 9 / 4, False, 1),
        ("old", 4, 1 - 35 / 20, 9 / 4, False, 2),
    )


def test_model_decay_by_month(ask):
    log = make_prediction_rows(
        "r", 3.0, 3.0, 5.0, 7.0, split="live"
    ) + make_prediction_rows("x", 2.0, split="live")
    tables = {
        "prediction_log": log * 2,
        "box_scores": PLAYER_ROWS,
        "model_runs": [run("r", 0.9)],
    }
    assert_rows(
        ask(evaluation.model_decay_by_month, **tables),
        "run_id month_start n_rows r2 mae trained_r2 decayed",
        ("r", nth_day(0).date(), 4, 0.8, 0.5, 0.9, True),
        ("x", nth_day(0).date(), 1, None, 1.0, None, False),
    )


def test_top_three_agreement(ask):
    log = make_prediction_rows("swapped", 0.0, 9.0, 2.0, 1.0) + make_prediction_rows(
        "best", 5.0, 5.0, 5.0, 6.0
    )
    log += make_prediction_rows("too few", 1.0, NAN, None, 2.0)
    assert_rows(
        ask(evaluation.top_three_agreement, prediction_log=log, box_scores=PLAYER_ROWS),
        "run_id n_matches n_same_best n_same_three mean_overlap",
        ("swapped", 1, 0, 1, 3.0),
        ("best", 1, 1, 0, 2.0),
    )


def test_prediction_calibration(ask):
    log = make_prediction_rows("r", 4.0, 2.0, 5.0) + make_prediction_rows(
        "seen", 1.0, split="train"
    )
    assert_rows(
        ask(
            evaluation.prediction_calibration,
            prediction_log=log,
            box_scores=PLAYER_ROWS,
        ),
        "n_rows band_from mean_prediction bias mae",
        (2, 0.0, 3.0, 1.0, 2.0),
        (1, 5.0, 5.0, 0.0, 0.0),
    )


def test_top_predicted_players(ask):
    log = make_prediction_rows("r", 2.0, 8.0, 2.0, 99.0)
    [row] = ask(
        reports.top_predicted_players, prediction_log=log * 2, box_scores=PLAYER_ROWS
    ).collect()
    expected = [("Bo", 8, 6, None), ("Al", 2, 2, None), ("Cy", 2, 10, None)]
    assert (row.n_scored, list(map(tuple, row.top3))) == (3, expected)
    assert [tuple(player.values()) for player in json.loads(row.payload)] == expected


def test_lookup_match_insights(ask):
    requests = [
        make_request_row(n, match_id) for n, match_id in enumerate(["7", "07", None])
    ]
    assert_rows(
        ask(
            reports.lookup_match_insights,
            report_requests=requests * 2,
            box_scores=PLAYER_ROWS,
        ),
        "request_id status n_players turnovers_avg off_eff_avg",
        (0, "ok", 3, 0.0, None),
        (1, "no_data", 0, None, None),
        (2, "no_data", 0, None, None),
    )


# The report responses below are synthetic test data.
def test_report_turnaround(ask):
    requests = [make_request_row(n, "7") for n in range(4)]
    texts = [
        report(0, "7", "Bilan", 0.25),
        report(1, "7", "Bilan", 0.75),
        report(2, "7", None),
    ]
    assert_rows(
        ask(
            reports.report_turnaround, report_requests=requests * 2, report_texts=texts
        ),
        "n_answered n_failed n_open mean_wait_seconds longest_wait_seconds",
        (2, 1, 1, 43_200.0, 64_800.0),
    )


def test_report_grounding_check(ask):
    texts = [
        report(n, "7", body)
        for n, body in enumerate(["AL, bo et Cy", "Bo, Bo", "Zed", ""])
    ]
    texts.append(report(4, "8", "Al"))
    assert_rows(
        ask(reports.report_grounding_check, report_texts=texts, box_scores=PLAYER_ROWS),
        "report_id n_names n_mentioned verdict",
        (0, 3, 3, "grounded"),
        (1, 3, 1, "partial"),
        (2, 3, 0, "ungrounded"),
        (3, 3, 0, "no_report"),
        (4, 0, 0, "no_data"),
    )
