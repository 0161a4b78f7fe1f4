"""Synthetic edge-case rows that tests append to the sample tables."""

from datetime import datetime

from tests.builders import (
    nth_day,
    make_match_file_row,
    make_match_json,
    make_player_row,
    make_prediction_row,
    report,
    make_request_row,
    make_roster,
    run,
    make_team,
    make_team_row,
)

NAN = float("nan")
# This local time does not exist in the test session's time zone: it falls in the spring DST gap.
DST_GAP_TIMESTAMP = datetime(2024, 3, 31, 2, 30, 59, 999_999)
SHOT_STATS = {"sfieldgoalsattempted": 2, "sfreethrowsattempted": 0, "sturnovers": 1}

EDGE_CASE_ROWS = {
    "box_scores": [
        *[make_player_row("007", 0, "Twin", 8, **SHOT_STATS, sreboundsoffensive=3)]
        * 30,
        make_player_row("007", 1, "Twin", 8, player_id="other twin"),
        make_player_row("007", 0, "Twin", 30, team_key="2"),
        make_player_row("007", 2, None, 8),
        make_player_row("007", 3, None, 9),
        make_player_row("007", 4, "", 8, **SHOT_STATS, sreboundsoffensive=7),
        make_player_row("007", 5, "tot_sPoints", 99),
        make_player_row(
            "007",
            6,
            ' "Q", a\r\nb\\ ',
            -1,
            player_id="Twin",
            played_at=DST_GAP_TIMESTAMP,
        ),
        make_player_row("7", 0, "Late", None),
        make_player_row("7", 1, "Late", 3, season=None, team=None, played_at=None),
        make_player_row("7", 2, "t win", 3, player_id="Twin"),
        make_team_row("007", "1", "Home", 70),
        make_team_row("007", "2", "Home", 70, loaded_at=nth_day(7)),
        make_team_row("7", "1", "Home", 80, loaded_at=nth_day(7.001)),
        make_team_row("7", "2", None, 60),
        make_team_row(
            "totals only",
            "1",
            "Home",
            None,
            played_at=nth_day(6.99),
            tot_sturnovers=None,
        ),
        make_team_row(
            "totals only",
            "2",
            "Home",
            50,
            played_at=nth_day(7),
            tot_sreboundsoffensive=85,
        ),
    ],
    "match_files": [
        make_match_file_row(
            1, "data_007_2023.json", make_match_json(make_team(), make_team(name=None))
        ),
        make_match_file_row(
            2,
            "data_007_2023.json",
            make_match_json(make_team(pl=make_roster("9", "77", sPoints=18.0))),
        ),
        make_match_file_row(3, "again_007.json", make_match_json()[:-9], on=1),
        make_match_file_row(
            4,
            "data_2023_1999.json",
            make_match_json(make_team(pl=make_roster("b", "a", shirtNumber=7))),
        ),
        make_match_file_row(
            5, "cup final+_é.json", make_match_json(make_team(tot_sNew=True), away=[1])
        ),
        make_match_file_row(6, ".json"),
        make_match_file_row(7, "data_8_20245.json", make_match_json() + " and more"),
        make_match_file_row(8, "data_9_2024.json", make_match_json(make_team(pl=[]))),
        make_match_file_row(9, "old/data_9_2024.json"),
        make_match_file_row(
            30,
            "zone.json",
            make_match_json(
                make_team(pl=make_roster("1", sZone=1, szone=2, spoints=3))
            ),
        ),
        make_match_file_row(
            31,
            "wide.json",
            make_match_json(make_team(**{f"tot_s{n}": n for n in range(2_001)})),
        ),
        *(
            make_match_file_row(
                10 + n,
                "busy.json",
                make_match_json(make_team(pl=make_roster("1", sX=n))),
            )
            for n in range(12)
        ),
    ],
    "match_csvs": [
        {"file_name": "empty.csv", "body": ""},
        {"file_name": "header.csv", "body": "name,sPoints\n"},
        {
            "file_name": "awkward.csv",
            "body": 'sNew,name,shirt,sPoints\r\n1e2," a,""b""\nc ",N/A,N/A\r\n\r\nx,,07,NaN\r\n,,,',
        },
    ],
    "model_runs": [
        run("a", 0.7, importances=[("x", 0.25), ("x", 0.25), (None, 1.0), ("y", NAN)]),
        run("b", NAN, importances=[], run_name=" "),
        run("c", -0.5, 1, importances=[("z", 0.5)], n_estimators="5", max_depth="None"),
        run("d", -0.5, 1, n_estimators="5", max_depth="1", run_name=""),
        run("e", None, 2, end_time=None, launcher="scheduler"),
        run("f", 0.8, start_time=DST_GAP_TIMESTAMP),
        run("g", 1.0, experiment="E"),
        run("h", 0.9, 1, experiment="E"),
    ],
    "saved_models": [
        {
            "run_id": "one leaf",
            "saved_at": datetime(2020, 1, 1),
            "features": [("spoints", 0.0, 1.0)],
            "nodes": [(5, 1, None, None, 4.0)],
        }
    ],
    "prediction_log": [
        *[make_prediction_row("a", "007", 1, 4.0)] * 3,
        make_prediction_row("a", "007", 2, 4.0),
        make_prediction_row("a", "007", 3, NAN, split="train"),
        make_prediction_row("a", "007", 5, 1.0, split="train"),
        make_prediction_row("b", "007", 1, 4.0, split="live"),
        make_prediction_row("b", "007", 2, 4.5, split="live"),
        make_prediction_row("b", "007", 3, 4.5),
        make_prediction_row("unknown", "nowhere", 0, None),
    ],
    "report_requests": [
        *[make_request_row(1, "007", 0, experiment="e")] * 2,
        make_request_row(2, "007", -0.001),
        make_request_row(3, "7", 0.25, experiment="e"),
        make_request_row(4, "7", 1, experiment="E "),
        make_request_row(5, " 007", 9, experiment="E"),
        make_request_row(6, None, requested_at=DST_GAP_TIMESTAMP),
        make_request_row(7, "totals only"),
    ],
    "report_texts": [
        report(1, "007", "TWIN 🏀\r\n\r\n", run_name="a/b*"),
        report(2, "007", "\n\ntwin\r\nencore\n", run_name="a/b*"),
        report(3, " 007", "", created_at=DST_GAP_TIMESTAMP),
        report(4, "é" * 300, "long", run_name=""),
        report(5, None, "personne"),
        report(6, "7", None),
    ],
}
