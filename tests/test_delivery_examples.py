"""Tests for ingestion queries against hand-calculated results for a week of file deliveries."""

from hoopmill.plans import ingest
from tests.builders import (
    nth_day,
    make_match_file_row,
    make_match_json,
    make_roster,
    make_team,
)
from tests.comparison import assert_rows

FILES = [
    make_match_file_row(
        1, "data_007_2023.json", make_match_json(make_team(pl=make_roster("1", sOld=1)))
    ),
    make_match_file_row(
        2,
        "data_007_2023.json",
        make_match_json(make_team(pl=make_roster("1", sPoints=20, sNew=True))),
        on=1,
    ),
    make_match_file_row(
        3,
        "cup final_7.json",
        make_match_json(make_team(pl=make_roster("1", "2"))),
        on=1,
    ),
    make_match_file_row(4, "7.json", "cut off on purpose", on=2),
    make_match_file_row(
        5, "data_8_23.json", make_match_json(make_team(without="name")), on=2
    ),
    make_match_file_row(6, "old/data_9_2023.json", on=2),
    make_match_file_row(7, "data_9_2023.JSON", on=2),
]


def test_catalog(ask):
    assert_rows(
        ask(ingest.match_file_catalog, match_files=FILES),
        "file_id match_id season last_token version_no",
        (1, "007", "2023", "2023", 1),
        (2, "007", "2023", "2023", 2),
        (3, "7", None, "7", 1),
        (4, "7", None, "7", 2),
        (5, "23", None, "23", 1),
    )


def test_daily_summary(ask):
    assert_rows(
        ask(ingest.ingest_summary, match_files=FILES),
        "arrival_date n_files n_ignored n_rejected n_accepted n_matches n_new_matches",
        (nth_day(0).date(), 1, 0, 0, 1, 1, 1),
        (nth_day(1).date(), 2, 0, 0, 2, 2, 1),
        (nth_day(2).date(), 4, 2, 2, 0, 0, 0),
    )


def test_unresolved_rejections(ask):
    assert_rows(
        ask(ingest.unresolved_rejections, match_files=FILES),
        "match_id state n_rejected file_id reason",
        ("7", "outdated", 1, 4, "malformed_json"),
        ("23", "missing", 1, 5, "missing_team_name"),
    )


def test_revision_diff(ask):
    assert_rows(
        ask(ingest.match_revision_diff, match_files=FILES),
        "file_id previous_file_id player_id stat old_value new_value",
        (2, 1, "1", "sOld", 1.0, None),
        (2, 1, "1", "sNew", None, 1.0),
        (2, 1, "1", "sPoints", 18.0, 20.0),
    )


def test_pivots_only_statistics_from_latest_versions(ask):
    coverage_df = ask(ingest.widen_stats, match_files=FILES)
    assert_rows(
        coverage_df.filter(
            "stat IN ('sOld', 'sNew', 'sPoints', 'tot_sPoints', 'tot_sMinutes')"
        ),
        "stat row_kind n_values n_missing n_matches first_season min_value max_value",
        ("sNew", "player", 1, 2, 1, "2023", 1.0, 1.0),
        ("sPoints", "player", 3, 0, 2, "2023", 18.0, 20.0),
        ("tot_sPoints", "team", 2, 0, 2, "2023", 81.0, 81.0),
    )
