"""Tests for the data the ingest jobs write, and the data they preserve on reruns."""

import csv
from pathlib import Path

import pytest

from hoopmill import cli
from hoopmill.jobs import ingest
from hoopmill.plans.ingest import process_selected_matches
from hoopmill.sources.csv_datasets import read_csv_dataset
from hoopmill.sources.whole_files import read_landing_folder
from tests.builders import (
    make_match_file_row,
    make_match_json,
    make_player_row,
    make_roster,
    make_team,
    table,
    make_team_row,
)
from tests.comparison import assert_same_rows, records


def read_exported_player_names(workspace):
    """Return the player names in each per-match CSV file, keyed by file name."""
    names = {}
    for path in Path(workspace.match_csvs).iterdir():
        with path.open(newline="", encoding="utf-8") as file:
            names[path.name] = [row["name"] for row in csv.DictReader(file)]
    return names


def test_selection_overwrites_only_selected_matches(spark, workspace):
    files = [
        make_match_file_row(1, "data_007_2023.json"),
        make_match_file_row(2, "data_8_2024.json"),
    ]
    first_result = ingest.process_matches(table(spark, "match_files", files), workspace)
    assert (first_result.n_matches, first_result.n_rejected) == (2, 0)

    corrected = make_match_json(make_team(pl=make_roster("1", name=' É, "x"\n')))
    files += [
        make_match_file_row(3, "data_007_2023.json", corrected, on=1),
        make_match_file_row(4, "data_8_2024.json", corrected, on=1),
        make_match_file_row(5, "data_007_2023.json", "cut off on purpose", on=2),
    ]
    config_2023 = ingest.Intake(selection="2023")
    second_result = ingest.process_matches(
        table(spark, "match_files", files), workspace, config_2023
    )
    [export] = second_result.exports.collect()
    assert (
        export.match_id == "007"
        and "player_impact" in Path(export.location).read_text()
    )

    assert (second_result.n_matches, second_result.n_rejected) == (1, 1)
    assert read_exported_player_names(workspace) == {
        "match_007.csv": ["", ' É, "x"\n'],
        "match_8.csv": ["", *"ABCDEA"],
    }
    assert workspace.box_scores.read().count() == 9
    assert_same_rows(
        read_csv_dataset(spark, workspace.merged_csv), workspace.box_scores.read()
    )
    [quarantined] = workspace.quarantine.read().collect()
    assert (quarantined.file_id, quarantined.reason, quarantined.body) == (
        5,
        "malformed_json",
        "cut off on purpose",
    )


def test_unmatched_selection_returns_empty_result(spark, data_dir):
    assert process_selected_matches(spark, data_dir, selection="no such name").isEmpty()


def test_read_landing_folder_reads_whole_files_non_recursively(
    spark, workspace, tmp_path
):
    landing = tmp_path / "landing [new]"
    (landing / "old").mkdir(parents=True)
    (landing / "old" / "data_1_2024.json").write_text(make_match_json())
    (landing / "notes.txt").write_text(make_match_json())
    with pytest.raises(ValueError, match="no .json file"):
        ingest.store_matches(read_landing_folder(spark, str(landing)), workspace)

    (landing / "cup final_a+b%20.json").write_text(
        make_match_json().replace(",", ",\n")
    )
    (landing / "data_2_2024.json").write_text("")
    result = ingest.store_matches(read_landing_folder(spark, str(landing)), workspace)
    assert [row.match_id for row in result.rows.collect()] == ["a+b%20"] * 7
    assert [row.file_name for row in workspace.quarantine.read().collect()] == [
        "data_2_2024.json"
    ]
    assert (
        read_landing_folder(spark, str(landing / "old" / "data_1_2024.json")).count()
        == 1
    )


def test_single_file_overwrites_only_its_match_unless_rebuilding(
    spark, workspace, tmp_path
):
    def ingest_path(path, *options):
        assert cli.main(["ingest", str(path), workspace.root, *options], spark) == 0
        return dict(
            read_csv_dataset(spark, workspace.merged_csv)
            .groupBy("match_id")
            .count()
            .collect()
        )

    landing = tmp_path / "landing"
    landing.mkdir()
    for name in ("data_1_2024.json", "_2.json", ".copy_3.json"):
        (landing / name).write_text(make_match_json())
    assert ingest_path(landing) == {"1": 7, "2": 7, "3": 7}
    (landing / "_2.json").write_text(make_match_json(make_team(pl=make_roster("1"))))
    assert ingest_path(landing / "_2.json") == {"1": 7, "2": 2, "3": 7}
    assert ingest_path(landing / "_2.json", "--rebuild") == {"2": 2}


def test_merge_replaces_all_rows_of_a_side_and_evolves_schema(spark, workspace):
    existing_rows = [
        make_team_row("7", "1", "Home", 1),
        make_player_row("7", 0, "Stays not", 1),
        make_player_row("7", 9, "Leaves", 1),
        make_player_row("7", 0, "Away", 1, team_key="2"),
        make_player_row("007", 0, "Other match", 1),
    ]
    files = [
        make_match_file_row(
            1,
            "data_7_2024.json",
            make_match_json(make_team(pl=make_roster("1", sFoulsOn=2))),
        ),
        make_match_file_row(
            2, "data_8_2024.json", make_match_json(make_team(pl=make_roster("2")))
        ),
        make_match_file_row(3, "data_007_2024.json", make_match_json(make_team(pl={}))),
    ]

    def run_merge():
        ingest.initialize_archive(
            table(spark, "box_scores", existing_rows * 2), workspace
        )
        ingest.merge_into_archive(table(spark, "match_files", files), workspace)
        return records(workspace.archive.read())

    merged = run_merge()
    players = {
        row["name"]: (row["origin"], row["sfoulson"]) for row in merged if row["name"]
    }
    assert len(merged) == 6
    assert players == {
        "P1": ("replaced", 2.0),
        "P2": ("inserted", None),
        "Away": ("kept", None),
        "Other match": ("kept", None),
    }
    assert_same_rows(run_merge(), merged)
