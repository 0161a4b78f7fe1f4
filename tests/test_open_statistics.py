"""No match or value is dropped, regardless of statistic key names, key count or batching."""

import json
from datetime import date

import pytest

from hoopmill import cli
from hoopmill.jobs import ingest
from hoopmill.operators.widening import unpivot_statistics, statistic_coverage
from hoopmill.plans.exports import merge_match_csvs
from hoopmill.sources.csv_datasets import read_csv_dataset
from hoopmill.sources.statistic_registry import StatisticRegistry
from hoopmill.sources.whole_files import read_files
from hoopmill.streaming.match_files import ingest_match_stream, update_match_reports
from tests.builders import (
    make_match_file_row,
    make_match_json,
    make_player_row,
    load_points_model,
    make_roster,
    make_team,
    table,
)

MANY_STATISTICS = {f"sExtra{number}": number for number in range(2_001)}
LONG_KEY = "s" + "é" * 300


def make_file_with_statistics(file_id, name, on=0, **statistics):
    return make_match_file_row(
        file_id, name, make_match_json(make_team(pl=make_roster("1", **statistics))), on
    )


FILES = [
    make_file_with_statistics(1, "data_a_2021.json", sZone=1),
    make_file_with_statistics(2, "data_b_2021.json", sSuperseded=1),
    make_file_with_statistics(3, "data_c_2021.json", szone=2),
    make_file_with_statistics(4, "data_b_2021.json", on=1, **MANY_STATISTICS),
    make_file_with_statistics(
        5, "data_d_2021.json", spoints=3, sZONE=4, sZone=5, **{LONG_KEY: 6}
    ),
    make_match_file_row(6, "data_e_2021.json", "broken on purpose"),
]


def get_source_statistics(*file_ids):
    """Return the statistics of each file's only player, parsed directly from the source JSON."""
    selected_files = (file for file in FILES if file["file_id"] in file_ids)
    players = {
        file["file_id"]: json.loads(file["body"])["tm"]["1"]["pl"]["1"]
        for file in selected_files
    }
    return {
        file_id: {
            key: value for key, value in player.items() if not isinstance(value, str)
        }
        for file_id, player in players.items()
    }


def get_stored_statistics(wide_df):
    return dict(
        unpivot_statistics(wide_df)
        .filter("row_pos = 0")
        .select("file_id", "stats")
        .collect()
    )


def test_batch_job_skips_only_rejected_files_and_exports_all_values(spark, workspace):
    result = ingest.process_matches(table(spark, "match_files", FILES), workspace)
    expected = get_source_statistics(1, 3, 4, 5)
    assert (result.n_matches, result.n_rejected) == (4, 1)
    assert get_stored_statistics(workspace.box_scores.read()) == expected
    assert {
        row.player_impact for row in result.rows.filter("row_pos = 0").collect()
    } == {22}

    columns = StatisticRegistry(workspace.box_scores).columns()
    names = [columns[key] for key in ("sZone", "sZONE", "szone", "spoints")]
    assert names == ["sZone", "sZONE_stat", "szone_stat2", "spoints_stat"]
    assert not {"sSuperseded", LONG_KEY, *MANY_STATISTICS} & set(columns)

    coverage = {row.stat: row for row in statistic_coverage(result.rows).collect()}
    assert coverage["sExtra7"][1:] == ("player", 1, 3, 1, "2021", 7, 7)
    assert coverage["sZone"][1:] == ("player", 2, 2, 2, "2021", 1, 5)

    all_values = sorted(
        value for stats in expected.values() for value in stats.values()
    )
    exported_stats = get_stored_statistics(
        read_csv_dataset(spark, workspace.merged_csv)
    )
    assert (
        sorted(value for stats in exported_stats.values() for value in stats.values())
        == all_values
    )
    merged_df = ingest.merge_csv_files(
        read_files(spark, workspace.match_csvs, ".csv"), workspace
    )
    [player_row] = (
        unpivot_statistics(merged_df).filter("match_id = 'b' AND name = 'P1'").collect()
    )
    assert player_row.stats.items() >= expected[4].items()


@pytest.mark.parametrize(
    "cuts", [[slice(6)], [slice(2), slice(2, 6)], [slice(2, 6), slice(2)]]
)
def test_streaming_matches_batch_job_for_any_micro_batch_split(arrive, workspace, cuts):
    for batch_slice in cuts:
        target_table = ingest_match_stream(
            arrive("match_files", *FILES[batch_slice]), workspace
        )
    assert get_stored_statistics(target_table.read()) == get_source_statistics(
        1, 3, 4, 5
    )
    assert [row.file_id for row in workspace.quarantine.read().collect()] == [6]


def test_column_mapping_is_stable_and_keys_can_be_promoted(spark, workspace):
    def ingest_file(file, **options):
        files_df = table(spark, "match_files", [file])
        ingest.store_matches(files_df, workspace, ingest.Intake(**options))
        return StatisticRegistry(workspace.box_scores).columns()

    assert ingest_file(FILES[2], max_statistics=14)["szone"] == "szone"
    assert "sZone" not in ingest_file(FILES[0], max_statistics=14)
    assert get_stored_statistics(workspace.box_scores.read()) == get_source_statistics(
        1, 3
    )

    assert cli.main(["statistics", workspace.root, "--promote", "sZone"], spark) == 0
    players_df = workspace.box_scores.read().filter("row_pos = 0").orderBy("file_id")
    actual = players_df.select(
        "sZone_stat", "szone", "other_stats", "player_impact"
    ).collect()
    assert list(map(tuple, actual)) == [(1, None, None, 22), (None, 2, None, 22)]

    rebuilt_columns = ingest_file(FILES[0], rebuild=True)
    assert rebuilt_columns["sZone"] == "sZone" and "szone" not in rebuilt_columns


def test_archive_and_reports_normalize_keys_to_lowercase(spark, arrive, workspace):
    ingest.initialize_archive(
        table(spark, "box_scores", [make_player_row("old", 0, "A", 1)]), workspace
    )
    ingest.merge_into_archive(table(spark, "match_files", FILES), workspace)
    stored = get_stored_statistics(workspace.archive.read())
    assert (stored[1]["szone"], stored[3]["szone"], stored[4]["sextra7"]) == (1, 2, 7)
    colliding_stats = {
        "spoints": 18,
        "spoints_OtherCase": 3,
        "szone": 4,
        "sZone_OtherCase": 5,
    }
    assert stored[5].items() >= colliding_stats.items() and stored[None] == {
        "spoints": 1
    }

    reports = update_match_reports(
        arrive("match_files", *FILES), load_points_model(spark), workspace
    )
    points = {row.match_id: row.top3[0].spoints for row in reports.read().collect()}
    assert points == dict.fromkeys("abcd", 18)


def test_csv_with_too_many_columns_does_not_block_other_files(ask):
    wide_csv = f"name,sPoints,{','.join(MANY_STATISTICS)}\nWide,1,{','.join(map(str, MANY_STATISTICS.values()))}"
    colliding_csv = "name,spoints,sPoints,other_stats,file_name,Name\nClash,1,2,3,4,5"
    bodies = [wide_csv, colliding_csv, "name,sPoints\nPlain,7"]
    files = [
        {"file_name": f"{number}.csv", "body": body}
        for number, body in enumerate(bodies)
    ]
    merged_df = ask(merge_match_csvs, match_csvs=files).orderBy("file_name")
    assert list(
        map(tuple, merged_df.select("name", "spoints", "n_stats", "stat_sum").collect())
    ) == [
        ("Wide", 1, 2_002, 1 + sum(MANY_STATISTICS.values())),
        ("Clash", 2, 5, 15),
        ("Plain", 7, 1, 7),
    ]
