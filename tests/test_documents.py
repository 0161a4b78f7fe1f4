"""Tests that match files parse into box-score rows or are rejected with their first validation error."""

import json

import pytest

from hoopmill.operators import documents
from hoopmill.operators.insights import compute_key_figures, get_match_lines
from hoopmill.operators.lines import with_metrics
from hoopmill.operators.players import top_impact_players
from hoopmill.operators.widening import (
    unpivot_statistics,
    get_statistic_columns,
    pivot_statistics,
)
from tests.builders import (
    make_match_file_row,
    make_match_json,
    make_roster,
    make_team,
    table,
)


def parse(spark, bodies, sides=documents.HOME_SIDE):
    rows = [
        make_match_file_row(n, f"data_{n}_2024.json", body)
        for n, body in enumerate(bodies)
    ]
    files_df = documents.list_match_files(table(spark, "match_files", rows))
    return documents.parse_documents(files_df, sides)


def parse_box_score_rows(spark, *bodies):
    return documents.explode_box_score_rows(
        documents.get_latest_versions(parse(spark, bodies))
    )


def test_sample_match_metrics_equal_hand_calculated_values(spark):
    box_scores_df = with_metrics(
        pivot_statistics(parse_box_score_rows(spark, make_match_json()))
    )
    columns = [
        "row_pos",
        "name",
        "shirt",
        "possessions",
        "off_efficiency",
        "player_impact",
    ]
    expected = [
        (-1, None, None, 75.0, 1.08, None),
        (0, "A", "07", 13.2, 18 / 13.2, 22.0),
        (1, "B", "12", 7.0, 12 / 7, 22.0),
        (2, "C", "N/A", 0.0, None, 0.0),
        (3, "D", "N/A", -2.0, -1.0, 4.0),
        (4, "E", "N/A", 3.0, None, None),
        (5, "A", "N/A", None, None, 2.0),
    ]
    actual = [
        tuple(row)
        for row in box_scores_df.select(*columns).orderBy("row_pos").collect()
    ]
    assert actual == [pytest.approx(row) for row in expected]

    top_players = top_impact_players(box_scores_df).orderBy("rank_no").collect()
    assert [row.row_pos for row in top_players] == [0, 1, 3, 5, 2]
    summary = compute_key_figures(get_match_lines(box_scores_df)).first()
    assert (summary.n_players, summary.key_stats) == (
        4,
        "Turnovers avg: 1.2, Off Eff: 0.69",
    )


def test_rejection_reason_is_first_validation_error(spark):
    # These bodies are intentionally invalid, except where the expected reason is None.
    cases = [
        ("", "malformed_json"),
        ("  \n", "malformed_json"),
        (make_match_json()[:-1], "malformed_json"),
        (make_match_json() + " trailing", "malformed_json"),
        (make_match_json() + "]", "malformed_json"),
        (make_match_json() + "," + make_match_json(), "malformed_json"),
        (make_match_json().replace('"', "'"), "malformed_json"),
        ("null", "missing_team"),
        (f"[{make_match_json()}]", "missing_team"),
        (json.dumps(make_match_json()), "missing_team"),
        (json.dumps({"tm": [make_team(), make_team()]}), "missing_team"),
        (json.dumps({"tm": {"2": make_team()}}), "missing_team"),
        (json.dumps({"TM": {"1": make_team()}}), "missing_team"),
        (json.dumps({"tm": {"1": json.dumps(make_team())}}), "missing_team"),
        (make_match_json({}), "missing_team_name"),
        (make_match_json(make_team(without="name", pl={})), "missing_team_name"),
        (make_match_json(make_team(without="pl")), "missing_players"),
        (make_match_json(make_team(pl={})), "missing_players"),
        (make_match_json(make_team(pl=[{"name": "A"}])), "missing_players"),
        (
            make_match_json(make_team(pl=make_roster("1") | {"2": {"Name": "B"}})),
            "missing_player_name",
        ),
        (
            make_match_json(make_team(pl=make_roster("1") | {"2": None})),
            "missing_player_name",
        ),
        (make_match_json(make_team(without="tot_sTurnovers")), "missing_stat"),
        (make_match_json(make_team(tot_sPoints="81")), "missing_stat"),
        (
            make_match_json(make_team(pl=make_roster("1", "2", sAssists=[4]))),
            "missing_stat",
        ),
        (
            make_match_json(
                make_team(name=None, pl=make_roster("1", name=None, sAssists=False))
            ),
            None,
        ),
        (make_match_json(make_team(), away="not a team"), None),
        (f"\r\n {make_match_json()} \n", None),
    ]
    reasons_df = (
        parse(spark, [body for body, _ in cases]).orderBy("file_id").select("reason")
    )
    assert [row.reason for row in reasons_df.collect()] == [
        reason for _, reason in cases
    ]


def test_every_requested_side_must_be_valid(spark):
    bodies = [
        make_match_json(make_team(), make_team()),
        make_match_json(),
        make_match_json(make_team(pl={}), make_team(without="name")),
    ]
    reasons_df = (
        parse(spark, bodies, documents.BOTH_SIDES).orderBy("file_id").select("reason")
    )
    assert [row.reason for row in reasons_df.collect()] == [
        None,
        "missing_team",
        "missing_team_name",
    ]


def test_parses_match_id_and_season_from_file_name(spark):
    expected = {
        "data_007_2024.json": ("007", "2024"),
        "data_a b+c_0001.json": ("a b+c", "0001"),
        "data_1_2_2024.json": ("2024", None),
        "data__2024.json": ("2024", None),
        "data_1_2024\n.json": ("2024\n", None),
        "friendly.v2.json": ("friendly.v2", None),
        "ends_.json": ("", None),
    }
    names = [*expected, "notes.txt", "data_1_2024.JSON", "old/data_1_2024.json"]
    files_df = table(
        spark,
        "match_files",
        [make_match_file_row(n, name) for n, name in enumerate(names)],
    )
    rows = documents.list_match_files(files_df).collect()
    assert {row.file_name: (row.match_id, row.season) for row in rows} == expected


def test_pivot_handles_special_characters_and_column_name_collisions(spark):
    edge_case_stats = {
        "s.a`b c": 1.5,
        "season": 3,
        "shirtNumber": 4,
        "starter": True,
        "Sx": 1,
    }
    wide_df = pivot_statistics(
        parse_box_score_rows(
            spark,
            make_match_json(make_team(pl=make_roster("1", **edge_case_stats))),
            make_match_json(),
        )
    )
    columns = get_statistic_columns(wide_df.schema)
    first, second = wide_df.filter("row_pos = 0").orderBy("match_id").collect()
    assert "Sx" not in columns
    assert [first[columns[name]] for name in list(edge_case_stats)[:4]] == [
        1.5,
        3.0,
        4.0,
        1.0,
    ]
    assert (first.season, first.shirt, second.starter) == ("2024", "4", None)


def test_pivot_with_explicit_columns_preserves_other_statistics(spark):
    df = parse_box_score_rows(
        spark, make_match_json(make_team(pl=make_roster("1", spoints=1, sİ=2, si=3)))
    )
    wide_df = pivot_statistics(df, ["sPoints", "sUnseen"])
    assert wide_df.columns[-2:] == ["sPoints", "sUnseen"]
    assert wide_df.filter("row_pos = 0").first().other_stats["spoints"] == 1
    assert (
        unpivot_statistics(wide_df).collect()
        == unpivot_statistics(pivot_statistics(df)).collect()
        == df.collect()
    )
