"""Steps that need only some fields of each document parse and shuffle only those fields."""

import json

import pytest

from hoopmill.operators import documents
from tests.builders import (
    make_match_file_row,
    make_match_json,
    make_roster,
    make_team,
    table,
)


def make_match_files_df(spark, bodies):
    rows = [
        make_match_file_row(n, f"data_{n}_2024.json", body)
        for n, body in enumerate(bodies)
    ]
    return documents.list_match_files(table(spark, "match_files", rows).coalesce(1))


@pytest.mark.parametrize("sides, expected", [(["1"], [0, 1, 2, 3]), (["1", "2"], [0])])
def test_files_are_validated_without_parsing_all_statistics(
    spark, monkeypatch, sides, expected
):
    # These bodies are synthetic, and all but the first four are intentionally invalid.
    bodies = [
        make_match_json(make_team(), make_team()),
        make_match_json(make_team(), away="not a team"),
        make_match_json(
            make_team(pl=make_roster("1", sAssists="4") | make_roster("2"))
        ),
        make_match_json(
            make_team(name=None, pl=make_roster("1", name=None, sAssists=False))
        ),
        make_match_json(make_team(pl=make_roster("1", "2", sAssists="4"))),
        make_match_json(make_team(pl=make_roster("1", sAssists=None))),
        make_match_json(make_team(sAssists=4, pl=make_roster("1", sAssists=[4]))),
        make_match_json(
            make_team(without="tot_sPoints", pl=make_roster("1", tot_sPoints=81))
        ),
        make_match_json(make_team(tot_sPoints="81")),
        make_match_json(make_team(pl=make_roster("1") | {"2": None})),
        make_match_json(make_team(pl={})),
        make_match_json({}),
        make_match_json() + "]",
        json.dumps({"tm": {"2": make_team()}}),
    ]
    files_df = make_match_files_df(spark, bodies)
    parsed_df = documents.accepted(documents.parse_documents(files_df, sides))
    monkeypatch.delattr(documents, "_statistics")
    for valid_df in (parsed_df, documents.filter_valid_files(files_df, sides)):
        assert (
            sorted(row.file_id for row in valid_df.select("file_id").collect())
            == expected
        )


@pytest.mark.parametrize("key", ["2", 'odd."key"'])
def test_parses_only_requested_side(spark, capsys, key):
    body = json.dumps(
        {"tm": {"1": make_team(name="Home"), key: make_team(name="Guest"), "3": 7}}
    )
    parsed_df = documents.parse_documents(make_match_files_df(spark, [body]), [key])
    assert parsed_df.select("reason", "sides.team").first() == (None, ["Guest"])
    parsed_df.explain("formatted")
    assert ("$[0].tm," in capsys.readouterr().out) == (key != "2")


def test_extracts_statistic_keys_of_latest_versions_without_values(spark):
    bodies = [
        make_match_json(make_team(tot_sOld=1)),
        make_match_json(make_team(pl=make_roster("1", "2", sNew=2))),
    ]
    rows = [
        make_match_file_row(n, "data_1_2024.json", body)
        for n, body in enumerate(bodies)
    ]
    files_df = documents.list_match_files(table(spark, "match_files", rows))
    latest_df = documents.get_latest_versions(
        documents.parse_documents(files_df).drop("sides", "rosters")
    )
    [(keys,)] = latest_df.select(documents.statistic_keys()).collect()
    assert (
        keys.count("sNew") == 1
        and "tot_sOld" not in keys
        and {*documents.REQUIRED} < {*keys}
    )
