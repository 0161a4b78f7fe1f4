"""The cost of upserts to a large table scales with the changed rows, including on later reads."""

import pytest

from hoopmill.operators import joins
from hoopmill.operators.widening import with_lower_case_keys
from hoopmill.runtime import create_small_df
from hoopmill.sources import keyed_table
from hoopmill.sources.keyed_table import KeyedTable
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("n_words, most_joined", [(2**18, 8), (1, 60)])
def test_read_joins_only_potentially_superseded_rows(
    spark, workspace, monkeypatch, n_words, most_joined
):
    table = workspace.table("notes", "key", bucket_by="key")
    expected = {}
    joined_counts = []
    for value, keys in enumerate(
        [[None, *map(str, range(400))], [None, "7", "new"], ["7", "new"]]
    ):
        records = {key: {"key": key, "value": value} for key in keys}
        table.upsert(
            create_small_df(spark, list(records.values()), "key string, value int")
        )
        expected |= records

    def count_and_join(self, df, updates, original_join=KeyedTable._without_replaced):
        joined_counts.append(df.count())
        return original_join(self, df, updates)

    monkeypatch.setattr(KeyedTable, "_without_replaced", count_and_join)
    monkeypatch.setattr(keyed_table, "_MOST_JOINED_BYTES", -1)
    monkeypatch.setattr(joins, "_SIEVE_WORDS", n_words)
    assert_same_rows(table.read(), list(expected.values()))
    keys_df = create_small_df(
        spark, [{"key": key} for key in ("7", "8", "absent")], "key string"
    )
    assert_same_rows(table.read(only=keys_df), [expected["7"], expected["8"]])
    assert max(joined_counts) <= most_joined


def test_map_keys_are_lowercased_without_per_row_sort(spark, capsys):
    cases = [
        (None, None),
        ({}, []),
        ({"sb": 1.0, "SB": None}, [("sb", None), ("sb_OtherCase", 1.0)]),
        (
            {"SB": 1.0, "sB": 2.0, "sA": 3.0},
            [("sa", 3.0), ("sb", 2.0), ("SB_OtherCase", 1.0)],
        ),
        (
            {"sΟΣ": 1.0, "sİ": 2.0, "sb": 3.0},
            [("sb", 3.0), ("si\u0307", 2.0), ("sος", 1.0)],
        ),
        (None, None),
    ]
    df = create_small_df(
        spark, [{"stats": stats} for stats, _ in cases], "stats map<string, double>"
    )
    lowercased_df = with_lower_case_keys(df.coalesce(1), ["sB"])
    assert lowercased_df.toArrow()["stats"].to_pylist() == [
        expected for _, expected in cases
    ]
    assert (
        with_lower_case_keys(df.filter("stats IS NULL").coalesce(1)).first().stats
        is None
    )
    lowercased_df.explain()
    assert "sort_array" not in capsys.readouterr().out
