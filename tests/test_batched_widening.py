"""Tests that batched and row-wise pivots of statistics produce the same result."""

from hoopmill.operators import widening
from hoopmill.runtime import create_small_df


def test_batched_pivot_avoids_per_column_scans_and_matches_row_wise_pivot(
    spark, monkeypatch, capsys
):
    stats = [
        None,
        {},
        {"sB": 1.0, "sX": 2.0, "sA": None, "sY": None},
        {"sA": -0.5},
        None,
    ]
    df = create_small_df(
        spark,
        [{"stats": row_stats} for row_stats in stats],
        "stats map<string, double>",
    )
    batched_df = widening.pivot_statistics(df.coalesce(1), ["sA", "sB"])
    batched_df.explain()
    assert "array_contains" not in capsys.readouterr().out

    monkeypatch.setattr(widening, "_MOST_BATCHED_KEYS", 0)
    row_wise_df = widening.pivot_statistics(df, ["sA", "sB"])
    null_row = (None, None, None)
    expected = [
        null_row,
        null_row,
        ({"sX": 2.0}, None, 1.0),
        (None, -0.5, None),
        null_row,
    ]
    assert batched_df.collect() == row_wise_df.collect() == expected
    assert batched_df.schema == row_wise_df.schema
