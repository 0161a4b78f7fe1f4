"""Tests that wide rows are deduplicated before the shuffle without increasing row width."""

import pytest

from hoopmill.operators import lines
from hoopmill.plans import data_quality
from hoopmill.runtime import create_small_df
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(lines, "_MOST_HASHED_BYTES", -1)


def assert_dedup_uses_row_number(df, capsys):
    df.explain()
    plan = capsys.readouterr().out
    assert "row_number(), 1, Partial" in plan and "first(" not in plan


def test_dedup_keeps_entire_first_row_per_key(spark):
    pairs = [("a", None), (None, 1.0), ("a", 2.0), (None, 3.0), ("a", None)]
    records = [{"key": key, "value": value} for key, value in pairs]
    df = create_small_df(spark, records, "key string, value double").coalesce(1)
    assert_same_rows(lines.drop_copies(df), records[:2])


def test_reconcile_team_totals_deduplicates_with_row_number_instead_of_first(
    spark, data_dir, capsys
):
    assert_dedup_uses_row_number(
        data_quality.reconcile_team_totals(spark, data_dir), capsys
    )


def test_dedup_and_team_aggregation_share_one_shuffle(
    spark, data_dir, monkeypatch, capsys
):
    monkeypatch.setattr(lines, "sort_tasks", lambda df: 5)
    totals_df = data_quality.reconcile_team_totals(spark, data_dir)
    totals_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(
        totals_df, run_sql(data_quality.RECONCILE_TEAM_TOTALS_SQL, data_dir).to_pylist()
    )
