"""Tests that deduplicating a very large table scales the task count with the input size."""

import pytest

from hoopmill.operators import lines
from hoopmill.runtime import materialize, create_small_df, get_task_slots
from hoopmill.sources.filesystem import input_bytes
from tests.builders import nth_day

SCHEMA = "key string, at timestamp_ntz, `s.odd` double, other_stats map<string, double>"


@pytest.mark.parametrize("n_hot_copies", [0, 3000])
def test_large_table_dedup_does_not_sort_before_shuffle(
    spark, monkeypatch, capsys, n_hot_copies
):
    records = [
        {
            "key": key,
            "at": timestamp,
            "s.odd": timestamp and 1.5,
            "other_stats": key and {"sNew": 2.0},
        }
        for key in [None, *map(str, range(300))]
        for timestamp in (None, nth_day(1))
    ]
    df = materialize(
        create_small_df(spark, records * 2 + records[:1] * n_hot_copies, SCHEMA)
    )
    expected = lines.drop_copies(df).collect()

    n_tasks = 2 * get_task_slots(spark) + 8
    monkeypatch.setattr(lines, "_MOST_HASHED_BYTES", -1)
    monkeypatch.setattr(
        lines, "_INPUT_BYTES_PER_SORT", input_bytes(df) / (n_tasks - 0.5)
    )
    deduplicated_df = lines.drop_copies(df)
    deduplicated_df.explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[1]
    assert "Sort" not in pre_shuffle_plan
    assert ("MapInArrow" in pre_shuffle_plan) == bool(n_hot_copies)
    assert (
        deduplicated_df.rdd.getNumPartitions() == n_tasks
        and deduplicated_df.schema == df.schema
    )
    assert len(expected) == len(records)
    assert sorted(deduplicated_df.collect(), key=repr) == sorted(expected, key=repr)
