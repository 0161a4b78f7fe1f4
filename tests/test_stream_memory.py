"""Tests that micro-batches use keyed state, so their size is independent of the stored data."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from hoopmill.operators import joins
from hoopmill.operators.run_history import drift_verdicts
from hoopmill.runtime import create_small_df
from hoopmill.streaming import box_scores, memory, monitoring, requests
from hoopmill.streaming.runner import run_batches
from tests.builders import (
    nth_day,
    make_player_row,
    load_points_model,
    make_request_row,
    run,
    table,
)
from tests.comparison import assert_same_rows


def run_with_corrupted_files(target, job):
    """Run ``job`` while every data file of a stored table is broken on purpose."""
    original_contents = {
        path: path.read_bytes() for path in Path(target.path).rglob("*.parquet")
    }
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"unreadable on purpose")
    job()
    for path, content in original_contents.items():
        path.write_bytes(content)
    return target.read()


def test_insights_are_upserted_without_reading_target_table(spark, arrive, workspace):
    def update(*rows):
        stream_df = arrive("box_scores", *rows)
        return box_scores.update_insights(
            stream_df, load_points_model(spark), workspace
        )

    target = update(
        make_player_row("m", 1, "A", 9), make_player_row("other", 0, "B", 9)
    )
    insights = run_with_corrupted_files(
        target, lambda: update(make_player_row("m", 0, "C", 9))
    )
    actual = sorted(
        map(tuple, insights.select("match_id", "rank_no", "name").collect())
    )
    assert actual == [("m", 1, "C"), ("m", 2, "A"), ("other", 1, "B")]
    latest_version_df = target.read_versions(target.live_versions()[-1:])
    assert {row.match_id for row in latest_version_df.collect()} == {"m"}


def test_response_is_updated_only_by_earlier_load_timestamp(arrive, workspace):
    def process_requests(request_rows, load_day):
        player_rows = [
            make_player_row(
                "m", 0, "A", 1, loaded_at=nth_day(load_day), team_key=str(load_day)
            )
        ]
        streams = arrive("report_requests", *request_rows), arrive(
            "box_scores", *player_rows
        )
        return requests.await_match_data(*streams, workspace)

    def process_later_batches():
        process_requests([], 0.25)
        process_requests(
            [
                make_request_row(1, "m"),
                make_request_row(2, "m"),
                make_request_row(3, None),
            ],
            0.75,
        )

    responses = run_with_corrupted_files(
        process_requests([make_request_row(1, "m")], 0.5), process_later_batches
    )
    actual = sorted(
        map(tuple, responses.select("request_id", "outcome", "answered_at").collect())
    )
    assert actual == [
        (1, "waited", nth_day(0.25)),
        (2, "waited", nth_day(0.25)),
        (3, "no_data", nth_day(1)),
    ]


def test_drift_verdicts_match_batch_job_for_out_of_order_runs(spark, arrive, workspace):
    rng = random.Random(1)
    # Cover ties, gaps from a microsecond to centuries, and the hour skipped by a DST transition.
    base_times = [
        datetime(2024, 3, 31, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59),
        nth_day(0),
    ]
    gaps = [
        timedelta(microseconds=rng.randrange(10 ** rng.randrange(17)))
        for _ in range(150)
    ]
    runs = [
        run(f"r{i}", rng.choice([None, float("nan"), rng.random()]))
        | {"experiment": rng.choice("aab"), "start_time": rng.choice(base_times) + gap}
        for i, gap in enumerate(gaps)
    ]

    def run_monitor(*batches):
        for rows in batches:
            target = monitoring.monitor_drift(arrive("model_runs", *rows), workspace)
        return target

    actual = run_with_corrupted_files(
        run_monitor(runs[:100]), lambda: run_monitor(runs[95:140], runs[140:])
    )
    assert_same_rows(actual, drift_verdicts(table(spark, "model_runs", runs)))


def test_late_run_emits_adjacent_rows_without_replaying_full_history(arrive, workspace):
    batches = []
    history = [run(str(i), 0.9, i) for i in range(2000)]
    for rows in (history, [run("late", 0.5, 700.5)]):
        runs = arrive("model_runs", *rows).select("experiment", "start_time", "run_id")
        adjacent_df = memory.with_adjacent_rows(runs, *runs.columns)
        checkpoint_dir = workspace.path("progress")
        run_batches(
            adjacent_df,
            checkpoint_dir,
            lambda batch, _: batches.append(batch.collect()),
            "update",
        )
    assert {"700", "late", "701"} <= {row.run_id for row in batches[-1]}
    assert len(batches[-1]) < 100


@pytest.mark.parametrize("most_bytes", [0, 2**20])
def test_filter_by_keys_keeps_matching_rows_with_or_without_broadcast(
    spark, monkeypatch, most_bytes
):
    def make_keys_df(*values):
        return create_small_df(
            spark, [{"key": value} for value in values], "key string"
        )

    monkeypatch.setattr(joins, "_MOST_BROADCAST_BYTES", most_bytes)
    source_df = make_keys_df("007", "7", "7", "8", "é", None)
    for filter_keys, expected in ((["7", "é", "7", None], ["7", "7", "é"]), ([], [])):
        actual = joins.filter_by_keys(
            source_df, make_keys_df(*filter_keys), "key"
        ).collect()
        assert sorted(row.key for row in actual) == expected


def test_load_events_are_forwarded_only_for_pending_requests(spark, arrive, workspace):
    def process_requests(request_rows, match_ids):
        player_rows = [
            make_player_row(match_id, 0, "A", 1, loaded_at=nth_day(0.5))
            for match_id in match_ids
        ]
        streams = arrive("report_requests", *request_rows), arrive(
            "box_scores", *player_rows
        )
        target = requests.await_match_data(*streams, workspace)
        latest_version_df = target.read_versions(target.live_versions()[-1:])
        return dict(latest_version_df.select("request_id", "outcome").collect())

    request_rows = [make_request_row(i, "hot") for i in range(500)] + [
        make_request_row(500, "rare")
    ]
    assert process_requests(request_rows, []) == dict.fromkeys(range(501), "no_data")
    assert process_requests(
        [], ["hot", "rare", *map(str, range(200))]
    ) == dict.fromkeys(range(501), "waited")
    assert process_requests([make_request_row(501, "7")], []) == {501: "waited"}
    forwarded_df = spark.read.parquet(workspace.path("relays/*/batches/*"))
    assert {row.match_id for row in forwarded_df.collect()} == {"hot", "rare", "7"}
