"""Streaming jobs keep their state across restarts and replay micro-batches idempotently."""

import os
import time
import uuid
from itertools import product
from pathlib import Path

import pytest

from hoopmill.jobs.ingest import store_matches
from hoopmill.operators.generation import ReportWriter
from hoopmill.sources.keyed_table import KeyedTable
from hoopmill.streaming import box_scores, match_files, monitoring, requests
from hoopmill.streaming.sources import stream_landing_folder
from tests.builders import (
    nth_day,
    make_match_file_row,
    make_match_json,
    make_player_row,
    make_prediction_row,
    load_points_model,
    make_request_row,
    make_roster,
    run,
    make_team,
    table,
    make_team_row,
)


@pytest.fixture
def crash_then_restart(monkeypatch):
    """Fail a job after it writes a table but before its micro-batch commits, then restart it."""

    def run_with_restart(table_name, job):
        original_upsert = KeyedTable.upsert

        def upsert_then_fail(keyed_table, df):
            result = original_upsert(keyed_table, df)
            if Path(keyed_table.path).name == table_name:
                raise RuntimeError("stopped by the test")
            return result

        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            with pytest.raises(Exception, match="stopped by the test"):
                job()
        return job()

    return run_with_restart


def read_sorted_rows(keyed_table, *columns):
    return sorted(map(tuple, keyed_table.read().select(*columns).collect()))


def test_ingest_applies_corrections_and_ignores_stale_files(
    arrive, workspace, crash_then_restart
):
    first_stream = arrive(
        "match_files",
        make_match_file_row(1, "a.json"),
        make_match_file_row(2, "b.json", on=5),
    )
    match_files.ingest_match_stream(first_stream, workspace)

    corrected_json = make_match_json(make_team(pl=make_roster("1", sNew=3)))
    second_stream = arrive(
        "match_files",
        make_match_file_row(3, "a.json", corrected_json, on=1),
        make_match_file_row(4, "b.json", corrected_json, on=4),
        make_match_file_row(5, "b.json", "broken on purpose", on=6),
    )
    sink_table = crash_then_restart(
        "box_scores", lambda: match_files.ingest_match_stream(second_stream, workspace)
    )
    assert read_sorted_rows(sink_table, "file_id") == [(2,)] * 7 + [(3,)] * 2
    assert [row.name for row in sink_table.read().filter("sNew = 3").collect()] == [
        "P1"
    ]
    assert read_sorted_rows(workspace.quarantine, "file_id", "reason") == [
        (5, "malformed_json")
    ]


def test_micro_batch_does_not_read_sink_table(arrive, workspace):
    first_stream = arrive("match_files", make_match_file_row(1, "a.json", on=5))
    sink_table = match_files.ingest_match_stream(first_stream, workspace)
    original_contents = {
        path: path.read_bytes() for path in Path(sink_table.path).rglob("*.parquet")
    }
    for path in original_contents:
        path.write_bytes(b"unreadable on purpose")
    second_stream = arrive(
        "match_files",
        make_match_file_row(2, "a.json"),
        make_match_file_row(3, "b.json"),
    )
    match_files.ingest_match_stream(second_stream, workspace)
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert (
        original_contents
        and read_sorted_rows(sink_table, "file_id") == [(1,)] * 7 + [(3,)] * 7
    )


def test_stream_respects_versions_written_by_batch_job(spark, arrive, workspace):
    for prefix, base_id in (("a", 0), ("b", 10)):
        batch_rows = [
            make_match_file_row(base_id + n, f"{prefix}{n}.json", on=5) for n in (1, 2)
        ]
        store_matches(table(spark, "match_files", batch_rows), workspace)
        older_row = make_match_file_row(base_id + 3, f"{prefix}1.json", on=4)
        newer_row = make_match_file_row(base_id + 4, f"{prefix}2.json", on=6)
        sink_table = match_files.ingest_match_stream(
            arrive("match_files", older_row, newer_row, newer_row), workspace
        )
    assert read_sorted_rows(sink_table, "file_id") == sorted(
        [(1,), (4,), (11,), (14,)] * 7
    )


def test_landing_folder_files_are_ingested_exactly_once(workspace, tmp_path):
    def ingest_new_files():
        return match_files.ingest_match_stream(
            stream_landing_folder(workspace, str(landing_dir)), workspace
        )

    landing_dir = tmp_path / "landing"
    (landing_dir / "old").mkdir(parents=True)
    for name in ("data_1_2024.json", "notes.txt", "old/data_2_2024.json"):
        (landing_dir / name).write_text(make_match_json())
    for _ in range(2):
        sink_table = ingest_new_files()
        assert read_sorted_rows(sink_table, "match_id") == [("1",)] * 7
    assert len(sink_table.live_versions()) == 1

    for name in ("data_1_2024.json", "data_3_2024.json", "_4.json"):
        (landing_dir / name).write_text(make_match_json(make_team(pl=make_roster("1"))))
    month_ago = time.time() - 30 * 86_400
    os.utime(landing_dir / "data_3_2024.json", (month_ago, month_ago))
    (landing_dir / "data_5_2024.json").write_text("")
    assert read_sorted_rows(ingest_new_files(), "match_id", "row_pos") == list(
        product("134", (-1, 0))
    )
    assert read_sorted_rows(workspace.quarantine, "file_name") == [
        ("data_5_2024.json",)
    ]


def test_reports_are_generated_only_for_new_and_corrected_matches(
    spark, arrive, workspace, crash_then_restart
):
    def fake_generator(prompt, **options):
        if "Unlucky" in prompt:
            raise TimeoutError("no reply")
        return uuid.uuid4().hex

    def update_reports(stream):
        sink_table = match_files.update_match_reports(
            stream, load_points_model(spark), workspace, ReportWriter(fake_generator)
        )
        return {row.match_id: row for row in sink_table.read().collect()}

    assert (
        update_reports(
            arrive("match_files", make_match_file_row(0, "a.json", "broken on purpose"))
        )
        == {}
    )
    initial_reports = update_reports(
        arrive(
            "match_files",
            make_match_file_row(1, "a.json"),
            make_match_file_row(2, "b.json", on=5),
        )
    )
    updates_stream = arrive(
        "match_files",
        make_match_file_row(
            3, "a.json", make_match_json(make_team(pl=make_roster("1"))), on=1
        ),
        make_match_file_row(4, "b.json", on=4),
        make_match_file_row(2, "b.json", on=5),
        make_match_file_row(
            5, "c.json", make_match_json(make_team(pl=make_roster("1", name="Unlucky")))
        ),
        make_match_file_row(
            6, "d.json", make_match_json(make_team(pl=make_roster("1", name="tot_s")))
        ),
    )
    reports = crash_then_restart(
        "match_reports", lambda: update_reports(updates_stream)
    )
    assert (
        reports["b"] == initial_reports["b"]
        and reports["a"].report != initial_reports["a"].report
    )
    assert (reports["a"].file_id, list(map(tuple, reports["a"].top3))) == (
        3,
        [("P1", 3, 18, 6)],
    )
    assert reports["c"].report is None and "no reply" in reports["c"].error
    assert (reports["d"].top3, reports["d"].key_stats) == ([], None)


def test_late_row_replaces_duplicate_player_in_insights(
    spark, arrive, workspace, crash_then_restart
):
    model = load_points_model(spark)
    initial_rows = [
        make_player_row("m", 5, "Twin", 30),
        *(make_player_row("m", n, name, 9) for n, name in enumerate("ABC", 1)),
    ]
    sink_table = box_scores.update_insights(
        arrive("box_scores", *initial_rows), model, workspace
    )
    assert read_sorted_rows(sink_table, "rank_no", "name") == [
        (1, "Twin"),
        (2, "A"),
        (3, "B"),
    ]

    second_stream = arrive(
        "box_scores", make_player_row("m", 0, "Twin", 0), initial_rows[1]
    )
    sink_table = crash_then_restart(
        "match_insights",
        lambda: box_scores.update_insights(second_stream, model, workspace),
    )
    assert read_sorted_rows(sink_table, "rank_no", "name", "n_players") == [
        (1, "A", 4),
        (2, "B", 4),
        (3, "C", 4),
    ]


def test_duplicate_rows_are_scored_once_across_restarts(spark, arrive, workspace):
    for rows in (
        [make_player_row("m", 0, "A", 9)],
        [make_player_row("m", 0, "A", 9), make_player_row("m", 1, "B", 1)] * 2,
    ):
        stream = arrive("box_scores", *rows)
        sink_table = box_scores.score_box_score_stream(
            stream, load_points_model(spark), workspace
        )
    assert read_sorted_rows(sink_table, "row_pos", "impact_pred") == [
        (0, 2.0),
        (1, 1.0),
    ]


def test_player_totals_deduplicate_rows_across_restarts(
    arrive, workspace, crash_then_restart
):
    latest_row = make_player_row("new", 0, "A", 10, played_at=nth_day(9))
    box_scores.update_player_totals(arrive("box_scores", latest_row), workspace)
    second_stream = arrive(
        "box_scores",
        latest_row,
        make_player_row("old", 0, "A", 4, played_at=nth_day(-400)),
    )
    sink_table = crash_then_restart(
        "player_totals",
        lambda: box_scores.update_player_totals(second_stream, workspace),
    )
    assert read_sorted_rows(sink_table, "n_games", "points", "last_match_id") == [
        (2, 14.0, "new")
    ]


def test_late_team_rows_are_routed_to_late_table_once(arrive, workspace):
    late_row = make_team_row("late", "1", "Home", 99, loaded_at=nth_day(8))
    box_scores.update_team_weeks(arrive("box_scores", late_row), workspace)
    second_stream = arrive(
        "box_scores",
        late_row,
        make_team_row("prompt", "1", "Home", 75, played_at=nth_day(6.9)),
    )
    team_weeks_table = box_scores.update_team_weeks(second_stream, workspace)
    assert read_sorted_rows(
        team_weeks_table, "n_games", "n_late", "off_efficiency"
    ) == [(1, 1, 1.0)]
    late_rows_table = workspace.table("late_team_rows", "match_id", "team_key")
    assert read_sorted_rows(late_rows_table, "match_id") == [("late",)]


def test_late_run_updates_drift_status_of_next_run(
    arrive, workspace, crash_then_restart
):
    monitoring.monitor_drift(
        arrive("model_runs", run("a", 0.9), run("c", 0.6, 2)), workspace
    )
    second_stream = arrive("model_runs", run("b", 0.6, 1))
    sink_table = crash_then_restart(
        "drift_verdicts", lambda: monitoring.monitor_drift(second_stream, workspace)
    )
    expected = [("a", None, False), ("b", "a", True), ("c", "b", False)]
    assert (
        read_sorted_rows(sink_table, "run_id", "previous_run_id", "relative_drift")
        == expected
    )


def test_prediction_errors_accumulate_across_restarts(spark, arrive, workspace):
    box_scores_df = table(
        spark,
        "box_scores",
        [make_player_row("m", 0, "A", 2), make_player_row("m", 1, "B", 2)] * 2,
    )
    first_row = make_prediction_row("r", "m", 0, 2.0)
    for rows in (
        [first_row],
        [
            first_row,
            make_prediction_row("r", "m", 1, 4.0),
            make_prediction_row("r", "unknown", 0, 1.0),
        ],
    ):
        stream = arrive("prediction_log", *rows)
        sink_table = monitoring.monitor_prediction_error(
            stream, box_scores_df, workspace
        )
    assert read_sorted_rows(sink_table, "n_rows", "n_skipped", "mae", "max_error") == [
        (2, 1, 2.0, 3.0)
    ]


def test_pending_requests_are_resolved_after_restart(
    arrive, workspace, crash_then_restart
):
    request_stream = arrive(
        "report_requests",
        make_request_row(1, "m"),
        make_request_row(2, "m", 3),
        make_request_row(3, "m", -1),
    )
    sink_table = requests.await_match_data(
        request_stream, arrive("box_scores"), workspace
    )
    assert read_sorted_rows(sink_table, "outcome", "waiting") == [("no_data", True)] * 3

    box_score_stream = arrive(
        "box_scores",
        make_player_row("m", 0, "A", 1, loaded_at=nth_day(0.5)),
        make_player_row("m", 1, "B", 1),
    )
    sink_table = crash_then_restart(
        "request_answers",
        lambda: requests.await_match_data(request_stream, box_score_stream, workspace),
    )
    expected = [
        (1, "waited", nth_day(0.5)),
        (2, "immediate", nth_day(3)),
        (3, "no_data", nth_day(0)),
    ]
    assert (
        read_sorted_rows(sink_table, "request_id", "outcome", "answered_at") == expected
    )
    assert read_sorted_rows(sink_table, "waiting") == [(False,)] * 3


def files_per_folder(keyed_table):
    folders = [path.parent for path in Path(keyed_table.path).rglob("*.parquet")]
    return {folders.count(folder) for folder in folders}


def test_match_micro_batch_writes_one_file_per_folder(arrive, workspace):
    file_rows = [
        make_match_file_row(file_id, f"data_{file_id}_2021.json", make_match_json())
        for file_id in range(60)
    ]
    sink_table = match_files.ingest_match_stream(
        arrive("match_files", *file_rows), workspace
    )
    assert files_per_folder(sink_table) == {1}


def test_large_experiment_is_written_with_bounded_parallelism(arrive, workspace):
    run_stream = arrive("model_runs", *(run(str(i), 0.9, i) for i in range(100)))
    assert files_per_folder(monitoring.monitor_drift(run_stream, workspace)) in (
        {2},
        {3},
        {4},
    )
