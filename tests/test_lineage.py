"""Point-in-time snapshots from stored versions match an ingest of the files delivered by then."""

import pytest

from hoopmill import cli
from hoopmill.jobs import ingest, lineage
from hoopmill.jobs.workspace import Workspace
from hoopmill.operators.widening import unpivot_statistics
from hoopmill.plans.ingest import run_data_lineage
from tests.builders import (
    nth_day,
    make_match_file_row,
    make_match_json,
    make_roster,
    run,
    make_team,
    table,
)
from tests.comparison import assert_rows, assert_same_rows


def make_match_version(file_id, name, on, points, **statistics):
    """Build a match file row with one player, whose impact is 13 + points / 2."""
    return make_match_file_row(
        file_id,
        name,
        make_match_json(make_team(pl=make_roster("1", sPoints=points, **statistics))),
        on,
    )


FILES = [
    make_match_version(1, "a.json", 1, 2),
    make_match_version(2, "b.json", 2, 4, sZone=1),
    make_match_version(3, "a.json", 3, 6, szone=2),
    make_match_version(4, "a.json", 3, 8),
    make_match_file_row(5, "b.json", "broken on purpose", on=4),
    make_match_version(6, "a.json", 5, 8),
]


def test_lineage_uses_files_available_at_run_start(ask):
    runs = [run("early", None, 0), run("x", 0.9, 2), run("y", 0.9, 3), run("z", 0.9, 3)]
    runs += [run("late", 0.9, 9), run("other", 0.9, 9, experiment="E")]
    assert_rows(
        ask(run_data_lineage, match_files=FILES, model_runs=runs),
        "run_id previous_run_id n_matches n_rated impact_avg n_new n_redelivered",
        ("early", None, 0, 0, None, 0, 0),
        ("x", "early", 2, 2, 14.5, 2, 0),
        ("y", "x", 2, 2, 16.0, 0, 2),
        ("z", "y", 2, 2, 16.0, 0, 0),
        ("late", "z", 2, 2, 16.0, 0, 1),
        ("other", None, 2, 2, 16.0, 2, 3),
    )


def test_corrected_outlier_does_not_affect_later_means(ask):
    files = [
        make_match_version(1, "a.json", 0, 0.2),
        make_match_version(2, "b.json", 1, 4e300),
    ]
    files += [make_match_version(3, "b.json", 2, 0)]
    runs = [run("while", 0.9, 1), run("after", 0.9, 2)]
    result_df = ask(run_data_lineage, match_files=files, model_runs=runs)
    assert_rows(result_df, "run_id impact_avg", ("while", 1e300), ("after", 13.05))


def test_snapshots_are_empty_without_valid_files(ask):
    result_df = ask(
        run_data_lineage, match_files=[FILES[4]], model_runs=[run("r", 0.9, 9)]
    )
    assert_rows(
        result_df,
        "n_matches n_rated impact_avg n_new n_redelivered",
        (0, 0, None, 0, 0),
    )


def test_out_of_order_versions_reconstruct_point_in_time_snapshots(
    spark, workspace, tmp_path
):
    for batch in (FILES[3:], FILES):
        lineage.record_versions(table(spark, "match_files", batch), workspace)
    assert_rows(
        lineage.read_versions(workspace).filter("row_pos = 0"),
        "file_id valid_from valid_to",
        *[
            (1, nth_day(1), nth_day(3)),
            (2, nth_day(2), None),
            (3, nth_day(3), nth_day(3)),
        ],
        *[(4, nth_day(3), nth_day(5)), (6, nth_day(5), None)],
    )

    runs_df = table(spark, "model_runs", [run("r", 0.9, 4)])
    ingested_df = ingest.store_matches(
        table(spark, "match_files", FILES[:5]), Workspace(spark)
    ).rows
    snapshot_df = unpivot_statistics(
        lineage.snapshot_at_run_start(workspace, runs_df, "r")
    )
    assert_same_rows(
        snapshot_df, unpivot_statistics(ingested_df).select(snapshot_df.columns)
    )
    assert lineage.snapshot_at(workspace, nth_day(0.9)).isEmpty()
    with pytest.raises(ValueError, match="no run"):
        lineage.snapshot_at_run_start(workspace, runs_df, "unknown")

    output_path = str(tmp_path / "snapshot")
    assert (
        cli.main(
            ["snapshot", workspace.root, output_path, "--at", nth_day(2).isoformat()],
            spark,
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(output_path).filter("row_pos = 0"), "file_id", (1,), (2,)
    )
