"""End-to-end pipeline tests: quality gates, retries, resuming after interruption and the CLI."""

from datetime import date
from itertools import product
from pathlib import Path

import pytest

from hoopmill import cli
from hoopmill.functions.report_text import NO_DATA
from hoopmill.jobs.ingest import Intake
from hoopmill.jobs.reporting import get_run_reports_table
from hoopmill.sources.tables import read_table, table_path
from tests.builders import table

TODAY = date(2024, 1, 31)


@pytest.fixture(scope="module")
def deliveries(spark, data_dir):
    return read_table(spark, data_dir, "match_files")


def test_run_saves_reports_when_quality_gate_fails(spark, data_dir, workspace):
    paths = [table_path(data_dir, "match_files"), workspace.root]
    small_model_args = ["--trees", "3", "--depth", "4"]
    assert (
        cli.main(
            ["run", *paths, *small_model_args, "--run-name", "x", "--min-r2", "1"],
            spark,
        )
        == 1
    )

    reports = get_run_reports_table(workspace, "x").read().collect()
    n_matches = (
        workspace.box_scores.read().filter("season = '2021' AND row_pos = -1").count()
    )
    assert 0 < len(reports) == n_matches
    for row in reports:
        report_path = Path(
            workspace.path(f"reports/report_x/text/match_{row.match_id}.txt")
        )
        assert report_path.read_text(encoding="utf-8") == row.prompt + "\n"

    assert cli.main(["check-drift", workspace.root], spark) == 0
    underfit_model_args = ["--trees", "1", "--depth", "0"]
    assert cli.main(["train", workspace.root, *underfit_model_args], spark) == 0
    assert cli.main(["check-drift", workspace.root], spark) == 1

    report_args = ["--match", reports[0].match_id, "unknown", "--name", "two"]
    assert cli.main(["report", workspace.root, *report_args], spark) == 0
    responses = get_run_reports_table(workspace, "two").read().collect()
    has_no_data = {row.match_id: NO_DATA in row.report for row in responses}
    assert has_no_data == {reports[0].match_id: False, "unknown": True}


def test_check_drift_returns_error_code_for_unreadable_history(spark, workspace):
    assert cli.main(["check-drift", workspace.root], spark) == 2
