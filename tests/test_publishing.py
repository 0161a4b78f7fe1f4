"""Tests that valid replies are released and invalid ones are withheld and regenerated.

All replies are synthetic.
"""

import uuid

from hoopmill.functions.report_text import NO_DATA
from hoopmill.jobs.publishing import publish_reports, get_withheld_replies
from hoopmill.jobs.reporting import process_report_requests
from hoopmill.operators.generation import DRY_RUN_WRITER, ReportWriter
from tests.builders import (
    make_player_row,
    load_points_model,
    report,
    make_request_row,
    table,
)
from tests.comparison import assert_rows

BOX_SCORES = [
    make_player_row("m", 0, "A. Real", 9),
    make_player_row("n", 0, "B. Unlucky", 2),
]


def publish(spark, workspace, replies, writer=DRY_RUN_WRITER):
    inputs = table(spark, "report_texts", replies), table(
        spark, "box_scores", BOX_SCORES * 2
    )
    return publish_reports(*inputs, load_points_model(spark), workspace, writer)


def test_publishes_latest_valid_reply_per_request_or_regenerates(spark, workspace):
    replies = [
        report(1, "m", "Sans chiffres.", request_id=1),
        report(2, "m", "A. Real : 9 points.\r\n", request_id=1),
        report(3, "m", "A. Real : 10 points.\nZ. Nobody brille.", on=1, request_id=1),
        report(4, "m", "Z. Nobody brille.", request_id=2),
        report(5, "m", None, request_id=2),
        report(6, None, "", request_id=3),
        report(7, "unknown", "Sans chiffres.", request_id=4),
    ]
    published = publish(spark, workspace, replies)
    assert_rows(
        published,
        "request_id report_id match_id n_replies n_withheld outcome error",
        (1, 2, "m", 3, 1, "released", None),
        (2, 5, "m", 2, 2, "rewritten", None),
        (3, 6, None, 1, 1, "rewritten", None),
        (4, 7, "unknown", 1, 0, "released", None),
    )
    texts = dict(published.select("request_id", "report").collect())
    requests_df = table(spark, "report_requests", [make_request_row(2, "m")])
    archive = table(spark, "box_scores", BOX_SCORES)
    [response] = process_report_requests(
        requests_df, archive, load_points_model(spark), workspace
    ).collect()
    assert (texts[1], texts[2]) == (
        replies[1]["body"],
        response.report,
    ) and NO_DATA in texts[3]

    assert_rows(
        get_withheld_replies(workspace).selectExpr("*", "false_claims.quote AS quotes"),
        "report_id reasons quotes body",
        (3, ["invented_player", "misquoted"], ["10", "Z. Nobody"], replies[2]["body"]),
        (4, ["invented_player"], ["Z. Nobody"], replies[3]["body"]),
        (5, ["no_text"], None, None),
        (6, ["no_text"], None, ""),
    )


def test_rerun_preserves_reports_and_retries_only_failures(spark, workspace, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def run_publish(should_fail):
        def generator(prompt, **options):
            (calls_dir / (text := uuid.uuid4().hex)).touch()
            if should_fail and "Unlucky" in prompt:
                raise TimeoutError("no reply")
            return text

        replies = [report(1, "m", None), report(2, "m", ""), report(3, "n", None)]
        replies += [report(4, "o", "Bien.")]
        publish(spark, workspace, replies, ReportWriter(generator))
        return {
            row.request_id: row for row in workspace.published_reports.read().collect()
        }

    first = run_publish(should_fail=True)
    assert first[3].report is None and "no reply" in first[3].error
    assert first[1].report == first[2].report and len(list(calls_dir.iterdir())) == 2

    second = run_publish(should_fail=False)
    assert second.pop(3).error is None and second.items() <= first.items()
    assert len(list(calls_dir.iterdir())) == 3
