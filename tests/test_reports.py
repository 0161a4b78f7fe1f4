"""Tests for prompts, report generation, export and fact checking.

All reports and replies are synthetic.
"""

import io
import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from hoopmill.functions.report_text import NO_DATA, OFFLINE_LABEL
from hoopmill.functions.text import format_fixed_point
from hoopmill.jobs import reporting
from hoopmill.operators.generation import ReportWriter, build_prompts
from hoopmill.operators.insights import build_match_briefs, match_insights
from hoopmill.operators.report_checks import fact_check
from hoopmill.sources import chat_endpoint
from tests.builders import (
    make_player_row,
    load_points_model,
    report,
    make_request_row,
    table,
    make_team_row,
)

SPECIAL_CHARS_NAME = '{key_stats} 100% "%s" $1'


@pytest.fixture(scope="module")
def box_scores(spark):
    rows = [
        make_player_row("007", 0, "A. Low", 2, sturnovers=1),
        make_player_row(
            "007", 1, SPECIAL_CHARS_NAME, 20, sreboundstotal=4, sturnovers=3
        ),
        make_player_row("007", 2, "É. Tied", 9),
        make_player_row("007", 0, "Tied, B.", 9, team_key="2"),
        make_player_row("7", 0, "Z. Elsewhere", 1),
        make_team_row("007", "1", "Home", 31),
        make_team_row("totals only", "1", "Home", 70),
    ]
    return table(spark, "box_scores", rows * 2)


def test_format_fixed_point_matches_python_formatting(spark):
    values = spark.range(-3_000, 3_000).select((col("id") * 1_001 / 200).alias("value"))
    formatted = values.select(
        "value",
        format_fixed_point(col("value"), 1),
        format_fixed_point(col("value"), 2),
    )
    assert all(
        row[1:] == (f"{row.value:.1f}", f"{row.value:.2f}")
        for row in formatted.collect()
    )


def test_match_ids_are_compared_as_strings(spark, box_scores):
    insights = match_insights(
        box_scores, load_points_model(spark), match_ids=[7]
    ).collect()
    assert [(row.match_id, row.name) for row in insights] == [("7", "Z. Elsewhere")]


def test_prompts_embed_only_their_match_data_verbatim(spark, box_scores):
    briefs = build_match_briefs(box_scores, load_points_model(spark))
    prompts = {row.match_id: row for row in build_prompts(box_scores, briefs).collect()}

    full = prompts["007"]
    empty = prompts["totals only"]
    assert json.loads(full.ml_insights) == [
        {
            "name": SPECIAL_CHARS_NAME,
            "impact_pred": 3,
            "sPoints": 20,
            "sReboundsTotal": 4,
        },
        {"name": "É. Tied", "impact_pred": 2, "sPoints": 9, "sReboundsTotal": None},
        {"name": "Tied, B.", "impact_pred": 2, "sPoints": 9, "sReboundsTotal": None},
    ]
    assert full.key_stats == "Turnovers avg: 2.0, Off Eff: nan"
    assert all(
        fact in full.prompt for fact in ("007", full.ml_insights, full.key_stats)
    )
    assert "Elsewhere" not in full.prompt and NO_DATA not in full.prompt
    assert (empty.n_top, empty.ml_insights) == (0, None) and NO_DATA in empty.prompt

    custom = build_prompts(box_scores, briefs, "{{{match_id}}} 5%").filter(
        "match_id = '7'"
    )
    assert custom.first().prompt == "{7} 5%"
    with pytest.raises(ValueError, match="coach"):
        build_prompts(box_scores, briefs, "{coach}")


def test_generates_once_per_match_and_isolates_failures(spark, box_scores, workspace):
    def generator(prompt, *, temperature, max_tokens):
        if "Elsewhere" in prompt:
            raise TimeoutError("no reply")
        return f"{temperature} {max_tokens} {uuid.uuid4()}"

    request_rows = [
        make_request_row(n, match_id)
        for n, match_id in enumerate(["007", "007", "7", None, "2024"])
    ]
    responses = reporting.process_report_requests(
        table(spark, "report_requests", request_rows * 2),
        box_scores,
        load_points_model(spark),
        workspace,
        ReportWriter(generator, calls_per_task=2),
    )
    first, second, failed, *unmatched = responses.orderBy("request_id").collect()

    assert first.report == second.report and first.report.startswith("0.3 800 ")
    assert (first.status, first.best_player, first.error) == (
        "ok",
        SPECIAL_CHARS_NAME,
        None,
    )
    assert (failed.report, failed.second_player) == (
        None,
        None,
    ) and "no reply" in failed.error
    assert len(unmatched) == 2
    assert all(
        row.status == "no_data" and row.report and NO_DATA in row.prompt
        for row in unmatched
    )


def test_offline_reports_are_labelled_and_failed_reports_are_null(
    spark, box_scores, workspace
):
    model = load_points_model(spark)
    drafts = reporting.generate_match_reviews(box_scores, model, workspace).collect()
    texts = {row.match_id: row.report for row in drafts}
    assert all(
        row.written_by == "offline_rules" and OFFLINE_LABEL in row.report
        for row in drafts
    )
    assert (
        f"1. {SPECIAL_CHARS_NAME} : " in texts["007"] and "mal protégé" in texts["007"]
    )
    assert NO_DATA in texts["totals only"]

    failing_writer = ReportWriter(
        lambda prompt, **options: "Bravo" if "Elsewhere" in prompt else None
    )
    reviews = reporting.generate_match_reviews(
        box_scores, model, workspace, failing_writer
    ).collect()
    assert {row.match_id: row.report for row in reviews} == dict.fromkeys(texts) | {
        "7": "Bravo"
    }
    assert all((row.report is None) == bool(row.error) for row in reviews)


def test_chat_endpoint_sends_prompt_and_options(monkeypatch):
    sent_requests = []

    def fake_urlopen(http_request, timeout):
        sent_requests.append(http_request)
        return io.StringIO(json.dumps({"choices": [{"message": {"content": "Bilan"}}]}))

    monkeypatch.setattr(chat_endpoint, "urlopen", fake_urlopen)
    # The API key and URL are dummy values.
    monkeypatch.setenv("CHAT_KEY", "not-a-real-key")
    endpoint = chat_endpoint.ChatEndpoint(
        "https://chat.invalid/v1", "coach", "CHAT_KEY"
    )

    assert ReportWriter(endpoint).reply("Salut") == {"report": "Bilan", "error": None}
    assert sent_requests[0].get_header("Authorization") == "Bearer not-a-real-key"
    assert json.loads(sent_requests[0].data) == {
        "model": "coach",
        "messages": [{"role": "user", "content": "Salut"}],
        "temperature": 0.3,
        "max_tokens": 800,
    }


def test_late_arriving_report_does_not_overwrite_newer_report(spark, workspace):
    def export_reports(*rows):
        reporting.upsert_and_export_reports(
            table(spark, "report_texts", list(rows)), workspace
        )
        output_dir = Path(workspace.path("report_files"))
        return {path.name: path.read_bytes().decode() for path in output_dir.iterdir()}

    assert export_reports(report(2, "0 7", "é\r\n🏀\r\n", 1)) == {
        "report_20240102_000000@0+7.txt": "é\r\n🏀\n"
    }
    files = export_reports(
        report(1, "0 7", "older", 1), report(3, "8", "", run_name="x")
    )
    assert files == {
        "report_20240102_000000@0+7.txt": "é\r\n🏀\n",
        "report_x@8.txt": "\n",
    }


def test_fact_check_finds_invented_players_and_misquoted_numbers(spark, box_scores):
    verdicts_by_line = {
        "Bilan du match 007": [],
        "1) **É. TIED** : 9 pts, 3 rbds.": ["confirmed", "confirmed", "unverifiable"],
        "Avec 11 unités, Tied, B. suit.": ["confirmed", "misquoted"],
        "- A. Lower termine à 2 points.": ["invented_player", "unverifiable"],
        "Le groupe a rendu 14 ballons pour 30 points.": ["misquoted", "confirmed"],
        "Tirer 33 lancers francs avec 2 ballons.": [],
    }
    report_rows = [
        report(1, "007", "\r\n".join(verdicts_by_line)),
        report(2, "unknown", "A. Low : 2 points"),
        report(3, "007", None),
    ]
    claims_df = fact_check(table(spark, "report_texts", report_rows), box_scores)
    claims = claims_df.orderBy("report_id", "line_no", "claim_no").collect()

    expected = [
        (1, n, verdict)
        for n, verdicts in enumerate(verdicts_by_line.values(), 1)
        for verdict in verdicts
    ]
    expected += [(2, 1, "unverifiable")] * 2
    assert [(row.report_id, row.line_no, row.verdict) for row in claims] == expected
    corrections = [
        (row.claimed, row.actual) for row in claims if row.verdict == "misquoted"
    ]
    assert corrections == [(11, 9), (30, 31)]
