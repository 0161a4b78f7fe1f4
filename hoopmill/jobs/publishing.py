"""Validate generated replies before publishing them to coaches, and regenerate invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, size, when
from pyspark.sql.types import StructType

from hoopmill.jobs.workspace import Workspace
from hoopmill.ml.model import ImpactModel
from hoopmill.operators.generation import (
    DRY_RUN_WRITER,
    ReportWriter,
    build_prompts,
    generate_reports,
)
from hoopmill.operators.insights import build_match_briefs
from hoopmill.operators.joins import look_up
from hoopmill.operators.ranking import get_latest_records
from hoopmill.operators.report_checks import with_rejection_reasons
from hoopmill.runtime import Scratch

_REGENERATED_REPORT_SCHEMA = (
    "match_id string, prompt string, written_by string, report string, error string"
)


def publish_reports(
    replies: DataFrame,
    box_scores: DataFrame,
    model: ImpactModel,
    workspace: Workspace,
    writer: ReportWriter = DRY_RUN_WRITER,
) -> DataFrame:
    """Store and return one report for each request that has replies.

    All replies are validated, and the results stored, before any is published. A request's latest
    valid reply is ``released`` unchanged. If it has none, its report is ``rewritten`` by the
    writer; if that fails, the row has an ``error`` and no ``report``.
    """
    is_valid = size("reasons") == 0
    with Scratch(workspace.spark) as scratch:
        checked = scratch.table(with_rejection_reasons(replies, box_scores))
        workspace.reply_checks.upsert(
            checked.withColumn("body", when(~is_valid, col("body")))
        )

        reply_counts = checked.groupBy("request_id").agg(
            count("*").alias("n_replies"), count_if(~is_valid).alias("n_withheld")
        )
        flagged = checked.withColumn("is_sound", is_valid)
        best_replies = get_latest_records(
            flagged, ["request_id"], ["is_sound", "created_at", "report_id"]
        )
        selected = scratch.table(best_replies.join(reply_counts, "request_id"))
        output_columns = [
            "request_id",
            "report_id",
            "match_id",
            "n_replies",
            "n_withheld",
        ]
        released = selected.filter("is_sound").select(
            *output_columns,
            lit("released").alias("outcome"),
            col("body").alias("report")
        )
        pending_requests = selected.filter(~col("is_sound")).select(
            *output_columns, lit("rewritten").alias("outcome")
        )
        match_ids = pending_requests.select("match_id").distinct()
        briefs = build_match_briefs(
            look_up(box_scores, match_ids, ["match_id"], "left_semi"), model
        )
        prompts = scratch.table(build_prompts(match_ids, briefs, writer.template))
        regenerated_reports = scratch.table(
            _regenerate_reports(prompts, workspace, writer)
        )
        rewritten = look_up(pending_requests, regenerated_reports, ["match_id"])
        return workspace.published_reports.upsert(released.unionByName(rewritten, True))


def get_withheld_replies(workspace: Workspace) -> DataFrame:
    """Return replies that failed their last validation, with text, reasons and false claims."""
    return workspace.reply_checks.read().filter(size("reasons") > 0)


def _regenerate_reports(
    prompts: DataFrame, workspace: Workspace, writer: ReportWriter
) -> DataFrame:
    """Return one report per match, reusing any that this writer published for the same prompt.
    A rerun therefore changes no existing report and only retries failed generator calls.
    """
    requested = prompts.select(
        "match_id", "prompt", lit(writer.name).alias("written_by")
    )
    published = workspace.published_reports.read(
        StructType.fromDDL(_REGENERATED_REPORT_SCHEMA)
    )
    succeeded = published.filter(col("prompt").isNotNull() & col("error").isNull())
    existing = succeeded.groupBy(*requested.columns).agg(
        F.min("report").alias("report")
    )
    missing = look_up(requested, existing, requested.columns, "left_anti")
    reused = look_up(requested, existing, requested.columns, "inner")
    return generate_reports(missing, writer).unionByName(
        reused, allowMissingColumns=True
    )
