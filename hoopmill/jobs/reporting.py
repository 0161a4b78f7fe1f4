"""Jobs that score matches, and generate and export coaching reports."""

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    max_by,
    octet_length,
    regexp_replace,
    struct,
)

from hoopmill.functions import labels
from hoopmill.functions.file_names import safe_name_part
from hoopmill.jobs.workspace import Workspace
from hoopmill.ml.model import ImpactModel
from hoopmill.ml.scoring import PREDICTION, score_rows
from hoopmill.operators.generation import (
    DRY_RUN_WRITER,
    OFFLINE_WRITER,
    ReportWriter,
    build_prompts,
    generate_reports,
    with_prompt,
)
from hoopmill.operators.insights import data_status, build_match_briefs
from hoopmill.operators.joins import look_up
from hoopmill.operators.lines import LINE_KEY, drop_copies
from hoopmill.runtime import materialize
from hoopmill.sources.filed_table import FileExportTable
from hoopmill.sources.keyed_table import KeyedTable
from hoopmill.sources.whole_files import with_file_contents

_TOP_PLAYER_COLUMNS = ["best_player", "second_player", "third_player"]
_REPORT_KEY_COLUMNS = ["report_name", "match_id"]
_TRAILING_NEWLINES_PATTERN = r"(?<![\r\n])[\r\n]++\z"


def score_and_store(
    box_scores: DataFrame, model: ImpactModel, workspace: Workspace
) -> DataFrame:
    """Score every rated stat line, then upsert and return the predictions for the model's run."""
    scored = drop_copies(score_rows(box_scores, model))
    return workspace.table("predictions", "run_id", *LINE_KEY).upsert(
        scored.select(*LINE_KEY, lit(model.run_id).alias("run_id"), PREDICTION)
    )


def process_report_requests(
    requests: DataFrame,
    box_scores: DataFrame,
    model: ImpactModel,
    workspace: Workspace,
    writer: ReportWriter = DRY_RUN_WRITER,
) -> DataFrame:
    """Store and return a report for every request, even if its match has no data.

    Only requested matches are scored, and the generator is called once per match, regardless of
    how many requests reference it.
    """
    requested_ids = requests.select("match_id").distinct()
    briefs = build_match_briefs(
        look_up(box_scores, requested_ids, ["match_id"], "left_semi"), model
    )
    prompts = build_prompts(requested_ids, briefs, writer.template).select(
        "match_id",
        data_status().alias("status"),
        *(
            get("top3", i)["name"].alias(name)
            for i, name in enumerate(_TOP_PLAYER_COLUMNS)
        ),
        "key_stats",
        "prompt",
    )
    reports = materialize(generate_reports(prompts, writer))
    responses = look_up(
        requests.select("request_id", "match_id").distinct(), reports, ["match_id"]
    )
    return workspace.table("coaching_reports", "request_id").upsert(responses)


def generate_match_reviews(
    box_scores: DataFrame,
    model: ImpactModel,
    workspace: Workspace,
    writer: ReportWriter = OFFLINE_WRITER,
) -> DataFrame:
    """Store and return a French review of every match, with the writer's name in ``written_by``.

    If a generator call fails, the row has an ``error`` and no ``report``.
    """
    prompts = build_prompts(
        box_scores, build_match_briefs(box_scores, model), writer.template
    )
    return workspace.table("match_reviews", "match_id").upsert(
        generate_reports(prompts, writer).select(
            "match_id",
            data_status().alias("status"),
            "report",
            lit(writer.name).alias("written_by"),
            "error",
        )
    )


def get_run_reports_table(workspace: Workspace, run_name: str) -> KeyedTable:
    """Return a run's reports table. Its ``text`` subdirectory holds the reports as text files."""
    return workspace.table(
        f"reports/{labels.REPORT_PREFIX}{quote(run_name, safe='')}", "match_id"
    )


def generate_match_reports(
    box_scores: DataFrame,
    model: ImpactModel,
    table: KeyedTable,
    writer: ReportWriter = DRY_RUN_WRITER,
    match_ids: DataFrame | None = None,
) -> int:
    """Save a report for each match that has rated stat lines, and return the report count.

    If ``match_ids`` is given, it must be distinct, and exactly those matches get a report, which
    may state that there is no data.
    """
    briefs = build_match_briefs(box_scores, model)
    if match_ids is not None:
        briefs = match_ids.join(briefs, "match_id", "left")
    reports = generate_reports(with_prompt(briefs, writer.template), writer)
    stored = FileExportTable(
        table, f"{table.path}/text", _build_match_report_files
    ).store(reports, replace=True)
    return _build_match_report_files(stored).count()


def upsert_and_export_reports(
    report_texts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Upsert the latest text per report name and match, and export each one as a file.

    A report is committed to the table only after its file is written. Returns the table, with each
    ``body`` read back from its file.
    """
    recency = struct("created_at", "report_id")
    name_parts = [safe_name_part(col(name)) for name in _REPORT_KEY_COLUMNS]
    latest = (
        report_texts.filter(col("body").isNotNull() & (col("match_id") != ""))
        .withColumn(
            "report_name", labels.report_name(col("run_name"), col("created_at"))
        )
        .groupBy(*_REPORT_KEY_COLUMNS)
        .agg(
            max_by(struct("created_at", "report_id", "body"), recency).alias("latest"),
            (count("*") - 1).alias("n_replaced"),
        )
        .select(*_REPORT_KEY_COLUMNS, "n_replaced", "latest.*")
        .withColumn("file_name", concat(concat_ws("@", *name_parts), lit(".txt")))
    )

    export_table = get_report_export_table(workspace)
    table = export_table.table
    export_table.recover()
    existing = table.read(latest.schema).select(
        *_REPORT_KEY_COLUMNS, recency.alias("_filed")
    )
    is_current = col("_filed").isNull() | (recency >= col("_filed"))
    export_table.store(
        latest.join(existing, _REPORT_KEY_COLUMNS, "left")
        .filter(is_current)
        .drop("_filed")
    )

    stored = table.read(latest.schema).withColumn("length", octet_length("body"))
    return _strip_trailing_newlines(with_file_contents(stored, export_table.folder))


def get_report_export_table(workspace: Workspace) -> FileExportTable:
    """Return the table and text-file export that ``upsert_and_export_reports`` writes to."""
    table = workspace.table("filed_reports", *_REPORT_KEY_COLUMNS)
    return FileExportTable(
        table, workspace.path("report_files"), _strip_trailing_newlines
    )


def _build_match_report_files(reports: DataFrame) -> DataFrame:
    file_name = concat(lit("match_"), safe_name_part(col("match_id")), lit(".txt"))
    files = reports.select(file_name.alias("file_name"), col("report").alias("body"))
    return _strip_trailing_newlines(files.filter(col("body").isNotNull()))


def _strip_trailing_newlines(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "body", regexp_replace("body", _TRAILING_NEWLINES_PATTERN, "")
    )
