"""Run the jobs and named queries.

The exit code is 1 if a run fails its gate, a model drifts or a file is faulty, 2 after an error.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from hoopmill.functions.grading import Gates
from hoopmill.jobs import (
    ingest,
    lineage,
    monitoring,
    publishing,
    refresh,
    reporting,
    training,
)
from hoopmill.jobs.workspace import Workspace
from hoopmill.ml.model import ForestSettings, load_model, utc_now
from hoopmill.operators.documents import HOME_SIDE
from hoopmill.operators.generation import DRY_RUN_WRITER, ReportWriter
from hoopmill.plans.catalog import get_named_queries
from hoopmill.runtime import build_session, create_small_df
from hoopmill.sources.chat_endpoint import ChatEndpoint
from hoopmill.sources.csv_datasets import read_csv_dataset
from hoopmill.sources.filed_table import FAULTS
from hoopmill.sources.statistic_registry import StatisticRegistry
from hoopmill.sources.whole_files import read_files, read_landing_folder
from hoopmill.streaming.match_files import ingest_match_stream, update_match_reports
from hoopmill.streaming.sources import replay_table, stream_landing_folder

log = logging.getLogger("hoopmill")

Options = argparse.Namespace


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, and return its exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return options.command(spark or build_session(options.master), options) or 0
    except Exception:
        log.exception("The command failed")
        return 2


def _ingest(spark: SparkSession, options: Options) -> None:
    """Turn match files into the box-score table and its CSV exports."""
    files = _read_match_files(spark, options)
    workspace = Workspace(spark, options.output)
    result = ingest.process_matches(files, workspace, _build_ingest_config(options))
    print(f"{result.n_matches} matches processed, {result.n_rejected} files rejected")


def _ingest_new(spark: SparkSession, options: Options) -> None:
    """Add only the files that reached a folder since the last call."""
    workspace = Workspace(spark, options.output)
    ingest_match_stream(
        _stream_new_files(workspace, options.input), workspace, options.sides
    )


def _report_new(spark: SparkSession, options: Options) -> None:
    """Report only on the matches delivered or corrected since the last call."""
    workspace = Workspace(spark, options.output)
    model = load_model(workspace.models.read(), options.run_id)
    arrivals = _stream_new_files(workspace, options.input)
    table = update_match_reports(
        arrivals, model, workspace, _build_report_writer(options), options.sides
    )
    print(f"Reports saved in {table.path}")


def _merge_csv(spark: SparkSession, options: Options) -> None:
    """Merge per-match CSV files by column name."""
    files = _read_parquet_or_else(
        spark, options.input, lambda: read_files(spark, options.input, ".csv")
    )
    ingest.merge_csv_files(files, Workspace(spark, options.output))


def _statistics(spark: SparkSession, options: Options) -> None:
    """List the stored statistics with their columns, after giving some of them one."""
    registry = StatisticRegistry(Workspace(spark, options.output).box_scores)
    if options.promote:
        registry.promote(options.promote)
    registry.describe().orderBy(desc("n_matches"), "stat").show(
        options.show, truncate=False
    )


def _check_files(spark: SparkSession, options: Options) -> int:
    """Compare the per-match CSVs and the filed reports with their tables, or mend them."""
    workspace = Workspace(spark, options.output)
    n_faulty = 0
    tables = [reporting.get_report_export_table(workspace)]
    if workspace.archive.exists():
        log.warning(
            "The CSVs are not checked, because the archive exports to their folder too"
        )
    else:
        tables.append(ingest.get_box_score_export_table(workspace))
    if not (stored := [filed for filed in tables if filed.table.exists()]):
        raise FileNotFoundError(
            f"{workspace.root} holds no table whose files can be checked"
        )
    for filed in stored:
        found = filed.repair() if options.repair else filed.audit()
        counts = dict(sorted(found.groupBy("state").count().collect()))
        print(
            f"{filed.folder}: found",
            ", ".join(f"{n} {state}" for state, n in counts.items()),
        )
        n_faulty += sum(counts.get(state, 0) for state in FAULTS)
    print(f"{n_faulty} files {'written again' if options.repair else 'need repair'}")
    return int(n_faulty > 0 and not options.repair)


def _keep_versions(spark: SparkSession, options: Options) -> None:
    """Add every accepted file that is not yet there to the history of its match."""
    workspace = Workspace(spark, options.output)
    lineage.record_versions(_read_match_files(spark, options), workspace, options.sides)


def _snapshot(spark: SparkSession, options: Options) -> None:
    """Rebuild the box scores of a moment, or of a run's start, from the kept versions."""
    workspace = Workspace(spark, options.output)
    if options.at:
        rows = lineage.snapshot_at(workspace, options.at)
    else:
        rows = lineage.snapshot_at_run_start(
            workspace, workspace.runs.read(), options.run_id
        )
    rows.write.parquet(options.save)


def _train(spark: SparkSession, options: Options) -> None:
    """Train, save and record the impact model."""
    workspace = Workspace(spark, options.output)
    run = training.train_impact_model(
        _read_box_scores(workspace, options), workspace, _build_run_spec(options)
    )
    print(
        f"Run {run.run_id}: test R-squared {run.test_r2}, MAE {run.mae}, {run.status}"
    )


def _report(spark: SparkSession, options: Options) -> None:
    """Write coaching reports with a saved model."""
    workspace = Workspace(spark, options.output)
    model = load_model(workspace.models.read(), options.run_id)
    box_scores = _read_box_scores(workspace, options)
    if options.season:
        box_scores = box_scores.filter(col("season") == options.season)
    asked = None
    if options.match:
        box_scores = box_scores.filter(col("match_id").isin(options.match))
        asked = create_small_df(
            spark, [{"match_id": m} for m in set(options.match)], "match_id string"
        )
    table = reporting.get_run_reports_table(
        workspace, options.name or f"{utc_now():%Y%m%d_%H%M%S}"
    )
    n_reports = reporting.generate_match_reports(
        box_scores, model, table, _build_report_writer(options), asked
    )
    print(f"{n_reports} reports saved in {table.path}")


def _publish(spark: SparkSession, options: Options) -> None:
    """Check generated replies, release the sound ones and have the others written again."""
    workspace = Workspace(spark, options.output)
    model = load_model(workspace.models.read(), options.run_id)
    replies = spark.read.parquet(options.replies)
    box_scores = _read_box_scores(workspace, options)
    published = publishing.publish_reports(
        replies, box_scores, model, workspace, _build_report_writer(options)
    )
    published.groupBy("outcome").agg(
        count("*").alias("n_requests"), count("error")
    ).show()


def _run(spark: SparkSession, options: Options) -> int:
    """Ingest, train, report on a season, and pass or fail."""
    files = _read_match_files(spark, options)
    workspace = Workspace(spark, options.output)
    result = refresh.ingest_train_report(
        files,
        workspace,
        options.season,
        _build_run_spec(options),
        _build_report_writer(options),
        _build_ingest_config(options),
    )
    print(
        f"Test R-squared {result.run.test_r2}; reports saved in {result.reports.path}"
    )
    return 0 if result.passed else 1


def _daily(spark: SparkSession, options: Options) -> None:
    """Do or resume one day's refresh."""
    day = refresh.DailyRun(
        _read_match_files(spark, options),
        Workspace(spark, options.output),
        options.date,
        options.season,
        _build_run_spec(options),
        _build_report_writer(options),
        options.retry_delay,
        _build_ingest_config(options),
    )
    result = (
        day.refresh_and_monitor()
        if options.check == "drift"
        else day.refresh_and_grade()
    )
    result.show(truncate=False, vertical=True)


def _check_drift(spark: SparkSession, options: Options) -> int:
    """Tell whether any experiment's newest run fell too far."""
    runs = _read_parquet_or_else(
        spark, options.runs, Workspace(spark, options.runs).runs.read
    )
    drifts = monitoring.has_experiment_drift(runs, options.allowed_fall)
    print("Drift detected" if drifts else "No drift")
    return int(drifts)


def _query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a folder of Parquet tables."""
    result = get_named_queries()[options.name](spark, options.data)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_parquet_or_else(
    spark: SparkSession, path: str, otherwise: Callable[[], DataFrame]
) -> DataFrame:
    return spark.read.parquet(path) if _is_parquet_path(path) else otherwise()


def _read_match_files(spark: SparkSession, options: Options) -> DataFrame:
    path = options.input
    selection = getattr(options, "select", None)
    return _read_parquet_or_else(
        spark, path, lambda: read_landing_folder(spark, path, selection)
    )


def _stream_new_files(workspace: Workspace, path: str) -> DataFrame:
    if _is_parquet_path(path):
        return replay_table(workspace, path, "match_files")
    return stream_landing_folder(workspace, path)


def _build_ingest_config(options: Options) -> ingest.Intake:
    return ingest.Intake(
        options.select, options.sides, options.rebuild, options.max_statistics
    )


def _read_box_scores(workspace: Workspace, options: Options) -> DataFrame:
    spark, path = workspace.spark, options.box_scores
    if not path:
        return workspace.box_scores.read()
    return _read_parquet_or_else(spark, path, lambda: read_csv_dataset(spark, path))


def _build_run_spec(options: Options) -> training.RunSpec:
    gates = Gates(
        promote_from=options.min_r2,
        pass_from=options.min_r2,
        drift_below=options.drift_below,
        drift_warning_below=options.warn_below,
    )
    settings = ForestSettings(options.trees, options.depth)
    return training.RunSpec(
        options.experiment, options.run_name, settings=settings, gates=gates
    )


def _build_report_writer(options: Options) -> ReportWriter:
    if not options.chat_url:
        return DRY_RUN_WRITER
    return ReportWriter(
        ChatEndpoint(options.chat_url, options.chat_model, options.key_variable)
    )


def _build_parser() -> argparse.ArgumentParser:
    source, output, sides, intake, table, season, run, model, chat = (
        argparse.ArgumentParser(add_help=False) for _ in range(9)
    )
    source.add_argument(
        "input", help="a file, a folder of files, or a .parquet table of files"
    )
    output.add_argument("output", help="the workspace folder")
    sides.add_argument(
        "--sides", nargs="+", default=HOME_SIDE, help="side keys (default: 1)"
    )
    intake.add_argument("--select", help="only the files whose name contains this text")
    intake.add_argument(
        "--rebuild", action="store_true", help="forget all other stored matches"
    )
    intake.add_argument(
        "--max-statistics", type=int, default=ingest.Intake.max_statistics
    )
    model.add_argument("--run-id", help="the model to use (default: the newest)")
    table.add_argument(
        "--box-scores", help="a .parquet table or CSV dataset to use instead"
    )
    season.add_argument(
        "--season", default=refresh.DEFAULT_SEASON, help="the season to report on"
    )
    run.add_argument("--experiment", default=training.RunSpec.experiment)
    run.add_argument("--run-name", help="default: made from the start time")
    run.add_argument("--trees", type=int, default=ForestSettings.n_trees)
    run.add_argument("--depth", type=int, default=ForestSettings.max_depth)
    run.add_argument(
        "--min-r2", type=float, default=Gates.promote_from, help="score to pass"
    )
    run.add_argument("--drift-below", type=float, default=Gates.drift_below)
    run.add_argument("--warn-below", type=float, default=Gates.drift_warning_below)
    chat.add_argument(
        "--chat-url", help="a chat-completions URL; without it, prompts are saved"
    )
    chat.add_argument("--chat-model", help="the language model to ask there")
    chat.add_argument(
        "--key-variable", help="the environment variable that holds the API key"
    )

    parser = argparse.ArgumentParser(prog="hoopmill", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, parents=shared, help=action.__doc__)
        added.set_defaults(command=action)
        return added

    command(_ingest, source, output, sides, intake)
    command(_ingest_new, source, output, sides)
    command(_report_new, source, output, sides, model, chat)
    command(_merge_csv, source, output)
    command(_train, output, table, run)
    command(_run, source, output, sides, intake, season, run, chat)
    command(_keep_versions, source, output, sides)

    statistics = command(_statistics, output)
    statistics.add_argument(
        "--promote", nargs="+", help="keys to move into columns of their own"
    )
    statistics.add_argument("--show", type=int, default=100, help="how many to list")

    check_files = command(_check_files, output)
    check_files.add_argument(
        "--repair", action="store_true", help="write faulty files again"
    )

    snapshot = command(_snapshot, output)
    snapshot.add_argument("save", help="the new Parquet folder to write")
    moment = snapshot.add_mutually_exclusive_group(required=True)
    moment.add_argument("--at", type=datetime.fromisoformat, help="a time in UTC")
    moment.add_argument("--run-id", help="a run recorded in the workspace")

    publish = command(_publish, output, table, model, chat)
    publish.add_argument("replies", help="a Parquet table of generated replies")

    report = command(_report, output, table, model, chat)
    report.add_argument("--season", help="only this season")
    report.add_argument("--match", nargs="+", help="only these match ids")
    report.add_argument(
        "--name", help="the name to file the reports under (default: the time)"
    )

    daily = command(_daily, source, output, sides, intake, season, run, chat)
    daily.add_argument("--date", type=date.fromisoformat, default=utc_now().date())
    daily.add_argument("--check", choices=["quality", "drift"], default="quality")
    daily.add_argument(
        "--retry-delay", type=float, default=300, help="seconds before a retry"
    )

    drift = command(_check_drift)
    drift.add_argument("runs", help="a workspace folder, or a .parquet table of runs")
    drift.add_argument("--allowed-fall", type=float, default=Gates.allowed_fall)

    query = command(_query)
    query.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="%(choices)s"
    )
    query.add_argument("data", help="the folder of input tables")
    query.add_argument("--save", help="write the result to this new Parquet folder")
    return parser
