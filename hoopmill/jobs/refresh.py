"""End-to-end pipelines that ingest, train, report and evaluate, on demand or daily."""

import json
import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from hoopmill.functions import labels
from hoopmill.jobs.ingest import (
    DEFAULT_INGEST_CONFIG,
    Intake,
    export_matches,
    merge_into_archive,
    process_matches,
)
from hoopmill.jobs.monitoring import store_new_alerts
from hoopmill.jobs.reporting import generate_match_reports, get_run_reports_table
from hoopmill.jobs.training import DEFAULT_RUN, RunSpec, train_impact_model
from hoopmill.jobs.workspace import Workspace
from hoopmill.ml.model import load_model
from hoopmill.operators.documents import list_match_files
from hoopmill.operators.generation import DRY_RUN_WRITER, ReportWriter
from hoopmill.operators.lines import with_metrics
from hoopmill.operators.run_history import build_drift_alerts, apply_quality_gates
from hoopmill.runtime import run_concurrently, create_small_df
from hoopmill.sources.csv_datasets import write_csv_dataset
from hoopmill.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

DEFAULT_SEASON = "2021"
_STAGE_SCHEMA = "stage string, result string"
_QUALITY_SCHEMA = (
    "run_date date, n_matches bigint, n_rejected bigint, n_train bigint, n_test bigint,"
    " n_reports bigint, test_r2 double, quality_tier string"
)
_DRIFT_SCHEMA = (
    "run_date date, n_matches bigint, n_reports bigint, test_r2 double, drift_level string,"
    " alert_sent boolean, alert_message string"
)


@dataclass(frozen=True)
class RefreshResult:
    """The new model's quality gate result, reports and run record, and the exported CSV files."""

    passed: bool
    reports: KeyedTable
    n_matches: int
    run: Row
    exports: DataFrame


def ingest_train_report(
    deliveries: DataFrame,
    workspace: Workspace,
    season: str = DEFAULT_SEASON,
    spec: RunSpec = DEFAULT_RUN,
    writer: ReportWriter = DRY_RUN_WRITER,
    intake: Intake = DEFAULT_INGEST_CONFIG,
) -> RefreshResult:
    """Ingest and export the match files, train on all stored matches, generate a season's reports,
    and only then apply the quality gate.

    A failing step raises, and the remaining steps are skipped.
    """
    ingested = process_matches(deliveries, workspace, intake)
    box_scores = workspace.box_scores.read()
    run = train_impact_model(box_scores, workspace, spec)
    model = load_model(workspace.models.read(), run.run_id)
    reports = get_run_reports_table(workspace, run.run_name)
    generate_match_reports(
        box_scores.filter(col("season") == season), model, reports, writer
    )
    gate_result = _evaluate_quality_gates(workspace, run.run_id, spec)
    return RefreshResult(
        gate_result.passed, reports, ingested.n_matches, run, ingested.exports
    )


def refresh_archive(
    deliveries: DataFrame,
    workspace: Workspace,
    spec: RunSpec = DEFAULT_RUN,
    writer: ReportWriter = DRY_RUN_WRITER,
    intake: Intake = DEFAULT_INGEST_CONFIG,
) -> RefreshResult:
    """Merge deliveries into the archive, export it, retrain, report, and apply the quality gate.

    Each processed match is exported with all its stored sides, and ``exports`` includes the source
    ``file_id``. Every delivered match gets a report, which may state that there is no data.
    """
    source_files = merge_into_archive(deliveries, workspace, intake)
    archive = workspace.archive.read()
    processed = with_metrics(
        workspace.archive.read(only=source_files.select("match_id"))
    )
    exports, _ = run_concurrently(
        workspace.spark,
        [
            lambda: export_matches(processed, workspace),
            lambda: write_csv_dataset(with_metrics(archive), workspace.merged_csv),
        ],
    )
    run = train_impact_model(archive, workspace, spec)
    model = load_model(workspace.models.read(), run.run_id)
    delivered_ids = (
        list_match_files(deliveries, intake.selection).select("match_id").distinct()
    )
    reports = get_run_reports_table(workspace, run.run_name)
    generate_match_reports(
        workspace.archive.read(only=delivered_ids),
        model,
        reports,
        writer,
        delivered_ids,
    )
    passed = _evaluate_quality_gates(workspace, run.run_id, spec).passed
    exports = source_files.join(exports, "match_id")
    return RefreshResult(passed, reports, source_files.count(), run, exports)


@dataclass(frozen=True)
class DailyRun:
    """An idempotent daily refresh, triggered by an external scheduler.

    Each stage writes its outputs and then checkpoints its result. Rerunning the same day skips
    checkpointed stages, and repeating a stage overwrites its outputs, so each day produces one run,
    one report per match and at most one alert. A failed stage is retried once.
    """

    deliveries: DataFrame
    workspace: Workspace
    run_date: date
    season: str = DEFAULT_SEASON
    spec: RunSpec = DEFAULT_RUN
    writer: ReportWriter = DRY_RUN_WRITER
    retry_delay_seconds: float = 0.0
    intake: Intake = DEFAULT_INGEST_CONFIG

    @property
    def run_name(self) -> str:
        """The name of the day's run, under which its reports are stored."""
        return (
            self.spec.run_name or f"{labels.SCHEDULED_RUN_PREFIX}{self.run_date:%Y%m%d}"
        )

    @property
    def run_id(self) -> str:
        """The deterministic ID of the day's run, stable across restarts."""
        return uuid.uuid5(
            uuid.NAMESPACE_OID, f"{self.spec.experiment}/{self.run_date}"
        ).hex

    def refresh_and_grade(self) -> DataFrame:
        """Process, train, report, and grade the model's quality. A poor grade does not raise."""
        results = {"run_date": self.run_date}
        for stage in (self.process, self.train, self.report, self.grade):
            results |= self._once(stage)
        return create_small_df(self.workspace.spark, [results], _QUALITY_SCHEMA)

    def refresh_and_monitor(self) -> DataFrame:
        """Process and train, then check for drift and report, each even if the other fails."""
        results = (
            {"run_date": self.run_date}
            | self._once(self.process)
            | self._once(self.train)
        )
        try:
            results |= self._once(self.check_drift)
        finally:
            results |= self._once(self.report)
        summary = create_small_df(self.workspace.spark, [results], _DRIFT_SCHEMA)
        self.workspace.table("completed_runs", "run_id").upsert(
            summary.withColumn("run_id", lit(self.run_id))
        )
        return summary

    def process(self) -> dict:
        """Update the box-score table and its CSV exports from the delivered files."""
        ingested = process_matches(self.deliveries, self.workspace, self.intake)
        return {"n_matches": ingested.n_matches, "n_rejected": ingested.n_rejected}

    def train(self) -> dict:
        """Train and record the day's model."""
        spec = replace(self.spec, run_name=self.run_name, launcher=labels.SCHEDULER)
        box_scores = self.workspace.box_scores.read()
        run = train_impact_model(box_scores, self.workspace, spec, self.run_id)
        return {"n_train": run.n_train, "n_test": run.n_test, "test_r2": run.test_r2}

    def report(self) -> dict:
        """Generate reports for the season's matches with the day's model."""
        model = load_model(self.workspace.models.read(), self.run_id)
        table = get_run_reports_table(self.workspace, self.run_name)
        box_scores = self.workspace.box_scores.read().filter(
            col("season") == self.season
        )
        return {
            "n_reports": generate_match_reports(box_scores, model, table, self.writer)
        }

    def grade(self) -> dict:
        """Assign a quality tier based on the day's score."""
        return {
            "quality_tier": _evaluate_quality_gates(
                self.workspace, self.run_id, self.spec
            ).quality_tier
        }

    def check_drift(self) -> dict:
        """Check the day's score for drift, and store an alert if it is detected."""
        gate_result = _evaluate_quality_gates(self.workspace, self.run_id, self.spec)
        message = None
        if gate_result.send_alert:
            is_current_run = col("run_id") == self.run_id
            alerts = build_drift_alerts(
                self.workspace.runs.read(), self.spec.gates
            ).filter(is_current_run)
            message = (
                store_new_alerts(alerts, self.workspace)
                .filter(is_current_run)
                .first()
                .message
            )
            log.error(message)
        return {
            "drift_level": gate_result.drift_level,
            "alert_sent": gate_result.send_alert,
            "alert_message": message,
        }

    def _once(self, stage: Callable[[], dict]) -> dict:
        """Return the stage's checkpointed result, or run it with one retry and checkpoint it."""
        stage_name = stage.__name__
        checkpoint = self.workspace.table(f"stages/{self.run_id}/{stage_name}", "stage")
        if checkpoint.exists():
            return json.loads(checkpoint.read().first().result)
        try:
            result = stage()
        except Exception:
            log.exception(
                "Stage %s of %s failed and is tried once more",
                stage_name,
                self.run_name,
            )
            time.sleep(self.retry_delay_seconds)
            result = stage()
        record = {"stage": stage_name, "result": json.dumps(result)}
        checkpoint.replace(
            create_small_df(self.workspace.spark, [record], _STAGE_SCHEMA)
        )
        return result


def _evaluate_quality_gates(workspace: Workspace, run_id: str, spec: RunSpec) -> Row:
    return apply_quality_gates(
        workspace.runs.read().filter(col("run_id") == run_id), spec.gates
    ).first()
