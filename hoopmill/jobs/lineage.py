"""Track every accepted version of each match to support point-in-time queries.

Each version's rows are immutable and stored in ``match_versions``. Its validity interval changes
when a correction or late file arrives, and is stored in the narrow ``version_spans`` table.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hoopmill.jobs.ingest import Intake, judged_documents, build_wide_box_scores
from hoopmill.jobs.workspace import Workspace
from hoopmill.operators.documents import HOME_SIDE, accepted, rejected
from hoopmill.operators.versions import is_valid_at, version_totals, with_valid_to
from hoopmill.runtime import run_concurrently, materialize


def record_versions(
    deliveries: DataFrame, workspace: Workspace, sides: Sequence[str] = HOME_SIDE
) -> DataFrame:
    """Store new accepted files, regardless of arrival order, and return all validity intervals.

    A version is committed once its interval is stored, so the next call completes an
    interrupted one.
    """
    versions = workspace.match_versions
    spans = workspace.version_spans
    config = Intake(sides=sides)
    if spans.exists():
        deliveries = deliveries.join(
            spans.read().select("file_id"), "file_id", "left_anti"
        )
    with judged_documents(deliveries, config) as documents:
        stored_versions, _ = run_concurrently(
            workspace.spark,
            [
                lambda: versions.upsert(
                    build_wide_box_scores(accepted(documents), versions, config)
                ),
                lambda: workspace.quarantine.upsert(rejected(documents)),
            ],
        )
    new_spans = materialize(version_totals(stored_versions))
    existing_spans = spans.read(
        new_spans.schema, only=new_spans.select("match_id").distinct()
    )
    spans.upsert(with_valid_to(new_spans.unionByName(existing_spans)))
    return spans.read()


def read_versions(workspace: Workspace) -> DataFrame:
    """Return the box scores of every version with ``valid_from`` and ``valid_to`` columns."""
    spans = workspace.version_spans.read().select("file_id", "valid_from", "valid_to")
    return workspace.match_versions.read().join(spans, "file_id")


def snapshot_at(workspace: Workspace, as_of: datetime) -> DataFrame:
    """Return the box-score table built from the files delivered up to ``as_of`` (UTC)."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    return (
        read_versions(workspace)
        .filter(is_valid_at(as_of_ts))
        .drop("valid_from", "valid_to")
    )


def snapshot_at_run_start(
    workspace: Workspace, runs: DataFrame, run_id: str
) -> DataFrame:
    """Return the box-score snapshot as of the given run's start time."""
    run_rows = (
        runs.filter(col("run_id") == run_id).select("start_time").toArrow().to_pylist()
    )
    if not run_rows:
        raise ValueError(f"There is no run {run_id!r}")
    return snapshot_at(workspace, run_rows[0]["start_time"])
