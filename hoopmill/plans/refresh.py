"""End-to-end pipeline queries covering ingestion, training, reporting and model evaluation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from hoopmill.jobs import ingest, refresh
from hoopmill.jobs.training import DEFAULT_RUN, RunSpec
from hoopmill.jobs.workspace import Workspace
from hoopmill.operators.documents import require_match_files
from hoopmill.operators.insights import KEY_FIGURE_COLUMNS, data_status
from hoopmill.sources.csv_datasets import read_csv_dataset
from hoopmill.sources.tables import read_table


def ingest_train_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = refresh.DEFAULT_SEASON,
    spec: RunSpec = DEFAULT_RUN,
) -> DataFrame:
    """Ingest, train and report on a season. Each report row includes the training run's metrics."""
    files = read_table(spark, data_dir, "match_files")
    workspace = Workspace(spark, output_dir)
    result = refresh.ingest_train_report(files, workspace, season, spec)
    return result.reports.read().select(
        "match_id",
        *KEY_FIGURE_COLUMNS,
        col("top3")[0]["name"].alias("top_name"),
        "report",
        lit(result.n_matches).cast("bigint").alias("n_matches"),
        *_run_metric_columns(result),
    )


def refresh_archive_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: ingest.Intake = ingest.DEFAULT_INGEST_CONFIG,
    spec: RunSpec = DEFAULT_RUN,
) -> DataFrame:
    """Merge incoming files into the archive, export, retrain and report on each delivered match.

    Each report row includes a summary of the match's CSV export, read back from storage, and the
    training run's metrics.
    """
    files = read_table(spark, data_dir, "match_files")
    workspace = Workspace(spark, output_dir)
    ingest.initialize_archive(read_table(spark, data_dir, "box_scores"), workspace)
    result = refresh.refresh_archive(files, workspace, spec, intake=intake)
    exports = ingest.describe_exports(result.exports, workspace)
    n_merged = read_csv_dataset(spark, workspace.merged_csv).count()
    reports = result.reports.read().join(exports, "match_id", "left")
    return reports.select(
        *("match_id", "file_id", "export_name", "n_rows", "total_impact"),
        data_status().alias("status"),
        "key_stats",
        "report",
        lit(n_merged).cast("bigint").alias("n_merged"),
        *_run_metric_columns(result),
    )


def daily_quality_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    spec: RunSpec = DEFAULT_RUN,
) -> DataFrame:
    """Run the daily refresh and evaluate the new model's quality.

    ``run_date`` defaults to the latest file arrival date.
    """
    return _build_daily_run(
        spark, data_dir, output_dir, run_date, spec
    ).refresh_and_grade()


def daily_drift_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    spec: RunSpec = DEFAULT_RUN,
) -> DataFrame:
    """Run the daily refresh and alert if the new model has drifted.

    ``run_date`` defaults to the latest file arrival date.
    """
    return _build_daily_run(
        spark, data_dir, output_dir, run_date, spec
    ).refresh_and_monitor()


def _run_metric_columns(result: refresh.RefreshResult) -> list[Column]:
    return [
        lit(result.run.n_train).cast("bigint").alias("n_train"),
        lit(result.run.n_test).cast("bigint").alias("n_test"),
        lit(result.run.test_r2).cast("double").alias("test_r2"),
        lit(result.passed).alias("passed"),
    ]


def _build_daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_date: date | None,
    spec: RunSpec,
) -> refresh.DailyRun:
    files = read_table(spark, data_dir, "match_files")
    require_match_files(files)
    run_date = run_date or files.agg(to_date(F.max("arrived_at"))).first()[0]
    workspace = Workspace(spark, output_dir)
    return refresh.DailyRun(files, workspace, run_date, spec=spec)
