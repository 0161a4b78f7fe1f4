"""The output directory shared by jobs, and the layout of its tables and files."""

import uuid

from pyspark.sql import SparkSession

from hoopmill.runtime import new_scratch_path
from hoopmill.sources.keyed_table import KeyedTable


class Workspace:
    """An output directory. ``root`` defaults to a new path in the cluster's shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")

        self.box_scores = self.table(
            "box_scores", "match_id", bucket_by="match_id", partition_by=["season"]
        )
        self.archive = self.table(
            "archive", "match_id", "team_key", bucket_by="match_id"
        )
        self.quarantine = self.table("quarantine", "file_id")
        self.match_versions = self.table(
            "match_versions", "file_id", partition_by=["season"]
        )
        self.version_spans = self.table("version_spans", "match_id")
        self.match_csvs = self.path("match_csvs")
        self.merged_csv = self.path("all_matches_merged")

        self.models = self.table("models", "run_id")
        self.team_models = self.table("team_models", "run_id")
        self.runs = self.table("runs", "run_id")
        self.alerts = self.table("alerts", "run_id")

        self.reply_checks = self.table("reply_checks", "report_id")
        self.published_reports = self.table("published_reports", "request_id")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def new_path(self, parent: str) -> str:
        """Return a unique path under the workspace's ``parent`` directory."""
        return self.path(f"{parent}/{uuid.uuid4().hex}")

    def table(self, name: str, *keys: str, **layout_options) -> KeyedTable:
        """Return an output table that upserts on ``keys``."""
        return KeyedTable(self.spark, self.path(name), keys, **layout_options)
