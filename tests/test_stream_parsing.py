"""Tests that match files are parsed in parallel regardless of the number of input part files."""

from pyspark.sql.functions import col, spark_partition_id

from hoopmill.streaming import match_files
from tests.builders import make_match_file_row


def test_single_part_file_is_parsed_by_multiple_tasks(arrive, workspace, monkeypatch):
    original_parse = match_files.parse_documents
    original_rejected = match_files.rejected

    def parse_with_partition_id(files, sides):
        return original_parse(files, sides).withColumn(
            "task", spark_partition_id().cast("string")
        )

    def reject_with_partition_id(documents):
        return original_rejected(documents.withColumn("reason", col("task")))

    monkeypatch.setattr(match_files, "parse_documents", parse_with_partition_id)
    monkeypatch.setattr(match_files, "rejected", reject_with_partition_id)
    files = [make_match_file_row(i, f"data_{i}_2021.json") for i in range(40)]
    target = match_files.ingest_match_stream(arrive("match_files", *files), workspace)
    assert target.read().select("match_id").distinct().count() == 40
    assert workspace.quarantine.read().select("reason").distinct().count() > 4
