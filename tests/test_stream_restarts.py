"""Tests that every named stream restarts without data loss after failure and after completion."""

import os
import shutil
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from hoopmill.plans import evaluation, streams
from hoopmill.plans.catalog import get_named_queries, get_reference_sql
from hoopmill.plans.ingest import PROCESS_MATCHES_SQL
from hoopmill.sources.tables import table_path
from tests.comparison import assert_same_rows, run_sql

STREAMS = [
    query
    for query in get_named_queries().values()
    if query.__module__ == streams.__name__
]
USED_FILES_SQL = f"SELECT DISTINCT match_id, file_id FROM ({PROCESS_MATCHES_SQL})"


@pytest.mark.parametrize("query", STREAMS)
def test_stream_restarts_after_failure_and_after_completion(
    spark, data_dir, workspace, monkeypatch, query
):
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def fail_after_second_batch(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, fail_after_second_batch)

    with monkeypatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        with pytest.raises(Exception, match="stopped by the test"):
            query(spark, data_dir, workspace.root)

    expected = run_sql(get_reference_sql(query) or USED_FILES_SQL, data_dir)
    for _ in range(2):
        result = query(spark, data_dir, workspace.root)
        assert_same_rows(result.select(expected.column_names), expected)


def test_stream_reads_part_file_with_month_old_mtime(
    spark, data_dir, workspace, tmp_path
):
    runs = pq.read_table(table_path(data_dir, "model_runs"))
    source_dir = tmp_path / "model_runs.parquet"
    source_dir.mkdir()
    pq.write_table(runs[:10], source_dir / "first.parquet")
    assert (
        streams.stream_drift_monitor(spark, str(tmp_path), workspace.root).count() == 10
    )

    pq.write_table(runs[10:], source_dir / "restored.parquet")
    os.utime(source_dir / "restored.parquet", (time.time() - 30 * 86_400,) * 2)
    verdicts = streams.stream_drift_monitor(spark, str(tmp_path), workspace.root)
    assert_same_rows(verdicts, run_sql(streams.STREAM_DRIFT_MONITOR_SQL, data_dir))


def test_stream_scoring_matches_batch_with_added_stat_column(spark, data_dir, tmp_path):
    archive = pq.read_table(table_path(data_dir, "box_scores"))
    tables_dir = str(tmp_path)
    fouls_drawn = pc.multiply(archive["sfreethrowsattempted"], 2)
    pq.write_table(
        archive.append_column("sfoulson", fouls_drawn),
        table_path(tables_dir, "box_scores"),
    )
    shutil.copy(table_path(data_dir, "saved_models"), tables_dir)
    batch_df = evaluation.score_saved_model(spark, tables_dir)
    assert_same_rows(
        streams.stream_score_players(spark, tables_dir).select(batch_df.columns),
        batch_df,
    )
