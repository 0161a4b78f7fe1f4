"""A large archive is deduplicated and bucketed in a single shuffle."""

import pytest
from pyspark.sql import DataFrameWriter

from hoopmill.jobs.ingest import initialize_archive
from hoopmill.jobs.workspace import Workspace
from hoopmill.operators import lines
from hoopmill.runtime import materialize, get_task_slots
from hoopmill.sources.filesystem import input_bytes
from tests.builders import make_player_row, table
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("n_hot_copies", [0, 2000])
def test_large_archive_is_shuffled_once(
    spark, workspace, monkeypatch, capsys, n_hot_copies
):
    records = [make_player_row(str(n // 5), n % 5, None, n) for n in range(300)]
    df = materialize(
        table(spark, "box_scores", records * 2 + records[:1] * n_hot_copies)
    )
    initialize_archive(df, baseline_workspace := Workspace(spark))

    def explain_and_write(
        writer, *args, original_write=DataFrameWriter.parquet, **kwargs
    ):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    monkeypatch.setattr(lines, "_MOST_HASHED_BYTES", -1)
    monkeypatch.setattr(
        lines, "_INPUT_BYTES_PER_SORT", input_bytes(df) / (get_task_slots(spark) + 4)
    )
    initialize_archive(df, workspace)
    assert capsys.readouterr().out.count("Exchange") == 1
    assert workspace.archive.read().count() == len(records)
    assert_same_rows(workspace.archive.read(), baseline_workspace.archive.read())
