"""Tests for keyed table upserts, whole-file I/O and shared directory resolution."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from hoopmill.runtime import Scratch, materialize, get_shared_dir, create_small_df
from hoopmill.sources import keyed_table
from hoopmill.sources.whole_files import read_files, write_files
from hoopmill.streaming.runner import upsert_stream
from tests.builders import make_player_row, table


def rows(spark, *pairs):
    return create_small_df(
        spark, [{"key": k, "value": v} for k, v in pairs], "key string, value int"
    )


def read_sorted_rows(target):
    return sorted(map(tuple, target.read().collect()), key=repr)


def test_upsert_replaces_all_rows_for_matching_keys(spark, workspace):
    target = workspace.table("t", "key")
    target.upsert(rows(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4)))
    target.upsert(rows(spark, ("a", 5), (None, 6)).withColumn("added", lit(True)))
    expected = [("a", 5, True), ("b", 3, None), (None, 6, True)]
    assert read_sorted_rows(target) == expected

    target.compact()
    assert len(target.live_versions()) == 1
    assert read_sorted_rows(target) == expected

    target.replace(rows(spark, ("c", 7)))
    assert read_sorted_rows(target) == [("c", 7)]


def test_failed_write_leaves_table_unchanged(spark, workspace):
    target = workspace.table("t", "key")
    target.upsert(rows(spark, ("a", 1), ("b", 2)))
    failing_expr = when(col("key") == "b", raise_error("stopped")).otherwise(9)
    with pytest.raises(Exception, match="stopped"):
        target.upsert(target.read().withColumn("value", failing_expr))
    assert read_sorted_rows(target) == [("a", 1), ("b", 2)]

    target.upsert(target.read().withColumn("value", lit(9)))
    assert read_sorted_rows(target) == [("a", 9), ("b", 9)]


def test_staged_write_is_visible_only_after_commit(spark, workspace):
    target = workspace.table("t", "key")
    target.upsert(rows(spark, ("a", 1), ("b", 2)))
    draft = target.prepare(rows(spark, ("a", 3)))
    assert read_sorted_rows(target) == [("a", 1), ("b", 2)]
    assert dict(draft.preview().collect()) == {"a": 3, "b": 2}
    target.drafts()[0].commit()
    assert read_sorted_rows(target) == [("a", 3), ("b", 2)]

    target.prepare(rows(spark, ("overtaken", 4)), replace=True)
    target.upsert(rows(spark, ("b", 5)))
    assert read_sorted_rows(target) == [("a", 3), ("b", 5)] and not target.drafts()


def test_missing_table_reads_as_empty_only_with_explicit_schema(spark, workspace):
    target = workspace.table("t", "key")
    assert target.read(rows(spark).schema).isEmpty()
    with pytest.raises(FileNotFoundError):
        target.read()


@pytest.mark.parametrize("is_mounted", [True, False])
def test_write_files_overwrites_only_matching_file_names(spark, tmp_path, is_mounted):
    # A viewfs URI is accessible only through Hadoop, which simulates HDFS or an object store.
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./tmp", tmp_path.as_uri()
    )
    output_dir = str(tmp_path / "files") if is_mounted else "viewfs://far/tmp/files"

    def write_and_read(**bodies):
        files = [
            {"file_name": f"{name}%2F+.txt", "body": body}
            for name, body in bodies.items()
        ]
        write_files(
            create_small_df(spark, files, "file_name string, body string"), output_dir
        )
        return dict(read_files(spark, output_dir, ".txt").collect())

    assert write_and_read() == {}
    assert write_and_read(a="old", b="") == {"a%2F+.txt": "old\n", "b%2F+.txt": "\n"}
    assert write_and_read(a="é\r\n🏀") == {"a%2F+.txt": "é\r\n🏀\n", "b%2F+.txt": "\n"}
    assert sorted(path.name for path in (tmp_path / "files").rglob("*")) == [
        "a%2F+.txt",
        "b%2F+.txt",
    ]


def test_small_versions_are_compacted_without_rewriting_large_version(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_MOST_VERSIONS", 3)
    target = workspace.table("t", "key", bucket_by="key")
    target.upsert(rows(spark, *((str(n), n) for n in range(5_000))))
    [large_version] = target.live_versions()
    for n in range(5):
        target.upsert(rows(spark, (str(n), -1), ("latest", -n - 1)))
    assert (
        target.live_versions()[0] == large_version and len(target.live_versions()) <= 3
    )
    changed = dict(target.read().filter("value < 0").collect())
    assert (
        changed == dict.fromkeys("01234", -1) | {"latest": -5}
        and target.read().count() == 5_001
    )


def test_reads_prune_files_by_match_bucket_or_season_partition(
    spark, workspace, set_conf
):
    set_conf(keyed_table.BUCKETS_SETTING, "8")
    player_rows = [
        make_player_row(str(n), 0, "A", 1, season=f"0{n % 2}") for n in range(200)
    ]
    workspace.box_scores.upsert(table(spark, "box_scores", player_rows))
    assert len(list(Path(workspace.box_scores.path).rglob("*.parquet"))) == 16

    def count_scanned_files(df, expected_count):
        assert len(df.collect()) == expected_count
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numFiles").value()

    set_conf(keyed_table.BUCKETS_SETTING, "3")
    set_conf("spark.sql.adaptive.enabled", "false")
    match_key_df = create_small_df(spark, [{"match_id": "7"}], "match_id string")
    assert count_scanned_files(workspace.box_scores.read(only=match_key_df), 1) == 2
    assert (
        count_scanned_files(workspace.box_scores.read().filter("season = '01'"), 100)
        == 8
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark) as scratch:
        data_file = Path(urlparse(scratch.table(spark.range(3)).inputFiles()[0]).path)
        assert data_file.exists()
    assert (
        not data_file.exists() and Path(spark.conf.get("spark.checkpoint.dir")).exists()
    )


def test_overlapping_scratch_contexts_restore_session_conf(spark, set_conf):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    set_conf(conf_key, "false")
    with ExitStack() as outer_stack:
        outer_stack.enter_context(Scratch(spark))
        with Scratch(spark):
            outer_stack.close()
            assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key) == "false"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_stateful_stream_writes_one_file_per_bucket(arrive, workspace):
    target = workspace.table("t", "match_id", bucket_by="match_id")
    stream_df = arrive(
        "box_scores", *(make_player_row(str(i), 0, "A", 1) for i in range(200))
    )
    upsert_stream(stream_df.groupBy("match_id").count(), target)
    bucket_dirs = [path.parent for path in Path(target.path).rglob("*.parquet")]
    assert len(bucket_dirs) == len(set(bucket_dirs)) == 4
    assert target.read().count() == 200
