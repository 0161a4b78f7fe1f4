"""Tests for whole-file I/O: executor and Hadoop-only access, pagination and table consistency."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql.functions import col, format_string, length, repeat, spark_partition_id

from hoopmill.jobs import ingest, reporting
from hoopmill.jobs.workspace import Workspace
from hoopmill.runtime import create_small_df
from hoopmill.sources import filed_table, hadoop_files, task_folders, whole_files
from hoopmill.sources.filesystem import resolve_hadoop_path
from hoopmill.sources.task_folders import ExecutorFolder
from tests.builders import make_match_file_row, make_match_json, report, table

FILE_NAMES = [
    "plain.json",
    "_hidden.json",
    ".dot.json",
    "é [1]*%2F+.json",
    "empty.json",
]


@pytest.fixture
def hadoop_only(spark, tmp_path, set_conf, monkeypatch):
    """Return a URI for tmp_path whose scheme is defined only in the session's Hadoop config."""
    set_conf(
        "fs.vault.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    set_conf("fs.viewfs.mounttable.far.link./all", tmp_path.parent.as_uri())
    monkeypatch.setattr(task_folders, "translate", lambda spark, location: None)
    return f"vault://far/all/{tmp_path.name}"


@pytest.fixture
def stop_amid_the_files(monkeypatch):
    """Run a job and inject a failure after it writes its first file."""

    def write_first_then_fail(files_df, folder):
        whole_files.write_files(files_df.orderBy("file_name").limit(1), folder)
        raise OSError("stopped by the test")

    def run_with_failure(job):
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="stopped by the test"
        ):
            patch.setattr(filed_table, "write_files", write_first_then_fail)
            job()

    return run_with_failure


def make_files_df(spark, body_by_name):
    rows = [{"file_name": name, "body": body} for name, body in body_by_name.items()]
    return create_small_df(spark, rows, "file_name string, body string")


@pytest.mark.parametrize("by_tasks", [True, False])
def test_files_are_listed_read_and_overwritten_via_executors_or_hadoop(
    spark, tmp_path, request, monkeypatch, by_tasks
):
    root = str(tmp_path) if by_tasks else request.getfixturevalue("hadoop_only")
    monkeypatch.setattr(hadoop_files, "PAGE_FILES", 2)
    (tmp_path / "files" / "inner.json").mkdir(parents=True)
    assert whole_files.read_files(spark, f"{root}/files", ".json").count() == 0

    (tmp_path / "files" / "empty.json").touch()
    whole_files.write_files(
        make_files_df(spark, dict.fromkeys(FILE_NAMES[:4], "old")), f"{root}/files"
    )
    whole_files.write_files(
        make_files_df(spark, {"plain.json": "é\r\n🏀"}), f"{root}/files"
    )
    expected = dict(zip(FILE_NAMES, ["é\r\n🏀\n", "old\n", "old\n", "old\n", ""]))
    assert (
        dict(whole_files.read_files(spark, f"{root}/files", "").collect()) == expected
    )

    [file_row] = whole_files.read_landing_folder(
        spark, f"{root}/files/_hidden.json"
    ).collect()
    assert (file_row.file_name, file_row.body) == ("_hidden.json", "old\n")
    remaining_names = {
        path.name for path in (tmp_path / "files").iterdir() if path.suffix != ".crc"
    }
    assert remaining_names == {*FILE_NAMES, "inner.json"}


def test_paginate_consumes_input_lazily(monkeypatch):
    monkeypatch.setattr(hadoop_files, "PAGE_FILES", 3)
    names = iter(range(10**12))
    assert next(hadoop_files.paginate(names)) == [0, 1, 2] and next(names) == 3


def test_partitions_and_batches_stay_bounded_with_skewed_file_sizes(
    spark, tmp_path, set_conf
):
    large_file_bytes, max_bytes = 3 * 2**20, 4 * 2**20
    file_sizes = {f"{i:03}.json": large_file_bytes if i < 12 else i for i in range(200)}
    for name, size in file_sizes.items():
        (tmp_path / name).write_bytes(b"x" * size)
    set_conf("spark.sql.files.maxPartitionBytes", str(max_bytes))
    files_df = whole_files.read_files(spark, str(tmp_path), ".json")
    rows = files_df.select("file_name", length("body"), spark_partition_id()).collect()
    assert {name: size for name, size, _ in rows} == file_sizes
    bytes_per_partition = sum(
        (Counter({partition_id: size}) for _, size, partition_id in rows), Counter()
    )
    assert max(bytes_per_partition.values()) < max_bytes + large_file_bytes

    folder = ExecutorFolder(fs.LocalFileSystem, str(tmp_path))
    name_batches = [pa.record_batch({"file_name": list(file_sizes)})]
    assert list(
        map(len, whole_files.read_in_batches(folder, name_batches, max_bytes))
    ) == [2] * 6 + [188]


def test_filtered_out_files_are_listed_but_not_read(spark, tmp_path):
    for name in ("data_1_2023.json", "data_2_2024.json", "2023.txt"):
        (tmp_path / name).write_text("text")
    files_df = whole_files.read_landing_folder(spark, str(tmp_path), "2023").orderBy(
        "file_name"
    )
    assert [row.body for row in files_df.collect()] == [None, "text", None]


def test_executors_inherit_session_endpoints_and_credentials(spark, set_conf):
    def translate_path(path):
        return task_folders.translate(spark, spark._jvm.org.apache.hadoop.fs.Path(path))

    # The hosts and credentials are dummy test values.
    settings = {
        "endpoint": "other.example",
        "access.key": "made-up",
        "secret.key": "made-up too",
    }
    settings |= {
        "bucket.hoops.endpoint": "http://store.example:9000",
        "path.style.access": "true",
    }
    settings |= {"bucket.sealed.encryption.algorithm": "SSE-KMS"}
    for name, value in settings.items():
        set_conf(f"fs.s3a.{name}", value)
    set_conf("dfs.nameservices", "league")

    folder = translate_path("s3a://hoops/landing zone")
    assert folder.root == "hoops/landing zone" and "made-up" not in repr(folder)
    assert folder.connect.keywords == {
        "access_key": "made-up",
        "secret_key": "made-up too",
        "scheme": "http",
        "endpoint_override": "store.example:9000",
        "force_virtual_addressing": False,
    }
    assert translate_path("hdfs://league/a").connect.keywords["extra_conf"][
        "dfs.nameservices"
    ]
    assert translate_path("s3a://sealed/a") is translate_path("ofs://ozone/a") is None


def test_write_bypasses_mismatched_executor_folder(spark, tmp_path, monkeypatch):
    def patch_executor_folder(name):
        executor_folder = ExecutorFolder(
            lambda: fs.LocalFileSystem(), str(tmp_path / name)
        )
        monkeypatch.setattr(
            task_folders, "translate", lambda spark, location: executor_folder
        )
        return executor_folder

    (tmp_path / "elsewhere").mkdir()
    patch_executor_folder("elsewhere")
    whole_files.write_files(
        make_files_df(spark, {"a.txt": "text"}), str(tmp_path / "meant")
    )
    assert (tmp_path / "meant" / "a.txt").read_text() == "text\n"
    assert not list((tmp_path / "elsewhere").iterdir())
    assert patch_executor_folder("meant") is task_folders.resolve_executor_folder(
        spark, str(tmp_path / "meant"), "a.txt"
    )


def test_jobs_run_on_hadoop_only_filesystem(spark, tmp_path, hadoop_only):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "_7.json").write_text(make_match_json())
    workspace = Workspace(spark, f"{hadoop_only}/out")
    files_df = whole_files.read_landing_folder(spark, f"{hadoop_only}/landing")
    exports = ingest.process_matches(files_df, workspace).exports
    [export] = ingest.describe_exports(exports, workspace).collect()
    hadoop_fs, export_path = resolve_hadoop_path(spark, export.location)
    assert export.n_rows == 7 and hadoop_fs.exists(export_path)

    reports_df = reporting.upsert_and_export_reports(
        table(spark, "report_texts", [report(1, "7", "é")]), workspace
    )
    assert [row.body for row in reports_df.collect()] == ["é"]


def test_failed_report_export_commits_no_rows_without_files(
    spark, workspace, stop_amid_the_files
):
    def export_reports(*records):
        rows = [
            report(report_id, match_id, body, run_name="x")
            for report_id, match_id, body in records
        ]
        reports_df = reporting.upsert_and_export_reports(
            table(spark, "report_texts", rows), workspace
        )
        return {row.match_id: (row.report_id, row.body) for row in reports_df.collect()}

    export_reports((1, "a", "first"))
    stop_amid_the_files(lambda: export_reports((3, "a", "third"), (4, "b", "fourth")))
    assert [
        row.report_id for row in workspace.table("filed_reports").read().collect()
    ] == [1]
    assert export_reports((2, "a", "second")) == {"a": (3, "third"), "b": (4, "fourth")}


def test_matches_are_committed_only_after_export(spark, workspace, stop_amid_the_files):
    def ingest_matches(*names):
        file_rows = [make_match_file_row(ord(name), f"{name}.json") for name in names]
        ingest.process_matches(
            table(spark, "match_files", file_rows), workspace, merge=False
        )

    stop_amid_the_files(lambda: ingest_matches("a", "b"))
    assert not workspace.box_scores.exists()
    ingest_matches("c")
    expected_files = {
        f"match_{row.match_id}.csv" for row in workspace.box_scores.read().collect()
    }
    assert expected_files == {
        path.name for path in Path(workspace.match_csvs).iterdir()
    }
    assert len(expected_files) == 3 and not workspace.box_scores.drafts()


def test_write_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    body_col = repeat(format_string("%04d", "id"), 2**15).alias("body")
    name_col = col("id").cast("string").alias("file_name")
    files_df = spark.range(100, numPartitions=1).select(name_col, body_col)
    original_map_in_arrow = type(files_df).mapInArrow

    def map_in_arrow_with_size_check(df, func, schema):
        def check_batch_size(batch):
            if batch.nbytes > 2**22:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            return batch

        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", map_in_arrow_with_size_check)
    whole_files.write_files(files_df, str(tmp_path))
    assert [path.stat().st_size for path in tmp_path.iterdir()] == [2**17 + 1] * 100
