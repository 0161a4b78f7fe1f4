"""Whole-file I/O with one row per file, for match documents, per-match CSVs and report texts.

Spark's built-in sources skip empty files and names that start with ``_`` or ``.``, load the full
listing into one process, and cannot set output file names. Tasks therefore open files directly
when they can access the folder (see ``task_folders``), and otherwise fall back to
``hadoop_files``, which gives the same results.
"""

import math
import os
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    expr,
    floor,
    lit,
    pmod,
    timestamp_micros,
    xxhash64,
)

from hoopmill.functions.file_names import is_match_file
from hoopmill.runtime import SessionConfOverride, materialize, get_shuffle_partitions
from hoopmill.sources.filesystem import resolve_hadoop_path, write_text
from hoopmill.sources.hadoop_files import (
    LISTING,
    list_folder,
    paginate,
    read_file_contents,
    write_file_contents,
)
from hoopmill.sources.task_folders import ExecutorFolder, resolve_executor_folder

_FILE_ENTRY_TYPE = pa.struct(
    {"file_name": pa.string(), "changed_ns": pa.int64(), "length": pa.int64()}
)
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 2**18
_BATCH_BYTES = 2**24
_WRITE_BATCH_BYTES = 2**21
_FILES_PER_BUCKET = 100_000


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List a file or folder (non-recursively): ``file_id``, ``file_name``, ``arrived_at``, ``length``.

    ``arrived_at`` is the modification time, and ``file_id`` changes with each modification. The
    listing is paginated and materialized once, so no single process holds all of it.
    """
    folder = (
        resolve_executor_folder(spark, path)
        if _get_base_folder(spark, path) == path
        else None
    )
    if folder and folder.is_mounted:
        listing_df = _list_mounted_folder(spark, folder)
    else:
        listing_df = list_folder(spark, path)
    modified_at = timestamp_micros(expr("changed_ns div 1000"))
    return materialize(
        listing_df.select(
            xxhash64(*listing_df.columns).alias("file_id"),
            "file_name",
            convert_timezone(None, lit("UTC"), modified_at).alias("arrived_at"),
            "length",
        )
    )


def with_file_contents(files_df: DataFrame, path: str) -> DataFrame:
    """Add a ``body`` column with the contents of each ``file_name``. No other files are opened.

    An optional ``length`` column is used to balance tasks by size, up to roughly
    ``spark.sql.files.maxPartitionBytes`` each, and then dropped. Without it, tasks are balanced by
    file count.
    """
    spark = files_df.sparkSession
    files_df = files_df.drop("body")
    if "length" not in files_df.columns:
        files_df = files_df.withColumn("length", lit(0))
    n_files, n_bytes, probe_name = files_df.agg(
        count("*"), F.sum("length"), F.min("file_name")
    ).first()
    path = _get_base_folder(spark, path)
    folder = resolve_executor_folder(spark, path, probe_name or "")
    if folder is None:
        return read_file_contents(files_df.drop("length"), path)
    balanced_df = _repartition_by_bytes(files_df, n_files, n_bytes or 0)
    contents_df = balanced_df.mapInArrow(
        partial(read_in_batches, folder),
        balanced_df.withColumn("body", lit(b"")).schema.toNullable(),
    )
    return contents_df.withColumn("body", col("body").cast("string"))


def read_in_batches(
    folder: ExecutorFolder,
    batches: Iterator[pa.RecordBatch],
    batch_bytes: int = _BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Add each file's bytes as ``body``, flushing a batch once it reaches ``batch_bytes``."""
    arrow_fs = folder.connect()
    for batch in batches:
        bodies, n_bytes = [], 0
        for end, name in enumerate(batch["file_name"].to_pylist(), 1):
            with arrow_fs.open_input_file(folder.path(name)) as file:
                bodies.append(file.read())
            n_bytes += len(bodies[-1])
            if n_bytes >= batch_bytes or end == len(batch):
                rows = batch[end - len(bodies) : end]
                yield rows.append_column("body", pa.array(bodies, pa.binary()))
                bodies, n_bytes = [], 0


def read_landing_folder(
    spark: SparkSession, path: str, name_filter: str | None = None
) -> DataFrame:
    """Read a file or folder (non-recursively) into rows with the ``match_files`` schema.

    Only match files whose name contains ``name_filter`` are opened. The rest have a null ``body``.
    """
    listing_df = list_files(spark, path)
    file_name = col("file_name")
    is_selected = is_match_file(file_name) & file_name.contains(name_filter or "")
    skipped_df = listing_df.filter(~is_selected).drop("length")
    return with_file_contents(listing_df.filter(is_selected), path).unionByName(
        skipped_df, allowMissingColumns=True
    )


def read_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Read the ``file_name`` and ``body`` of each file in ``folder`` that ends with ``suffix``."""
    listing_df = list_files(spark, folder).select("file_name", "length")
    return with_file_contents(
        listing_df.filter(col("file_name").endswith(suffix)), folder
    )


def write_files(files_df: DataFrame, path: str) -> None:
    """Write each ``body`` and a trailing newline as UTF-8, overwriting only that ``file_name``.

    Each file is written atomically, so readers and retried tasks never see a partial file. A path
    that is not shared by the executors fails instead of leaving files on their local disks.
    """
    folder = _resolve_writable_folder(files_df.sparkSession, path)
    if folder is None:
        write_file_contents(files_df, path)
        return

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs = folder.connect()
        # Object store uploads are atomic; other file systems need a temp file and a rename.
        needs_rename = arrow_fs.type_name in ("local", "hdfs")
        temp_path = folder.path(f".draft-{uuid.uuid4().hex}")
        for batch in batches:
            for name, body in zip(
                batch["file_name"].to_pylist(), batch["body"].to_pylist()
            ):
                target_path = folder.path(name)
                with arrow_fs.open_output_stream(
                    temp_path if needs_rename else target_path, None
                ) as file:
                    file.write(body + b"\n")
                if needs_rename:
                    arrow_fs.move(temp_path, target_path)
            yield batch.select(["file_name"])

    contents_df = files_df.select("file_name", col("body").cast("binary"))
    written_df = contents_df.mapInArrow(write_partition, "file_name string")
    # Limit memory use: a default batch holds thousands of files, and a worker keeps several copies.
    batch_bytes = "spark.sql.execution.arrow.maxBytesPerBatch"
    with SessionConfOverride(
        files_df.sparkSession, batch_bytes, str(_WRITE_BATCH_BYTES)
    ):
        written_df.write.save(format="noop", mode="append")


def _get_base_folder(spark: SparkSession, path: str) -> str:
    filesystem, location = resolve_hadoop_path(spark, path)
    status = filesystem.getFileStatus(location)
    return status.getPath().getParent().toString() if status.isFile() else path


def _resolve_writable_folder(spark: SparkSession, path: str) -> ExecutorFolder | None:
    """Create the folder and check that executors can see a probe file written through Hadoop."""
    probe_name = f".witness-{uuid.uuid4().hex}"
    filesystem, probe_path = resolve_hadoop_path(spark, f"{path}/{probe_name}")
    write_text(spark, f"{path}/{probe_name}", probe_name)
    try:
        return resolve_executor_folder(spark, path, probe_name)
    finally:
        filesystem.delete(probe_path, False)


def _list_mounted_folder(spark: SparkSession, folder: ExecutorFolder) -> DataFrame:
    """List a mounted folder without loading the full listing into memory, as Hadoop would.

    One task streams the file names, and the slow per-file stat calls run in parallel.
    """

    def list_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with os.scandir(folder.root) as entries:
            for page in paginate(entry.name for entry in entries):
                yield pa.record_batch({"file_name": page})

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [folder.path(name) for name in batch["file_name"].to_pylist()]
            entries = folder.connect().get_file_info(paths)
            files = [
                (info.base_name, info.mtime_ns, info.size)
                for info in entries
                if info.is_file
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(files, _FILE_ENTRY_TYPE))

    names_df = spark.range(1, numPartitions=1).mapInArrow(
        list_names, "file_name string"
    )
    repartitioned_df = names_df.repartition(get_shuffle_partitions(spark), "file_name")
    return repartitioned_df.mapInArrow(stat_files, LISTING)


def _repartition_by_bytes(files_df: DataFrame, n_files: int, n_bytes: int) -> DataFrame:
    """Balance partitions by size: hash files into buckets, then split each by cumulative bytes."""
    spark = files_df.sparkSession
    max_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    total_cost = n_bytes + n_files * _OPEN_COST_BYTES
    n_buckets = n_files // _FILES_PER_BUCKET + 1
    n_tasks = max(
        min(get_shuffle_partitions(spark), n_files),
        math.ceil(total_cost / max_bytes),
        1,
    )
    file_cost = col("length") + _OPEN_COST_BYTES
    bucket = pmod(xxhash64("file_name"), lit(n_buckets))
    window = Window.partitionBy(bucket).orderBy("length", "file_name")
    byte_offset = (
        F.sum(file_cost).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - file_cost
    )
    partition_id = floor(byte_offset / (total_cost // n_tasks + 1)) * n_buckets + bucket
    assigned_df = files_df.withColumn("_task_no", partition_id.cast("int"))
    return assigned_df.repartitionById(n_tasks, "_task_no").drop("_task_no", "length")
