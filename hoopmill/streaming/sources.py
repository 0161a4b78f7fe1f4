"""Read stored tables and landing folders as streams that can restart without data loss.

A checkpoint records its source path, so every directory here has a fixed location in the
workspace. Only complete, committed writes appear in these directories.
"""

import math
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hoopmill.functions.file_names import is_match_file
from hoopmill.jobs.workspace import Workspace
from hoopmill.runtime import cached, create_small_df
from hoopmill.sources import filesystem
from hoopmill.sources.keyed_table import KeyedTable
from hoopmill.sources.tables import SCHEMAS, read_table_at
from hoopmill.sources.whole_files import list_files, with_file_contents
from hoopmill.streaming.runner import run_batches

_SPLIT_FILES_PER_BATCH = 4
_MAX_FILES_PER_BATCH = 10_000
# By default, Spark silently skips files that are a week older than the newest it has seen.
_UNLIMITED_FILE_AGE = "365000d"


def replay_table(
    workspace: Workspace, path: str, table_name: str, num_batches: int = 3
) -> DataFrame:
    """Stream the input table at ``path``, with all its columns, in several micro-batches.

    A directory is streamed in place. A streaming source cannot read a single file, so the file is
    split into several parts in the workspace, on first use and again whenever it changes.
    """
    spark = workspace.spark
    table = read_table_at(spark, path, table_name)
    fingerprint = filesystem.get_file_fingerprint(spark, path)
    if fingerprint is None:
        files_per_batch = (
            math.ceil(filesystem.count_input_files(table) / num_batches) or 1
        )
        return _build_stream_reader(
            spark, table.schema, min(files_per_batch, _MAX_FILES_PER_BATCH)
        ).parquet(path)

    folder = f"replayed/{table_name}"
    if not filesystem.exists(spark, workspace.path(f"{folder}/{fingerprint}")):
        rows_per_file = math.ceil(
            table.count() / (num_batches * _SPLIT_FILES_PER_BATCH)
        )
        _publish_part(
            table.write.option("maxRecordsPerFile", rows_per_file),
            workspace,
            folder,
            fingerprint,
        )
    return _build_stream_reader(spark, table.schema, _SPLIT_FILES_PER_BATCH).parquet(
        _get_parts_glob(workspace, folder)
    )


def stream_landing_folder(workspace: Workspace, path: str) -> DataFrame:
    """Stream the match files in a landing folder as rows with the ``match_files`` schema.

    Every file with a new name, modification time or size is first copied to the workspace's
    ``deliveries`` directory. A corrected file with the same name is therefore ingested again, and
    neither backdated nor empty files are skipped.
    """
    spark = workspace.spark
    schema = SCHEMAS["match_files"]
    folder = "deliveries"
    committed_parts = filesystem.list_committed_folders(spark, workspace.path(folder))
    listing = list_files(spark, path)
    new_files = listing.filter(is_match_file(listing["file_name"]))
    if committed_parts:
        ingested_files = spark.read.schema(schema).parquet(
            _get_parts_glob(workspace, folder)
        )
        new_files = new_files.join(ingested_files, "file_id", "left_anti")
    if not committed_parts or not new_files.isEmpty():
        part_number = max(map(int, committed_parts), default=0) + 1
        _publish_part(
            with_file_contents(new_files, path).write,
            workspace,
            folder,
            f"{part_number:010d}",
        )
    return _build_stream_reader(spark, schema, _MAX_FILES_PER_BATCH).parquet(
        _get_parts_glob(workspace, folder)
    )


def stage_stream(
    stream: DataFrame,
    workspace: Workspace,
    stage_name: str,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataFrame:
    """Transform and stage all available micro-batches, and return the output as a new stream.

    This chains operations that Spark cannot run in a single query. Each batch is written exactly
    once, and the new stream never reads batches out of order.
    """
    spark = workspace.spark
    folder = f"relays/{stage_name}/batches"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        part_name = f"{batch_id:010d}"
        with cached(batch, merge=False):
            # State is committed only if the whole batch is consumed, even if it was already staged.
            batch.count()
            if not filesystem.exists(spark, workspace.path(f"{folder}/{part_name}")):
                _publish_part(transform(batch).write, workspace, folder, part_name)

    run_batches(
        stream, workspace.path(f"relays/{stage_name}/progress"), write_batch, "update"
    )
    schema = transform(create_small_df(spark, [], stream.schema)).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    return reader.parquet(_get_parts_glob(workspace, folder))


@contextmanager
def foreign_writes(
    workspace: Workspace, table: KeyedTable, schema: StructType
) -> Iterator[DataFrame]:
    """Yield a stream of the distinct values that other jobs wrote to the columns in ``schema``.

    The query that writes to ``table`` inside the block uses this to keep its state in sync.
    Each external write is read once. The query's own writes are skipped unless it was interrupted.
    """
    spark = workspace.spark
    folder = f"foreign_writes/{posixpath.basename(table.path)}"

    def get_marker_path(version: str) -> str:
        return workspace.path(f"{folder}/known/{version}")

    def list_unseen_versions() -> list[str]:
        return [
            v
            for v in table.live_versions()
            if not filesystem.exists(spark, get_marker_path(v))
        ]

    if unseen_versions := list_unseen_versions():
        values = table.read_versions(unseen_versions, schema).distinct()
        _publish_part(values.write, workspace, f"{folder}/values", uuid.uuid4().hex)
    for version in unseen_versions:
        filesystem.write_text(spark, get_marker_path(version), "")
    # Without maxFilesPerTrigger, the next micro-batch includes all pending files.
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    yield reader.parquet(_get_parts_glob(workspace, f"{folder}/values"))
    for version in list_unseen_versions():
        filesystem.write_text(spark, get_marker_path(version), "")


def _build_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int
) -> DataStreamReader:
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _UNLIMITED_FILE_AGE}
    return spark.readStream.schema(schema).options(**options)


def _get_parts_glob(workspace: Workspace, folder: str) -> str:
    return f"{filesystem.literal_path(workspace.path(folder))}/*"


def _publish_part(
    writer: DataFrameWriter, workspace: Workspace, folder: str, part_name: str
) -> None:
    """Write to a temporary directory, then rename it into the stream's source directory."""
    temp_path = workspace.new_path("drafts")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        temp_path
    )
    fs, target_path = filesystem.resolve_hadoop_path(
        workspace.spark, workspace.path(f"{folder}/{part_name}")
    )
    fs.mkdirs(target_path.getParent())
    if not fs.rename(
        filesystem.resolve_hadoop_path(workspace.spark, temp_path)[1], target_path
    ):
        raise OSError(f"Could not move {temp_path} into {folder}")
