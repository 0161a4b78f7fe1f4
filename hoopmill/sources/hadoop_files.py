"""List, read and write individual files using only Hadoop, on any URI scheme it supports.

Spark's built-in data sources transfer contents in tasks. The driver pages through file names.
"""

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, md5, substring_index

from hoopmill.runtime import Scratch, new_scratch_path, create_small_df
from hoopmill.sources.filesystem import (
    get_hadoop_conf,
    literal_path,
    resolve_hadoop_path,
)

LISTING = "file_name string, changed_ns bigint, length bigint"
PAGE_FILES = 20_000

_BODIES = "file_name string, body string"
_REQUESTS_AT_ONCE = 16


def list_folder(spark: SparkSession, path: str) -> DataFrame:
    """List a single file, or a directory's files non-recursively, with the ``LISTING`` schema."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)

    def iter_entries() -> Iterator[dict]:
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            if (status := statuses.next()).isFile():
                name = status.getPath().getName()
                mtime_ms = status.getModificationTime()
                yield dict(
                    file_name=name, changed_ns=mtime_ms * 10**6, length=status.getLen()
                )

    pages = (create_small_df(spark, page, LISTING) for page in paginate(iter_entries()))
    return _spill_pages_to_parquet(spark, pages, LISTING)


def read_file_contents(files: DataFrame, folder: str) -> DataFrame:
    """Add a ``body`` column with the contents of each row's ``file_name``.

    Spark skips hidden files, so these are first copied under temporary names. It also skips empty
    files, so a missing body is treated as an empty string.
    """
    spark = files.sparkSession

    def read_page(names: list[str]) -> DataFrame:
        temp_names = {name: uuid.uuid4().hex for name in names if _is_hidden(name)}
        paths = [f"{folder}/{name}" for name in names if name not in temp_names]
        for name, temp_name in temp_names.items():
            paths.append(f"{temp_dir}/{temp_name}")
            source = resolve_hadoop_path(spark, f"{folder}/{name}")
            target = resolve_hadoop_path(spark, paths[-1])
            _get_hadoop_fs_class(spark, "FileUtil").copy(
                *source, *target, False, get_hadoop_conf(spark)
            )
        aliases = [
            {"file_name": name, "alias": temp_names.get(name, name)} for name in names
        ]
        name_lookup_df = broadcast(
            create_small_df(spark, aliases, "file_name string, alias string")
        )
        return (
            spark.read.format("binaryFile")
            .load(list(map(literal_path, paths)))
            .withColumn("alias", substring_index("path", "/", -1))
            .join(name_lookup_df, "alias")
            .select("file_name", col("content").cast("string").alias("body"))
        )

    file_names = (
        row.file_name for row in files.select("file_name").distinct().toLocalIterator()
    )
    with _temporary_folder(spark, new_scratch_path(spark, "copies")) as temp_dir:
        contents_df = _spill_pages_to_parquet(
            spark, map(read_page, paginate(file_names)), _BODIES
        )
    joined_df = files.join(contents_df, "file_name", "left")
    return joined_df.select(*files.columns, coalesce("body", lit("")).alias("body"))


def write_file_contents(files: DataFrame, folder: str) -> None:
    """Write each row's ``body`` plus a newline to its ``file_name``, overwriting only that file.

    Spark cannot set output file names, so each file is written to its own partition directory and
    then moved into place.
    """
    spark = files.sparkSession
    rename_enum = _get_hadoop_fs_class(spark, "Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    fs = resolve_hadoop_path(spark, folder)[0]
    path_class = _get_hadoop_fs_class(spark, "Path")
    rename = _get_hadoop_fs_class(spark, "FileUtil").rename

    def move_file(row: Row) -> None:
        [part_file] = fs.listStatus(path_class(f"{staging_dir}/slot={row.slot}"))
        rename(
            fs,
            part_file.getPath(),
            path_class(f"{folder}/{row.file_name}"),
            rename_options,
        )

    with Scratch(spark) as scratch, _temporary_folder(
        spark, f"{folder}/_drafts"
    ) as staging_dir:
        keyed_df = scratch.table(
            files.select("file_name", "body", md5("file_name").alias("slot"))
        )
        keyed_df.select("slot", "body").write.partitionBy("slot").text(
            staging_dir, "none", "\n"
        )
        with ThreadPoolExecutor(_REQUESTS_AT_ONCE) as pool:
            for page in paginate(
                keyed_df.select("slot", "file_name").toLocalIterator()
            ):
                list(pool.map(move_file, page))


def paginate(items: Iterable) -> Iterator[list]:
    """Lazily yield consecutive lists of up to ``PAGE_FILES`` items."""
    iterator = iter(items)
    while page := list(islice(iterator, PAGE_FILES)):
        yield page


def _spill_pages_to_parquet(
    spark: SparkSession, pages: Iterable[DataFrame], schema: str
) -> DataFrame:
    spill_dir = new_scratch_path(spark, "pages")
    is_empty = True
    for page_df in pages:
        page_df.write.parquet(spill_dir, mode="append")
        is_empty = False
    return (
        create_small_df(spark, [], schema)
        if is_empty
        else spark.read.schema(schema).parquet(spill_dir)
    )


@contextmanager
def _temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique temporary path and delete it recursively on exit."""
    path = f"{prefix}-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


def _get_hadoop_fs_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")
