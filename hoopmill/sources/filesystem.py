"""Driver-side helpers for the Hadoop file system that Spark uses for reads and writes."""

import re
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without transferring their names from the JVM."""
    return len(df._jdf.inputFiles())


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``, as already known to the query planner."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        s.relation().sizeInBytes() for s in scans if s.nodeName() == "LogicalRelation"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_fingerprint(spark: SparkSession, path: str) -> str | None:
    """Return a fingerprint of the file's modification time and size, or None for a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        f"{status.getModificationTime()}-{status.getLen()}" if status.isFile() else None
    )


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_committed_folders(
    spark: SparkSession, parent_dir: str, marker: str = "_SUCCESS"
) -> list[str]:
    """Return the sorted names of the subdirectories that contain the commit ``marker`` file."""
    fs, glob_pattern = resolve_hadoop_path(
        spark, f"{literal_path(parent_dir)}/*/{marker}"
    )
    marker_statuses = fs.globStatus(glob_pattern) or []
    return sorted(status.getPath().getParent().getName() for status in marker_statuses)


def write_text(
    spark: SparkSession, path: str, text: str, overwrite: bool = False
) -> None:
    """Write a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, overwrite)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the full contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def get_hadoop_conf(spark: SparkSession):
    """Return the Hadoop configuration used by the session's readers and writers."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(get_hadoop_conf(spark)), hadoop_path
