"""Direct file access from Python tasks, using Spark's file system settings.

Python tasks cannot call Hadoop, so they use Arrow file systems built from the session's Hadoop
configuration. Direct access is used only after a probe confirms that executors see the same files
as Hadoop. For any other folder, ``hadoop_files`` provides a Hadoop-only fallback.
"""

import logging
import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from hoopmill.runtime import is_local, get_task_slots
from hoopmill.sources.filesystem import get_hadoop_conf, resolve_hadoop_path

log = logging.getLogger(__name__)

DIRECT_SETTING = "spark.hoopmill.directFileAccess"

# Arrow options mapped to their S3A settings, followed by the S3A settings Arrow does not support.
_S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "role_arn": "assumed.role.arn",
    "region": "endpoint.region",
}
_S3_ONLY_IN_HADOOP = (
    "encryption.algorithm",
    "server-side-encryption-algorithm",
    "acl.default",
    "proxy.host",
)


@dataclass(frozen=True)
class ExecutorFolder:
    """A folder at ``root`` in an Arrow file system, which any process can open with ``connect``."""

    connect: Callable[[], fs.FileSystem] = field(repr=False)
    root: str

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is on a local or mounted file system."""
        return self.connect is fs.LocalFileSystem

    def path(self, name: str) -> str:
        """Return the path of a file in the folder."""
        return posixpath.join(self.root, name)


def resolve_executor_folder(
    spark: SparkSession, folder: str, witness: str = ""
) -> ExecutorFolder | None:
    """Return a handle for direct executor access to the folder, or None if that is unavailable.

    Executors must find the folder and, if given, the probe file ``witness`` with the same size
    that Hadoop reports.
    """
    if spark.conf.get(DIRECT_SETTING, "true").lower() != "true":
        return None
    filesystem, location = resolve_hadoop_path(spark, folder)
    candidate = translate(spark, filesystem.resolvePath(location))
    if candidate is None or (candidate.is_mounted and is_local(spark)):
        return candidate
    status = filesystem.getFileStatus(
        resolve_hadoop_path(spark, posixpath.join(folder, witness))[1]
    )
    length = status.getLen() if witness else None
    if error := _probe_executor_access(spark, candidate, witness, length):
        log.warning("The files of %s go through Hadoop, because %s", folder, error)
        return None
    return candidate


def translate(spark: SparkSession, location) -> ExecutorFolder | None:
    """Convert a resolved Hadoop path to an ``ExecutorFolder``.

    Returns None if Arrow does not support the path's scheme or one of its settings.
    """
    uri = location.toUri()
    settings = get_hadoop_conf(spark)
    if uri.getScheme() == "file":
        return ExecutorFolder(fs.LocalFileSystem, uri.getPath())
    if uri.getScheme() == "hdfs":
        client_settings = dict(
            settings.getValByRegex(r"^(dfs|ipc|hadoop\.(security|rpc))\.")
        )
        options = {
            "user": spark.sparkContext.sparkUser(),
            "extra_conf": client_settings,
        }
        name_node = f"hdfs://{uri.getHost()}", max(uri.getPort(), 0)
        return ExecutorFolder(
            partial(fs.HadoopFileSystem, *name_node, **options), uri.getPath()
        )
    if uri.getScheme() in ("s3", "s3a"):
        bucket = uri.getHost()
        bucket_settings = dict(settings.getPropsWithPrefix(f"fs.s3a.bucket.{bucket}."))
        options = _s3_options(
            dict(settings.getPropsWithPrefix("fs.s3a.")) | bucket_settings
        )
        return options and ExecutorFolder(
            partial(fs.S3FileSystem, **options), bucket + uri.getPath()
        )
    if uri.getScheme() == "gs" and not settings.get("fs.gs.encryption.algorithm"):
        return ExecutorFolder(fs.GcsFileSystem, uri.getAuthority() + uri.getPath())
    return None


def _s3_options(settings: dict[str, str]) -> dict | None:
    if any(settings.get(name) for name in _S3_ONLY_IN_HADOOP):
        return None
    options = {
        option: settings[name]
        for option, name in _S3_OPTIONS.items()
        if settings.get(name)
    }
    scheme, _, endpoint = settings.get("endpoint", "").rpartition("://")
    is_ssl_disabled = settings.get("connection.ssl.enabled") == "false"
    return options | {
        "scheme": scheme or ("http" if is_ssl_disabled else "https"),
        "endpoint_override": endpoint or None,
        "force_virtual_addressing": settings.get("path.style.access") != "true",
    }


def _probe_executor_access(
    spark: SparkSession, folder: ExecutorFolder, witness: str, length: int | None
) -> str | None:
    """Check the probe file with one task per slot, and return the first error message, if any."""

    def probe(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            file_info = folder.connect().get_file_info(folder.path(witness))
            if file_info.type == fs.FileType.NotFound or file_info.size != length:
                yield pa.record_batch({"objection": ["tasks see other files there"]})
        except (OSError, ValueError, pa.ArrowException) as exc:
            yield pa.record_batch({"objection": [f"tasks cannot open it: {exc}"]})

    slots_df = spark.range(
        0, get_task_slots(spark), numPartitions=get_task_slots(spark)
    )
    errors = slots_df.mapInArrow(probe, "objection string").collect()
    return errors[0].objection if errors else None
