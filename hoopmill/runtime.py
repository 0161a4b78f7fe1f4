"""Spark session setup, shared scratch storage, and caching and materialization helpers."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopmill.sources.filesystem import (
    count_input_files,
    input_bytes,
    resolve_hadoop_path,
)

T = TypeVar("T")

_ASSUMED_EXECUTOR_CORES = 8
_MIN_SPLIT_BYTES = 4 * 2**20
# Approximate ratio of cached size to Parquet size for rows of small numeric values.
_CACHE_EXPANSION_FACTOR = 14
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Random forest training shuffles a histogram per node, which is slow with Java serialization.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Capturing a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs reuse more plans than the default codegen cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let the cloned sessions of streaming queries share generated code and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("hoopmill")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hoopmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/hoopmill/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so they survive executor loss."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "scratch"))


class SessionConfOverride:
    """Context manager that temporarily overrides a session config value.

    Overrides can overlap when jobs run concurrently. The last to exit restores the original value.
    """

    _lock = Lock()
    _open_blocks: Counter[tuple[SparkSession, str]] = Counter()
    _own_values: dict[tuple[SparkSession, str], str] = {}

    def __init__(self, spark: SparkSession, name: str, value: str):
        self._key, self._value = (spark, name), value

    def __enter__(self) -> None:
        spark, name = self._key
        with self._lock:
            self._own_values.setdefault(self._key, spark.conf.get(name))
            self._open_blocks[self._key] += 1
            spark.conf.set(name, self._value)

    def __exit__(self, *_) -> None:
        spark, name = self._key
        with self._lock:
            self._open_blocks[self._key] -= 1
            if not self._open_blocks[self._key]:
                del self._open_blocks[self._key]
                spark.conf.set(name, self._own_values.pop(self._key))


class Scratch:
    """Context manager for the intermediate tables of a multi-step job, which are deleted on exit.

    Tables are stored in a new subdirectory of the shared directory. Inside the block, Spark also
    deletes each step's shuffle files once its table is written, so disk usage does not accumulate.
    Use ``materialize`` for results that must outlive the block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "steps")
        self._cleanup = SessionConfOverride(spark, _SHUFFLE_CLEANUP, "true")

    def __enter__(self) -> "Scratch":
        self._cleanup.__enter__()
        return self

    def __exit__(self, *_) -> None:
        self._cleanup.__exit__()
        fs, scratch_dir = resolve_hadoop_path(self._spark, self._folder)
        fs.delete(scratch_dir, True)

    def table(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a scratch table and read them back, truncating their lineage."""
        return _write_and_read_back(rows, f"{self._folder}/{uuid.uuid4().hex}")


@contextmanager
def cached(rows: DataFrame, merge: bool = True) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost cache blocks are recomputed.

    Spark never coalesces cached partitions, so in local mode they are capped at one per core.
    Set ``merge=False`` when the partitioning must be preserved.
    """
    if merge and is_local(rows.sparkSession):
        rows = rows.coalesce(get_task_slots(rows.sparkSession))
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def reusable(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache or materialize a wide numeric DataFrame for use inside the ``with`` block only.

    Caching is faster but takes eight bytes per double. Data estimated to exceed half of the total
    executor heap is written to a scratch table instead, which is far more compact.
    """
    spark = rows.sparkSession
    if (
        input_bytes(rows) * _CACHE_EXPANSION_FACTOR
        <= heap_mb_per_task(spark) * get_task_slots(spark) * 2**20 / 2
    ):
        with cached(rows) as cached_df:
            yield cached_df
    else:
        with Scratch(spark) as scratch:
            yield scratch.table(rows)


def create_small_df(
    spark: SparkSession, records: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records, such as run metrics, without using a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def heap_mb_per_task(spark: SparkSession) -> int:
    """Return the JVM heap available to each concurrent task on an executor, in megabytes."""
    if is_local(spark):
        return (
            spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
            // 2**20
            // get_task_slots(spark)
        )
    cores = int(spark.conf.get("spark.executor.cores", str(_ASSUMED_EXECUTOR_CORES)))
    return spark._jsc.sc().executorMemory() // cores


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage that must not be coalesced by size."""
    if is_local(spark):
        return get_task_slots(spark)
    return max(
        get_task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition input from a few small files across all cores. Other input is not shuffled."""
    num_slots = get_task_slots(rows.sparkSession)
    min_splits = num_slots / 2
    if rows.isStreaming or not 0 < input_bytes(rows) < min_splits * _MIN_SPLIT_BYTES:
        return rows
    is_distributed = count_input_files(rows) >= min_splits or _is_repartitioned(rows)
    return rows if is_distributed else rows.repartition(num_slots)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_repartitioned(rows: DataFrame) -> bool:
    tree_pattern = getattr(
        rows.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return (
        rows._jdf.queryExecution()
        .analyzed()
        .containsPattern(tree_pattern.REPARTITION_OPERATION())
    )


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
