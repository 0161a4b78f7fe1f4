"""Run streaming queries over all available data, checkpointing so the next run can resume."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hoopmill.runtime import get_shuffle_partitions
from hoopmill.sources.keyed_table import KeyedTable

# Late rows are never dropped, so state is never evicted and must be stored off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = Lock()


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, within and across micro-batches.

    Spark's stateful deduplication shuffles every duplicate to the task that owns its key.
    Deduplicating map-side first prevents a heavily repeated row from skewing that task.
    """
    return deduplicate_within_partitions(stream).dropDuplicates(keys)


def deduplicate_within_partitions(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow record batch, without a shuffle or any state."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def upsert_stream(
    stream: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> None:
    """Upsert all available data into ``table``, applying ``transform`` to each micro-batch."""
    for_each_batch(stream, table, lambda batch: table.upsert(transform(batch)))


def for_each_batch(
    stream: DataFrame,
    table: KeyedTable,
    process_batch: Callable[[DataFrame], object],
    progress: str = "_progress",
    mode: str = "update",
) -> None:
    """Process all available data in micro-batches, then stop.

    The checkpoint is stored in the target table's ``progress`` subdirectory, so the next call
    resumes from it. The last batch may be replayed after an interruption, which is safe because
    upserts are idempotent.
    """
    run_batches(
        stream,
        f"{table.path}/{progress}",
        lambda batch, batch_id: process_batch(batch),
        mode,
    )


def run_batches(
    stream: DataFrame,
    progress: str,
    process_batch: Callable[[DataFrame, int], object],
    mode: str,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, checkpointing to ``progress``."""
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", progress)
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
    )
    with _apply_stream_defaults(stream.sparkSession):
        query = writer.start()
    query.awaitTermination()


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults to queries started in the block, without overriding the session's config."""
    with _SETTINGS_LOCK:
        defaults = _STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": get_shuffle_partitions(spark)
        }
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
