"""Upserts on plain Parquet, for clusters that have no table format installed."""

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from hoopmill.functions.columns import quoted
from hoopmill.operators.joins import look_up, split_by_bloom_filter
from hoopmill.operators.lines import get_dedup_keys, drop_copies, sort_tasks
from hoopmill.runtime import (
    SessionConfOverride,
    is_local,
    create_small_df,
    get_task_slots,
)
from hoopmill.sources import filesystem

BUCKETS_SETTING = "spark.hoopmill.keyBuckets"

_VERSION = "_version"
_BUCKET = "_bucket"
_WRITER = "_writer"
_LAYOUT = "_layout.json"
_ALL = "all"
_DRAFT = "-draft"
_COMMITTED = "_COMMITTED"
_MOST_VERSIONS = 12
_MOST_JOINED_BYTES = 32 * 2**20
_WRITERS_PER_FOLDER = 4
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class KeyedTable:
    """A merge-on-read table in which a write replaces all existing rows with the same keys.

    Each write goes to a new version subfolder and becomes visible only once Spark commits it. As a
    result, upsert cost is proportional to the changed data, writes are atomic and idempotent, and
    a job may read the table it is writing. No files are ever deleted. When too many versions
    accumulate, an upsert first compacts some of them; no other job may write during compaction.

    Files are partitioned by the ``partition_by`` columns and by a hash of the ``bucket_by`` column,
    which must be constant for a key. Reads filtered on that column scan only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        bucket_by: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.bucket_by = bucket_by
        self.partition_by = list(partition_by)

    def exists(self) -> bool:
        """Return whether the table has a committed write, even an empty one."""
        return bool(self.live_versions())

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df`` by key and return the written rows, read back from storage."""
        return self._read([self._write(df, self._tidied_versions())], df.schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage."""
        return self._read([self._write(df, self.live_versions(), n_kept=0)], df.schema)

    def replace_by_distinct(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, deduplicated by ``drop_copies``."""
        self._write(df, self.live_versions(), n_kept=0, distinct=True)

    def prepare(self, df: DataFrame, replace: bool = False) -> "Draft":
        """Stage an upsert or overwrite that becomes visible only once it is committed."""
        versions = self.live_versions() if replace else self._tidied_versions()
        name = self._write(df, versions, 0 if replace else _ALL, _DRAFT)
        return Draft(self, name, self._read([name], df.schema))

    def drafts(self) -> list["Draft"]:
        """Return the staged writes that are neither committed nor superseded by another write."""
        latest_number = max(map(_parse_version_number, self.live_versions()), default=0)
        pending = (
            name
            for name in self._finished_versions()
            if _parse_version_number(name) > latest_number
        )
        return [Draft(self, name, self._read([name])) for name in pending]

    def schema(self) -> StructType:
        """Return the schema from the layout files, or an empty schema for an unwritten table."""
        return self._all_columns(self.live_versions())

    def read_versions(
        self, versions: list[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the table as if it consisted only of the given subset of ``live_versions``."""
        return self._read(versions, schema)

    def read(
        self, schema: StructType | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot. Columns added by a later write are null in older rows.

        If ``schema`` is given, only its columns are read, and an unwritten table reads as empty.
        ``only`` is a semi-join filter applied before versions are merged, so its columns must be
        constant for a key.
        """
        if versions := self.live_versions():
            return self._read(versions, schema, only)
        if schema is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return create_small_df(self.spark, [], schema)

    def compact(self) -> None:
        """Compact the table into a single version, using the session's bucket count."""
        self.replace(self.read())

    def live_versions(self) -> list[str]:
        """Return the active version subfolders, oldest first. Others may be cleaned up.

        A subfolder's name encodes its version number and how many earlier versions remain active.
        """
        names = self._finished_versions()
        if any(name.endswith(_DRAFT) for name in names):
            committed = filesystem.list_committed_folders(
                self.spark, self.path, _COMMITTED
            )
            names = [
                name for name in names if name in committed or not name.endswith(_DRAFT)
            ]
        return _get_active_versions(names)

    def _finished_versions(self) -> list[str]:
        folders = filesystem.list_committed_folders(self.spark, self.path)
        return [name for name in folders if name.startswith(f"{_VERSION}=")]

    def _tidied_versions(self) -> list[str]:
        versions = self.live_versions()
        if len(versions) < _MOST_VERSIONS:
            return versions
        self._fold_small_versions(versions)
        return self.live_versions()

    def _fold_small_versions(self, versions: list[str]) -> None:
        """Compact from the oldest version that is no larger than all later versions combined,
        which keeps write amplification logarithmic."""
        sizes = [
            filesystem.get_folder_size(self.spark, f"{self.path}/{name}")
            for name in versions
        ]
        candidates = (i for i in range(len(sizes)) if sizes[i] <= sum(sizes[i + 1 :]))
        start = next(candidates, len(versions) - 2)
        self._write(self._read(versions[start:]), versions, n_kept=start)

    def _write(
        self,
        df: DataFrame,
        versions: list[str],
        n_kept: int | str = _ALL,
        suffix: str = "",
        distinct: bool = False,
    ) -> str:
        version_number = _parse_version_number(versions[-1]) + 1 if versions else 1
        name = (
            f"{_VERSION}={version_number:010d}-{n_kept}-{uuid.uuid4().hex[:8]}{suffix}"
        )
        n_buckets = self._count_buckets(versions if n_kept else [])
        layout = {"schema": df.schema.jsonValue(), "buckets": n_buckets}
        filesystem.write_text(
            self.spark, f"{self.path}/{name}/{_LAYOUT}", json.dumps(layout)
        )

        output_df, partition_cols = df, self.partition_by
        if self.bucket_by:
            output_df = df.withColumn(_BUCKET, self._bucket(n_buckets))
            partition_cols = [*partition_cols, _BUCKET]
        if distinct:
            output_df = self._gathered_once_each(output_df, partition_cols, n_buckets)
        else:
            output_df = self._gathered(output_df, partition_cols)
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/{name}", mode="append", partitionBy=partition_cols)
        return name

    def _gathered(self, df: DataFrame, partition_cols: list[str]) -> DataFrame:
        """Repartition by the partition columns so that not every task writes to every folder.

        The rebalance hint requires AQE, which Spark disables in stateful streaming micro-batches.
        Without it, a salt from the remaining keys splits each folder over a few tasks against skew.
        """
        if not partition_cols:
            return df
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            return df.hint("rebalance", *map(col, partition_cols))
        salt_keys = [
            key for key in self.keys if key not in (self.bucket_by, *partition_cols)
        ]
        salt = (
            [pmod(xxhash64(*salt_keys), lit(_WRITERS_PER_FOLDER))] if salt_keys else []
        )
        return df.repartition(*partition_cols, *salt)

    def _gathered_once_each(
        self, df: DataFrame, partition_cols: list[str], n_buckets: int
    ) -> DataFrame:
        """Deduplicate and repartition for writing, like ``_gathered``.

        Duplicates belong to the same folder, so one shuffle can do both. That requires several
        writers per folder, which is only worthwhile for large tables.
        """
        if not (self.bucket_by and (n_tasks := sort_tasks(df))):
            return self._gathered(drop_copies(df), partition_cols)
        n_writers = _WRITERS_PER_FOLDER * math.ceil(n_tasks / n_buckets)
        salt = pmod(xxhash64(*map(quoted, get_dedup_keys(df))), lit(n_writers))
        return drop_copies(
            df.withColumn(_WRITER, salt), [*partition_cols, _WRITER]
        ).drop(_WRITER)

    def _read(
        self,
        versions: list[str],
        schema: StructType | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Read and merge versions. For large tables, a Bloom filter prunes the join input."""
        schema = (schema or self._all_columns(versions)).toNullable()
        df = self._scan(versions, schema)
        needs_join = only is not None or len(versions) > 1
        use_bloom_filter = (
            needs_join and filesystem.input_bytes(df) > _MOST_JOINED_BYTES
        )
        if only is not None:
            if self.bucket_by in only.columns:
                buckets_df = only.select(
                    self._bucket(self._count_buckets(versions))
                ).distinct()
                df = df.filter(
                    col(_BUCKET).isin([bucket for (bucket,) in buckets_df.collect()])
                )
            if use_bloom_filter and set(only.dtypes) <= set(df.dtypes):
                df, _ = split_by_bloom_filter(df, only, only.columns)
            df = look_up(df, only, only.columns, "left_semi")
        if use_bloom_filter and only is None:
            updates_df = self._scan(versions[1:], schema)
            candidates_df, unchanged_df = split_by_bloom_filter(
                df, updates_df, self.keys
            )
            df = unchanged_df.union(self._without_replaced(candidates_df, updates_df))
        elif len(versions) > 1:
            df = self._without_replaced(
                df, df.filter(col(_VERSION) > _get_version_label(versions[0]))
            )
        return df.to(schema)

    def _scan(self, versions: list[str], schema: StructType) -> DataFrame:
        scan_schema = (
            StructType(list(schema)).add(_VERSION, "string").add(_BUCKET, "integer")
        )
        folders = (filesystem.literal_path(f"{self.path}/{name}") for name in versions)
        # Cap listing parallelism: by default Spark runs a task per bucket just to list a few files.
        with SessionConfOverride(
            self.spark, _LISTING_TASKS, str(get_task_slots(self.spark))
        ):
            return (
                self.spark.read.schema(scan_schema)
                .option("basePath", self.path)
                .parquet(*folders)
            )

    def _without_replaced(self, df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Drop the rows whose key has a newer version in ``updates_df``."""
        by_key = updates_df.groupBy(
            *(col(key).alias(f"_changed_{key}") for key in self.keys)
        )
        latest_df = by_key.agg(F.max(_VERSION).alias("_newest"))
        key_conditions = [
            col(key).eqNullSafe(col(f"_changed_{key}")) for key in self.keys
        ]
        return df.join(
            latest_df, [*key_conditions, col(_VERSION) < col("_newest")], "left_anti"
        )

    def _all_columns(self, versions: list[str]) -> StructType:
        fields = {}
        for name in versions:
            for field in StructType.fromJson(self._layout(name)["schema"]):
                fields.setdefault(field.name.lower(), field)
        return StructType(list(fields.values()))

    def _layout(self, version: str) -> dict:
        return json.loads(
            filesystem.read_text(self.spark, f"{self.path}/{version}/{_LAYOUT}")
        )

    def _count_buckets(self, versions: list[str]) -> int:
        """Return the bucket count of ``versions``, or the session's setting if there are none."""
        if versions:
            return self._layout(versions[0])["buckets"]
        return int(
            self.spark.conf.get(BUCKETS_SETTING, "4" if is_local(self.spark) else "256")
        )

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(self.bucket_by), lit(n_buckets)).cast("int")


@dataclass(frozen=True)
class Draft:
    """A staged write whose ``rows`` are stored but not yet visible to readers of the table."""

    table: KeyedTable
    name: str
    rows: DataFrame

    def preview(self) -> DataFrame:
        """Return the full table as it will be after the commit."""
        return self.table.read_versions(
            _get_active_versions([self.name], self.table.live_versions())
        )

    def commit(self) -> DataFrame:
        """Publish the staged rows by writing a single commit marker, and return them."""
        marker_path = f"{self.table.path}/{self.name}/{_COMMITTED}"
        filesystem.write_text(self.table.spark, marker_path, "", overwrite=True)
        return self.rows


def _get_active_versions(
    new_versions: list[str], earlier: Sequence[str] = ()
) -> list[str]:
    """Return the versions still active after applying ``new_versions`` on top of ``earlier``.

    Each version's name encodes how many of the preceding versions it retains.
    """
    active = list(earlier)
    for name in new_versions:
        n_kept = name.split("-")[1]
        active[len(active) if n_kept == _ALL else int(n_kept) :] = [name]
    return active


def _parse_version_number(version: str) -> int:
    return int(_get_version_label(version).split("-")[0])


def _get_version_label(version: str) -> str:
    """Return the value of the version partition column for a version subfolder."""
    return version.removeprefix(f"{_VERSION}=")
