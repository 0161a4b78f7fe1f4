"""Partition a corpus into shards of nearly equal byte size using histogram sort.

Each row gets a pseudo-random sort key. Histogram passes read only keys and sizes to compute the
exact bytes below each candidate splitter, and add finer probes wherever no splitter is close enough
to its target yet. The full rows are then shuffled once.

A large shard consists of several key ranges, each sorted by its own task. The histogram also gives
each range's row offset, so slots are consecutive within a shard without one task reading all of it.
"""

from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from hoopmill.llm.expressions import int_array_literal, count_at_most
from hoopmill.llm.tables import unique_column_name
from hoopmill.runtime import Scratch, materialize

ROW_OVERHEAD_BYTES = 8

# A sort key's high bits come from the row's group and its low bits from the row's id.
_GROUP_BITS = 40
_MEMBER_BITS = 22
_KEY_UPPER_BOUND = 1 << (_GROUP_BITS + _MEMBER_BITS)
_PROBES_PER_TARGET = 16
# Splitters within a shard only balance tasks, so they may be off by this fraction of a range.
_INNER_TOLERANCE = 0.25


class _HistogramBin(NamedTuple):
    """Statistics for the rows between two adjacent probes."""

    least_key: int
    greatest_key: int
    n_rows: int
    n_bytes: int


class _Splitters(NamedTuple):
    """The start key of every range except the first, and the row offset of every range.

    ``tied_keys`` are keys shared by multiple rows that kept a splitter from meeting its tolerance.
    """

    keys: list[int]
    rows_before: list[int]
    ranges_per_shard: int
    tied_keys: set[int]


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    group_by: str = "doc_id",
    tolerance: float = 0.002,
    range_bytes: int = 2**30,
) -> DataFrame:
    """Add ``size``, ``shard`` (0-based) and ``slot`` (consecutive from 0 per shard) to every row.

    ``size`` is the text's length in UTF-8 bytes plus 8; a null text counts as 0 bytes. Each shard
    boundary is within ``tolerance`` (a fraction of the shard size) of its ideal position, or as
    close as possible without splitting a group, so a very long text or a tiny table can leave a
    shard empty. Rows with the same ``group_by`` value are contiguous in one shard, unless their
    total size exceeds a shard or one task's key range, which is at most ``range_bytes``.

    Nulls are treated as ordinary ids and group keys. Duplicate rows are kept, and are split like any
    other group. Empty input gives an empty result. Existing ``size``, ``shard`` and ``slot`` columns
    are overwritten; other columns are preserved.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES
    key_col = unique_column_name(docs, "sort_key")
    range_col = unique_column_name(docs, "range_no")

    def compute_splitters(df: DataFrame) -> _Splitters:
        with Scratch(df.sparkSession) as scratch:
            keys_df = scratch.table(df.select(col(key_col).alias("key"), "size"))
            return _find_splitters(keys_df, shards, tolerance, range_bytes)

    keyed_df = docs.withColumns({"size": size, key_col: _sort_key(group_by)})
    splitters = compute_splitters(keyed_df)
    if splitters.tied_keys:
        keyed_df = _salt_tied_keys(keyed_df, key_col, splitters.tied_keys)
        splitters = compute_splitters(keyed_df)

    row_offsets = int_array_literal(splitters.rows_before)
    shard = floor(col(range_col) / splitters.ranges_per_shard).cast("int")
    first_slot = (
        row_offsets[col(range_col)] - row_offsets[shard * splitters.ranges_per_shard]
    )
    index_in_range = (
        row_number().over(
            Window.partitionBy(range_col).orderBy(key_col, "doc_id", "size")
        )
        - 1
    )
    return (
        keyed_df.withColumn(range_col, count_at_most(splitters.keys, col(key_col)))
        .repartitionById(len(splitters.rows_before), range_col)
        .withColumns({"shard": shard, "slot": first_slot + index_in_range})
        .drop(key_col, range_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory, one Parquet file per key range."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _sort_key(group_by: str) -> Column:
    group = shiftrightunsigned(xxhash64(group_by), 64 - _GROUP_BITS)
    return _composite_key(group, col("doc_id"))


def _composite_key(group: Column, member: Column) -> Column:
    return shiftleft(group, _MEMBER_BITS) + pmod(
        xxhash64(member), lit(1 << _MEMBER_BITS)
    )


def _salt_tied_keys(
    keyed_df: DataFrame, key_col: str, tied_keys: set[int]
) -> DataFrame:
    """Salt the tied keys to spread their rows across their group's key space.

    Duplicates differ only by row position, which is nondeterministic, so the salted rows are
    materialized to ensure that a retry sees the same keys.
    """
    is_tied = col(key_col).isin(tied_keys)
    salted_key = _composite_key(
        shiftright(key_col, _MEMBER_BITS), monotonically_increasing_id()
    )
    salted_df = materialize(keyed_df.filter(is_tied).withColumn(key_col, salted_key))
    return keyed_df.filter(~is_tied).union(salted_df)


def _find_splitters(
    keys_df: DataFrame, shards: int, tolerance: float, range_bytes: int
) -> _Splitters:
    """Refine probes until every target has a splitter within tolerance or is in an unsplittable bin."""
    bins = _compute_histogram(keys_df, [])
    if not bins:
        return _Splitters([], [0], 1, set())
    total_bytes = bins[0].n_bytes
    ranges_per_shard = ceil(total_bytes / shards / range_bytes)
    n_ranges = shards * ranges_per_shard
    oversized_groups = set()

    def should_keep_whole(hist_bin: _HistogramBin) -> bool:
        """Return whether the bin is a single group that fits in one range.

        A group is always seen whole before it is split, so oversized groups are recorded in time.
        """
        group = hist_bin.least_key >> _MEMBER_BITS
        if group != hist_bin.greatest_key >> _MEMBER_BITS:
            return False
        if hist_bin.n_bytes > total_bytes / n_ranges:
            oversized_groups.add(group)
        return group not in oversized_groups

    while True:
        byte_offsets = [0, *accumulate(hist_bin.n_bytes for hist_bin in bins)]
        start_keys = [*(hist_bin.least_key for hist_bin in bins), _KEY_UPPER_BOUND]
        nearest_edges, probes, tied_keys, unmet_targets = [], set(), set(), Counter()
        for boundary in range(1, n_ranges):
            target = total_bytes * boundary // n_ranges
            max_error = (
                _INNER_TOLERANCE / n_ranges
                if boundary % ranges_per_shard
                else tolerance / shards
            )
            index = bisect_right(byte_offsets, target) - 1
            undershoot = target - byte_offsets[index]
            overshoot = byte_offsets[index + 1] - target
            nearest_edges.append(index if undershoot <= overshoot else index + 1)
            probes.update(start_keys[index : index + 2])
            if min(
                undershoot, overshoot
            ) <= max_error * total_bytes or should_keep_whole(bins[index]):
                continue
            if bins[index].least_key < bins[index].greatest_key:
                unmet_targets[bins[index]] += 1
            elif bins[index].n_rows > 1:
                tied_keys.add(bins[index].least_key)
        if not unmet_targets:
            row_offsets = [0, *accumulate(hist_bin.n_rows for hist_bin in bins)]
            range_offsets = [0, *(row_offsets[index] for index in nearest_edges)]
            splitter_keys = [start_keys[index] for index in nearest_edges]
            return _Splitters(splitter_keys, range_offsets, ranges_per_shard, tied_keys)
        for hist_bin, n_targets in unmet_targets.items():
            probes.update(_probes_within_bin(hist_bin, n_targets * _PROBES_PER_TARGET))
        bins = _compute_histogram(keys_df, sorted(probes))


def _compute_histogram(keys_df: DataFrame, probes: list[int]) -> list[_HistogramBin]:
    """Return the non-empty bins in key order. There are at most ``len(probes) + 1``."""
    bins_df = keys_df.groupBy(count_at_most(probes, col("key")).alias("cell")).agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size")
    )
    return sorted(_HistogramBin(*row[1:]) for row in bins_df.collect())


def _probes_within_bin(hist_bin: _HistogramBin, count: int) -> set[int]:
    """Return evenly spaced keys that split a bin between its groups, or within its only group."""
    is_single_group = (
        hist_bin.least_key >> _MEMBER_BITS == hist_bin.greatest_key >> _MEMBER_BITS
    )
    shift = 0 if is_single_group else _MEMBER_BITS
    low = hist_bin.least_key >> shift
    high = hist_bin.greatest_key >> shift
    return {(high - (high - low) * step // count) << shift for step in range(count)}
