"""Skew-tolerant running totals, lag values and trailing means within groups.

A window function sorts each group in a single task, which fails when one player, club or
experiment dominates a table. These operators compute the same results over bounded slices.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    get,
    last,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from hoopmill.functions.columns import null_to_zero
from hoopmill.operators.joins import look_up
from hoopmill.runtime import materialize

GROUP_ROWS_SETTING = "spark.hoopmill.maxWindowRows"
_DEFAULT_GROUP_ROWS = 50_000
_SLICES_PER_LIMIT = 4
_MAX_SLICES = 16_384
_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows. The result is null if they have no non-null value."""

    value: Column
    running: Callable[[str], Column]
    of_slice: Callable[[str, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows."""
    return RunningAggregate(value, F.sum, lambda name, sort_key: F.sum(name))


def count_before() -> RunningAggregate:
    """Count the preceding rows."""
    return sum_before(lit(1))


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum ``value`` over the preceding rows."""
    return RunningAggregate(value, F.max, lambda name, sort_key: F.max(name))


def last_before(value: Column) -> RunningAggregate:
    """Take the last preceding non-null value. Wrap it in a struct to get the previous row's."""
    return RunningAggregate(
        value,
        lambda name: last(name, ignorenulls=True),
        lambda name, sort_key: max_by(name, when(col(name).isNotNull(), sort_key)),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_rows: float = math.inf,
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows of each row's group.

    ``order_by`` must be unique within a group. Group sizes are computed first. If any group is too
    large for one task, groups are split into consecutive slices, each starting with a carry-over
    row that aggregates the preceding slices. Slices that are still too large after one pass are
    split recursively. For wide rows, use ``max_rows`` to lower the session's row limit.
    """
    values_df = df.withColumns({name: agg.value for name, agg in aggregates.items()})
    target_rows = max(1, min(_get_max_group_rows(df), max_rows) / _SLICES_PER_LIMIT)
    max_group_size = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if max_group_size <= target_rows * _SLICES_PER_LIMIT:
        return _apply_running_window(values_df, keys, order_by, aggregates)

    slice_col, is_split_col, is_row_col = (
        f"_{name}_{len(keys)}" for name in ("slice", "is_cut", "is_row")
    )
    sort_key = struct(*order_by)
    slice_rows = max(target_rows, max_group_size / _MAX_SLICES)
    sliced_df = _assign_slices(
        values_df, keys, sort_key, slice_rows, slice_col, is_split_col
    )
    slice_aggs_df = (
        sliced_df.filter(col(is_split_col))
        .groupBy(*keys, slice_col)
        .agg(
            *(
                agg.of_slice(name, sort_key).alias(name)
                for name, agg in aggregates.items()
            )
        )
    )
    carry_df = _apply_running_window(
        slice_aggs_df, keys, [slice_col], aggregates
    ).withColumn(is_row_col, lit(False))
    combined_df = sliced_df.withColumn(is_row_col, lit(True)).unionByName(
        carry_df, allowMissingColumns=True
    )
    slice_keys = [*keys, slice_col]
    slice_order = [is_row_col, *order_by]
    if slice_rows > target_rows:
        column_aggs = {
            name: replace(agg, value=col(name)) for name, agg in aggregates.items()
        }
        result_df = with_running_aggregates(
            materialize(combined_df), slice_keys, slice_order, max_rows, **column_aggs
        )
    else:
        result_df = _apply_running_window(
            combined_df, slice_keys, slice_order, aggregates
        )
    return result_df.filter(col(is_row_col)).drop(slice_col, is_split_col, is_row_col)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted_df = with_running_aggregates(df, keys, order_by, **{name: count_before()})
    return counted_df.withColumn(name, (null_to_zero(name) + 1).cast("int"))


def with_lower_count(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the number of rows in the same group with a strictly lower ``value``."""
    counts_df = df.groupBy(*keys, value).count()
    cumulative_df = with_running_aggregates(
        counts_df, keys, [value], **{name: sum_before(col("count"))}
    )
    return look_up(
        df,
        cumulative_df.select(*keys, value, null_to_zero(name).alias(name)),
        [*keys, value],
    )


def with_trailing_mean(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: str,
    length: int,
    name: str,
) -> DataFrame:
    """Add the mean ``value`` of up to ``length`` preceding rows, ordered by ``position_col``.

    Positions must have no gaps. Rows are partitioned into blocks by position, and the last rows
    of each block are replicated into the next so that its window frames are complete.
    """
    block_rows = max(length, _get_max_group_rows(df) // _SLICES_PER_LIMIT)
    own_block = floor(col(position_col) / block_rows)
    last_block = floor((col(position_col) + length) / block_rows)
    window = (
        Window.partitionBy(*keys, _SLICE).orderBy(position_col).rowsBetween(-length, -1)
    )
    return (
        df.withColumn(_SLICE, explode(sequence(own_block, last_block)))
        .withColumn(name, avg(value).over(window))
        .filter(col(_SLICE) == own_block)
        .drop(_SLICE)
    )


def _apply_running_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: agg.running(name).over(window) for name, agg in aggregates.items()}
    )


def _get_max_group_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(_DEFAULT_GROUP_ROWS)))


def _assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    slice_rows: float,
    slice_col: str,
    is_split_col: str,
) -> DataFrame:
    """Range-partition each group into numbered slices, and flag the rows of groups that are split.

    Boundaries are sampled at random. Any boundaries give exact results as long as they are stable,
    so they are materialized. They are broadcast if small enough, and otherwise joined normally.
    """
    boundaries_df = materialize(
        df.select(*keys, sort_key.alias("_border"))
        .sample(1 / slice_rows, seed=0)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_border")).alias("_borders"))
    )
    can_broadcast = (
        boundaries_df.agg(F.sum(size("_borders"))).first()[0] or 0
    ) < 2 * _MAX_SLICES
    sliced_df = look_up(
        df, broadcast(boundaries_df) if can_broadcast else boundaries_df, keys
    )
    sliced_df = sliced_df.withColumns(
        {is_split_col: col("_borders").isNotNull(), slice_col: lit(0)}
    )
    # Binary search, unrolled to stay within codegen and avoid copying the boundary array.
    # Never filter on its result: Spark would inline each step three times into the next one.
    for bit in reversed(range(_MAX_SLICES.bit_length())):
        candidate = col(slice_col) + 2**bit
        is_past_boundary = get("_borders", candidate - 1) <= sort_key
        sliced_df = sliced_df.withColumn(
            slice_col, when(is_past_boundary, candidate).otherwise(col(slice_col))
        )
    return sliced_df.drop("_borders")
