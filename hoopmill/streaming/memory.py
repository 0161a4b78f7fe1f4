"""Stateful operators that give a micro-batch its related earlier rows from Spark's state store.

Looking those rows up in the stored table would scan more data as the table grows. State is read by
key, so the cost of a micro-batch depends only on the keys it affects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_set,
    concat,
    current_timestamp,
    explode,
    expr,
    inline,
    lit,
    pmod,
    struct,
    timestamp_diff,
    unix_millis,
    when,
)

from hoopmill.streaming.runner import deduplicate_stream, deduplicate_within_partitions

IS_NEW = "is_new"

# These define the state layout, so changing them is incompatible with existing checkpoints.
_SALT_BUCKETS = 16
_BRANCH_BITS = 3
_EPOCH_SECONDS_BITS = 39

_SALT_COLUMN = "_lane"


def salted_stream_join(df: DataFrame, events_df: DataFrame, key: str) -> DataFrame:
    """Inner-join two streams on ``key``, emitting each pair once both sides have arrived.

    State never expires, and null keys never match. Rows are salted to spread a key over several
    tasks, and events are replicated to every salt bucket. Requires append output mode.
    """
    salted_df = deduplicate_within_partitions(df).withColumn(
        _SALT_COLUMN, pmod(F.hash(*df.columns), lit(_SALT_BUCKETS))
    )
    replicated_df = events_df.withColumn(
        _SALT_COLUMN, explode(lit(list(range(_SALT_BUCKETS))))
    )
    return salted_df.join(replicated_df, [key, _SALT_COLUMN]).drop(_SALT_COLUMN)


def emit_updated_groups(df: DataFrame, updated_keys_df: DataFrame) -> DataFrame:
    """In each micro-batch, emit all rows of ``df`` seen so far for the keys in ``updated_keys_df``.

    ``updated_keys_df`` must have exactly one column. The output may contain duplicates and
    requires append output mode.
    """
    (key,) = updated_keys_df.columns
    events_df = updated_keys_df.withColumn(
        "_batch_time", unix_millis(current_timestamp())
    )
    return salted_stream_join(
        df, deduplicate_stream(events_df, events_df.columns), key
    ).select(*df.columns)


def with_adjacent_rows(
    df: DataFrame, key: str, time_col: str, tie_breaker: str
) -> DataFrame:
    """Return a micro-batch's rows, flagged ``is_new``, plus a small superset of their neighbours.

    Rows of a ``key`` are ordered by the ``timestamp_ntz`` column ``time_col``. The state is a tree
    of time spans with a fan-out of eight, where each span keeps only the first and last row of each
    child. The spans containing a row always include its previous and next row, however long the
    key's history is and however late the row arrives. Only one-second leaf spans keep all rows.
    """
    record = struct(time_col, tie_breaker, *df.drop(key, time_col, tie_breaker).columns)
    epoch_seconds = timestamp_diff(
        "SECOND", lit("0001-01-01").cast("timestamp_ntz"), time_col
    )
    levels = explode(lit(list(range(0, _EPOCH_SECONDS_BITS + 1, _BRANCH_BITS)))).alias(
        "bits"
    )
    branch = expr(f"pmod(shiftright(second, bits - {_BRANCH_BITS}), {2**_BRANCH_BITS})")
    spans_df = (
        df.select(key, record.alias("record"), epoch_seconds.alias("second"), levels)
        .withColumn("span", expr("shiftright(second, bits)"))
        .withColumn("branch", when(col("bits") > 0, branch))
    )

    def record_if(condition: Column) -> Column:
        return when(condition, col("record"))

    branch_records = [record_if(col("branch") == i) for i in range(2**_BRANCH_BITS)]
    boundary_records = array_distinct(
        array(*map(F.min, branch_records), *map(F.max, branch_records))
    )
    leaf_records = collect_set(record_if(col("bits") == 0))
    state_df = (
        spans_df.groupBy(key, "bits", "span")
        .agg(boundary_records.alias("ends"), leaf_records.alias("of_second"))
        .select(key, inline(concat(array_compact("ends"), "of_second")))
    )
    new_df = df.withColumn(IS_NEW, lit(True))
    return new_df.unionByName(state_df.withColumn(IS_NEW, lit(False)))
