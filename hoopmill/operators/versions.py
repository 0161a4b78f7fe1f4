"""Match version history, and point-in-time totals as of the start of each run.

A version is valid from its file's arrival until the match's next accepted file arrives. To avoid a
range join between runs and versions, each version emits a positive delta at ``valid_from`` and a
negative one at ``valid_to``, and each run reads the running totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    create_map,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from hoopmill.functions.columns import null_to_zero
from hoopmill.functions.metrics import is_rated
from hoopmill.operators.sequences import (
    last_before,
    with_running_aggregates,
    sum_before,
)
from hoopmill.runtime import materialize

# Sum impacts as decimals so that retracting a version leaves no floating-point error.
_EXACT_DECIMAL_TYPE = "decimal(38, 14)"
_MAX_EXACT_VALUE = 1e12


def version_totals(box_scores: DataFrame) -> DataFrame:
    """Return the match, ``valid_from``, rated row count and total impact of each ``file_id``."""
    impact = when(is_rated(box_scores), col("player_impact"))
    return box_scores.groupBy(
        "match_id", "file_id", col("arrived_at").alias("valid_from")
    ).agg(
        count(impact).alias("n_rated"),
        null_to_zero(F.sum(impact)).alias("total_impact"),
    )


def with_valid_to(versions_df: DataFrame) -> DataFrame:
    """Add ``valid_to``: the start of the match's next version, or null for the latest version.

    Ties on arrival time go to the highest ``file_id``; the other tied versions are never valid.
    """
    desc_sort_keys = {
        "_age": lit("1970-01-01").cast("timestamp_ntz") - col("valid_from"),
        "_seniority": bitwise_not("file_id"),
    }
    keyed_df = versions_df.withColumns(desc_sort_keys)
    next_start = last_before(col("valid_from"))
    return with_running_aggregates(
        keyed_df, ["match_id"], list(desc_sort_keys), valid_to=next_start
    ).drop(*desc_sort_keys)


def is_valid_at(timestamp: Column) -> Column:
    """Check whether a version is its match's current version at ``timestamp``."""
    valid_to = col("valid_to")
    return (col("valid_from") <= timestamp) & (
        valid_to.isNull() | (timestamp < valid_to)
    )


def build_run_lineage(versions_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each run's data totals at its start, with counts of new and redelivered matches since
    the experiment's previous run, or since the beginning if there is none."""
    snapshots_df = materialize(_totals_at_start(versions_df, runs_df))
    previous_run = last_before(struct("run_id", "n_matches", "n_replaced"))
    lagged_df = with_running_aggregates(
        snapshots_df, ["experiment"], ["start_time", "run_id"], previous=previous_run
    )
    return lagged_df.select(
        "run_id",
        col("previous.run_id").alias("previous_run_id"),
        "n_matches",
        "n_rated",
        try_divide("total_impact", "n_rated").alias("impact_avg"),
        (col("n_matches") - null_to_zero("previous.n_matches")).alias("n_new"),
        (col("n_replaced") - null_to_zero("previous.n_replaced")).alias(
            "n_redelivered"
        ),
    )


def _totals_at_start(versions_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each run with the totals of the versions that were valid at its start time.

    Impacts too large for the decimal type are summed separately, and that sum is included only
    while at least one such version is valid.
    """
    sign = col("sign")
    impact = col("total_impact")
    fits_decimal = F.abs(impact) < _MAX_EXACT_VALUE
    deltas = {
        "n_matches": sign,
        "n_replaced": (sign < 0).cast("int"),
        "n_rated": sign * col("n_rated"),
        "exact_impact": when(fits_decimal, sign * impact).cast(_EXACT_DECIMAL_TYPE),
        "n_huge": when(~fits_decimal, sign),
        "huge_impact": when(~fits_decimal, sign * impact),
    }
    time_by_sign = create_map(lit(1), "valid_from", lit(-1), "valid_to")
    changes_df = (
        versions_df.select("*", explode(time_by_sign).alias("sign", "start_time"))
        .filter(col("start_time").isNotNull())
        .groupBy("start_time")
        .agg(*(F.sum(delta).alias(name) for name, delta in deltas.items()))
    )
    events_df = runs_df.select("run_id", "experiment", "start_time").unionByName(
        changes_df, True
    )
    timeline_df = materialize(events_df.withColumn("timeline", lit(0)))
    # Change rows have a null run_id, so they sort before runs with the same timestamp.
    running_sums = {name: sum_before(col(name)) for name in deltas}
    totals_df = with_running_aggregates(
        timeline_df, ["timeline"], ["start_time", "run_id"], **running_sums
    )
    overflow_impact = when(col("n_huge") > 0, col("huge_impact"))
    return totals_df.filter(col("run_id").isNotNull()).select(
        *("run_id", "experiment", "start_time"),
        *(
            null_to_zero(name).alias(name)
            for name in ("n_matches", "n_replaced", "n_rated")
        ),
        (
            null_to_zero("exact_impact").cast("double") + null_to_zero(overflow_impact)
        ).alias("total_impact"),
    )
