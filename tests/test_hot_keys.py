"""Operators return exact results and keep task sizes bounded under key skew."""

import random
from itertools import groupby
from statistics import mean

import pytest
from pyspark.sql.functions import bool_and, col, count, least, lit, spark_partition_id

from hoopmill.operators import sequences
from hoopmill.operators.joins import look_up
from hoopmill.operators.players import top_impact_players
from hoopmill.runtime import create_small_df
from tests.comparison import assert_same_rows


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "limit, most_slices", [("12", 16_384), ("100000", 16_384), ("24", 16)]
)
def test_window_aggregates_match_python_reference(
    spark, set_conf, monkeypatch, limit, most_slices
):
    monkeypatch.setattr(sequences, "_MAX_SLICES", most_slices)
    set_conf(sequences.GROUP_ROWS_SETTING, limit)
    rng = random.Random(3)
    rows = [
        {
            "key": rng.choice(["hot", None, str(rng.randrange(40))]),
            "time": rng.randrange(3),
            "id": row_id,
            "value": rng.choice([None, None, rng.randrange(-50, 50)]),
        }
        for row_id in range(600)
    ]
    expected = []
    sorted_rows = sorted(
        rows, key=lambda row: (str(row["key"]), row["time"], row["id"])
    )
    for _, group in groupby(sorted_rows, lambda row: row["key"]):
        preceding = []
        for row in group:
            non_null = [value for value in preceding if value is not None]
            recent = [float(value) for value in preceding[-5:] if value is not None]
            aggregates = {
                "count": len(preceding),
                "total": sum(non_null) if non_null else None,
                "best": max(non_null, default=None),
                "last": non_null[-1] if non_null else None,
                "recent": mean(recent) if recent else None,
            }
            expected.append(row | aggregates)
            preceding.append(row["value"])

    value = col("value")
    result_df = sequences.with_running_aggregates(
        create_small_df(spark, rows, "key string, time int, id int, value int"),
        ["key"],
        ["time", "id"],
        count=sequences.count_before(),
        total=sequences.sum_before(value),
        best=sequences.max_before(value),
        last=sequences.last_before(value),
    ).fillna({"count": 0})
    result_df = sequences.with_trailing_mean(
        result_df, ["key"], "count", "value", 5, "recent"
    )
    assert_same_rows(result_df, expected)


def test_hot_key_is_split_across_partitions_despite_tied_timestamps(spark, set_conf):
    set_conf(sequences.GROUP_ROWS_SETTING, "400")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(20_000).withColumns({"key": lit("hot"), "time": lit(0)})
    numbered_df = sequences.with_row_number(df, ["key"], ["time", "id"], "place")
    partition_stats_df = numbered_df.groupBy(spark_partition_id()).agg(
        count("*").alias("size"),
        bool_and(col("place") == col("id") + 1).alias("is_right"),
    )
    assert all(
        row.is_right and row.size < 5_000 for row in partition_stats_df.collect()
    )


def test_lookup_against_aggregated_table_uses_aqe_skew_join(spark, set_conf, capsys):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = spark.range(0, 20_000, 1, 8).withColumn("key", least("id", lit(500)))
    lookup_df = spark.range(600).groupBy((col("id") + 1).alias("key")).count()
    assert "skew=true" in get_final_plan(look_up(skewed_df, lookup_df, ["key"]), capsys)


def test_ranking_pushes_down_filters_and_limits_before_shuffle(
    archive, set_conf, capsys
):
    set_conf("spark.sql.maxMetadataStringLength", "5000")
    plan = get_final_plan(top_impact_players(archive), capsys)
    assert "IsNotNull(spoints)" in plan and "ssteals" not in plan
    assert "row_number(), 5, Partial" in plan
    assert "Python" not in plan
