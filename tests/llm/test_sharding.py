"""Tests for histogram-sort sharding: balance, contiguous slots, skewed groups and edge cases."""

from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from hoopmill.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)


def shard_bytes(rows) -> Counter:
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


@pytest.mark.parametrize("range_bytes", [2**30, 9_000])
def test_shard_boundaries_are_within_tolerance_with_many_duplicates(spark, range_bytes):
    texts = [generate_text(seed, 1 + seed % 20) for seed in range(2000)] + [
        generate_text(0, 12)
    ] * 1000
    sharded_df = assign_shards(
        make_documents_df(spark, texts),
        7,
        group_by="text",
        tolerance=0.01,
        range_bytes=range_bytes,
    )
    rows = sharded_df.collect()
    sizes = shard_bytes(rows)
    target_bytes = sum(len(text.encode()) + 8 for text in texts) / 7
    assert sorted(row.doc_id for row in rows) == list(range(3000))
    for boundary in range(1, 8):
        cumulative_bytes = sum(sizes[shard] for shard in range(boundary))
        assert (
            abs(cumulative_bytes - boundary * target_bytes) <= 0.01 * target_bytes + 1
        )


def test_small_groups_stay_in_one_shard_regardless_of_input_partitioning(spark):
    docs_df = make_documents_df(
        spark, [generate_text(seed % 500, 5) for seed in range(1500)]
    )
    first, second = (
        sorted(assign_shards(df, 4, group_by="text", tolerance=0.02).collect())
        for df in (docs_df, docs_df.repartition(5))
    )
    assert first == second
    assert len({(row.text, row.shard) for row in first}) == 500


def test_shard_boundaries_match_full_sort_of_groups(spark):
    texts = [generate_text(seed % 150, 1 + seed % 150 % 40) for seed in range(500)]
    sharded_df = assign_shards(
        make_documents_df(spark, texts), 9, group_by="text", tolerance=0
    )
    rows = sharded_df.selectExpr(
        "*", "shiftrightunsigned(xxhash64(text), 24) AS group"
    ).collect()
    group_bytes = Counter()
    for row in rows:
        group_bytes[row.group] += row["size"]
    groups = sorted(group_bytes)
    offsets = [0, *accumulate(group_bytes[group] for group in groups)]
    targets = [offsets[-1] * boundary // 9 for boundary in range(1, 9)]
    split_points = [
        min(range(len(offsets)), key=lambda i: abs(offsets[i] - target))
        for target in targets
    ]
    expected = {
        (group, bisect_right(split_points, i)) for i, group in enumerate(groups)
    }
    assert {(row.group, row.shard) for row in rows} == expected


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        assign_shards(make_documents_df(spark, ["a", "b", "c"]), 2)
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_assigns_slots_to_all_edge_case_rows(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (None, "x"),
        (4, "long " * 200_000),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, edge_cases), "size", "SHARD", "sort_key", "range_no"
    )
    rows = assign_shards(docs_df, 3).collect()
    assert sorted(row["size"] for row in rows) == [8, 8, 9, 10, 10, 1_000_008]
    assert set(shard_bytes(rows)) <= {0, 1, 2}
    assert all(row.sort_key == row.range_no == ["mine"] for row in rows)
    assert assign_shards(docs_df.limit(0), 3).count() == 0


def test_written_shards_contain_all_texts(spark, tmp_path):
    texts = [generate_text(seed, 6) for seed in range(50)]
    write_shards(
        assign_shards(make_documents_df(spark, texts), 4), str(tmp_path / "shards")
    )
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(row.text for row in written_rows) == sorted(texts)
    assert set(shard_bytes(written_rows)) == {0, 1, 2, 3}


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_spread_across_shards(spark, doc_id):
    rows = [(i, f"text {i:04d}") for i in range(1200)]
    rows += [(doc_id, "same text")] * 600
    sharded_pdf = assign_shards(
        make_documents_df(spark, rows), 12, group_by="text"
    ).toPandas()
    assert (
        len(sharded_pdf) == 1800 and (sharded_pdf["text"] == "same text").sum() == 600
    )
    for _, slots in sharded_pdf.groupby("shard")["slot"]:
        assert abs(len(slots) - 150) <= 2 and sorted(slots) == list(range(len(slots)))
