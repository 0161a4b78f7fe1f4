"""Tests that queries match their reference SQL on the sample tables plus edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hoopmill.plans.catalog import get_named_queries, get_reference_sql
from hoopmill.sources.tables import table_path
from tests.comparison import assert_same_rows, run_sql
from tests.odd_rows import EDGE_CASE_ROWS

QUERIES = get_named_queries()
ORDERED_WITHIN_GROUPS = [
    "match_revision_diff",
    "player_rolling_form",
    "match_post_mortem",
    "feature_profile",
    "drift_episodes",
    "production_run_for_request",
]


@pytest.fixture(scope="module")
def odd_dir(data_dir, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(table_path(data_dir, name))
        combined = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        permuted_indices = [
            i for start in range(3) for i in range(start, len(combined), 3)
        ]
        pq.write_table(combined.take(permuted_indices), table_path(tables_dir, name))
    return tables_dir


def check(spark, query_name, tables_dir):
    expected = run_sql(get_reference_sql(QUERIES[query_name]), tables_dir)
    assert len(expected) > 0
    assert_same_rows(QUERIES[query_name](spark, tables_dir), expected)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, odd_dir, name):
    check(spark, name, odd_dir)


@pytest.mark.parametrize("name", ORDERED_WITHIN_GROUPS)
def test_splitting_large_window_partitions_preserves_results(
    spark, odd_dir, tiny_windows, name
):
    check(spark, name, odd_dir)
