"""Helpers for reading corpus tables and joining them with small per-document results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from hoopmill.runtime import materialize
from hoopmill.sources.tables import table_path

# About 100 MB as a hash table, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 2_000_000


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def select_id_and_text(docs: DataFrame, *extra_columns) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns.

    Null text becomes an empty string, and invalid UTF-8 sequences are replaced.
    """
    text = make_valid_utf8(coalesce("text", lit("")))
    return docs.select(col("doc_id").cast("bigint"), text.alias("text"), *extra_columns)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width rows if it is small enough.

    Broadcasting avoids shuffling the document texts. Above ``MAX_BROADCAST_ROWS``, the join falls
    back to a shuffle.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def with_surrogate_ids(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, filling null ids with a surrogate hashed from the text.

    Surrogate ids start at 2^62, so a duplicate with a real id sorts before one without.
    """
    return docs.select(_id_or_surrogate().alias("doc_id"), "text")


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with a materialized table on id or surrogate id, preserving the schema."""
    key_name = unique_column_name(docs, "unwanted_id")
    excluded_ids = broadcast_if_small(excluded.select(col("doc_id").alias(key_name)))
    return docs.join(excluded_ids, _id_or_surrogate() == col(key_name), "left_anti")


def drop_duplicate_docs(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` on id and text, comparing only the rows whose id is repeated."""
    key_name = unique_column_name(docs, "repeated_id")
    id_counts = docs.groupBy(col("doc_id").alias(key_name)).count()
    repeated_ids = materialize(id_counts.filter(col("count") > 1).select(key_name))
    if repeated_ids.isEmpty():
        return docs
    ids = broadcast_if_small(repeated_ids)
    join_condition = col("doc_id").eqNullSafe(col(key_name))
    deduplicated = docs.join(ids, join_condition, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return docs.join(ids, join_condition, "left_anti").union(deduplicated)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _id_or_surrogate() -> Column:
    surrogate_id = shiftrightunsigned(xxhash64("text"), 2) + 2**62
    return coalesce(col("doc_id").cast("bigint"), surrogate_id)
