"""Deduplicate lines across documents using line hashes and per-document keep bitmaps.

Lines are shuffled as 128-bit hashes, range-partitioned and sorted by hash, document and position,
so a single streaming pass finds each line's first occurrence and document count. The result is a
run-length encoded keep bitmap per document; the text itself is never sorted.

A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. Lines with an
empty key are always kept.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    flatten,
    lag,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    rank,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from hoopmill.llm.expressions import let
from hoopmill.llm.tables import unique_column_name
from hoopmill.runtime import Scratch, materialize, get_shuffle_partitions

_HASH_COLUMNS = ["hash_high", "hash_low"]
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_LINE_KEY = [*_DOCUMENT_KEY, "position"]


def dedup_lines(
    docs: DataFrame, *, min_documents: int = 1, keep_first: bool = True
) -> DataFrame:
    """Drop duplicate lines from ``text`` and add ``n_lines`` (before dedup) and ``n_dropped``.

    All lines whose key occurs in at least ``min_documents`` documents are dropped. With
    ``keep_first``, the occurrence with the lowest ``doc_id`` and position is kept.

    Every input row is returned. A null text counts as one empty line and stays null; a text whose
    lines are all dropped becomes empty. Rows with the same id and text count as one document and
    get the same result; rows with a duplicate or null id are distinguished by their text. Empty
    input gives an empty result. Existing ``n_lines`` and ``n_dropped`` columns are overwritten;
    other columns are preserved. Each text, however long, is split in a single task and sorted as
    one hash per line.
    """
    bitmaps = build_keep_bitmaps(
        docs, min_documents=min_documents, keep_first=keep_first
    )
    return apply_bitmaps(docs, bitmaps)


def build_keep_bitmaps(
    docs: DataFrame, *, min_documents: int = 1, keep_first: bool = True
) -> DataFrame:
    """Build a keep bitmap for each document that has at least one dropped line.

    Returns ``doc_id``, ``text_hash``, ``n_dropped`` and ``kept_runs``, which lists the runs of
    kept lines by their zero-based ``first`` and ``last`` positions.
    """
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.table(_hash_lines(docs))
        hot_keys = broadcast(scratch.table(_find_hot_keys(lines)))
        lines_with_stats = _add_occurrence_stats(
            lines.join(hot_keys, _HASH_COLUMNS, "left_anti")
        ).unionByName(
            lines.join(hot_keys, _HASH_COLUMNS)
            .withColumn("is_first", struct(*_LINE_KEY).eqNullSafe(col("first_place")))
            .drop("first_place")
        )
        dropped = lines_with_stats.filter(col("n_documents") >= min_documents)
        return materialize(
            _encode_kept_runs(
                dropped.filter(~col("is_first")) if keep_first else dropped
            )
        )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each text to the lines kept by ``build_keep_bitmaps``; see ``dedup_lines``."""
    bitmap_name = unique_column_name(docs, "bitmap")
    bitmap = col(bitmap_name)
    join_condition = col("doc_id").eqNullSafe(bitmap["doc_id"]) & (
        xxhash64("text") == bitmap["text_hash"]
    )
    positions = flatten(
        transform(bitmap["kept_runs"], lambda run: sequence(run["first"], run["last"]))
    )
    kept_lines = let(
        _split_lines(),
        lambda lines: transform(positions, lambda position: lines[position]),
    )
    output_columns = {
        "text": coalesce(
            when(bitmap.isNotNull(), array_join(kept_lines, "\n")), "text"
        ),
        "n_lines": size(_split_lines()).cast("bigint"),
        "n_dropped": coalesce(bitmap["n_dropped"], lit(0)),
    }
    bitmap_structs = bitmaps.select(struct(*bitmaps.columns).alias(bitmap_name))
    return (
        docs.join(bitmap_structs, join_condition, "left")
        .withColumns(output_columns)
        .drop(bitmap_name)
    )


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the document, position and key hash of every line with a non-empty key."""
    line = col("line")
    # For ASCII input, lower() is equivalent to translate() and much faster.
    lowercased = when(octet_length(line) == length(line), lower(line)).otherwise(
        translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        docs.select(
            "doc_id", xxhash64("text").alias("text_hash"), _split_lines().alias("lines")
        )
        .withColumn("n_lines", size("lines"))
        .select(
            *_DOCUMENT_KEY,
            "n_lines",
            posexplode_outer("lines").alias("position", "line"),
        )
        .filter(line.rlike(r"[^\x20\x09-\x0D]"))
        .select(
            *_LINE_KEY,
            "n_lines",
            btrim(lowercased, lit(string.whitespace)).alias("key"),
        )
        .withColumns(
            {"hash_high": xxhash64("key"), "hash_low": xxhash64(lit(1), "key")}
        )
        .drop("key")
    )


def _find_hot_keys(lines: DataFrame) -> DataFrame:
    """Find keys that would skew a range partition, with stats from partial aggregation, not a sort.

    Each hot key has more than half an average partition's lines, so there are fewer than twice as
    many hot keys as partitions.
    """
    skew_threshold = lines.count() / (2 * get_shuffle_partitions(lines.sparkSession))
    frequent_hashes = (
        lines.groupBy("hash_high").count().filter(col("count") > skew_threshold)
    )
    return (
        lines.join(broadcast(frequent_hashes), "hash_high", "left_semi")
        .groupBy(*_HASH_COLUMNS)
        .agg(
            count_distinct(struct(*_DOCUMENT_KEY)).alias("n_documents"),
            F.min(struct(*_LINE_KEY)).alias("first_place"),
        )
    )


def _add_occurrence_stats(lines: DataFrame) -> DataFrame:
    """Add ``is_first`` and ``n_documents``. The windows reuse the range partitioning and sort."""
    key_window = Window.partitionBy(*_HASH_COLUMNS)
    ordered_window = key_window.orderBy(*_LINE_KEY)
    document_key = struct(*_DOCUMENT_KEY)
    return (
        lines.repartitionByRange(
            get_shuffle_partitions(lines.sparkSession), *_HASH_COLUMNS
        )
        .sortWithinPartitions(*_HASH_COLUMNS, *_LINE_KEY)
        .withColumns(
            {
                "is_first": rank().over(ordered_window) == 1,
                "opens_document": ~document_key.eqNullSafe(
                    lag(document_key).over(ordered_window)
                ),
            }
        )
        .withColumn("n_documents", count_if("opens_document").over(key_window))
        .drop("opens_document")
    )


def _encode_kept_runs(dropped: DataFrame) -> DataFrame:
    """Run-length encode the kept lines that lie between the dropped positions."""
    gaps = zip_with(
        array_prepend("positions", -1),
        array_append("positions", col("n_lines")),
        lambda prev_pos, next_pos: struct(
            (prev_pos + 1).alias("first"), (next_pos - 1).alias("last")
        ),
    )
    return (
        dropped.groupBy(*_DOCUMENT_KEY, "n_lines")
        .agg(sort_array(collect_set("position")).alias("positions"))
        .select(
            *_DOCUMENT_KEY,
            size("positions").cast("bigint").alias("n_dropped"),
            F.filter(gaps, lambda run: run["first"] <= run["last"]).alias("kept_runs"),
        )
    )
