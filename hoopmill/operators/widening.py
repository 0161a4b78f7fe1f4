"""Losslessly pivot the arbitrary keys of a ``stats`` map into columns, and unpivot them again.

Spark column names are case-insensitive, and query planning slows down with thousands of columns.
Keys that collide with an existing name therefore get a suffix, and statistics without a column stay
in the ``other_stats`` overflow map. No key can fail a job or cause a row to be dropped.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_distinct,
    create_map,
    desc,
    explode,
    explode_outer,
    length,
    map_concat,
    map_filter,
    map_from_arrays,
    map_keys,
    size,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from hoopmill.functions.batches import build_map_array, flatten_map_entries
from hoopmill.functions.columns import OVERFLOW_COLUMN, quoted, string_array_literal
from hoopmill.functions.metrics import PLAYER_PREFIX, TEAM_PREFIX

MAX_STATISTICS = 2_000
LONGEST_COLUMN_NAME = 200

_KEY_METADATA = "statistic"
_MOST_BATCHED_KEYS = 256
# Reserved box score and model pipeline columns that share a prefix with the statistics.
_NO_STATISTICS = ("season", "shirt", "split", "stats")


def discover_statistics(
    df: DataFrame,
    keys: Column,
    known_keys: Collection[str] = (),
    limit: int = MAX_STATISTICS,
) -> list[str]:
    """Return new ``keys`` to pivot into columns, up to ``limit`` including ``known_keys``.

    The most frequent keys come first. Rows with more keys than any table can have columns are
    ignored so that they cannot exhaust the limit. Keys too long for a column name are skipped.
    """
    if len(known_keys) >= limit:
        return []
    new_keys = array_except("keys", string_array_literal(known_keys))
    candidate_keys = when(size("keys") <= max(limit, MAX_STATISTICS), new_keys)
    key_counts_df = (
        df.select(keys.alias("keys"))
        .select(explode(candidate_keys).alias("key"))
        .filter(length("key") <= LONGEST_COLUMN_NAME)
        .groupBy("key")
        .count()
        .orderBy(desc("count"), "key")
    )
    return [row.key for row in key_counts_df.take(limit - len(known_keys))]


def assign_column_names(
    keys: Iterable[str],
    existing: Mapping[str, str] | None = None,
    reserved: Iterable[str] = (),
) -> dict[str, str]:
    """Map keys to column names, keeping ``existing`` mappings and adding a suffix on collision."""
    columns = dict(existing or {})
    used_names = set(
        map(
            _fold_case, [*columns.values(), *reserved, *_NO_STATISTICS, OVERFLOW_COLUMN]
        )
    )
    for key in keys:
        if key not in columns:
            candidates = chain(
                [key, f"{key}_stat"], (f"{key}_stat{number}" for number in count(2))
            )
            columns[key] = next(
                name for name in candidates if _fold_case(name) not in used_names
            )
            used_names.add(_fold_case(columns[key]))
    return columns


def pivot_statistics(
    df: DataFrame, statistics: Sequence[str] | Mapping[str, str] | None = None
) -> DataFrame:
    """Replace ``stats`` with one double column per statistic, null where a row has no value.

    ``statistics`` lists the keys to pivot, or maps them to column names. If omitted, the keys are
    discovered from the data. Remaining values go to ``other_stats``, which is null when empty.
    """
    base_cols = [name for name in df.columns if name != "stats"]
    if statistics is None:
        statistics = discover_statistics(df, map_keys("stats"))
    if not isinstance(statistics, Mapping):
        statistics = assign_column_names(statistics, reserved=base_cols)
    keys = sorted(statistics, key=lambda key: (not key.startswith(TEAM_PREFIX), key))
    split_stats = (
        _split_stats_in_batches
        if 0 < len(keys) <= _MOST_BATCHED_KEYS
        else _split_stats_by_row
    )
    stat_cols = [
        _alias_with_key_metadata(col("_values")[i], key, statistics[key])
        for i, key in enumerate(keys)
    ]
    overflow = when(size(OVERFLOW_COLUMN) > 0, col(OVERFLOW_COLUMN)).alias(
        OVERFLOW_COLUMN
    )
    return df.withColumns(split_stats(keys)).select(*base_cols, overflow, *stat_cols)


def unpivot_statistics(wide_df: DataFrame) -> DataFrame:
    """Reverse ``pivot_statistics``, collecting values into ``stats`` under their original keys."""
    columns = get_statistic_columns(wide_df.schema)
    values = array(*map(quoted, columns.values())).cast("array<double>")
    stats = map_filter(
        map_from_arrays(string_array_literal(columns), values),
        lambda key, value: value.isNotNull(),
    )
    if OVERFLOW_COLUMN in wide_df.columns:
        stats = map_concat(stats, coalesce(OVERFLOW_COLUMN, create_map()))
    unpivoted_cols = {*columns.values(), OVERFLOW_COLUMN}
    return wide_df.select(
        *(name for name in wide_df.columns if name not in unpivoted_cols),
        stats.alias("stats"),
    )


def get_statistic_columns(schema: StructType) -> dict[str, str]:
    """Map each statistic key to its column in a wide schema.

    Columns not created by ``pivot_statistics`` have no key metadata, so their name is the key.
    """
    return {
        field.metadata.get(_KEY_METADATA, field.name): field.name
        for field in schema
        if _KEY_METADATA in field.metadata
        or (
            field.dataType == DoubleType()
            and field.name.startswith((PLAYER_PREFIX, TEAM_PREFIX))
        )
    }


def restore_statistic_metadata(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Reattach key metadata after a round trip through a format that drops column metadata."""
    keys = {name: key for key, name in columns.items()}
    return df.select(
        *(
            _alias_with_key_metadata(quoted(c), keys[c], c) if c in keys else quoted(c)
            for c in df.columns
        )
    )


def with_lower_case_keys(
    df: DataFrame, preferred_keys: Sequence[str] = ()
) -> DataFrame:
    """Lowercase the keys of ``stats`` to match the archive and the saved models.

    If keys collide within a row, a spelling in ``preferred_keys`` gets the lowercase name, or else
    the first by code point. The others keep their original case and get the suffix ``_OtherCase``.

    Rows share most of their keys, so each distinct key is lowercased and ranked once per batch.
    """

    @arrow_udf("map<string, double>")
    def lower_keys(stats: pa.Array) -> pa.Array:
        row_idx, keys, values = flatten_map_entries(stats)
        unique_keys = keys.unique().to_pylist()
        unique_keys.sort(key=lambda key: (key.lower(), key not in preferred_keys, key))
        lower_names = pa.array([key.lower() for key in unique_keys], pa.string())
        fallback_names = pa.array(
            [f"{key}_OtherCase" for key in unique_keys], pa.string()
        )
        rank = pc.index_in(keys, pa.array(unique_keys, keys.type)).to_numpy()
        order = np.argsort(row_idx * len(unique_keys) + rank, kind="stable")
        name_idx = lower_names.dictionary_encode().indices.to_numpy()[rank[order]]
        is_collision = np.diff(row_idx * len(unique_keys) + name_idx, prepend=-1) == 0
        resolved_keys = pa.concat_arrays([lower_names, fallback_names]).take(
            rank[order] + len(lower_names) * is_collision
        )
        return build_map_array(
            row_idx, resolved_keys, values.take(order), np.asarray(stats.is_null())
        )

    return df.withColumn("stats", lower_keys("stats"))


def statistic_coverage(wide_df: DataFrame) -> DataFrame:
    """Compute value counts, missing counts and range for each populated statistic by row kind."""
    row_counts_df = wide_df.groupBy("row_kind").agg(F.count("*").alias("n_rows"))
    return (
        unpivot_statistics(wide_df)
        .select(
            "match_id",
            "season",
            "row_kind",
            explode_outer("stats").alias("stat", "value"),
        )
        .groupBy("stat", "row_kind")
        .agg(
            F.count("value").alias("n_values"),
            count_distinct("match_id").alias("n_matches"),
            F.min("season").alias("first_season"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(col("n_values") > 0)
        .join(broadcast(row_counts_df), "row_kind")
        .select(
            *("stat", "row_kind", "n_values"),
            (col("n_rows") - col("n_values")).alias("n_missing"),
            *("n_matches", "first_season", "min_value", "max_value"),
        )
    )


def _split_stats_in_batches(keys: list[str]) -> dict[str, Column]:
    """Split ``stats`` into a value array for ``keys`` and an overflow map.

    Runs on Arrow batches, with one hash lookup per map entry.
    """

    @arrow_udf("struct<listed: array<double>, others: map<string, double>>")
    def split_stats(stats: pa.Array) -> pa.Array:
        row_idx, entry_keys, values = flatten_map_entries(stats)
        col_idx = (
            pc.index_in(entry_keys, pa.array(keys, entry_keys.type))
            .fill_null(-1)
            .to_numpy()
        )
        source_idx = np.full(len(stats) * len(keys), -1)
        matched_idx = np.flatnonzero(col_idx >= 0)
        source_idx[row_idx[matched_idx] * len(keys) + col_idx[matched_idx]] = (
            matched_idx
        )
        flat_values = values.take(pa.array(source_idx, mask=source_idx < 0))
        value_lists = pa.ListArray.from_arrays(
            np.arange(len(stats) + 1) * len(keys), flat_values
        )
        overflow_idx = np.flatnonzero((col_idx < 0) & np.asarray(values.is_valid()))
        overflow = build_map_array(
            row_idx[overflow_idx],
            entry_keys.take(overflow_idx),
            values.take(overflow_idx),
            np.zeros(len(stats), bool),
        )
        return pa.StructArray.from_arrays([value_lists, overflow], ["listed", "others"])

    parts = split_stats("stats")
    return {"_values": parts["listed"], OVERFLOW_COLUMN: parts["others"]}


def _split_stats_by_row(keys: list[str]) -> dict[str, Column]:
    """Split ``stats`` row by row when there are too many keys for ``_split_stats_in_batches``."""
    key_array = string_array_literal(keys)

    def is_overflow(key: Column, value: Column) -> Column:
        return value.isNotNull() & ~array_contains(key_array, key)

    # A single transform is several times faster than generating a lookup for each column.
    values = transform(key_array, lambda key: col("stats")[key])
    return {"_values": values, OVERFLOW_COLUMN: map_filter("stats", is_overflow)}


def _alias_with_key_metadata(value: Column, key: str, column_name: str) -> Column:
    return value.alias(column_name, metadata={_KEY_METADATA: key})


def _fold_case(name: str) -> str:
    """Normalize case so that names Java considers equal ignoring case also compare equal here."""
    return name.replace("İ", "i").upper().lower()
