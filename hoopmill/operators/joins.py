"""Join helpers for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

_MOST_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_ENTRY = 64
_SIEVE_WORDS = 2**18


def look_up(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on ``keys`` using null-safe equality.

    Adaptive query execution splits a skewed partition only when both sides come directly from a
    shuffle. A table just grouped by the same keys would reuse its partitioning, leaving the hot
    key in a single task. Null-safe keys hash differently, which forces both sides to shuffle.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` on a string ``key``. ``keys_df`` should be stored or cached.

    The key range is pushed down to the scan, which skips the row groups outside it. The keys
    are broadcast if their measured size allows, to avoid shuffling ``df``.
    """
    keys = keys_df.select(key).dropna().distinct()
    total_size = F.sum(octet_length(key) + _BYTES_PER_ENTRY)
    min_key, max_key, n_bytes = keys.agg(F.min(key), F.max(key), total_size).first()
    if (n_bytes or 0) <= _MOST_BROADCAST_BYTES:
        keys = broadcast(keys)
    in_range = df.filter(col(key).between(lit(min_key), lit(max_key)))
    return in_range.join(keys, key, "left_semi")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may be in ``keys_df`` and rows whose keys definitely aren't.

    Neither output is shuffled. Each key in ``keys_df`` sets one bit in a broadcast Bloom filter of
    bounded size, so more keys only raise the false positive rate. The keys must have the same
    types on both sides. Null keys compare equal.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, lit(64)).cast("int")
    )
    bloom_filter = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_bit_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(bloom_filter, is_bit_set, "left_semi"), df.join(
        bloom_filter, is_bit_set, "left_anti"
    )
