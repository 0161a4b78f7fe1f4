"""Deterministic train/test splits by key hash, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    lit,
    md5,
    struct,
    substring,
    when,
)

from hoopmill.operators.lines import LINE_KEY
from hoopmill.runtime import materialize

SEED = 42
TEST_PERCENT = 20
TRAIN = "train"
TEST = "test"

_DIGEST_LENGTH = 32
_DIGITS_PER_PASS = 3


def digest(keys: Sequence[str] = LINE_KEY, seed: int = SEED) -> Column:
    """Return the MD5 digest of the seed and the key columns, joined by ``|``."""
    return md5(
        concat_ws("|", lit(str(seed)), *(col(key).cast("string") for key in keys))
    )


def hash_bucket(
    n_buckets: int = 100, keys: Sequence[str] = LINE_KEY, seed: int = SEED
) -> Column:
    """Return a bucket from 0 to ``n_buckets - 1`` based on the digest's first eight hex digits."""
    hash_value = conv(substring(digest(keys, seed), 1, 8), 16, 10).cast("bigint")
    return (hash_value % n_buckets).cast("int")


def with_split(
    df: DataFrame, keys: Sequence[str] = LINE_KEY, seed: int = SEED
) -> DataFrame:
    """Add ``bucket_no`` and ``split``. A row's assignment is stable as the table grows."""
    is_test = col("bucket_no") < TEST_PERCENT
    bucketed_df = df.withColumn("bucket_no", hash_bucket(100, keys, seed))
    return bucketed_df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def with_exact_split(
    df: DataFrame,
    keys: Sequence[str] = LINE_KEY,
    seed: int = SEED,
    sort_limit: int = 10_000,
) -> DataFrame:
    """Add ``split``, assigning exactly the lowest 20% of rows by digest (rounded up) to test.

    Avoids a global sort: counts per digest prefix narrow down the location of the last test row
    until at most ``sort_limit`` rows are left to sort.
    """
    hashed_df = materialize(df.withColumn("_digest", digest(keys, seed)))
    sort_cols = ["_digest", *keys]
    candidates_df, n_remaining = hashed_df, None
    for prefix_len in range(_DIGITS_PER_PASS, _DIGEST_LENGTH, _DIGITS_PER_PASS):
        prefix_counts = sorted(
            candidates_df.groupBy(substring("_digest", 1, prefix_len)).count().collect()
        )
        if not prefix_counts:
            return df.withColumn("split", lit(TEST))
        if n_remaining is None:
            n_remaining = (
                sum(count for _, count in prefix_counts) * TEST_PERCENT + 99
            ) // 100
        for prefix, count in prefix_counts:
            if n_remaining <= count:
                break
            n_remaining -= count
        candidates_df = hashed_df.filter(col("_digest").startswith(prefix))
        if count <= sort_limit:
            break

    last_test_row = (
        candidates_df.select(*sort_cols).orderBy(*sort_cols).take(n_remaining)[-1]
    )
    cutoff = struct(*(lit(last_test_row[name]).alias(name) for name in sort_cols))
    split = when(struct(*sort_cols) <= cutoff, TEST).otherwise(TRAIN)
    return hashed_df.withColumn("split", split).drop("_digest")
