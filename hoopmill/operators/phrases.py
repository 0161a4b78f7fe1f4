"""Match phrases against texts that share a join key, without comparing all pairs."""

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from hoopmill.operators.joins import look_up
from hoopmill.runtime import materialize

TILE_BYTES = 2**22


def join_on_phrases(
    texts: DataFrame, text_col: str, phrases: DataFrame, phrase_col: str, key: str
) -> DataFrame:
    """Join rows with the same ``key`` where ``phrase_col`` occurs in ``text_col`` as whole words.

    Both columns must contain words separated by single spaces. Each text is split into word
    n-grams for every phrase length under its key, and the n-grams are equi-joined to the phrases.
    """
    n_words = size(split(phrase_col, " "))
    phrase_lengths = phrases.groupBy(key).agg(collect_set(n_words).alias("_lengths"))

    def build_ngrams(length: Column) -> Column:
        starts = sequence(lit(1), greatest(size("_words") - length + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice("_words", start, length), " ")
        )

    ngrams = array_distinct(flatten(transform("_lengths", build_ngrams)))
    candidates = (
        look_up(texts, phrase_lengths, [key], "inner")
        .withColumn("_words", split(text_col, " "))
        .select(*texts.drop(text_col).columns, explode(ngrams).alias(phrase_col))
    )
    return look_up(candidates, phrases, [key, phrase_col], "inner")


def count_substrings(
    texts: DataFrame, needles: DataFrame, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return ``text_id`` and ``n_found``, the number of same-key needles that occur in each text.

    ``texts`` has ``key``, a unique ``text_id`` and ``text``. ``needles`` has distinct rows of
    ``key`` and a non-empty ``needle``. Empty texts and texts whose key has no needles are omitted.
    A key's needles are compiled into an Aho-Corasick automaton that scans each text once. If
    either side of a key exceeds ``tile_bytes``, it is hashed into buckets, and each pair of text
    bucket and needle bucket is searched as a separate tile.
    """
    texts = texts.filter(col("text") != "")

    def compute_bucket_counts(df: DataFrame, column_name: str) -> DataFrame:
        n_buckets = ceil(F.sum(octet_length(column_name)) / tile_bytes)
        return df.groupBy("key").agg(n_buckets.alias(f"n_{column_name}_parts"))

    def group_into_tiles(
        df: DataFrame, side: str, other_side: str, hash_col: str
    ) -> DataFrame:
        other_buckets = sequence(lit(0), col(f"n_{other_side}_parts") - 1)
        return (
            look_up(df, bucket_counts, ["key"], "inner")
            .withColumn(
                f"{side}_part", pmod(xxhash64(hash_col), col(f"n_{side}_parts"))
            )
            .withColumn(f"{other_side}_part", explode(other_buckets))
            .groupBy(*tile_keys)
            .agg(collect_list(struct(*df.drop("key").columns)).alias(f"{side}s"))
        )

    tile_keys = ["key", "text_part", "needle_part"]
    bucket_counts = materialize(
        compute_bucket_counts(texts, "text").join(
            compute_bucket_counts(needles, "needle"), "key"
        )
    )
    return (
        group_into_tiles(texts, "text", "needle", "text_id")
        .join(group_into_tiles(needles, "needle", "text", "needle"), tile_keys)
        .select("texts", "needles")
        .mapInArrow(
            lambda batches: map(_search_tiles, batches),
            "text_id bigint, n_found bigint",
        )
        .groupBy("text_id")
        .agg(F.sum("n_found").alias("n_found"))
    )


def _search_tiles(tiles: pa.RecordBatch) -> pa.RecordBatch:
    text_ids, counts = [], []
    for texts, needles in zip(tiles["texts"], tiles["needles"]):
        automaton = ahocorasick.Automaton()
        for needle_id, needle in enumerate(needles.values.field("needle").to_pylist()):
            automaton.add_word(needle, needle_id)
        automaton.make_automaton()
        text_ids += texts.values.field("text_id").to_pylist()
        for text in texts.values.field("text").to_pylist():
            counts.append(len({needle_id for _, needle_id in automaton.iter(text)}))
    columns = [pa.array(column, pa.int64()) for column in (text_ids, counts)]
    return pa.record_batch(columns, ["text_id", "n_found"])
