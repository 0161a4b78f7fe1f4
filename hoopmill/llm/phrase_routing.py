"""Route documents to the shards of a large item set, using shared phrases as blocking keys.

A fixed-size, single-hash Bloom filter holds the items' phrases. It has no false negatives, so only
the documents and phrases that pass it need to be materialized and joined. More items raise the
false positive rate but do not change the result.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from hoopmill.llm.tables import broadcast_if_small
from hoopmill.llm.text_blocks import Words, iter_blocks
from hoopmill.runtime import Scratch

_SIEVE_WORDS = 2**22
_BUCKET_BYTES = 2**26

Splitter = Callable[[pa.Array], Words]


def cogroup_by_phrases(
    texts: DataFrame,
    items: DataFrame,
    n_shards: int,
    split_words: Splitter,
    get_phrase_lengths: Callable[[pa.RecordBatch], np.ndarray],
    scratch: Scratch,
) -> PandasCogroupedOps:
    """Cogroup size-bounded buckets of ``texts`` with shards of ``items``.

    Both inputs need a ``text`` column. A text is routed exactly once to each shard that has an item
    it shares a phrase with. ``get_phrase_lengths`` gives each item's phrase length in words. Each
    shard's texts are salted into buckets (``lane``), and its items are replicated to every bucket.
    """
    shard = pmod(xxhash64(*items.columns), lit(n_shards))
    items = scratch.table(items.withColumn("shard", shard))
    blocking_phrases = scratch.table(
        _extract_blocking_phrases(items, split_words, get_phrase_lengths).distinct()
    )
    candidates = _prefilter_texts(texts, blocking_phrases, split_words).withColumn(
        "row_no", monotonically_increasing_id()
    )
    candidates = scratch.table(candidates.withColumn("n_bytes", octet_length("text")))
    candidate_phrases = candidates.select(
        "row_no", "n_bytes", explode("phrases").alias("phrase")
    )
    routes = candidate_phrases.join(blocking_phrases, "phrase").select(
        "row_no", "n_bytes", "shard"
    )
    routes = scratch.table(routes.distinct())

    n_buckets = ceil(F.sum("n_bytes") / _BUCKET_BYTES).alias("n_lanes")
    bucket_counts = broadcast_if_small(
        scratch.table(routes.groupBy("shard").agg(n_buckets))
    )
    salted_routes = routes.join(bucket_counts, "shard").withColumn(
        "lane", pmod(xxhash64("row_no"), "n_lanes")
    )
    routed_texts = candidates.join(salted_routes, "row_no").select(
        "shard", "lane", *texts.columns
    )
    all_buckets = explode(sequence(lit(0), col("n_lanes") - 1))
    replicated_items = items.join(bucket_counts, "shard").withColumn(
        "host_lane", all_buckets
    )
    replicated_items = replicated_items.withColumnRenamed("shard", "host_shard")
    return routed_texts.groupBy("shard", "lane").cogroup(
        replicated_items.groupBy("host_shard", "host_lane")
    )


def _extract_blocking_phrases(
    items: DataFrame,
    split_words: Splitter,
    get_phrase_lengths: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Return each item's ``phrase`` hashes at its phrase length ``n_words``, with its ``shard``."""

    def extract_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            words = split_words(block["text"])
            lengths = get_phrase_lengths(block)
            for n_words in np.unique(lengths).tolist():
                phrases, _ = words.phrases(n_words)
                matches_length = lengths[phrases.text_no] == n_words
                columns = {
                    "phrase": phrases.hashes[matches_length].view(np.int64),
                    "n_words": np.full(matches_length.sum(), n_words),
                    "shard": block["shard"].take(phrases.text_no[matches_length]),
                }
                yield pa.record_batch(columns)

    return items.mapInArrow(
        extract_phrases, "phrase bigint, n_words bigint, shard bigint"
    )


def _prefilter_texts(
    texts: DataFrame, blocking_phrases: DataFrame, split_words: Splitter
) -> DataFrame:
    """Return the texts that pass the Bloom filter, with their distinct candidate ``phrases``."""
    lengths = [
        row.n_words for row in blocking_phrases.select("n_words").distinct().collect()
    ] or [1]
    word_index = pmod(shiftright("phrase", 6), lit(_SIEVE_WORDS)).alias("word_no")
    bits = bit_or(expr("shiftleft(1L, int(phrase & 63))")).alias("bits")
    nonzero_words = blocking_phrases.groupBy(word_index).agg(bits).toArrow()
    bloom_filter = np.zeros(_SIEVE_WORDS, np.int64)
    bloom_filter[nonzero_words["word_no"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            words = split_words(block["text"])
            hashes, text_no = map(
                np.concatenate, zip(*(words.phrases(n)[0] for n in lengths))
            )
            phrases = hashes.view(np.int64)
            is_candidate = (
                bloom_filter[(phrases >> 6) % _SIEVE_WORDS] >> (phrases & 63) & 1 == 1
            )
            candidates = pa.table(
                {"text_no": text_no[is_candidate], "phrase": phrases[is_candidate]}
            )
            by_text = candidates.group_by("text_no", use_threads=False)
            for rows in by_text.aggregate([("phrase", "distinct")]).to_batches():
                yield block.take(rows["text_no"]).append_column(
                    "phrases", rows["phrase_distinct"]
                )

    schema = texts.withColumn(
        "phrases", lit(None).cast("array<bigint>")
    ).schema.toNullable()
    return texts.mapInArrow(filter_batches, schema)
