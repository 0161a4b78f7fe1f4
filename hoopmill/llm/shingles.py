"""Represent documents as sets of hashed word shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from hoopmill.llm.arrays import is_run_start
from hoopmill.llm.text_blocks import TextBlock, iter_blocks, hash_word_ngrams


def build_shingle_sets(
    texts: DataFrame, shingle_words: int, hash_fraction: float = 1.0
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, 128-bit set ``fingerprint`` and ``shingles``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words produces one shingle containing all of its words. ``shingles`` holds the
    64-bit hashes in the lowest ``hash_fraction`` of the hash range; ``n_shingles`` and
    ``fingerprint`` are computed over the full set.
    """
    max_hash = np.uint64(min(int(hash_fraction * 2**64), 2**64 - 1))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            shingle_sets = list(_iter_sorted_shingle_sets(block["text"], shingle_words))
            sampled_sets = [
                hashes[: hashes.searchsorted(max_hash, "right")]
                for hashes in shingle_sets
            ]
            offsets = np.cumsum([0, *map(len, sampled_sets)], dtype=np.int32)
            values = np.concatenate(sampled_sets).view(np.int64)
            columns = {
                "doc_id": block["doc_id"],
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                ],
                "shingles": pa.ListArray.from_arrays(offsets, values),
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_id bigint, n_shingles bigint, fingerprint binary, shingles array<bigint>"
    )
    return texts.mapInArrow(shingle_batches, schema)


def _iter_sorted_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> Iterator[np.ndarray]:
    words = TextBlock(pc.ascii_lower(texts)).words()
    ngram_hashes = hash_word_ngrams(words.hashes, shingle_words)
    word_offsets = np.searchsorted(words.text_no, np.arange(len(texts) + 1)).tolist()
    for start, end in zip(word_offsets, word_offsets[1:]):
        if end - start >= shingle_words:
            hashes = np.sort(ngram_hashes[start : end - shingle_words + 1])
            yield hashes[is_run_start(hashes)]
        else:
            yield hash_word_ngrams(words.hashes[start:end], max(end - start, 1))
