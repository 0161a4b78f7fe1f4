"""Tokenize documents into chunks of token ids."""

import os
from array import array
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hoopmill.llm.arrays import expand_ranges
from hoopmill.llm.tables import select_id_and_text
from hoopmill.llm.text_blocks import iter_blocks
from hoopmill.llm.word_cache import WordCache
from hoopmill.runtime import repartition_small_input

ID_TYPE = np.dtype("<u4")

_WHITESPACE_PROBE = " It's 42,\tnot  é!\r\n\nA\x0bb\x0cc "
_ENCODE_BATCH_SIZE = 256


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer JSON file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    Each text is encoded without special tokens and followed by ``eos_id``. Only documents longer
    than ``max_length`` are split, into full chunks and a remainder. ``ids`` holds little-endian
    unsigned 32-bit integers. Null or empty text gives one chunk containing only ``eos_id``. The
    tokenizer file only needs to exist on the driver.
    """
    # Python workers keep broadcast values between tasks, so an encoder cached there is reused.
    # Broadcast only plain data, since executors without this package could not unpickle an encoder.
    definition = Path(tokenizer_file).read_bytes()
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_state.value.setdefault(
            "encoder", _Encoder(broadcast_state.value["definition"])
        )
        for block in iter_blocks(batches):
            ids, counts = encoder.encode(block["text"])
            ids = np.insert(ids, np.cumsum(counts), eos_id)
            counts = counts + 1
            n_chunks = -(-counts // max_length)
            row_idx = np.repeat(np.arange(len(counts)), n_chunks)
            chunk_idx = expand_ranges(np.zeros_like(counts), n_chunks)
            lengths = np.minimum(counts[row_idx] - chunk_idx * max_length, max_length)
            offsets = (np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            columns = {
                "doc_id": block["doc_id"].take(row_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * max_length,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(row_idx), buffers),
            }
            yield pa.record_batch(columns)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return repartition_small_input(select_id_and_text(docs)).mapInArrow(
        tokenize_batches, schema
    )


class _Encoder:
    """Tokenizes texts, caching token ids per word if the tokenizer discards whitespace.

    The tokenizer and the cache are initialized lazily.
    """

    def __init__(self, definition: bytes):
        self._definition = definition

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        if self._cache is None:
            ids = _tokenize(self._tokenizer, texts)
            offsets = ids.offsets
        else:
            words = pc.ascii_split_whitespace(texts)
            encoded_words = words.flatten().dictionary_encode()
            ids = self._cache.look_up(encoded_words.dictionary).take(
                encoded_words.indices
            )
            offsets = ids.offsets.take(words.offsets)
        return ids.flatten().to_numpy().astype(ID_TYPE), np.diff(offsets).astype(
            np.int64
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache | None:
        tokenize = partial(_tokenize, self._tokenizer)
        probe_ids = tokenize(pa.array([_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]))
        return (
            WordCache(tokenize)
            if probe_ids[0].values.equals(probe_ids[1:].flatten())
            else None
        )


def _tokenize(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids, offsets = array("I"), array("i", [0])
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        batch = (
            texts[start : start + _ENCODE_BATCH_SIZE]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            ids.fromlist(encoding.ids)
            offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
