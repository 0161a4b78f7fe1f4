"""Split and hash the texts of an Arrow batch with NumPy, about a megabyte at a time."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hoopmill.llm.arrays import splitmix64_mix, slices_by_weight, find_true_runs

WHITESPACE = frozenset(string.whitespace.encode())
NOT_WHITESPACE = frozenset(range(256)) - WHITESPACE
NON_ASCII = frozenset(range(0x80, 0x100))
UTF8_START_BYTES = frozenset(range(256)) - frozenset(range(0x80, 0xC0))

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_MAX_VECTORIZED_LENGTH = 64


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices with about ``size`` bytes in the non-null ``column``."""
    for batch in batches:
        release_freed_memory()
        for row_slice in slices_by_weight(
            pc.binary_length(batch[column]).to_numpy() + 1, size
        ):
            yield batch[row_slice]
    release_freed_memory()


def release_freed_memory() -> None:
    """Return unused memory held by the Arrow and C library allocators to the OS.

    A Python worker is reused across stages, and neither allocator reuses memory that the other has
    freed. Without this, their peak usage from different stages adds up.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def normalize_case_and_symbols(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII characters with spaces, except for letters, marks and
    digits."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )


class Words(NamedTuple):
    """Word or n-gram hashes in text order, with the index of the text that each belongs to."""

    hashes: np.ndarray
    text_no: np.ndarray

    def phrases(self, n_words: int) -> tuple["Words", np.ndarray]:
        """Return the word n-grams that lie within one text, and the index of each first word."""
        hashes = hash_word_ngrams(self.hashes, n_words)
        starts = np.flatnonzero(
            self.text_no[: len(hashes)] == self.text_no[n_words - 1 :]
        )
        return Words(hashes[starts], self.text_no[starts]), starts


def hash_word_ngrams(word_hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Return one hash for every window of ``n_words`` consecutive words."""
    n_windows = max(len(word_hashes) - n_words + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for shift in range(n_words):
        hashes *= HASH_MULTIPLIER
        hashes += word_hashes[shift : shift + n_windows]
    return splitmix64_mix(hashes)


class TextBlock:
    """Concatenated UTF-8 texts, each followed by a separator. Text i starts at ``offsets[i]``."""

    def __init__(self, texts: pa.Array, separator: bytes = b"\n"):
        self.texts: list[bytes] = texts.cast(pa.large_binary()).to_pylist()
        self.raw = separator.join([*self.texts, b""])
        self.offsets = np.cumsum(
            [0, *(len(text) + len(separator) for text in self.texts)]
        )

    def mask(self, byte_set: frozenset[int]) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_set``."""
        return np.frombuffer(
            self.raw.translate(bytes(b in byte_set for b in range(256))), bool
        )

    def count(self, byte_set: frozenset[int]) -> np.ndarray:
        """Count the bytes of each text, including its separator, that are in ``byte_set``."""
        return np.add.reduceat(self.mask(byte_set), self.offsets[:-1], dtype=np.int64)

    def text_numbers(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. Positions must be sorted."""
        counts = np.diff(np.searchsorted(positions, self.offsets))
        return np.repeat(np.arange(len(self.texts)), counts)

    def words(self, word_bytes: frozenset[int] = NOT_WHITESPACE) -> Words:
        """Split the texts into maximal runs of ``word_bytes`` and return their 64-bit hashes."""
        starts, ends = find_true_runs(self.mask(word_bytes))
        return Words(hash_ranges(self.raw, starts, ends), self.text_numbers(starts))


def sliding_uint64(raw: bytes) -> np.ndarray:
    """Return the eight bytes at every position as a little-endian integer, padded with zeros."""
    return np.ndarray(len(raw), "<u8", raw + bytes(8), strides=(1,))


def hash_ranges(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte range, vectorized in steps of eight bytes."""
    uint64_view = sliding_uint64(raw)
    lengths = ends - starts
    prefixes = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = splitmix64_mix(lengths.astype(np.uint64) * HASH_MULTIPLIER ^ prefixes)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORIZED_LENGTH, 8):
        remaining = lengths[pending] - offset
        chunks = (
            uint64_view[starts[pending] + offset]
            & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = splitmix64_mix(hashes[pending] ^ chunks)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(raw[starts[i] : ends[i]])
    return hashes
