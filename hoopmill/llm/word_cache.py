"""A fixed-size cache that maps words to token ids."""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopmill.llm.arrays import splitmix64_mix

_KEY_BYTES = 24
_MAX_IDS_PER_WORD = 9
_SLOTS_PER_BUCKET = 8
_SLOT_DTYPE = np.dtype(
    [
        ("key", "<u8", _KEY_BYTES // 8),
        ("n_ids", "<u4"),
        ("ids", "<u4", _MAX_IDS_PER_WORD),
    ]
)


class WordCache:
    """A set-associative LRU cache of about ``n_words`` words, using 72 bytes per entry.

    ``tokenize`` maps words to lists of unsigned 32-bit ids. A new word evicts the least recently
    used entry in its bucket. Slots store the full word, so hash collisions cannot cause false hits.
    If a word or its id list is too long for a slot, it is tokenized on every lookup.
    """

    def __init__(
        self, tokenize: Callable[[pa.Array], pa.ListArray], n_words: int = 700_000
    ):
        shape = max(n_words // _SLOTS_PER_BUCKET, 1), _SLOTS_PER_BUCKET
        self._tokenize = tokenize
        self._slots = np.zeros(shape, _SLOT_DTYPE)
        self._tags, self._last_used = np.zeros((2, *shape), np.uint32)
        self._n_calls = 0

    def look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must not contain spaces."""
        self._n_calls += 1
        keys = _to_padded_keys(words)
        bucket, tag = self._bucket_and_tag(keys)
        slot_idx = bucket * _SLOTS_PER_BUCKET + (
            self._tags[bucket] == tag[:, None]
        ).argmax(axis=1)
        slots = self._slots.take(slot_idx)
        fits_key = pc.binary_length(words).to_numpy() < _KEY_BYTES
        is_hit = fits_key & (slots["key"] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        self._last_used.put(slot_idx[hits], self._n_calls)

        new_ids = self._tokenize(words.take(misses))
        is_cacheable = fits_key[misses] & (
            new_ids.value_lengths().to_numpy() <= _MAX_IDS_PER_WORD
        )
        self._remember(keys[misses[is_cacheable]], new_ids.filter(is_cacheable))

        token_ids = pa.concat_arrays([_unpack_slots(slots.take(hits)), new_ids])
        return token_ids.take(np.argsort(np.append(hits, misses), kind="stable"))

    def _remember(self, keys: np.ndarray, ids: pa.ListArray) -> None:
        """Insert at most one new word per bucket. The rest can be cached on a later miss."""
        bucket, tag = self._bucket_and_tag(keys)
        bucket, first_idx = np.unique(bucket, return_index=True)
        slot_idx = bucket * _SLOTS_PER_BUCKET + self._last_used[bucket].argmin(axis=1)
        self._slots.put(slot_idx, _pack_slots(keys[first_idx], ids.take(first_idx)))
        self._tags.put(slot_idx, tag[first_idx])
        self._last_used.put(slot_idx, self._n_calls)

    def _bucket_and_tag(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = reduce(lambda acc, x: splitmix64_mix(acc ^ x), keys.T, np.uint64(0))
        tag, bucket = np.divmod(hashes, np.uint64(len(self._slots)))
        return bucket.astype(np.int64), tag.astype(np.uint32)


def _to_padded_keys(words: pa.Array) -> np.ndarray:
    """Encode each word as a row of uint64 values, space-padded or truncated to ``_KEY_BYTES``."""
    prefixes = pc.binary_slice(
        pc.ascii_rpad(words, _KEY_BYTES).cast(pa.binary()), 0, _KEY_BYTES
    )
    return np.frombuffer(prefixes.buffers()[2], _SLOT_DTYPE["key"], len(words))


def _pack_slots(keys: np.ndarray, ids: pa.ListArray) -> np.ndarray:
    slots = np.zeros(len(keys), _SLOT_DTYPE)
    slots["key"], slots["n_ids"] = keys, ids.value_lengths().to_numpy()
    slots["ids"][_valid_id_mask(slots)] = ids.flatten().to_numpy()
    return slots


def _unpack_slots(slots: np.ndarray) -> pa.ListArray:
    offsets = np.append(0, np.cumsum(slots["n_ids"], dtype=np.int64))
    return pa.ListArray.from_arrays(offsets, slots["ids"][_valid_id_mask(slots)])


def _valid_id_mask(slots: np.ndarray) -> np.ndarray:
    return np.arange(_MAX_IDS_PER_WORD) < slots["n_ids"][:, None]
