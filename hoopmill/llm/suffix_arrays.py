"""Sparse suffix arrays and longest previous factors: the executor-side steps of substring dedup."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hoopmill.llm.arrays import (
    expand_ranges,
    is_run_start,
    splitmix64_mix,
    slices_by_weight,
)
from hoopmill.llm.text_blocks import (
    LOW_BYTE_MASKS,
    HASH_MULTIPLIER,
    TextBlock,
    sliding_uint64,
)

_SORT_BATCH_BYTES = 2**23
_POSITION_MASK = np.uint64(2**32 - 1)


def split_at_minimizers(
    block: TextBlock, window: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Split texts into overlapping segments; return their starts, ends, anchors and anchor hashes.

    Each substring of ``window`` bytes is anchored at its minimizer, the ``ngram_size`` bytes with
    the smallest hash, so equal substrings have equal anchors at the same offset. A segment covers
    the substrings that share one anchor.
    """
    hashes = _hash_ngrams(block.raw, ngram_size)
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, window - ngram_size + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    is_segment_start = is_run_start(minimizers)
    is_segment_start[block.offsets[block.offsets < len(minimizers)]] = True
    starts = np.flatnonzero(is_segment_start)
    text_ends = block.offsets[block.text_numbers(starts) + 1] - 1
    ends = np.minimum(np.append(starts[1:], len(minimizers)) + window - 1, text_ends)
    has_full_window = ends - starts >= window
    anchors = (minimizers[starts[has_full_window]] & _POSITION_MASK).astype(np.int64)
    return (
        starts[has_full_window],
        ends[has_full_window],
        anchors,
        hashes[anchors].view(np.int64),
    )


def find_previous_factors(
    segments: TextBlock, anchors: np.ndarray, buckets: np.ndarray, min_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield arrays of match positions, their earlier source positions, and match lengths in bytes.

    Segments must be sorted by bucket and then in corpus order. In suffix order, a position's
    longest previous factor is its match with the previous or the next smaller position. Each of
    the two matches is yielded if it is at least ``min_length`` bytes long.
    """
    data = np.frombuffer(segments.raw, np.uint8)
    segment_starts = segments.offsets[:-1]
    segment_ends = segments.offsets[1:] - 1
    batches = _find_match_starts(
        data, anchors, anchors - segment_starts, buckets, min_length
    )
    for segment_idx, depth, groups in batches:
        starts = anchors[segment_idx] - depth
        lengths = segment_ends[segment_idx] - starts
        long_enough = lengths >= min_length
        if not long_enough.any():
            continue
        starts = starts[long_enough]
        lengths = lengths[long_enough]
        groups = groups[long_enough]
        order, lcp = sort_suffixes(data, starts, lengths, groups)
        suffix_array = starts[order]
        forward = suffix_array, lcp
        backward = suffix_array[::-1], np.roll(lcp, -1)[::-1]
        for positions, neighbour_lcp in (forward, backward):
            nearest, match_lengths = find_previous_smaller(positions, neighbour_lcp)
            is_match = match_lengths >= min_length
            yield positions[is_match], positions[nearest[is_match]], match_lengths[
                is_match
            ]


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by group, then bytes. Return the order and LCP array (-1 at group starts)."""
    width = int(lengths.max()) + 1
    suffixes = sliding_window_view(np.pad(data, (0, width + 1)), width)[starts]
    suffixes *= np.arange(width) < lengths[:, None]
    order = np.lexsort((lengths, suffixes.view(f"S{width}").ravel(), groups))
    suffixes = suffixes[order]
    lengths = lengths[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    min_lengths = np.minimum(lengths[1:], lengths[:-1])
    lcp = np.append(-1, np.minimum(mismatches.argmax(axis=1), min_lengths))
    lcp[is_run_start(groups[order])] = -1
    return order, lcp


def find_previous_smaller(
    values: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's previous smaller value index and the minimum ``lcp`` between the two.

    The search stops at the start of the group, where ``lcp`` is -1.
    """
    nearest = np.arange(len(values)) - 1
    min_lcp = lcp.copy()
    active = np.arange(len(values))
    while len(
        active := active[
            (min_lcp[active] >= 0) & (values[nearest[active]] >= values[active])
        ]
    ):
        skipped = nearest[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        nearest[active] = nearest[skipped]
    return nearest, min_lcp


def _find_match_starts(
    data: np.ndarray,
    anchors: np.ndarray,
    left_lengths: np.ndarray,
    buckets: np.ndarray,
    min_length: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of candidate suffixes: segment index, distance before the anchor, and group.

    A left-maximal match starts where two segments diverge when read backwards from their anchors.
    The segments that agree up to such a point form a group.
    """
    order, lcp = sort_suffixes(data[::-1], len(data) - anchors, left_lengths, buckets)
    reversed_lcp = np.append(lcp, -1)[::-1]
    starts = find_previous_smaller(lcp, lcp)[0]
    ends = len(lcp) - find_previous_smaller(reversed_lcp, reversed_lcp)[0][:0:-1]
    starts, ends, depth = np.unique(np.stack([starts, ends, lcp])[:, lcp >= 0], axis=1)
    for batch_slice in slices_by_weight(
        ends - starts, _SORT_BATCH_BYTES // (2 * min_length) + 1
    ):
        sizes = ends[batch_slice] - starts[batch_slice]
        groups = np.repeat(np.arange(len(sizes)), sizes)
        yield order[expand_ranges(starts[batch_slice], sizes)], depth[batch_slice][
            groups
        ], groups


def _hash_ngrams(raw: bytes, ngram_size: int) -> np.ndarray:
    span = min(ngram_size, 8)
    hashes = sliding_uint64(raw)[: len(raw) - span + 1] & LOW_BYTE_MASKS[span]
    for step in _doubling_steps(span, ngram_size):
        prefix_hashes = hashes[:-step] * HASH_MULTIPLIER
        prefix_hashes ^= prefix_hashes >> np.uint64(29)
        hashes = np.add(prefix_hashes, hashes[step:], out=prefix_hashes)
    return splitmix64_mix(hashes)


def _doubling_steps(span: int, target: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding window from ``span`` to ``target`` by doubling."""
    while span < target:
        step = min(span, target - span)
        yield step
        span += step
