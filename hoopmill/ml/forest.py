"""Vectorized inference over the trees of a stored random forest. Runs inside Spark tasks.

Each tree's root is node 1. A split node ``n`` routes a row to ``2n`` if the scaled input is at most
its threshold, and to ``2n + 1`` otherwise. ``estimate`` is a node's mean training label.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NODE_SCHEMA = pa.schema(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "estimate": pa.float64(),
    }
)

_MOST_TOP_LEVELS = 9
# Evaluating this many splits on every row costs about as much as one tree traversal step.
_CUTS_PER_STEP = 12
_MOST_CUTS = 2**13
_MOST_LEAF_BITS = 512
_EVERY_LEAF = ~np.uint64(0)


def build_node_table(
    features: list[str],
    tree_no: np.ndarray,
    node_no: np.ndarray,
    feature_idx: np.ndarray,
    threshold: np.ndarray,
    estimate: np.ndarray,
) -> pa.Table:
    """Build a ``NODE_SCHEMA`` table. ``feature_idx`` indexes ``features`` and is -1 for leaves."""
    is_leaf = feature_idx < 0
    names = pa.array(features, pa.string()).take(pa.array(feature_idx, mask=is_leaf))
    columns = [tree_no, node_no, names, pa.array(threshold, mask=is_leaf), estimate]
    return pa.table(columns, names=NODE_SCHEMA.names).cast(NODE_SCHEMA)


class Forest:
    """A random forest stored as flat arrays. Inputs have one column per name in ``features``."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        self.features = sorted(nodes["feature"].drop_null().unique().to_pylist())
        feature_idx = pc.index_in(
            nodes["feature"], pa.array(self.features, pa.string())
        )
        is_leaf = feature_idx.is_null().to_numpy()
        node_no = nodes["node_no"].to_numpy().astype(np.int64)
        node_key = nodes["tree_no"].to_numpy().astype(np.int64) * 2**32 + node_no

        self._is_leaf = is_leaf
        self._roots = np.flatnonzero(node_no == 1)
        self._depth = int(node_no.max()).bit_length() - 1
        self._estimate = nodes["estimate"].to_numpy()
        self._column = feature_idx.fill_null(0).to_numpy().astype(np.intp)
        # Leaves point to themselves, so all rows can take the same number of traversal steps.
        self._threshold = nodes["threshold"].fill_null(np.inf).to_numpy()
        self._left = np.searchsorted(
            node_key, np.where(is_leaf, node_key, node_key + node_no)
        )

    @property
    def baseline(self) -> float:
        """The mean root estimate, i.e. the prediction before any split is applied."""
        return float(self._estimate[self._roots].mean())

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's mean leaf estimate. Trees are summed in order, so equal rows tie exactly."""
        values, row_offsets = _flatten(inputs)
        total = np.zeros(len(inputs))
        for node in self._tops.reached(inputs):
            for _ in range(self._depth - self._tops.depth):
                node = self._child(
                    node,
                    _take_unchecked(
                        values, row_offsets + _take_unchecked(self._column, node)
                    ),
                )
            total += _take_unchecked(self._estimate, node)
        return total / len(self._roots)

    @cached_property
    def _tops(self) -> "_TreeTops":
        return _TreeTops(
            self._roots, self._left, self._column, self._threshold, self._depth
        )

    def contributions(self, inputs: np.ndarray) -> np.ndarray:
        """Return per-row feature contributions relative to the baseline; NaN if on no decision path."""
        values, row_offsets = _flatten(inputs)
        totals = np.zeros(inputs.size)
        is_used = np.zeros(inputs.size, bool)
        for root in self._roots:
            for node, child in pairwise(self._path(root, values, row_offsets)):
                flat_idx = row_offsets + self._column[node]
                totals[flat_idx] += self._estimate[child] - self._estimate[node]
                is_used[flat_idx[child != node]] = True
        return np.where(is_used, totals / len(self._roots), np.nan).reshape(
            inputs.shape
        )

    def changes(self, inputs: np.ndarray, replacements: np.ndarray) -> np.ndarray:
        """Return the change in each prediction when one feature value at a time is replaced.

        ``replacements`` is shaped like ``inputs``, or stacks several such arrays to share most work.
        """
        stacked = (
            replacements if replacements.ndim > inputs.ndim else replacements[None]
        )
        deltas = np.zeros((len(self.features), len(stacked), len(inputs)))
        # A value's bin index is the number of its feature's thresholds that it exceeds.
        bins = np.empty((len(self.features), 1 + len(stacked), len(inputs)), np.intp)
        max_left_bin = np.zeros(len(self._column), np.intp)
        for column, values in enumerate(
            np.concatenate([inputs[None], stacked]).transpose(2, 0, 1)
        ):
            split_nodes = np.flatnonzero((self._column == column) & ~self._is_leaf)
            bin_edges, max_left_bin[split_nodes] = np.unique(
                self._threshold[split_nodes], return_inverse=True
            )
            bins[column] = bin_edges.searchsorted(np.fmax(values, -np.inf))

        n_bins = bins.max(axis=(1, 2), initial=0) + 1
        for root, end in pairwise([*self._roots, len(self._column)]):
            if end - root <= 2 * _MOST_LEAF_BITS:
                self._add_by_leaf_sets(
                    deltas, bins, *self._leaves(root, max_left_bin, n_bins)
                )
            else:
                for i, replacement in enumerate(stacked):
                    deltas[:, i] += self._changes_by_detours(
                        root, inputs, replacement
                    ).T
        by_row = np.ascontiguousarray(deltas.transpose(1, 2, 0))
        return by_row.reshape(replacements.shape) / len(self._roots)

    def _leaves(
        self, root: int, max_left_bin: np.ndarray, n_bins: np.ndarray
    ) -> Iterator:
        """Return a tree's leaves and, per feature, the bin range ``[low, high)`` that reaches each."""
        node = np.array([root])
        low = np.zeros_like(n_bins)[None]
        high = n_bins[None]
        leaf_ranges = []
        while len(node):
            is_leaf = self._is_leaf[node]
            leaf_ranges.append((node[is_leaf], low[is_leaf], high[is_leaf]))
            node = node[~is_leaf]
            low = low[~is_leaf]
            high = high[~is_leaf]
            is_split_feature = self._column[node, None] == np.arange(len(n_bins))
            boundary = (max_left_bin[node, None] + 1).clip(low, high)
            node = np.concatenate([self._left[node], self._left[node] + 1])
            low = np.concatenate([low, np.where(is_split_feature, boundary, low)])
            high = np.concatenate([np.where(is_split_feature, boundary, high), high])
        return map(np.concatenate, zip(*leaf_ranges))

    def _add_by_leaf_sets(
        self,
        deltas: np.ndarray,
        bins: np.ndarray,
        leaves: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> None:
        """Add one tree's prediction changes to ``deltas`` in place, using bitmasks of its leaves.

        Each feature value maps to a mask of reachable leaves, and a row's leaf is the intersection
        of its masks. Replacing a value therefore takes one bitwise AND instead of a traversal.
        """
        word, bit = np.divmod(np.arange(len(leaves)), 64)
        bits = np.uint64(1) << bit.astype(np.uint64)
        estimates = self._estimate[leaves]
        bin_masks, input_masks = {}, {}
        for column in np.flatnonzero(np.ptp(low, axis=0) + np.ptp(high, axis=0)):
            toggles = np.zeros((word[-1] + 1, high[:, column].max() + 1), np.uint64)
            for boundary in (low, high):
                np.bitwise_xor.at(toggles, (word, boundary[:, column]), bits)
            bin_masks[column] = np.bitwise_xor.accumulate(toggles, axis=1)
            input_masks[column] = bin_masks[column].take(
                bins[column, 0], axis=1, mode="wrap"
            )

        *prefix_masks, leaf_mask = accumulate(
            input_masks.values(), np.bitwise_and, initial=_EVERY_LEAF
        )
        estimate = estimates[_set_bit_index(leaf_mask)] if input_masks else None
        suffix_mask = _EVERY_LEAF
        for column in reversed(input_masks):
            other_features_mask = prefix_masks.pop() & suffix_mask
            for delta, replacement_bins in zip(deltas[column], bins[column, 1:]):
                new_leaf_mask = bin_masks[column].take(
                    replacement_bins, axis=1, mode="wrap"
                )
                new_leaf_mask &= other_features_mask
                delta += (
                    _take_unchecked(estimates, _set_bit_index(new_leaf_mask)) - estimate
                )
            suffix_mask = suffix_mask & input_masks[column]

    def _changes_by_detours(
        self, root: int, inputs: np.ndarray, replacements: np.ndarray
    ) -> np.ndarray:
        """Return one tree's prediction changes by traversal, for trees too large for leaf bitmasks.

        A decision path diverges only where the replacement value takes the other branch, so only
        those rows are traversed again, starting from the point of divergence.
        """
        (values, row_offsets), replacements = _flatten(inputs), replacements.ravel()
        path = list(self._path(root, values, row_offsets))
        restart_node = np.full(inputs.size, -1)
        deltas = np.zeros(inputs.size)
        for node, child in reversed(list(pairwise(path))):
            flat_idx = row_offsets + self._column[node]
            new_child = self._child(node, replacements[flat_idx])
            diverged_rows = np.flatnonzero(new_child != child)
            restart_node[flat_idx[diverged_rows]] = new_child[diverged_rows]

        replaced_idx = np.flatnonzero(restart_node >= 0)
        node = restart_node[replaced_idx]
        row = replaced_idx // max(len(self.features), 1)
        offsets = row_offsets[row]
        for _ in range(self._depth - 1):
            flat_idx = offsets + _take_unchecked(self._column, node)
            value = np.where(
                flat_idx == replaced_idx,
                _take_unchecked(replacements, flat_idx),
                _take_unchecked(values, flat_idx),
            )
            node = self._child(node, value)
        deltas[replaced_idx] = self._estimate[node] - self._estimate[path[-1][row]]
        return deltas.reshape(inputs.shape)

    def _path(
        self, root: int, values: np.ndarray, row_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield every row's current node at each depth of one tree, starting with the root."""
        node = np.full(len(row_offsets), root)
        yield node
        for _ in range(self._depth):
            node = self._child(
                node,
                _take_unchecked(
                    values, row_offsets + _take_unchecked(self._column, node)
                ),
            )
            yield node

    def _child(self, node: np.ndarray, value: np.ndarray) -> np.ndarray:
        return _take_unchecked(self._left, node) + (
            value > _take_unchecked(self._threshold, node)
        )


class _TreeTops:
    """Bitset traversal of the top levels of all trees, while they have few enough distinct splits.

    Each distinct split is evaluated once, then rows are routed as bitsets, 64 per word.
    A level lists all left children before all right children, so each branch is one bit of a row's
    index in the last level. A leaf is its own left child, and no row branches right at a leaf.
    """

    def __init__(
        self,
        roots: np.ndarray,
        left: np.ndarray,
        column: np.ndarray,
        threshold: np.ndarray,
        tree_depth: int,
    ):
        unique_thresholds, threshold_idx = np.unique(threshold, return_inverse=True)
        split_id = column * len(unique_thresholds) + threshold_idx
        node, levels, splits = roots[:, None], [], np.empty(0, np.intp)
        while len(levels) < min(tree_depth, _MOST_TOP_LEVELS):
            merged_splits = np.union1d(splits, split_id[node])
            if len(merged_splits) > min(
                len(splits) + _CUTS_PER_STEP * len(roots), _MOST_CUTS
            ):
                break
            splits, levels = merged_splits, [*levels, split_id[node]]
            node = np.hstack([left[node], left[node] + (left[node] != node)])
        self.depth, self._ends = len(levels), node
        self._cuts_of_levels = [splits.searchsorted(level) for level in levels]
        self._columns = splits // len(unique_thresholds)
        self._thresholds = unique_thresholds[splits % len(unique_thresholds)]

    def reached(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree, the node that every row reaches after ``depth`` steps."""
        n_rows = len(inputs)
        n_words = -(-len(inputs) // 64)
        by_feature = np.zeros((inputs.shape[1], 64 * n_words))
        by_feature[:, :n_rows] = inputs.T
        goes_right = np.empty((len(self._columns), n_words), np.uint64)
        for bits, column, threshold in zip(goes_right, self._columns, self._thresholds):
            bits[:] = np.packbits(by_feature[column] > threshold).view(np.uint64)

        row_masks = np.empty((2**self.depth, n_words), np.uint64)
        branch_masks = np.empty((self.depth, n_words), np.uint64)
        bit_weights = (1 << np.arange(self.depth, dtype=np.uint16))[:, None]
        for end_nodes, *levels in zip(self._ends, *self._cuts_of_levels):
            row_masks[0] = ~np.uint64(0)
            for branch_mask, splits in zip(branch_masks, levels):
                left = row_masks[: len(splits)]
                right = row_masks[len(splits) : 2 * len(splits)]
                goes_right.take(splits, axis=0, out=right, mode="wrap")
                right &= left
                left ^= right
                np.bitwise_or.reduce(right, out=branch_mask)
            bits = np.unpackbits(branch_masks.view(np.uint8), axis=1, count=n_rows)
            yield _take_unchecked(
                end_nodes, (bits * bit_weights).sum(axis=0, dtype=np.uint16)
            )


def _take_unchecked(array: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return ``array[places]`` for indices known to be in range; wrap mode skips a slow bounds check."""
    return array.take(places, mode="wrap")


def _set_bit_index(words: np.ndarray) -> np.ndarray:
    """Return the index of the single set bit in each column of 64-bit words."""
    trailing_zeros = np.bitwise_count(words - np.uint64(1)).astype(np.uint16)
    index = trailing_zeros[-1]
    for zeros in trailing_zeros[-2::-1]:
        index = zeros + (zeros >> 6) * index
    return index.astype(np.intp)


def _flatten(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return inputs.ravel(), np.arange(len(inputs)) * inputs.shape[1]
