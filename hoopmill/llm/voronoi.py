"""Voronoi partitioning under Jaccard distance: the executor-side steps of the similarity join.

Each set is assigned to the cell of its nearest pivot. If two sets in different cells are within the
join radius, then by the triangle inequality each is at most twice the radius farther from the
other's pivot than from its own. Every link (matching pair) therefore lies within one cell or one
window: a region that replicates the boundary sets of two cells and compares only across its two
sides. Cells and windows are split recursively, and each link occurs in exactly one final region.

The inequality also guarantees matches. The sets within half the radius of a pivot form its core.
They all match each other and need no comparison, regardless of the core's size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Cells (BOTH) compare all pairs, windows compare LEFT with RIGHT, and CORE sets are known to match.
BOTH, LEFT, RIGHT, CORE = range(4)
NUM_PIVOTS = 16
# Stop splitting when a split leaves more than this fraction of a region's candidate pairs.
STALL_RATIO = 0.8

_MIN_SPLIT_REGION_SIZE = 17
_MAX_MATRIX_CELLS = 2**22
_ROUNDING_TOLERANCE = 1e-9


class VoronoiPartition:
    """One Voronoi cell per pivot, plus an outlier cell for sets that are far from every pivot.

    Unrelated texts are equidistant from all pivots and would be replicated into every window. To
    avoid this, the last cell uses a virtual pivot at a constant distance from all sets. Because
    that distance is constant, its windows need only half the width.
    """

    def __init__(self, candidates: pa.ListArray, radius: float):
        self._radius = radius
        self._outside_distance = 2 * radius
        is_far = jaccard_distances(candidates, candidates) > self._outside_distance
        pivot_idx: list[int] = []
        for candidate_idx in range(len(candidates)):
            if is_far[candidate_idx, pivot_idx].all():
                pivot_idx.append(candidate_idx)
        centres = [
            _majority_centre(candidates[i], candidates.filter(~is_far[i]))
            for i in pivot_idx
        ]
        self._pivots = pa.array(centres, pa.list_(pa.int64()))

    def assign(self, sets: pa.ListArray, sides: np.ndarray) -> tuple[np.ndarray, ...]:
        """Assign sets to subregions, returning the row index, region id and side of each replica."""
        outlier_distances = np.full((len(sets), 1), self._outside_distance)
        distances = np.hstack(
            [jaccard_distances(sets, self._pivots), outlier_distances]
        )
        margins = np.append(np.full(len(self._pivots), self._radius), 0)
        nearest_cell = distances.argmin(axis=1)
        max_distances = (
            (distances.min(axis=1) + margins[nearest_cell])[:, None]
            + margins
            + _ROUNDING_TOLERANCE
        )
        row_idx, other_cell = np.nonzero(distances <= max_distances)
        home_cell = nearest_cell[row_idx]
        side_in_split_cell = np.select(
            [home_cell < other_cell, home_cell > other_cell], [LEFT, RIGHT], BOTH
        )
        side = np.where(sides[row_idx] == BOTH, side_in_split_cell, sides[row_idx])
        n_cells = len(margins)
        region = np.where(
            side == RIGHT,
            other_cell * n_cells + home_cell,
            home_cell * n_cells + other_cell,
        )

        # Move each core to its own region, and add a window to compare it with its cell's nearby sets.
        pivot_distance = np.where(
            (side == BOTH) & (home_cell < n_cells - 1),
            distances[row_idx, home_cell],
            np.inf,
        )
        in_core = pivot_distance <= self._radius / 2 - _ROUNDING_TOLERANCE
        near_core = pivot_distance <= 1.5 * self._radius + _ROUNDING_TOLERANCE
        return (
            np.append(row_idx, row_idx[near_core]),
            np.append(
                region + in_core * n_cells**2, region[near_core] + 2 * n_cells**2
            ),
            np.append(
                np.where(in_core, CORE, side), np.where(in_core[near_core], LEFT, RIGHT)
            ),
        )


def jaccard_distances(sets: pa.ListArray, pivots: pa.ListArray) -> np.ndarray:
    """Return the Jaccard distances between non-empty sets (rows) and a few pivots (columns)."""
    vocabulary = pivots.flatten().dictionary_encode()
    incidence = np.zeros((len(pivots), len(vocabulary.dictionary) + 1), bool)
    incidence[_parent_indices(pivots), vocabulary.indices.to_numpy()] = True
    vocab_idx = (
        pc.index_in(sets.flatten(), vocabulary.dictionary).fill_null(-1).to_numpy()
    )
    sizes = _set_sizes(sets)
    starts = np.cumsum(sizes) - sizes
    overlap = np.stack(
        [np.add.reduceat(row[vocab_idx], starts, dtype=np.int64) for row in incidence],
        1,
    )
    return 1 - overlap / (sizes[:, None] + _set_sizes(pivots) - overlap)


def find_links(
    sets: pa.ListArray, sides: np.ndarray, min_percent: int
) -> Iterator[np.ndarray]:
    """Yield each matching pair in an in-memory region once, as 2-by-n arrays of row indices."""
    if sides[0] == CORE:
        yield np.array(np.triu_indices(len(sets), 1))
        return
    if len(sets) >= _MIN_SPLIT_REGION_SIZE:
        candidates = np.random.default_rng(len(sets)).choice(
            len(sets), NUM_PIVOTS, replace=False
        )
        partition = VoronoiPartition(
            sets.take(candidates), radius=1 - min_percent / 100
        )
        row_idx, region, side = partition.assign(sets, sides)
        subregions = [
            np.flatnonzero(region == region_id) for region_id in np.unique(region)
        ]
        subregions = [
            members
            for members in subregions
            if _count_pairs(side[members]) or side[members[0]] == CORE
        ]
        if sum(
            _count_pairs(side[members]) for members in subregions
        ) <= STALL_RATIO * _count_pairs(sides):
            for members in subregions:
                for links in find_links(
                    sets.take(row_idx[members]), side[members], min_percent
                ):
                    yield row_idx[members][links]
            return
    overlap = _intersection_sizes(sets)
    sizes = _set_sizes(sets)
    is_match = 100 * overlap >= min_percent * (sizes[:, None] + sizes - overlap)
    is_candidate_pair = (sides == BOTH) | (sides[:, None] != sides)
    yield np.array(np.nonzero(np.triu(is_match & is_candidate_pair, 1)))


def cross_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of each left set (rows) with each right set (columns)."""
    common = pa.array(np.intersect1d(left.flatten().unique(), right.flatten().unique()))
    sparse_matrices = [
        (
            len(sets),
            _parent_indices(sets),
            pc.index_in(sets.flatten(), common).fill_null(-1).to_numpy(),
        )
        for sets in (left, right)
    ]
    overlap = np.zeros((len(left), len(right)), np.int64)
    step = _MAX_MATRIX_CELLS // max(len(left), len(right))
    for start in range(0, len(common), step):
        columns = range(start, min(start + step, len(common)))
        left_matrix, right_matrix = (
            _incidence_matrix(*sparse, columns) for sparse in sparse_matrices
        )
        overlap += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlap


def label_connected_components(n_rows: int, edges: np.ndarray) -> np.ndarray:
    """Label each row with the smallest row index in its connected component."""
    roots = np.arange(n_rows)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def _majority_centre(pivot: pa.ListScalar, neighbours: pa.ListArray) -> np.ndarray:
    """Return the elements found in most of the pivot's neighbours, or the pivot if there are none.

    For near-duplicates, this recovers the original text without each copy's edits.
    """
    elements, counts = np.unique(neighbours.flatten().to_numpy(), return_counts=True)
    majority = elements[2 * counts > len(neighbours)]
    return majority if len(majority) else pivot.values.to_numpy()


def _count_pairs(sides: np.ndarray) -> int:
    """Count the candidate pairs that a region would have to compare."""
    n_both, n_left, n_right, _ = np.bincount(sides, minlength=4).tolist()
    return n_both * (n_both - 1) // 2 + n_left * n_right


def _intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Return the pairwise intersection sizes. Only the off-diagonal entries are exact.

    The matrix product skips elements that occur in just one set or in all of them.
    """
    n_sets = len(sets)
    element_ids = sets.flatten().dictionary_encode().indices.to_numpy()
    doc_freq = np.bincount(element_ids)
    overlap = np.full((n_sets, n_sets), np.count_nonzero(doc_freq == n_sets))
    is_partly_shared = (doc_freq > 1) & (doc_freq < n_sets)
    entry_mask = is_partly_shared[element_ids]
    rows = _parent_indices(sets)[entry_mask]
    columns = (np.cumsum(is_partly_shared) - 1)[element_ids[entry_mask]]
    n_columns = np.count_nonzero(is_partly_shared)
    step = _MAX_MATRIX_CELLS // n_sets
    for start in range(0, n_columns, step):
        matrix = _incidence_matrix(
            n_sets, rows, columns, range(start, min(start + step, n_columns))
        )
        overlap += (matrix @ matrix.T).astype(np.int64)
    return overlap


def _incidence_matrix(
    n_rows: int, rows: np.ndarray, columns: np.ndarray, column_range: range
) -> np.ndarray:
    """Build the ``column_range`` slice of the binary matrix with ones at (``rows``, ``columns``)."""
    in_range = (columns >= column_range.start) & (columns < column_range.stop)
    matrix = np.zeros((n_rows, len(column_range)), np.float32)
    matrix[rows[in_range], columns[in_range] - column_range.start] = 1
    return matrix


def _set_sizes(sets: pa.ListArray) -> np.ndarray:
    return sets.value_lengths().to_numpy().astype(np.int64)


def _parent_indices(sets: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(sets)), _set_sizes(sets))
