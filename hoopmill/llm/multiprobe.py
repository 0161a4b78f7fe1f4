"""Multi-probe p-stable LSH: hash functions, probe sequence and parameter tuning.

Each hash is a Gaussian projection quantized into slots of equal width (Datar et al., SoCG 2004),
and a table's bucket is a tuple of slots. A near neighbour outside the query's bucket most likely
lies just across the slot boundaries closest to the query, so those buckets are probed next (Lv et
al., VLDB 2007).

Maximum inner product search is reduced to nearest neighbour search by appending one coordinate,
which gives all indexed vectors the same norm and is zero for queries.
"""

import heapq
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

# A bucket key stores its region, derived from the leading hashes, above this bit offset.
REGION_SHIFT = 32

_WIDTH_PER_DISTANCE = 2.5
_MAX_HASHES = 64
_BUCKETS_PER_REGION = 16


@dataclass(frozen=True)
class HashTables:
    """The hash functions of a set of LSH tables. The arrays are indexed by table and hash.

    ``longest`` is the maximum norm of the indexed vectors. ``directions`` and ``shifts`` are in
    units of the slot width. A bucket key is the table's ``origins`` entry plus the dot product of
    the slots and ``multipliers``. ``recall`` is the fraction of true neighbours found on the
    tuning sample with ``n_probes`` probes per table.
    """

    longest: float
    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    origins: np.ndarray
    n_probes: int = 1
    recall: float = 1.0

    @classmethod
    def draw(
        cls,
        dimensions: int,
        max_norm: float,
        shape: tuple[int, int],
        width: float = 1.0,
    ) -> "HashTables":
        """Generate random tables from a fixed seed. A table with no hashes has a single bucket."""
        rng = np.random.default_rng(0)
        return cls(
            max_norm,
            rng.normal(size=(*shape, dimensions + 1)) / width,
            rng.random(shape),
            rng.integers(1, 2**31, shape) << REGION_SHIFT,
            (rng.integers(2**31, size=shape[0]) << REGION_SHIFT)
            + 2 ** (REGION_SHIFT - 1),
        )

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return self.directions.shape[-1] - 1

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each indexed vector in each table."""
        return self._keys(self._positions(augment_index_vectors(vectors, self.longest)))

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return ``keys[query, table, probe]``: the query's bucket, then others by likelihood."""
        projections = self._positions(augment_query_vectors(queries))
        slot_offsets = projections % 1
        boundary_order = np.argsort(
            np.concatenate([slot_offsets, 1 - slot_offsets], axis=-1), kind="stable"
        )
        key_deltas = np.concatenate([-self.multipliers, self.multipliers], axis=-1)
        sorted_deltas = np.take_along_axis(key_deltas[None], boundary_order, axis=-1)
        return (
            self._keys(projections)[..., None] + sorted_deltas @ self._perturbations.T
        )

    def shortened(self, n_hashes: int, n_leading: int) -> "HashTables":
        """Truncate each table to ``n_hashes`` hashes; the first ``n_leading`` set the region."""
        multipliers = self.multipliers[:, :n_hashes].copy()
        multipliers[:, n_leading:] >>= REGION_SHIFT + 7
        directions = self.directions[:, :n_hashes]
        shifts = self.shifts[:, :n_hashes]
        return replace(
            self, directions=directions, shifts=shifts, multipliers=multipliers
        )

    def collision_rate(self, queries: np.ndarray, vectors: np.ndarray) -> float:
        """Return the median per-hash collision rate over row-aligned query and vector pairs."""
        query_slots = np.floor(self._positions(augment_query_vectors(queries)))
        vector_slots = np.floor(
            self._positions(augment_index_vectors(vectors, self.longest))
        )
        return float(np.median((query_slots == vector_slots).mean(axis=(1, 2))))

    @cached_property
    def _perturbations(self) -> np.ndarray:
        return perturbation_sets(self.shifts.shape[1], self.n_probes)

    def _positions(self, augmented: np.ndarray) -> np.ndarray:
        return np.tensordot(augmented, self.directions, axes=(1, 2)) + self.shifts

    def _keys(self, projections: np.ndarray) -> np.ndarray:
        return self.origins + (
            np.floor(projections).astype(np.int64) * self.multipliers
        ).sum(axis=-1)


def augment_index_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map indexed vectors onto the unit sphere, where the nearest has the largest inner product."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def augment_query_vectors(queries: np.ndarray) -> np.ndarray:
    """L2-normalize the queries and append a zero coordinate."""
    norms = np.linalg.norm(queries, axis=1, keepdims=True)
    return np.pad(queries / np.where(norms > 0, norms, 1), ((0, 0), (0, 1)))


def perturbation_sets(n_hashes: int, n_probes: int) -> np.ndarray:
    """Return a 0/1 matrix of the slot boundaries each probe crosses, nearest boundary first.

    A probe's success probability decreases with the sum of squared distances to the boundaries it
    crosses. Sets are popped from a min-heap ordered by the expected value of that sum, and each
    generates two more: a shift (advance the last boundary) and an expansion (add the next one).
    Sets that cross both boundaries of the same slot are invalid and skipped.
    """
    ranks = np.arange(1, n_hashes + 1)
    max_boundary = 2 * n_hashes - 1
    near_scores = ranks * (ranks + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
    boundary_scores = [*near_scores, *(1 - ranks / (n_hashes + 1) + near_scores)[::-1]]
    sets = [()]
    heap = [(boundary_scores[0], (0,))] if n_hashes else []
    while heap and len(sets) < n_probes:
        score, boundaries = heapq.heappop(heap)
        *prefix, last = boundaries
        is_valid = max_boundary - last not in prefix
        if is_valid:
            sets.append(boundaries)
        if last < max_boundary:
            shifted_score = score - boundary_scores[last] + boundary_scores[last + 1]
            heapq.heappush(heap, (shifted_score, (*prefix, last + 1)))
            if is_valid:
                heapq.heappush(
                    heap, (score + boundary_scores[last + 1], (*boundaries, last + 1))
                )
    indicator_matrix = np.zeros((len(sets), 2 * n_hashes), np.int64)
    for row, boundaries in zip(indicator_matrix, sets):
        row[list(boundaries)] = 1
    return indicator_matrix


@dataclass(frozen=True)
class TuningSettings:
    """Targets and limits for tuning the hash tables.

    Buckets hold about ``bucket_rows`` rows. They are enlarged if ``max_probes`` probes in each of
    ``n_tables`` tables would not reach ``recall``, in the worst case to one bucket for all rows.
    """

    recall: float = 0.97
    n_tables: int = 4
    bucket_rows: int = 128
    max_probes: int = 512

    def __post_init__(self):
        if (
            not 0 < self.recall <= 1
            or min(self.n_tables, self.bucket_rows, self.max_probes) < 1
        ):
            raise ValueError(
                "recall must lie in (0, 1], and the other settings be positive"
            )

    def fit(
        self,
        queries: np.ndarray,
        neighbours: np.ndarray,
        random_vectors: np.ndarray,
        n_rows: int,
        max_norm: float,
    ) -> HashTables:
        """Tune tables for ``n_rows`` rows from (query, true neighbour) pairs and random vectors."""
        distances = np.linalg.norm(
            augment_query_vectors(queries)
            - augment_index_vectors(neighbours, max_norm),
            axis=1,
        )
        width = _WIDTH_PER_DISTANCE * max(np.quantile(distances, 0.9), 1e-3)
        base_tables = HashTables.draw(
            queries.shape[1], max_norm, (self.n_tables, _MAX_HASHES), width
        )
        random_collision_rate = base_tables.collision_rate(
            queries, np.resize(random_vectors, queries.shape)
        )
        bucket_sizes = n_rows * random_collision_rate ** np.arange(_MAX_HASHES)
        n_hashes = np.count_nonzero(bucket_sizes > self.bucket_rows)
        n_leading = np.count_nonzero(
            bucket_sizes > self.bucket_rows * _BUCKETS_PER_REGION
        )
        unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
        while True:
            tables = replace(
                base_tables.shortened(n_hashes, n_leading), n_probes=self.max_probes
            )
            probes, neighbour_keys = (
                tables.probes(unique_queries),
                tables.buckets(neighbours)[..., None],
            )
            hits = [
                (probes[i] == keys).any(axis=0)
                for i, keys in zip(query_indices, neighbour_keys)
            ]
            recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
            if recalls[-1] >= self.recall:
                last_probe = int(np.argmax(recalls >= self.recall))
                return replace(
                    tables, n_probes=last_probe + 1, recall=float(recalls[last_probe])
                )
            n_hashes = n_hashes * 7 // 8
