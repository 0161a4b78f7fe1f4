"""An inverted index with block-max WAND search, vectorized over batches of queries."""

import numpy as np

from hoopmill.llm.arrays import is_run_start


def build_bm25_postings(
    terms: np.ndarray, items: np.ndarray, n_items: int, k1: float = 1.2, b: float = 0.75
) -> tuple[np.ndarray, ...]:
    """Build BM25-weighted postings from (term, item) occurrences.

    Returns each posting's term, item and weight, sorted by term and item, followed by the posting
    index of each input occurrence.
    """
    vocabulary, term_ids = np.unique(terms, return_inverse=True)
    keys, posting_idx, term_freq = np.unique(
        term_ids * n_items + items, return_inverse=True, return_counts=True
    )
    term_ids, item_ids = np.divmod(keys, n_items)
    doc_freq = np.bincount(term_ids)[term_ids]
    idf = np.log1p((n_items - doc_freq + 0.5) / (doc_freq + 0.5))
    relative_length = np.bincount(items)[item_ids] * n_items / len(items)
    weights = (
        idf * term_freq * (k1 + 1) / (term_freq + k1 * (1 - b + b * relative_length))
    )
    return vocabulary[term_ids], item_ids, weights, posting_idx


class BlockMaxIndex:
    """Concatenated posting lists, with the maximum weight of each list and each block."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        block_size: int = 32,
    ):
        """Build the index. The postings must be non-empty and sorted by term and item."""
        is_list_start = is_run_start(terms)
        term_ids = np.cumsum(is_list_start) - 1
        self.vocabulary = terms[is_list_start]
        self._items, self._weights = items, weights
        self._beyond = int(items.max()) + 1
        self._keys = term_ids * self._beyond + items
        self._list_start = np.append(np.flatnonzero(is_list_start), len(items))
        self._list_max = np.maximum.reduceat(weights, self._list_start[:-1])

        offset_in_list = np.arange(len(items)) - self._list_start[term_ids]
        block_start = np.flatnonzero(offset_in_list % block_size == 0)
        block_last = np.append(block_start[1:], len(items)) - 1
        self._block_max = np.append(np.maximum.reduceat(weights, block_start), 0)
        self._block_last_key = np.append(self._keys[block_last], np.iinfo(np.int64).max)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, item and score of every match that scores at least ``threshold``.

        A query is a set of terms, passed as parallel arrays with one entry per (query, term) pair.
        All queries advance in lockstep: each selects its pivot item from the per-list maxima, scores
        it only if the block maxima reach the threshold, and otherwise skips to the nearest block end.
        """
        query = query_ids
        term = term_ids
        cursor = self._list_start[term_ids]
        hits = [(query[:0], query[:0], np.empty(0))]
        while len(query):
            query, term, cursor, pivots = self._pivots(query, term, cursor, threshold)
            if not len(query):
                break
            query_starts = np.flatnonzero(is_run_start(query))
            query_idx = np.cumsum(is_run_start(query)) - 1
            up_to_pivot = self._items[cursor] <= pivots[query_idx]

            block = np.searchsorted(
                self._block_last_key, term * self._beyond + pivots[query_idx]
            )
            block_end = self._block_last_key[block] - term * self._beyond
            contributes = up_to_pivot & (block_end < self._beyond)
            is_candidate = (
                np.add.reduceat(self._block_max[block] * contributes, query_starts)
                >= threshold
            )

            scored_idx = np.flatnonzero(contributes & is_candidate[query_idx])
            posting_idx = self._seek(term[scored_idx], pivots[query_idx[scored_idx]])
            term_scores = self._weights[posting_idx] * (
                self._items[posting_idx] == pivots[query_idx[scored_idx]]
            )
            scores = np.bincount(query_idx[scored_idx], term_scores, len(query_starts))
            is_hit = scores >= threshold
            hits.append((query[query_starts[is_hit]], pivots[is_hit], scores[is_hit]))

            after_block = np.minimum(block_end, self._beyond) + 1
            next_boundary = np.where(up_to_pivot, after_block, self._items[cursor])
            targets = np.where(
                is_candidate,
                pivots + 1,
                np.minimum.reduceat(next_boundary, query_starts),
            )
            cursor[up_to_pivot] = self._seek(
                term[up_to_pivot], targets[query_idx[up_to_pivot]]
            )
            has_next = cursor < self._list_start[term + 1]
            query = query[has_next]
            term = term[has_next]
            cursor = cursor[has_next]
        return tuple(map(np.concatenate, zip(*hits)))

    def _pivots(
        self, query: np.ndarray, term: np.ndarray, cursor: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the sorted cursors and pivot items of queries that can still reach ``threshold``."""
        order = np.argsort(query * self._beyond + self._items[cursor])
        query = query[order]
        term = term[order]
        cursor = cursor[order]
        is_query_start = is_run_start(query)
        query_idx = np.cumsum(is_query_start) - 1
        prefix_sums = np.cumsum(self._list_max[term])
        # The tolerance absorbs rounding error from taking one cumulative sum across all queries.
        meets_threshold = (
            prefix_sums
            - (prefix_sums - self._list_max[term])[is_query_start][query_idx]
            >= threshold - 1e-6
        )
        active_queries, pivot_idx = np.unique(
            query_idx[meets_threshold], return_index=True
        )
        is_active = np.isin(query_idx, active_queries)
        return (
            query[is_active],
            term[is_active],
            cursor[is_active],
            self._items[cursor[meets_threshold][pivot_idx]],
        )

    def _seek(self, term: np.ndarray, item: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._keys, term * self._beyond + item)
