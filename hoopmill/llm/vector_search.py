"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

Each corpus row is indexed in several hash tables (see ``multiprobe``). Adjacent buckets are grouped
into regions, regions are distributed across cells, and a query is routed only to the cells that
contain a bucket it probes. It is scored exactly against the rows in those buckets, and the top
results are merged across tables.

A cell with too many rows or queries is salted into task-sized tiles, so buckets are never
truncated. Queries whose probes return too few candidates fall back to exact search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    broadcast,
    col,
    dense_rank,
    desc,
    explode,
    greatest,
    hypot,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    xxhash64,
)

from hoopmill.llm.arrays import expand_ranges, is_run_start
from hoopmill.llm.multiprobe import REGION_SHIFT, HashTables, TuningSettings
from hoopmill.llm.tables import broadcast_if_small
from hoopmill.runtime import Scratch, materialize, get_task_slots

_MAX_BATCH_ELEMENTS = 2**21


@dataclass(frozen=True)
class SearchSettings:
    """The number of neighbours to return and the index tuning options.

    Tuning uses ``sample_queries`` queries, their exact neighbours in the full corpus, and a corpus
    sample of the same size. Each task holds about ``tile_numbers`` vector elements from the corpus
    and as many from the queries; this setting does not affect the result.
    """

    k: int = 20
    tuning: TuningSettings = TuningSettings()
    sample_queries: int = 256
    tile_numbers: int = 2**21

    def __post_init__(self):
        if min(self.k, self.sample_queries, self.tile_numbers) < 1:
            raise ValueError("k, sample_queries and tile_numbers must be positive")


def fit_hash_tables(
    corpus: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> HashTables:
    """Tune the bucket width, hashes and probes by measuring recall against an exact search."""
    corpus = _filter_valid_vectors(corpus)
    n_rows, single_bucket = _profile_vectors(corpus)
    with Scratch(corpus.sparkSession) as scratch:
        query_sample = scratch.table(
            _sample_rows(_filter_valid_vectors(queries), settings.sample_queries)
        )
        ground_truth = broadcast(
            _search_by_tile(corpus, query_sample, single_bucket, settings, scratch)
        )
        pairs = (
            corpus.join(ground_truth, "vec_id")
            .join(broadcast(query_sample.toDF("query_id", "query")), "query_id")
            .groupBy("query_id", "rank")
            .agg(F.min("query").alias("query"), F.min("embedding").alias("embedding"))
            .toArrow()
            .sort_by([("query_id", "ascending"), ("rank", "ascending")])
        )
    if not len(pairs):
        return single_bucket
    corpus_sample = _sample_rows(corpus, settings.sample_queries).toArrow()
    vectors = pairs["query"], pairs["embedding"], corpus_sample["embedding"]
    matrices = (_as_matrix(column, single_bucket.dimensions) for column in vectors)
    return settings.tuning.fit(*matrices, n_rows, single_bucket.longest)


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    tables: HashTables,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``, and ``tables`` must be fitted on the same corpus.
    The score is the inner product, summed left to right in double precision. A query never matches
    its own id, and gets all other rows if there are fewer than ``k``. Ties go to the smaller id.

    Corpus rows and queries are dropped if their id is null, or if their vector is null, empty, all
    zeros or contains a null or non-finite value. Vectors may have any length; shorter ones are
    zero-padded. Duplicate rows count once, distinct rows with the same id are separate candidates,
    and queries with the same id share one result set. If either input is empty, so is the result.
    Other columns are ignored.
    """
    corpus = _filter_valid_vectors(corpus)
    queries = _filter_valid_vectors(queries)
    with Scratch(corpus.sparkSession) as scratch:
        results = _search_by_tile(corpus, queries, tables, settings, scratch)
        complete_ids = results.filter(col("rank") == settings.k).select("query_id")
        fallback_queries = scratch.table(
            queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if not fallback_queries.isEmpty():
            single_bucket = HashTables.draw(tables.dimensions, tables.longest, (1, 0))
            exact_results = _search_by_tile(
                corpus, fallback_queries, single_bucket, settings, scratch
            )
            results = results.join(complete_ids, "query_id", "left_semi").unionByName(
                exact_results
            )
        return materialize(results)


def exact_neighbours(
    corpus: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Run the exact, tiled brute-force search that ``nearest_neighbours`` approximates."""
    corpus = _filter_valid_vectors(corpus)
    queries = _filter_valid_vectors(queries)
    with Scratch(corpus.sparkSession) as scratch:
        return materialize(
            _search_by_tile(
                corpus, queries, _profile_vectors(corpus)[1], settings, scratch
            )
        )


def measure_recall(results: DataFrame, exact_results: DataFrame) -> float:
    """Return the fraction of exact neighbours present in ``results``, or 1 if there are none."""
    missed = exact_results.join(results, ["query_id", "vec_id"], "left_anti")
    return 1 - missed.count() / max(exact_results.count(), 1)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    values = col("embedding").cast("array<double>")
    max_abs = greatest(array_max(values), -array_min(values))
    # Also rejects null elements: array_contains returns null if there is no match but a null.
    is_complete = ~array_contains(values, float("nan"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_complete
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return df.filter(is_valid).select(col("vec_id").cast("bigint"), "embedding")


def _sample_rows(df: DataFrame, count: int) -> DataFrame:
    return df.orderBy(xxhash64("vec_id"), "embedding").limit(count)


def _profile_vectors(df: DataFrame) -> tuple[int, HashTables]:
    """Return the row count and a single-bucket hash table for exact search."""
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    max_exprs = F.max(F.size("embedding")), F.max(norm)
    n_rows, dimensions, max_norm = df.agg(F.count("*"), *max_exprs).first()
    return n_rows, HashTables.draw(dimensions or 1, max_norm or 1.0, (1, 0))


def _search_by_tile(
    corpus: DataFrame,
    queries: DataFrame,
    tables: HashTables,
    settings: SearchSettings,
    scratch: Scratch,
) -> DataFrame:
    """Cogroup the corpus and queries by tile, then merge each query's top ``k`` across tiles."""
    k = settings.k
    dimensions = tables.dimensions
    n_tables = len(tables.origins)
    rows_per_tile = max(settings.tile_numbers // dimensions, 1)
    index = scratch.table(_with_buckets(corpus, tables, k))
    min_cells_per_table = 2 * get_task_slots(corpus.sparkSession) / n_tables
    cells_per_table = ceil(max(2 * index.count() / rows_per_tile, min_cells_per_table))
    probes = scratch.table(_route_queries(queries, tables, cells_per_table))
    region = shiftright("bucket", REGION_SHIFT)
    entries = (
        index.select(
            "vec_id", "embedding", posexplode("buckets").alias("table_no", "bucket")
        )
        .withColumn(
            "cell", pmod(region, lit(cells_per_table)) * n_tables + col("table_no")
        )
        .drop("table_no")
    )

    def count_salts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / rows_per_tile).alias(name))

    salt_counts = scratch.table(
        count_salts(entries, "row_lanes").join(
            count_salts(probes, "query_lanes"), "cell"
        )
    )
    n_tiles = (
        salt_counts.agg(F.sum(col("row_lanes") * col("query_lanes"))).first()[0] or 1
    )
    salt_counts = broadcast_if_small(salt_counts)

    def group_by_tile(
        df: DataFrame, row_salt: Column, query_salt: Column
    ) -> GroupedData:
        tile_keys = ["cell", "row_lane", "query_lane"]
        salted = df.join(salt_counts, "cell").select(
            *df.columns, row_salt.alias("row_lane"), query_salt.alias("query_lane")
        )
        return salted.repartition(n_tiles, *tile_keys).groupBy(*tile_keys)

    def search_tile(corpus_tile: pa.Table, query_tile: pa.Table) -> pa.Table:
        return _top_k_in_tile(corpus_tile, query_tile, dimensions, k)

    hits = (
        group_by_tile(entries, _hash_salt("row_lanes"), _explode_salts("query_lanes"))
        .cogroup(
            group_by_tile(
                probes, _explode_salts("row_lanes"), _hash_salt("query_lanes")
            )
        )
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score double")
    )
    # A row found in several tables has the same score in each, so its duplicates share a dense rank.
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return scratch.table(ranked.filter(col("rank") <= k).distinct())


def _hash_salt(salt_count_col: str) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), salt_count_col)


def _explode_salts(salt_count_col: str) -> Column:
    return explode(sequence(lit(0), col(salt_count_col) - 1))


def _with_buckets(corpus: DataFrame, tables: HashTables, k: int) -> DataFrame:
    """Add a ``buckets`` column with the row's bucket in each hash table.

    Ties go to the smaller id, so among identical vectors in a batch only the ``k + 1`` smallest ids
    can appear in a result (the extra one allows for the query's own id). The rest are dropped.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, tables.dimensions):
            ids, matrix = _Vectors.of(batch, tables.dimensions)
            as_bytes = matrix.view(f"V{matrix[0].nbytes}").ravel()
            group_ids = np.unique(as_bytes, return_inverse=True)[1]
            keep_idx = _top_k_per_group(group_ids, k + 1, ids)
            keys = tables.buckets(matrix[keep_idx])
            offsets = np.arange(0, keys.size + 1, keys.shape[1])
            buckets = pa.ListArray.from_arrays(offsets, keys.ravel())
            yield batch.take(keep_idx).append_column("buckets", buckets)

    return corpus.mapInArrow(
        hash_batches, f"{_schema_ddl(corpus)}, buckets array<bigint>"
    )


def _route_queries(
    queries: DataFrame, tables: HashTables, cells_per_table: int
) -> DataFrame:
    """Return one row per query and probed ``cell``, with the ``buckets`` to probe in that cell."""
    n_tables = len(tables.origins)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(
            batches, n_tables * tables.n_probes * tables.dimensions
        ):
            keys = tables.probes(_as_matrix(batch["embedding"], tables.dimensions))
            cells = (keys >> REGION_SHIFT) % cells_per_table * n_tables + np.arange(
                n_tables
            )[:, None]
            query_idx = np.repeat(np.arange(len(batch)), keys[0].size)
            order = np.lexsort((cells.ravel(), query_idx))
            cells = cells.ravel()[order]
            starts = np.flatnonzero(is_run_start(query_idx) | is_run_start(cells))
            buckets = pa.ListArray.from_arrays(
                np.append(starts, keys.size), keys.ravel()[order]
            )
            routed = batch.take(query_idx[starts]).append_column("cell", cells[starts])
            yield routed.append_column("buckets", buckets)

    return queries.mapInArrow(
        route_batches, f"{_schema_ddl(queries)}, cell bigint, buckets array<bigint>"
    )


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], elements_per_row: int
) -> Iterator[pa.RecordBatch]:
    step = max(_MAX_BATCH_ELEMENTS // elements_per_row, 1)
    return (
        batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
    )


def _as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padded or truncated to ``dimensions`` columns.

    Truncation is safe because the extra elements would only be multiplied by zeros.
    """
    vectors = pa.chunked_array(vectors).combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


class _Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, dimensions: int) -> "_Vectors":
        return cls(
            batch["vec_id"].to_numpy(), _as_matrix(batch["embedding"], dimensions)
        )


def _top_k_per_group(groups: np.ndarray, k: int, *sort_keys: np.ndarray) -> np.ndarray:
    """Return the indices of the first ``k`` rows per group, sorted and distinct on ``sort_keys``."""
    order = np.lexsort((*reversed(sort_keys), groups))
    order = order[
        np.any([is_run_start(column[order]) for column in (groups, *sort_keys)], axis=0)
    ]
    starts = np.flatnonzero(is_run_start(groups[order]))
    return order[
        expand_ranges(starts, np.minimum(np.diff(starts, append=len(order)), k))
    ]


def _top_k_in_tile(
    corpus_tile: pa.Table, query_tile: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` rows from the buckets it probes in this tile.

    Candidates are prefiltered by matrix multiplication, with a tolerance for rounding error. They
    are then rescored in a fixed summation order, so a pair gets the same score in every tile.
    """
    corpus_tile = corpus_tile.sort_by("bucket")
    corpus = _Vectors.of(corpus_tile, dimensions)
    queries = _Vectors.of(query_tile, dimensions)
    score_bound = np.abs(queries.matrix).sum(axis=1) * np.abs(corpus.matrix).max(
        initial=0
    )
    tolerance = 4 * dimensions * np.finfo(float).eps * score_bound
    # A row duplicated across batches must count only once towards a query's top-k threshold.
    is_duplicate = np.ones(len(corpus_tile), bool)
    is_duplicate[np.unique(corpus.ids, return_index=True)[1]] = False
    top_scores = np.full((len(query_tile), k), -np.inf)

    def rerank(chunks: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        query_idx, row_idx, approx_scores = map(np.concatenate, zip(*chunks))
        keep_mask = approx_scores >= top_scores[query_idx, 0] - tolerance[query_idx]
        query_idx = query_idx[keep_mask]
        row_idx = row_idx[keep_mask]
        scores = approx_scores[keep_mask]
        for i in range(
            0, len(query_idx), step := max(_MAX_BATCH_ELEMENTS // dimensions, 1)
        ):
            products = (
                queries.matrix[query_idx[i : i + step]]
                * corpus.matrix[row_idx[i : i + step]]
            )
            scores[i : i + step] = np.cumsum(products, axis=1)[:, -1] + 0.0
        top_idx = _top_k_per_group(query_idx, k, -scores, corpus.ids[row_idx])
        return query_idx[top_idx], row_idx[top_idx], scores[top_idx]

    candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    n_candidates = 0
    for query_idx, bucket in _iter_bucket_probes(
        corpus_tile["bucket"].to_numpy(), query_tile["buckets"].combine_chunks()
    ):
        scores = queries.matrix[query_idx] @ corpus.matrix[bucket].T
        is_not_self = queries.ids[query_idx, None] != corpus.ids[bucket]
        masked_scores = np.where(is_not_self & ~is_duplicate[bucket], scores, -np.inf)
        top_scores[query_idx] = np.partition(
            np.hstack([top_scores[query_idx], masked_scores]), -k
        )[:, -k:]
        query_pos, row_idx = np.nonzero(
            is_not_self
            & (scores >= (top_scores[query_idx, 0] - tolerance[query_idx])[:, None])
        )
        candidates.append(
            (query_idx[query_pos], row_idx + bucket.start, scores[query_pos, row_idx])
        )
        if (n_candidates := n_candidates + len(query_pos)) > _MAX_BATCH_ELEMENTS:
            candidates, n_candidates = [rerank(candidates)], 0
    query_idx, row_idx, scores = rerank(candidates)
    return pa.table(
        {
            "query_id": queries.ids[query_idx],
            "vec_id": corpus.ids[row_idx],
            "score": scores,
        }
    )


def _iter_bucket_probes(
    buckets: np.ndarray, probes: pa.ListArray
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield (query indices, row slice) per probed bucket, with the queries in bounded batches.

    ``buckets`` must be sorted.
    """
    probe_keys = probes.flatten().to_numpy()
    query_idx = probes.value_parent_indices().to_numpy()
    order = _top_k_per_group(probe_keys, len(probes), query_idx)
    probe_keys = probe_keys[order]
    query_idx = query_idx[order]
    keys, starts, sizes = np.unique(buckets, return_index=True, return_counts=True)
    probe_starts = np.searchsorted(probe_keys, keys)
    probe_ends = np.searchsorted(probe_keys, keys, "right")
    for start, size, probe_start, probe_end in zip(
        starts, sizes, probe_starts, probe_ends
    ):
        for i in range(
            probe_start, probe_end, step := max(_MAX_BATCH_ELEMENTS // size, 1)
        ):
            yield query_idx[i : min(i + step, probe_end)], slice(start, start + size)
