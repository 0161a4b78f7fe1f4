"""Exact k-nearest-neighbour search within groups, without comparing all pairs.

Each group's space is partitioned into cells of bounded size, one axis at a time as in a k-d tree.
The splits are stored as DataFrames, so their number scales with the data. A first pass searches a
point's own cell to get a radius, and a second searches only the other cells within that radius.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    when,
)

from hoopmill.functions.batches import as_matrix
from hoopmill.functions.columns import array_sum
from hoopmill.operators.joins import look_up
from hoopmill.operators.ranking import top_k
from hoopmill.runtime import materialize, get_shuffle_partitions

# Split points in standard deviations from the mean: the quartiles of a normal distribution.
_SPLIT_OFFSETS = (-0.6745, 0.0, 0.6745)
_CELL_KEY = ["group", "cell"]
_QUERY_BATCH_SIZE = 64
_ROUNDING_MARGIN = 1 + 1e-9


def nearest_neighbours(
    points: DataFrame, dimensions: int, k: int, cell_size: int = 4_096
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours in its group, by Euclidean distance and then id.

    Takes ``group``, ``id`` and ``vector``; returns ``group``, ``id``, ``rank_no``,
    ``neighbour_id`` and ``distance``. A point is never its own neighbour.
    """
    if cell_size <= k:
        raise ValueError("A cell must be able to hold a point and its neighbours")
    # Among identical vectors, only the first k + 1 can be neighbours and one query serves them all.
    sites = top_k(points, ["group", "vector"], ["id"], k + 1)
    sites = sites.withColumn("seeks", col("rank_no") == 1).drop("rank_no")
    sites, levels = _partition_into_cells(sites, dimensions, cell_size)

    home_cell_results = materialize(_search_cells(sites.filter("seeks"), sites, k + 1))
    results = home_cell_results
    if levels:
        routed_queries = _route_to_nearby_cells(
            home_cell_results.drop("found"), levels, dimensions
        )
        results = home_cell_results.unionByName(
            _search_cells(routed_queries, sites, k + 1)
        )

    candidates = results.select("group", "vector", explode("found").alias("other"))
    closest = (
        top_k(candidates, ["group", "vector"], ["other"], k + 1)
        .groupBy("group", "vector")
        .agg(sort_array(collect_list("other")).alias("closest"))
    )
    neighbours = F.slice(
        F.filter("closest", lambda candidate: candidate["id"] != col("id")), 1, k
    )
    return (
        look_up(points, closest, ["group", "vector"], "inner")
        .select("group", "id", posexplode(neighbours).alias("place", "other"))
        .select(
            "group",
            "id",
            (col("place") + 1).alias("rank_no"),
            col("other.id").alias("neighbour_id"),
            "other.distance",
        )
    )


def _partition_into_cells(
    sites: DataFrame, dimensions: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each site (indexed point) a ``cell`` and a ``radius`` that bounds its neighbour search."""
    sites = sites.withColumns({"cell": lit(""), "radius": lit(float("inf"))})
    levels = []
    while True:
        sites = materialize(sites)
        if sites.groupBy(*_CELL_KEY).count().filter(col("count") > cell_size).isEmpty():
            return sites, levels
        levels.append(materialize(_choose_splits(sites, dimensions, cell_size)))
        child_index = size(
            F.filter("cuts", lambda split: split < col("vector")[col("axis")])
        )
        child_cell = when(
            col("cuts").isNotNull(), concat("cell", child_index.cast("string"))
        )
        sites = (
            look_up(sites, levels[-1], _CELL_KEY)
            .withColumn("cell", coalesce(child_cell, "cell"))
            .withColumn("radius", coalesce("diagonal", "radius"))
            .select(*sites.columns)
        )


def _choose_splits(sites: DataFrame, dimensions: int, cell_size: int) -> DataFrame:
    """Return each oversized cell's highest-variance axis, split points and bounding box diagonal."""

    def compute_axis_stats(axis: int) -> Column:
        value = col("vector")[axis]
        return struct(
            (F.max(value) > F.min(value)).alias("varies"),
            stddev_pop(value).alias("deviation"),
            lit(axis).alias("axis"),
            avg(value).alias("mean"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )

    split_axis = array_max("axes")

    def compute_split(offset: float) -> Column:
        """Return a split point with sites on both sides, so that every split makes progress."""
        threshold = split_axis["mean"] + offset * split_axis["deviation"]
        is_in_range = (threshold >= split_axis["least"]) & (
            threshold < split_axis["greatest"]
        )
        return when(is_in_range, threshold).otherwise(split_axis["least"])

    squared_extents = transform(
        "axes", lambda axis: (axis["greatest"] - axis["least"]) ** 2
    )
    return (
        sites.groupBy(*_CELL_KEY)
        .agg(
            F.count("*").alias("size"),
            array(*map(compute_axis_stats, range(dimensions))).alias("axes"),
        )
        .filter(col("size") > cell_size)
        .select(
            *_CELL_KEY,
            split_axis["axis"].alias("axis"),
            sort_array(
                array_distinct(array(*map(compute_split, _SPLIT_OFFSETS)))
            ).alias("cuts"),
            sqrt(array_sum(squared_extents)).alias("diagonal"),
        )
    )


def _route_to_nearby_cells(
    queries: DataFrame, levels: list[DataFrame], dimensions: int
) -> DataFrame:
    """Traverse the tree to route each query point to every other cell within its radius."""
    columns = queries.columns
    routed = queries.withColumns(
        {"home": col("cell"), "cell": lit(""), "gaps": lit([0.0] * dimensions)}
    )
    value = col("vector")[col("axis")]
    child_index = col("slab")
    gap = greatest(
        lit(0.0), get("cuts", child_index - 1) - value, value - get("cuts", child_index)
    )
    squared_gaps = transform(
        "gaps",
        lambda previous, axis: greatest(previous, when(axis == col("axis"), gap * gap)),
    )
    child_indices = when(col("cuts").isNotNull(), sequence(lit(0), size("cuts")))
    for splits in levels:
        routed = (
            look_up(routed, splits, _CELL_KEY)
            .withColumn("slab", explode_outer(child_indices))
            .withColumns({"gaps": squared_gaps, "cell": concat_ws("", "cell", "slab")})
            .filter(sqrt(array_sum(col("gaps"))) <= col("radius") * _ROUNDING_MARGIN)
            .select(*routed.columns)
        )
    return routed.filter(col("cell") != col("home")).select(*columns)


def _search_cells(queries: DataFrame, sites: DataFrame, n_neighbours: int) -> DataFrame:
    """Find each query's ``n_neighbours`` nearest sites in its cell, and the radius enclosing them.

    A cell's sites are few and sort first, so they are buffered while any number of queries stream.
    """

    def search_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        site_batches = []
        for batch in batches:
            n_sites = len(batch) - batch["id"].null_count
            if n_sites:
                site_batches.append(batch[:n_sites])
            if n_sites < len(batch):
                yield search_batch(
                    batch[n_sites:], pa.Table.from_batches(site_batches, batch.schema)
                )

    def search_batch(
        query_batch: pa.RecordBatch, site_table: pa.Table
    ) -> pa.RecordBatch:
        count = min(n_neighbours, len(site_table))
        indices, distances = _find_nearest_sites(
            as_matrix(query_batch["vector"]), as_matrix(site_table["vector"]), count
        )
        neighbours = pa.StructArray.from_arrays(
            [
                pa.array(distances.ravel()),
                site_table["id"].combine_chunks().take(indices.ravel()),
            ],
            ["distance", "id"],
        )
        radius = distances[:, -1] if count == n_neighbours else query_batch["radius"]
        neighbour_lists = pa.ListArray.from_arrays(
            np.arange(len(query_batch) + 1) * count, neighbours
        )
        passthrough_columns = {
            name: query_batch[name] for name in [*_CELL_KEY, "vector"]
        }
        return pa.record_batch(
            passthrough_columns | {"radius": radius, "found": neighbour_lists}
        )

    query_rows = queries.select(*_CELL_KEY, "vector", col("radius").cast("double"))
    schema = (
        "group string, cell string, vector array<double>, radius double,"
        " found array<struct<distance: double, id: string>>"
    )
    return (
        query_rows.unionByName(
            sites.select(*_CELL_KEY, "vector", "id"), allowMissingColumns=True
        )
        .repartition(get_shuffle_partitions(sites.sparkSession), *_CELL_KEY)
        .sortWithinPartitions(*_CELL_KEY, asc_nulls_last("id"))
        .groupBy(*_CELL_KEY)
        .applyInArrow(search_cell, schema)
    )


def _find_nearest_sites(
    queries: np.ndarray, sites: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's nearest sites; ties go to the lower index."""
    indices = np.zeros((len(queries), count), int)
    nearest_sq_distances = np.zeros((len(queries), count))
    site_coords = np.ascontiguousarray(sites.T)
    for start in range(0, len(queries) if count else 0, _QUERY_BATCH_SIZE):
        chunk = slice(start, start + _QUERY_BATCH_SIZE)
        sq_distances = sum(
            (q[:, None] - s) ** 2 for q, s in zip(queries[chunk].T, site_coords)
        )
        row_indices = np.arange(len(sq_distances))
        for rank in range(count):
            nearest = sq_distances.argmin(axis=1)
            indices[chunk, rank], nearest_sq_distances[chunk, rank] = (
                nearest,
                sq_distances[row_indices, nearest],
            )
            sq_distances[row_indices, nearest] = np.inf
    return indices, np.sqrt(nearest_sq_distances)
