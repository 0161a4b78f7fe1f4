"""An exact self-join of documents by the Jaccard similarity of their word shingles.

The join works in the metric space of Jaccard distance. Pivots partition a region into Voronoi
cells, and documents near a boundary are replicated into window partitions. Both are split
recursively until they fit in a task, which continues the same partitioning (see ``voronoi``).

Unrelated texts are all at distance one from each other, so pivots cannot separate them. The corpus
is therefore first split into blocks by prefix filtering, which guarantees that no link (a matching
pair) crosses blocks. Documents with identical shingle sets are deduplicated before the join.

Regions emit a spanning forest and each document's link count, never the pairs themselves. A large
region that pivots can no longer split is tiled if link counts are required. If only its connected
components are needed, most of its pairs are never generated (see ``tight_regions``).
Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from hoopmill.llm import tight_regions, voronoi
from hoopmill.llm.components import find_component_roots
from hoopmill.llm.shingles import build_shingle_sets
from hoopmill.llm.tables import (
    broadcast_if_small,
    select_id_and_text,
    with_surrogate_ids,
    exclude_ids,
    drop_duplicate_docs,
)
from hoopmill.llm.voronoi import BOTH, CORE, LEFT, RIGHT
from hoopmill.operators.joins import look_up
from hoopmill.runtime import (
    Scratch,
    materialize,
    get_shuffle_partitions,
    repartition_small_input,
)

_MEMBER = ["region", "side", "doc_id", "n_copies", "n_shingles", "shingles"]


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. Documents are linked if their Jaccard similarity is at least ``min_percent``.

    ``region_documents`` and ``region_shingles`` limit how much data a task holds at once. They do
    not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    region_documents: int = 1024
    region_shingles: int = 2**21

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent from 1 to 100"
            )


def similarity_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each ``doc_id``.

    ``component_id`` is the minimum id in the document's connected component. The similarity
    threshold is inclusive. A text that is null or has no words has an empty shingle set and no
    links. Rows with the same id count as one document, represented by their largest set. Rows with
    a null id are dropped. Empty input gives an empty result; other columns are ignored. Each text,
    however long, is shingled in a single task and then takes eight bytes per shingle.

    Counting links in a large cluster of near-duplicates requires comparing all of its pairs.
    """
    return _self_join(docs, settings, count_links=True)


def similarity_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the result of ``similarity_components`` without ``n_links``, edge cases included.

    The components are still exact, but pairs already known to be connected can be skipped. For a
    large cluster of near-duplicates, this is far cheaper than comparing all pairs.
    """
    return _self_join(docs, settings, count_links=False)


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the minimum id per component and one copy of repeated rows.

    Texts without words are kept. A row with a null id is dropped in favor of any duplicate that
    has an id.
    """
    docs = drop_duplicate_docs(docs)
    components = similarity_groups(with_surrogate_ids(docs), settings)
    return exclude_ids(docs, components.filter(col("doc_id") != col("component_id")))


def _self_join(docs: DataFrame, settings: JoinSettings, count_links: bool) -> DataFrame:
    texts = repartition_small_input(
        select_id_and_text(docs).filter(col("doc_id").isNotNull())
    )
    with Scratch(docs.sparkSession) as scratch:
        doc_stats = scratch.table(_describe_documents(texts, settings, scratch))
        classes = scratch.table(
            doc_stats.filter(col("n_shingles") > 0)
            .groupBy("fingerprint")
            .agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("n_copies"),
                bool_or("may_link").alias("may_link"),
            )
        )
        sets = scratch.table(
            _build_class_shingle_sets(
                classes.filter("may_link").drop("may_link"), texts, settings
            )
        )
        blocks = _partition_by_prefix_filter(sets, settings, scratch)
        forest = _join_recursively(blocks, settings, count_links, scratch)
        result = _expand_to_documents(
            doc_stats, classes, forest, find_component_roots(forest, scratch)
        )
        return materialize(result if count_links else result.drop("n_links"))


def _describe_documents(
    texts: DataFrame, settings: JoinSettings, scratch: Scratch
) -> DataFrame:
    """Compute each document's set size, fingerprint and ``may_link`` candidate flag.

    A document cannot match if it has more shingles unique to it than the threshold allows.
    Counting them over part of the hash range gives a lower bound, which safely prunes most
    documents at a fraction of the cost. The rest are compared using their full sets.
    """
    max_distance_percent = 100 - settings.min_percent
    sample_fraction = 1.5 * max_distance_percent / 100
    sampled_sets = scratch.table(
        build_shingle_sets(texts, settings.shingle_words, sample_fraction)
    )
    unique_counts = (
        sampled_sets.select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_holder"))
        .filter(col("doc_id") == col("last_holder"))
        .groupBy("doc_id")
        .agg(count("*").alias("n_private"))
    )
    largest_set = F.max(struct("n_shingles", "fingerprint"))
    is_prunable = 100 * coalesce("n_private", lit(0)) > max_distance_percent * col(
        "set.n_shingles"
    )
    return (
        sampled_sets.groupBy("doc_id")
        .agg(largest_set.alias("set"), count("*").alias("n_rows"))
        .join(unique_counts, "doc_id", "left")
        .select(
            "doc_id", "set.*", ((col("n_rows") > 1) | ~is_prunable).alias("may_link")
        )
    )


def _build_class_shingle_sets(
    classes: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Build the full shingle set of each class of identical sets, keyed by its minimum id."""
    representatives = texts.join(
        broadcast_if_small(classes.select("doc_id")), "doc_id", "left_semi"
    )
    join_keys = ["doc_id", "fingerprint"]
    sets = build_shingle_sets(representatives, settings.shingle_words).dropDuplicates(
        join_keys
    )
    return sets.join(classes, join_keys).drop("fingerprint")


def _partition_by_prefix_filter(
    sets: DataFrame, settings: JoinSettings, scratch: Scratch
) -> DataFrame:
    """Assign the sets to initial regions such that no link crosses regions.

    With shingles ordered by ascending document frequency, two matching sets must share a shingle
    in their prefixes. Connecting each set to its prefix shingles therefore connects all candidate
    pairs. Shingles with the same document frequency and minimum document id are adjacent in that
    order and are treated as a single blocking key.
    """
    postings = sets.select("doc_id", "n_shingles", explode("shingles").alias("shingle"))
    shared_shingles = scratch.table(
        postings.groupBy("shingle")
        .agg(count("*").alias("n_holders"), F.min("doc_id").alias("first_holder"))
        .filter(col("n_holders") > 1)
    )
    blocking_keys = ["n_holders", "first_holder"]
    frequency_desc_window = Window.partitionBy("doc_id").orderBy(
        *map(desc, blocking_keys)
    )
    prefixes = scratch.table(
        postings.join(shared_shingles, "shingle")
        .groupBy("doc_id", "n_shingles", *blocking_keys)
        .count()
        .withColumn("this_and_commoner", F.sum("count").over(frequency_desc_window))
        .filter(
            100 * col("this_and_commoner") >= settings.min_percent * col("n_shingles")
        )
        .select(col("doc_id").alias("node"), *blocking_keys)
    )
    min_node_per_key = scratch.table(
        prefixes.groupBy(*blocking_keys).agg(F.min("node").alias("other"))
    )
    roots = find_component_roots(
        prefixes.join(min_node_per_key, blocking_keys), scratch
    )
    block_id = coalesce("root", "doc_id").cast("string")
    members = sets.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return members.withColumns({"region": block_id, "side": lit(BOTH)}).select(*_MEMBER)


def _join_recursively(
    members: DataFrame, settings: JoinSettings, count_links: bool, scratch: Scratch
) -> DataFrame:
    """Split regions level by level until each fits in a task or is a clique, then join them.

    Returns one row per region and linked set: the ``node``, an ``other`` node it is connected to
    in that region, and its ``n_links`` to documents there (null if not counted). No pair appears
    in more than one region.
    """
    members = scratch.table(members.withColumn("parent_pairs", lit(float("inf"))))
    small_dfs, stalled_dfs, forests = [], [], []
    while True:
        region_stats = scratch.table(_compute_region_stats(members, settings))
        small_dfs.append(
            members.join(region_stats.filter("fits"), "region", "left_semi").select(
                *_MEMBER
            )
        )
        oversized_regions = region_stats.filter(~col("fits"))
        stalled_flags = {
            row.stalled
            for row in oversized_regions.select("stalled").distinct().collect()
        }
        oversized_members = look_up(
            members.select(*_MEMBER), oversized_regions, ["region"], "inner"
        )
        if True in stalled_flags:
            stalled_dfs.append(oversized_members.filter("stalled"))
        if False not in stalled_flags:
            break
        members = scratch.table(
            _split_by_pivots(oversized_members.filter(~col("stalled")), settings)
        )
        forests.append(_join_cliques(members.filter(col("side") == CORE)))

    if count_links:
        small_dfs += map(_split_evenly, stalled_dfs)
    elif stalled_dfs:
        tile_limits = tight_regions.TileLimits(
            settings.region_documents, settings.region_shingles // 2 + 1
        )
        stalled_members = reduce(DataFrame.union, stalled_dfs).select(*_MEMBER)
        edges = tight_regions.connect(
            stalled_members, settings.min_percent, tile_limits, scratch
        )
        forests.append(edges.withColumn("n_links", lit(None).cast("bigint")))
    forests.append(_join_regions(reduce(DataFrame.union, small_dfs), settings))
    return scratch.table(reduce(DataFrame.unionByName, forests))


def _compute_region_stats(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute whether each region fits in a task and whether its last split stalled.

    Also computes the number of salt buckets (the ``*_lanes`` columns), each half a task's capacity,
    for the whole region and for each side. Regions with no pairs to compare are dropped.
    """
    side = col("side")

    def count_buckets(condition: Column) -> Column:
        document_load = count_if(condition) / settings.region_documents
        shingle_load = (
            F.sum(when(condition, col("n_shingles"))) / settings.region_shingles
        )
        return least(
            ceil(2 * greatest(document_load, shingle_load)), count_if(condition)
        )

    n_both, n_left, n_right = (
        count_if(side == value) * 1.0 for value in (BOTH, LEFT, RIGHT)
    )
    n_pairs = n_both * (n_both - 1) / 2 + n_left * n_right
    return (
        members.groupBy("region")
        .agg(
            n_pairs.alias("n_pairs"),
            (n_pairs > voronoi.STALL_RATIO * F.max("parent_pairs")).alias("stalled"),
            count_buckets(lit(True)).alias("n_lanes"),
            count_buckets(side != RIGHT).alias("left_lanes"),
            count_buckets(side != LEFT).alias("right_lanes"),
        )
        .filter(col("n_pairs") > 0)
        .withColumn("fits", col("n_lanes") <= 2)
    )


def _hash_salt(n_buckets: Column) -> Column:
    return pmod(xxhash64("region", "doc_id"), n_buckets)


def _explode_salts(n_buckets: Column) -> Column:
    return explode(sequence(lit(0), n_buckets - 1))


def _split_by_pivots(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Split regions into Voronoi cells and windows, replicating the pivots to each salt bucket."""
    hash_order_window = Window.partitionBy("region").orderBy(
        xxhash64("doc_id", "region"), "doc_id"
    )
    n_buckets = col("n_lanes")
    pivots = (
        members.withColumn("pivot_no", row_number().over(hash_order_window))
        .filter(col("pivot_no") <= voronoi.NUM_PIVOTS)
        .select("region", _explode_salts(n_buckets), "pivot_no", "shingles")
        .toDF("pivot_region", "pivot_lane", "pivot_no", "pivot")
    )
    radius = 1 - settings.min_percent / 100

    def assign_partitions(bucket: pa.Table, bucket_pivots: pa.Table) -> pa.Table:
        sorted_pivots = bucket_pivots.sort_by("pivot_no")["pivot"].combine_chunks()
        sets = bucket["shingles"].combine_chunks()
        sides = bucket["side"].to_numpy()
        row_indices, part_ids, new_sides = voronoi.VoronoiPartition(
            sorted_pivots, radius
        ).assign(sets, sides)
        return (
            bucket.take(row_indices)
            .append_column("part", [part_ids])
            .append_column("new_side", [new_sides])
        )

    salted = members.select(*_MEMBER, _hash_salt(n_buckets).alias("lane"), "n_pairs")
    schema = ", ".join(f"{name} {dtype}" for name, dtype in salted.dtypes)
    return (
        salted.groupBy("region", "lane")
        .cogroup(pivots.groupBy("pivot_region", "pivot_lane"))
        .applyInArrow(assign_partitions, f"{schema}, part bigint, new_side bigint")
        .withColumn("region", concat_ws("/", "region", "part"))
        .withColumn("side", col("new_side").cast("int"))
        .select(*_MEMBER, col("n_pairs").alias("parent_pairs"))
    )


def _split_evenly(members: DataFrame) -> DataFrame:
    """Tile regions too dense for pivots: each salt bucket is a cell, each bucket pair a window."""
    side = col("side")
    n_left_buckets = col("left_lanes")
    n_right_buckets = col("right_lanes")
    salt = _hash_salt(when(side == RIGHT, n_right_buckets).otherwise(n_left_buckets))
    other_salt = col("other_lane")
    n_other_buckets = when(side == RIGHT, n_left_buckets).otherwise(n_right_buckets)
    new_side = (
        when(side != BOTH, side)
        .when(salt < other_salt, LEFT)
        .when(salt > other_salt, RIGHT)
    )
    salt_pair = concat_ws("x", salt, other_salt)
    swapped_pair = concat_ws("x", other_salt, salt)
    tile_id = when(side == RIGHT, swapped_pair).otherwise(salt_pair)
    return (
        members.withColumn("other_lane", _explode_salts(n_other_buckets))
        .withColumn("side", new_side.otherwise(BOTH))
        .withColumn("region", concat_ws("/", "region", tile_id))
        .select(*_MEMBER)
    )


def _join_cliques(members: DataFrame) -> DataFrame:
    """Compute edges and link counts for cliques by aggregation, since all their pairs match."""
    clique_stats = members.groupBy("region").agg(
        F.min("doc_id").alias("other"), F.sum("n_copies").alias("n_documents")
    )
    n_links = (col("n_documents") - col("n_copies")).alias("n_links")
    joined = look_up(members, clique_stats, ["region"], "inner")
    return joined.select(col("doc_id").alias("node"), "other", n_links)


def _join_regions(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Join each region in a single task, which keeps splitting it while that reduces the work.

    Range partitioning balances the number of sets per partition, avoiding the skew that arises
    when several large regions hash to the same one.
    """
    min_percent = settings.min_percent

    def join_region(region: pa.Table) -> pa.Table:
        region = region.sort_by("doc_id")
        ids, n_copies, sides = (
            region[name].to_numpy() for name in ("doc_id", "n_copies", "side")
        )
        link_batches = voronoi.find_links(
            region["shingles"].combine_chunks(), sides, min_percent
        )
        links = np.hstack([np.empty((2, 0), np.int64), *link_batches])
        n_links = np.bincount(
            links.ravel(), n_copies[links[::-1].ravel()], len(ids)
        ).astype(np.int64)
        columns = [
            ids,
            ids[voronoi.label_connected_components(len(ids), links)],
            n_links,
        ]
        return pa.table(
            [column[n_links > 0] for column in columns], ["node", "other", "n_links"]
        )

    partitioned = members.repartitionByRange(
        get_shuffle_partitions(members.sparkSession), "region"
    )
    return partitioned.groupBy("region").applyInArrow(
        join_region, "node bigint, other bigint, n_links bigint"
    )


def _expand_to_documents(
    doc_stats: DataFrame, classes: DataFrame, forest: DataFrame, roots: DataFrame
) -> DataFrame:
    """Join each class's component and link count back to its documents, adding in-class links."""
    inter_class_links = forest.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    class_results = (
        classes.withColumnRenamed("doc_id", "node")
        .join(inter_class_links, "node", "left")
        .join(roots, "node", "left")
    )
    n_links = coalesce("n_links", lit(0)) + coalesce("n_copies", lit(1)) - 1
    return doc_stats.join(class_results, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "node", "doc_id").alias("component_id"),
        n_links.alias("n_links"),
    )
