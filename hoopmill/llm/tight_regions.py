"""Connected components of regions too dense for pivots to split, without comparing all pairs.

Such a region is a cluster of near-duplicates of one text. Each shingle set is encoded as its
differences from the region's centre, plus a threshold term, ``need``. Two sets are linked if and
only if their number of shared differences, times ``200 + 2 * min_percent``, is at least the sum of
their ``need`` values. This resolves most sets without any comparison:

- if a set's ``need`` plus the region's minimum is at most zero, those two sets are always linked;
- if that sum exceeds what all of the set's differences could contribute, the set has no links.

The remaining sets are compared in passes. Each pass uses the sets with the lowest ``need`` as
probes, since they are the most likely to match, finds all their links, removes them and contracts
the components. Two sets in a region's largest component are never compared, so the work stops
growing quadratically once most of the cluster is connected.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from hoopmill.llm import voronoi
from hoopmill.llm.components import find_component_roots
from hoopmill.llm.voronoi import BOTH, LEFT, RIGHT
from hoopmill.operators.joins import look_up
from hoopmill.runtime import Scratch, get_shuffle_partitions

_PASS_GROWTH = 3
_MEETING = ["region", "probe_side", "probes_lead"]
_TILE = [*_MEETING, "probe_lane", "target_lane"]


@dataclass(frozen=True)
class TileLimits:
    """Limits on the number of sets and total elements on one side of a tile."""

    sets: int
    elements: int


def connect(
    members: DataFrame, min_percent: int, tile_limits: TileLimits, scratch: Scratch
) -> DataFrame:
    """Return edges (``node``, ``other``) that span the components of linked sets in each region.

    ``members`` must have ``region``, ``side``, ``doc_id``, ``n_shingles`` and ``shingles``.
    """
    gain = 200 + 2 * min_percent
    variants = scratch.table(_encode_as_differences(members, min_percent, scratch))
    remaining = scratch.table(_link_to_hubs(variants))
    edges = [
        remaining.select(col("doc_id").alias("node"), col("component").alias("other"))
    ]
    n_probes = tile_limits.sets
    while not (
        remaining := scratch.table(_filter_merge_candidates(remaining, gain))
    ).isEmpty():
        remaining = scratch.table(_mark_probes(remaining, n_probes))
        roots = find_component_roots(
            _link_tiles(_assign_tiles(remaining, tile_limits), gain), scratch
        )
        edges.append(roots.select("node", "root"))
        remaining = scratch.table(
            remaining.filter(~col("is_probe"))
            .join(roots, col("component") == col("node"), "left")
            .withColumn("component", coalesce("root", "component"))
            .select(*variants.columns, "component")
        )
        n_probes *= _PASS_GROWTH
    return reduce(DataFrame.union, edges)


def _encode_as_differences(
    members: DataFrame, min_percent: int, scratch: Scratch
) -> DataFrame:
    """Compute each set's ``need`` and the ``differences`` from the centre that another set shares.

    The centre consists of the shingles found in more than half of a region's sets, so it is less
    than twice the mean set size.
    """
    member_key = ["region", "side", "doc_id"]
    region_sizes = members.groupBy("region").agg(count("*").alias("n_sets"))
    postings = members.select("region", explode("shingles").alias("shingle"))
    shingle_counts = postings.groupBy("region", "shingle").count()
    shingle_stats = scratch.table(
        look_up(
            shingle_counts.filter(col("count") > 1), region_sizes, ["region"], "inner"
        )
    )
    centres = (
        shingle_stats.filter(2 * col("count") > col("n_sets"))
        .groupBy("region")
        .agg(collect_list("shingle").alias("centre"))
    )
    centre = coalesce("centre", array())
    size_term = 2 * min_percent * col("n_shingles")
    need = size_term + (100 + min_percent) * (2 * size("missing") - size(centre)).cast(
        "bigint"
    )
    differences = concat("missing", array_except("shingles", centre))
    variants = scratch.table(
        look_up(members, centres, ["region"])
        .withColumn("missing", array_except(centre, "shingles"))
        .select(*member_key, need.alias("need"), differences.alias("differences"))
    )
    informative_shingles = shingle_stats.filter(col("count") < col("n_sets") - 1)
    shared = (
        variants.select(*member_key, explode("differences").alias("shingle"))
        .join(informative_shingles, ["region", "shingle"], "left_semi")
        .groupBy(*member_key)
        .agg(collect_list("shingle").alias("shared"))
    )
    shared_differences = coalesce("shared", array()).alias("differences")
    return variants.join(shared, member_key, "left").select(
        *member_key, "need", shared_differences
    )


def _link_to_hubs(variants: DataFrame) -> DataFrame:
    """Add ``component``: the id of the region's hub (the set with the lowest ``need``) if a link
    to it is guaranteed, otherwise the set's own id."""
    hubs = variants.groupBy("region").agg(F.min(struct("need", "doc_id")).alias("hub"))
    is_guaranteed_link = col("need") + col("hub.need") <= 0
    component = when(is_guaranteed_link, col("hub.doc_id")).otherwise(col("doc_id"))
    return (
        look_up(variants, hubs, ["region"])
        .withColumn("component", component)
        .drop("hub")
    )


def _filter_merge_candidates(variants: DataFrame, gain: int) -> DataFrame:
    """Keep the sets that could still merge two components.

    Adds ``leads``, which is true for sets in their region's largest component.
    """
    region_stats = (
        variants.groupBy("region", "component")
        .agg(count("*").alias("n_sets"), F.min("need").alias("need"))
        .groupBy("region")
        .agg(
            F.max(struct("n_sets", "component"))["component"].alias("leader"),
            F.min("need").alias("least_need"),
            count("*").alias("n_components"),
        )
        .filter(col("n_components") > 1)
    )
    return (
        look_up(variants, region_stats, ["region"], "inner")
        .filter(
            col("need") + col("least_need") <= gain * size("differences").cast("bigint")
        )
        .select(*variants.columns, (col("component") == col("leader")).alias("leads"))
    )


def _mark_probes(variants: DataFrame, n_probes: int) -> DataFrame:
    """Mark about ``n_probes`` sets per region with the lowest ``need``, breaking ties by hash."""
    cumulative_count = F.sum("count").over(Window.partitionBy("region").orderBy("need"))
    histogram = variants.groupBy("region", "need").count()
    quotas = histogram.withColumn(
        "places", n_probes - (cumulative_count - col("count"))
    )
    tiebreaker = pmod(xxhash64("doc_id", lit(n_probes)), "count")
    with_quota = look_up(variants, quotas, ["region", "need"], "inner")
    return with_quota.select(
        *variants.columns, (tiebreaker < col("places")).alias("is_probe")
    )


def _assign_tiles(variants: DataFrame, tile_limits: TileLimits) -> DataFrame:
    """Hash probes and their targets into buckets (lanes) and replicate rows so that each pair of a
    probe lane and a target lane forms one tile."""
    side = col("side")
    leads = col("leads")
    is_probe = col("is_probe")
    payload_columns = ["doc_id", "component", "need", "differences"]
    opposite_side = when(side == LEFT, RIGHT).when(side == RIGHT, LEFT).otherwise(BOTH)
    probes_lead = explode(when(leads, lit([False])).otherwise(lit([False, True])))
    probes = variants.filter(is_probe).select(
        "region", side, leads, is_probe, *payload_columns
    )
    targets = variants.select(
        "region", opposite_side, probes_lead, lit(False), *payload_columns
    )
    combined = probes.union(targets).toDF(*_MEETING, "is_probe", *payload_columns)

    row_weight = greatest(
        lit(1 / tile_limits.sets), size("differences") / tile_limits.elements
    )
    lane_counts = combined.groupBy(*_MEETING).agg(
        ceil(F.sum(when(is_probe, row_weight))).alias("probe_lanes"),
        ceil(F.sum(when(~is_probe, row_weight))).alias("target_lanes"),
    )
    n_replicas = when(is_probe, col("target_lanes")).otherwise(col("probe_lanes"))
    doc_hash = xxhash64("doc_id")
    other_lane = col("other_lane")
    return (
        look_up(combined, lane_counts.dropna(), _MEETING, "inner")
        .withColumn("other_lane", explode(sequence(lit(0), n_replicas - 1)))
        .withColumn(
            "probe_lane",
            when(is_probe, pmod(doc_hash, "probe_lanes")).otherwise(other_lane),
        )
        .withColumn(
            "target_lane",
            when(is_probe, other_lane).otherwise(pmod(doc_hash, "target_lanes")),
        )
        .select(*_TILE, "is_probe", "component", "need", "differences")
    )


def _link_tiles(tiles: DataFrame, gain: int) -> DataFrame:
    """Compare probes with targets per tile and return a spanning forest of linked components."""

    def link_tile(tile: pa.Table) -> pa.Table:
        is_probe = tile["is_probe"].to_numpy()
        need = tile["need"].to_numpy()
        probes = np.flatnonzero(is_probe)
        targets = np.flatnonzero(~is_probe)
        differences = tile["differences"].combine_chunks()
        n_shared = voronoi.cross_intersection_sizes(
            differences.take(probes), differences.take(targets)
        )
        probe_idx, target_idx = np.nonzero(
            gain * n_shared >= need[probes, None] + need[targets]
        )
        components, component_idx = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        edges = np.array(
            [component_idx[probes[probe_idx]], component_idx[targets[target_idx]]]
        )
        roots = components[voronoi.label_connected_components(len(components), edges)]
        is_merged = roots != components
        return pa.table({"node": components[is_merged], "other": roots[is_merged]})

    grouped = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *_TILE
    ).groupBy(*_TILE)
    return grouped.applyInArrow(link_tile, "node bigint, other bigint")
