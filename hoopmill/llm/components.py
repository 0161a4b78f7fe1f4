"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from hoopmill.runtime import Scratch


def find_component_roots(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the columns ``node`` and ``other``. Each iteration makes a node's smallest
    neighbour its parent, if smaller than the node, then compresses paths and contracts the trees.
    This converges in O(log n) iterations. Minima are aggregated map-side and joins are between
    materialized tables, so Spark can split the skewed partition of a high-degree node.
    """
    edges = scratch.table(_canonicalize_edges(edges))
    roots = None
    while True:
        parents = _compress_paths(
            edges.groupBy("node").agg(F.min("other").alias("root")), scratch
        )
        roots = (
            parents
            if roots is None
            else _replace_with_parents(roots, "root", parents).unionByName(parents)
        )
        edges = scratch.table(
            _canonicalize_edges(
                _replace_with_parents(
                    _replace_with_parents(edges, "node", parents), "other", parents
                )
            )
        )
        if roots is not parents:
            roots = scratch.table(roots)
        if edges.isEmpty():
            return roots


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger to the smaller node, dropping self-loops and duplicates."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _compress_paths(parents: DataFrame, scratch: Scratch) -> DataFrame:
    """Point every node at the root of its tree by pointer jumping."""
    parents = scratch.table(parents)
    while True:
        updated = scratch.table(
            _replace_with_parents(
                parents.withColumn("before", col("root")), "root", parents
            )
        )
        parents = updated.drop("before")
        if updated.filter(col("root") != col("before")).isEmpty():
            return parents


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    lookup = parents.select(col("node").alias(column), col("root").alias("target"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, coalesce("target", column)).select(*df.columns)
