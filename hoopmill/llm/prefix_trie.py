"""Build a trie of conversation prefixes to find shared prefixes and the savings from sharing them.

Each turn is hashed to a 128-bit id of its role and text, and each conversation is keyed by its
concatenated big-endian turn ids, so no text is shuffled. Identical conversations are deduplicated
by aggregation, the distinct keys are range-partitioned, and a task loads each range into an
adaptive radix tree (see ``radix_tree``). Only byte depths on a turn boundary become trie nodes.

Ranges hold roughly equal numbers of keys, however skewed the prefixes are. A node's keys are
contiguous, so only nodes on a range's leftmost and rightmost paths can span other ranges. Each
range's last key is replicated into the next range, which subtracts that key's own contribution.
The partial counts of these boundary nodes can then be summed.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    octet_length,
    sha2,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    unhex,
)

from hoopmill.llm.radix_tree import RadixTree
from hoopmill.llm.tables import broadcast_if_small
from hoopmill.runtime import Scratch, materialize, get_shuffle_partitions

ID_BYTES = 16
COUNT_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_length"]

_NODE_COLUMNS = ["node_id", "parent_id", "depth", "length"]
_RANGE_NODES_SCHEMA = (
    "node_id binary, parent_id binary, depth bigint, length bigint, conv_id bigint,"
    " parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint,"
    " saved_length bigint, on_border boolean"
)


class PrefixTrie(NamedTuple):
    """``nodes`` has a row per distinct prefix; ``ends`` maps each ``conv_id`` to its ``node_id``.

    A node's members are the conversations that start with its ``depth`` turns. Its columns are:

    - ``node_id`` and ``parent_id``, digests of the prefixes, stable across tables and runs;
    - ``length``, the length of its last turn;
    - ``conv_id`` and ``parent_conv_id``, the minimum member id of the node and of its parent;
    - ``n_convs``, ``n_children`` and ``n_leaves``, its member, child and subtree leaf counts;
    - ``saved_length``, the length saved in its subtree by storing each turn once, not per member.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    length: Column | None = None,
    range_turns: int = 2**18,
) -> PrefixTrie:
    """Build the prefix trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conversations`` may list additional ``conv_id`` values; those without turns end at the root.
    ``length`` measures a turn, by default in code points. ``range_turns`` is the target number of
    turns per task and does not affect the result.

    Turns are ordered by ``turn``, nulls first, with ties broken by turn id. Duplicate rows count as
    separate turns. A null role or text is treated as empty. Texts are never truncated, and each
    conversation is held in one row at 24 bytes per turn. Rows with a null ``conv_id`` are dropped.
    Empty input gives no nodes, not even a root. Other columns are ignored.
    """
    spark = turns.sparkSession
    with Scratch(spark) as scratch:
        paths = scratch.table(_build_path_keys(turns, conversations, length))
        n_turns = paths.agg(F.sum(size("lengths"))).first()[0] or 0
        n_ranges = max(get_shuffle_partitions(spark), ceil(n_turns / range_turns))
        keys = scratch.table(
            paths.groupBy("key")
            .agg(
                F.min("lengths").alias("lengths"),
                F.min("conv_id").alias("conv_id"),
                count("*").alias("n_convs"),
            )
            .repartitionByRange(n_ranges, "key")
            .withColumn("range_no", spark_partition_id())
        )
        ranges = (
            _replicate_boundary_keys(keys)
            .repartitionById(n_ranges, "range_no")
            .groupBy("range_no")
        )
        partial_nodes = scratch.table(
            ranges.applyInArrow(_build_range_nodes, _RANGE_NODES_SCHEMA)
        )
        ends = paths.select("conv_id", _digest(col("key")).alias("node_id"))
        return PrefixTrie(
            materialize(_merge_boundary_nodes(partial_nodes, scratch)),
            materialize(ends),
        )


def compute_terminal_digests(ends: DataFrame) -> DataFrame:
    """Return ``ends_sha256`` per ``node_id``: a hash of the sorted, comma-joined ids ending there.

    The ids are collected in contiguous chunks and hashed incrementally, so no task has to hold the
    full id list of a heavily duplicated conversation.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        digests = (
            (node_id, _sha256_of_list(ids for _, ids in node_chunks))
            for node_id, node_chunks in groupby(chunks, itemgetter(0))
        )
        while output_rows := list(islice(digests, 10_000)):
            yield pa.record_batch(list(zip(*output_rows)), ["node_id", "ends_sha256"])

    ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
    return (
        ends.groupBy("node_id", shiftright("conv_id", 14).alias("stretch"))
        .agg(ids.cast("binary").alias("ids"))
        .repartition("node_id")
        .sortWithinPartitions("node_id", "stretch")
        .select("node_id", "ids")
        .mapInArrow(hash_batches, "node_id binary, ends_sha256 string")
    )


def _digest(data: Column) -> Column:
    return unhex(substring(sha2(data, 256), 1, 2 * ID_BYTES))


def _sha256_of_list(parts: Iterator[bytes]) -> str:
    hasher = hashlib.sha256(next(parts))
    for part in parts:
        hasher.update(b"," + part)
    return hasher.hexdigest()


def _build_path_keys(
    turns: DataFrame, conversations: DataFrame | None, length: Column | None
) -> DataFrame:
    """Return the trie ``key`` and the turn ``lengths`` for each ``conv_id``."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    turn_id = _digest(concat_ws(":", octet_length(role), role, text))
    length = coalesce(F.length(text) if length is None else length, lit(0)).cast(
        "bigint"
    )
    conv_id = col("conv_id").cast("bigint")
    step = struct("turn", turn_id.alias("turn_id"), length.alias("length"))
    steps = turns.select(conv_id, step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    key = array_join(col("steps.turn_id").cast("array<string>"), "").cast("binary")
    return (
        steps.filter(col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(sort_array(collect_list("step")).alias("steps"))
        .select("conv_id", key.alias("key"), col("steps.length").alias("lengths"))
    )


def _replicate_boundary_keys(keys: DataFrame) -> DataFrame:
    """Copy each range's last key into the next range, counted as a single conversation.

    Spark picks its range boundaries from the keys, so only trailing ranges can be empty.
    """
    replicas = (
        keys.groupBy((col("range_no") + 1).alias("range_no"))
        .agg(F.max(struct("key", "lengths", "conv_id")).alias("last"))
        .select(
            "range_no", "last.*", lit(1).alias("n_convs"), lit(True).alias("is_lent")
        )
    )
    return keys.withColumn("is_lent", lit(False)).unionByName(replicas)


def _build_range_nodes(rows: pa.Table) -> pa.Table:
    """Build the trie nodes for one key range, subtracting the replicated key's own contribution."""
    rows = rows.sort_by("key")
    keys, tree = rows["key"].to_pylist(), RadixTree()
    for key in keys:
        tree.insert(key)
    prefixes = list(tree.prefixes(ID_BYTES))

    node_ids = []
    parents = []
    path = [(0, hashlib.sha256())]
    for node_index, (depth, key_index, _) in enumerate(prefixes):
        parent, hasher = path[depth]
        hasher = hasher.copy()
        hasher.update(keys[key_index][max(depth - 1, 0) * ID_BYTES : depth * ID_BYTES])
        path[depth + 1 :] = [(node_index, hasher)]
        node_ids.append(hasher.digest()[:ID_BYTES])
        parents.append(parent)

    depth, key_index, is_terminal = np.array(prefixes).T
    lengths = rows["lengths"].combine_chunks()
    last_turn = (lengths.offsets.to_numpy()[key_index] + depth) * (depth > 0)
    length = np.append(0, lengths.values.to_numpy())[last_turn]
    conv_id = _aggregate_subtrees(min, rows["conv_id"].to_numpy()[key_index], parents)
    n_convs = _aggregate_subtrees(
        sum, rows["n_convs"].to_numpy()[key_index] * is_terminal, parents
    )
    n_children = np.bincount(parents, depth > 0, len(parents)).astype(np.int64)

    # The traversal is sorted, so the first key's nodes come first and `path` holds the last key's.
    n_replicated = len(keys[0]) // ID_BYTES + 1 if rows["is_lent"][0].as_py() else 0
    node_index = np.arange(len(parents))
    is_replicated = node_index < n_replicated
    parent = pa.array(parents, pa.int64(), mask=depth == 0)
    columns = {
        "node_id": node_ids,
        "parent_id": pa.array(node_ids).take(parent),
        "depth": depth,
        "length": length,
        "conv_id": conv_id,
        "parent_conv_id": pa.array(conv_id).take(parent),
        "n_convs": n_convs - is_replicated,
        "n_children": n_children - (node_index < n_replicated - 1),
        "n_leaves": _aggregate_subtrees(sum, n_children == 0, parents) - is_replicated,
        "saved_length": _aggregate_subtrees(sum, (n_convs - 1) * length, parents),
        "on_border": is_replicated | np.isin(node_index, [index for index, _ in path]),
    }
    return pa.table(columns)


def _aggregate_subtrees(
    combine: Callable, values: np.ndarray, parents: list[int]
) -> np.ndarray:
    """Combine each node's value with those of its descendants. Parents must precede children."""
    totals = values.tolist()
    for node in range(len(parents) - 1, 0, -1):
        totals[parents[node]] = combine((totals[parents[node]], totals[node]))
    return np.array(totals, np.int64)


def _merge_boundary_nodes(partial_nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Sum the boundary nodes' partial counts and pass each minimum ``conv_id`` to the children."""
    boundary_nodes = scratch.table(
        partial_nodes.filter("on_border")
        .groupBy(*_NODE_COLUMNS)
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        )
    )
    parents = boundary_nodes.select(
        col("node_id").alias("parent_id"), col("conv_id").alias("least")
    )
    return (
        partial_nodes.filter(~col("on_border"))
        .unionByName(boundary_nodes, allowMissingColumns=True)
        .join(broadcast_if_small(parents), "parent_id", "left")
        .withColumn("parent_conv_id", coalesce("least", "parent_conv_id"))
        .select(*_NODE_COLUMNS, "conv_id", "parent_conv_id", *COUNT_COLUMNS)
    )
