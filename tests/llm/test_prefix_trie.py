"""Tests for the radix tree and trie against prefix enumeration. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import size, split

from hoopmill.llm.prefix_trie import build_trie
from hoopmill.llm.queries import prefix_report
from hoopmill.llm.radix_tree import RadixTree
from hoopmill.runtime import create_small_df
from tests.llm.corpora import with_clashing_columns

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def make_turns_df(spark, rows):
    records = [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows]
    return create_small_df(
        spark, records, "conv_id bigint, turn bigint, role string, text string"
    )


def conversations_to_turns_df(spark, conversations):
    rows = [
        (c, i, *turn)
        for c, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return make_turns_df(spark, random.Random(0).sample(rows, len(rows)))


def make_conv_ids_df(spark, ids):
    return create_small_df(
        spark, [{"conv_id": conv_id} for conv_id in ids], "conv_id bigint"
    )


def brute_force_report(conversations):
    """Compute the expected report rows from each conversation's ``(role, text)`` turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = {prefix[:-1] for prefix in ids_by_prefix if prefix}
    rows = []
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        terminal_ids = ",".join(
            str(c) for c in conv_ids if len(conversations[c]) == len(prefix)
        )
        row = (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(conv_ids),
            sum(len(node) == len(prefix) + 1 for node in subtree),
            sum(node not in parents for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
                for node in subtree
                if node
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
        rows.append(row)
    return sorted(rows)


@pytest.mark.parametrize("seed", range(30))
def test_radix_tree_yields_unique_aligned_prefixes_in_sorted_order(seed):
    rng, width = random.Random(seed), 1 + seed % 3
    alphabet = rng.sample(range(256), (2, 5, 17, 60, 256)[seed % 5])
    random_keys = (
        bytes(rng.choices(alphabet, k=width * rng.randrange(5))) for _ in range(600)
    )
    keys = list(dict.fromkeys(random_keys))
    tree = RadixTree()
    for key in keys:
        tree.insert(key)
    actual = [
        (keys[i][: depth * width], is_terminal)
        for depth, i, is_terminal in tree.prefixes(width)
    ]
    expected = {key[:end] for key in keys for end in range(0, len(key) + 1, width)}
    assert actual == [(prefix, prefix in keys) for prefix in sorted(expected)]


def test_radix_tree_uses_adaptive_node_sizes_and_path_compression():
    tree, capacities = RadixTree(), []
    for byte in random.Random(1).sample(range(256), 256):
        tree.insert(bytes([byte]) + b"a long tail")
        capacities.append(tree.root.children.capacity)
    assert capacities == [4] * 4 + [16] * 12 + [48] * 32 + [256] * 208
    assert {
        (node.depth, len(node.children)) for node in tree.root.children.in_order()
    } == {(12, 0)}
    assert list(RadixTree().prefixes(4)) == []


@pytest.mark.parametrize("range_turns", [2**18, 20])
def test_matches_brute_force_regardless_of_range_partitioning(spark, range_turns):
    rng = random.Random(range_turns)
    turns = [("user", "hi"), ("bot", "hi"), ("user", "é🏀"), ("us", "erhi"), ("", "")]
    ids = rng.sample(range(-50_000, 50_000), 300)
    conversations = {
        c: rng.choices(turns, [9, 3, 1, 1, 1], k=rng.randrange(6)) for c in ids
    }
    conversations |= dict.fromkeys(ids[:100], turns[:3])
    report = prefix_report(
        conversations_to_turns_df(spark, conversations), make_conv_ids_df(spark, ids)
    )
    assert sorted(map(tuple, report.collect())) == brute_force_report(conversations)

    trie = build_trie(
        conversations_to_turns_df(spark, conversations),
        make_conv_ids_df(spark, ids),
        range_turns=range_turns,
    )
    nodes = trie.nodes.select(*report.columns[:6], "saved_length")
    assert sorted(map(tuple, nodes.collect())) == [
        row[:7] for row in brute_force_report(conversations)
    ]
    terminals = trie.ends.join(trie.nodes.select("node_id", "depth"), "node_id")
    assert dict(terminals.drop("node_id").collect()) == {
        c: len(t) for c, t in conversations.items()
    }


def test_savings_can_be_measured_in_tokens(spark):
    turns = conversations_to_turns_df(
        spark, dict.fromkeys([1, 2, 3], [("user", "one two")])
    )
    nodes = build_trie(turns, length=size(split("text", " "))).nodes
    assert [row.saved_length for row in nodes.collect()] == [4, 4]


def test_handles_edge_case_rows(spark):
    long_text = "é" * 3_000_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (None, 0, "x", "y"),
    ]
    rows += [(2, 1, "user", long_text), (3, 0, "a", "b"), (3, 0, "a", "b")]
    turns = with_clashing_columns(
        make_turns_df(spark, rows), "key", "step", "depth", "length"
    )
    expected = dict.fromkeys([1, 2], [("", ""), ("user", long_text)]) | {
        3: [("a", "b")] * 2
    }
    assert sorted(map(tuple, prefix_report(turns).collect())) == brute_force_report(
        expected
    )

    assert prefix_report(turns.limit(0)).count() == 0
    [root] = prefix_report(
        turns.limit(0), make_conv_ids_df(spark, [10, 9, 9, None])
    ).collect()
    assert tuple(root) == (9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,10").hexdigest())


def test_handles_very_long_conversations(spark):
    turns = [("user", "ab")] * 20_000
    rows = (
        prefix_report(conversations_to_turns_df(spark, {1: turns[:-1], 2: turns}))
        .orderBy("depth")
        .collect()
    )
    assert [row.n_convs for row in rows] == [2] * 20_000 + [1]
    assert (rows[0].saved_tokens, rows[0].n_leaves, rows[-1].parent_conv_id) == (
        39_998,
        1,
        1,
    )


def test_turn_order_ties_are_broken_deterministically(spark):
    rows = [(1, 0, "a", "x"), (1, 0, "b", "y"), (2, 7, "b", "y"), (2, 7, "a", "x")]
    report = prefix_report(make_turns_df(spark, rows)).orderBy("depth").collect()
    assert [(row.n_convs, row.ends_sha256 == EMPTY_SHA256) for row in report] == [
        (2, True),
        (2, True),
        (2, False),
    ]
