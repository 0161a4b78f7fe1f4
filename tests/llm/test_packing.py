"""Tests for bin completion against exhaustive search, and sequence packing round trips."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hoopmill.llm.bin_completion import (
    best_fit_decreasing,
    lower_bound,
    solve_bin_packing,
)
from hoopmill.llm.packing import (
    PackSettings,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from hoopmill.llm.tokenizing import ID_TYPE, tokenizer_path
from tests.llm.corpora import make_documents_df, generate_text, with_clashing_columns


def optimal_bin_count(sizes, capacity):
    """Return the optimal bin count using a bitmask DP that minimizes (bins, last bin load)."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(sizes)):
        predecessors = [
            (*best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        ]
        best.append(
            min(
                (n, load + s) if load + s <= capacity else (n + 1, s)
                for n, load, s in predecessors
            )
        )
    return best[-1][0]


def assert_valid_packing(bins, sizes, capacity):
    assert sorted(size for pattern in bins.elements() for size in pattern) == sorted(
        sizes
    )
    assert all(0 < sum(pattern) <= capacity for pattern in bins)


def best_fit_bin_count(sizes, capacity):
    """Return the number of bins used by an item-by-item best-fit decreasing packing."""
    residuals = []
    for size in sorted(sizes, reverse=True):
        if residual := min(
            (residual for residual in residuals if residual >= size), default=None
        ):
            residuals.remove(residual)
        residuals.append((residual or capacity) - size)
    return len(residuals)


def assert_near_optimal(n_bins, sizes, capacity):
    """Assert a near-optimal bin count, allowing one extra as the lower bound may be unattainable."""
    assert n_bins <= min(
        lower_bound(Counter(sizes), capacity) + 1, best_fit_bin_count(sizes, capacity)
    )


def test_solver_finds_optimum_when_best_fit_is_suboptimal():
    rng, n_improved = random.Random(7), 0
    for _ in range(400):
        sizes = [
            rng.randint(rng.choice([1, 12, 12]), rng.choice([28, 28, 60]))
            for _ in range(10)
        ]
        bins, bound = solve_bin_packing(Counter(sizes), 60, 10**6)
        assert_valid_packing(bins, sizes, 60)
        assert bound <= bins.total() == optimal_bin_count(sizes, 60)
        assert best_fit_decreasing(Counter(sizes), 60).total() == best_fit_bin_count(
            sizes, 60
        )
        n_improved += bins.total() < best_fit_bin_count(sizes, 60)
    assert n_improved >= 10


@pytest.mark.parametrize("steps", [0, 50, 100_000])
def test_step_limited_solver_is_never_worse_than_best_fit(steps):
    rng = random.Random(8)
    sizes = [2 * rng.randint(150, 450) for _ in range(2000)]
    bins = solve_bin_packing(Counter(sizes), 2047, steps).fillings
    assert_valid_packing(bins, sizes, 2047)
    assert bins.total() <= best_fit_bin_count(sizes, 2047)


def test_solver_finds_optimum_and_beats_best_fit_on_billions_of_items():
    counts = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    bins, bound = solve_bin_packing(counts, 100, 10_000)
    assert bins.total() == bound == 9 * 10**9
    assert best_fit_decreasing(counts, 100).total() == 11 * 10**9


def test_packing_is_independent_of_partitioning(spark, tiny_windows):
    pieces = spark.range(400).selectExpr(
        "id AS doc_id", "0 AS piece", "id * id % 37 + 9 AS length"
    )
    first, second = (
        sorted(pack_pieces(pieces.repartition(n), PackSettings(capacity=64)).collect())
        for n in (1, 5)
    )
    bound = lower_bound(Counter(row.length for row in first), 64)
    assert first == second
    same_length_slots = [
        (row.sequence_id, row.offset) for row in first if row.length == first[1].length
    ]
    assert same_length_slots == sorted(same_length_slots)
    assert {row.sequence_id for row in first} == set(
        range(bound + first[0].spare_sequences)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    texts = [generate_text(seed, seed % 70, "fr") for seed in range(300)]
    texts += ["  It's 12\r\nΟΔΟΣ\xa0e ́x\x1c<|endoftext|>y 's\0", " ", "x" * 3000]
    settings = PackSettings(capacity=64)
    packed = pack_documents(
        make_documents_df(spark, texts), tokenizer_path(name), settings
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed).collect()
    }
    restored, lengths = defaultdict(list), []
    for row in sorted(packed.collect()):
        assert row.start == 64 * row.piece == len(restored[row.doc_id])
        lengths.append(row.length)
        restored[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    assert list(restored.values()) == expected
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(map(len, expected))
    assert_near_optimal(len(sequences), lengths, 64)


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "a"),
        (4, "a " * (100 * 2048 - 1)),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, edge_cases), "length", "offset", "sequence_id"
    )
    tokenizer_file = tokenizer_path("word_bpe_49k.json")
    rows = pack_documents(docs, tokenizer_file).collect()
    assert sorted(row.length for row in rows) == [1, 1, 2, 3, 3] + [2048] * 100
    assert len({row.sequence_id for row in rows}) == 101
    assert pack_documents(docs.limit(0), tokenizer_file).count() == 0


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_packed_without_gaps(spark, tiny_windows, doc_id):
    rows = [(i, generate_text(i, i % 9)) for i in range(1200)]
    docs = make_documents_df(spark, rows + [(doc_id, "a b c")] * 600)
    settings = PackSettings(capacity=64)
    packed = pack_documents(
        docs, tokenizer_path("word_bpe_49k.json"), settings
    ).collect()
    assert sum(row.piece == 0 for row in packed) == 1800
    assert packed[0].spare_sequences == 0
    next_offsets = Counter()
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == next_offsets[row.sequence_id] <= 64 - row.length
        next_offsets[row.sequence_id] += row.length
