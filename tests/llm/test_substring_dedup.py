"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hoopmill.llm.substring_dedup import (
    SubstringDedupSettings,
    remove_repeated_substrings,
)
from hoopmill.llm.suffix_arrays import (
    split_at_minimizers,
    find_previous_factors,
    sort_suffixes,
)
from hoopmill.llm.text_blocks import TextBlock
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)


def brute_force_removal_masks(
    texts: list[bytes], window: int, keep_first: bool
) -> list[bytearray]:
    """Return one mask per text, with 1 marking each byte to remove."""
    occurrences_by_window = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text) - window + 1):
            occurrences_by_window[text[start : start + window]].append((doc_id, start))
    masks = [bytearray(len(text)) for text in texts]
    for occurrences in occurrences_by_window.values():
        for doc_id, start in occurrences[keep_first:] if len(occurrences) > 1 else []:
            masks[doc_id][start : start + window] = b"\1" * window
    return masks


def flag_shared_ngrams(texts: list[bytes], n_words: int) -> list[bool]:
    """Return whether each text shares an n-gram of ``n_words`` words with another text."""
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, words in enumerate(text.split() for text in texts):
        for start in range(len(words) - n_words + 1):
            doc_ids_by_ngram[tuple(words[start : start + n_words])].add(doc_id)
    flagged_ids = set().union(
        *(doc_ids for doc_ids in doc_ids_by_ngram.values() if len(doc_ids) > 1)
    )
    return [doc_id in flagged_ids for doc_id in range(len(texts))]


@pytest.mark.parametrize(
    "settings",
    [
        SubstringDedupSettings(50, True, 4),
        SubstringDedupSettings(50, False, 4),
        SubstringDedupSettings(),
    ],
    ids=str,
)
def test_matches_brute_force(spark, settings):
    passage = generate_text(1, 120, "fr")
    rng = random.Random(4)
    texts = [replace_random_words(passage, seed, seed % 3) for seed in range(12)]
    texts += [
        generate_text(seed, 9) + passage[rng.randrange(99) :] + generate_text(-seed, 9)
        for seed in range(2, 30)
    ]
    texts += [
        "ab" * 300,
        "x" * 401,
        "\0" * 500 + "y",
        generate_text(40, 90) * 2,
        generate_text(41, 200),
        "q" * 50,
    ]
    encoded = [text.encode() for text in texts]
    masks = brute_force_removal_masks(encoded, settings.min_bytes, settings.keep_first)
    rows = remove_repeated_substrings(
        make_documents_df(spark, texts), settings
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        mask = masks[row.doc_id]
        assert list(map(tuple, row.removed_spans)) == [
            m.span() for m in re.finditer(b"\1+", mask)
        ]
        assert row.kept_bytes == bytes(
            b for b, removed in zip(encoded[row.doc_id], mask) if not removed
        )


def test_shared_passages_use_word_ngrams_across_documents_only(spark):
    passage = [word[:2] for word in generate_text(1, 70).split()]
    excerpts = [passage[seed % 20 :][: 48 + seed % 5] for seed in range(30)]
    texts = [
        " ".join([generate_text(n + 2, n), *words, generate_text(n + 50, 9)])
        for n, words in enumerate(excerpts)
    ]
    texts += [
        "\n\t".join(passage),
        f"{generate_text(90, 80)} " * 3,
        "a b " * 200,
        "c " * 60,
        "c " * 51,
    ]
    texts += [
        f"{generate_text(91, 51)} x {generate_text(91, 51)}",
        f"{generate_text(92, 51)} x",
        f"y {generate_text(92, 51)}",
        "",
    ]
    encoded = [text.encode() for text in texts]
    settings = SubstringDedupSettings(bucket_segments=4, passage_words=51)
    rows = sorted(
        remove_repeated_substrings(make_documents_df(spark, texts), settings).collect()
    )
    assert [row.shares_passage for row in rows] == flag_shared_ngrams(encoded, 51)
    assert any(row.shares_passage and not row.removed_spans for row in rows)
    masks = brute_force_removal_masks(encoded, 400, keep_first=True)
    assert [len(row.kept_bytes) for row in rows] == [mask.count(0) for mask in masks]


def test_sort_suffixes_returns_suffix_and_lcp_arrays():
    starts = np.arange(6)
    suffix_array, lcp_array = sort_suffixes(
        np.frombuffer(b"banana", np.uint8), starts, 6 - starts, starts * 0
    )
    assert (suffix_array.tolist(), lcp_array.tolist()) == (
        [5, 3, 1, 0, 4, 2],
        [-1, 1, 3, 0, 0, 2],
    )


@pytest.mark.parametrize("seed", range(40))
def test_previous_factors_exactly_cover_repeated_substrings(seed):
    rng = random.Random(seed)
    text = bytes(rng.choices(b"\0a\n"[: 2 + seed % 2], k=600))
    window = rng.randint(1, 16)
    starts, ends, anchors, buckets = split_at_minimizers(
        TextBlock(pa.array([text])), window, rng.randint(1, window)
    )
    order = np.argsort(buckets, kind="stable")
    segments = TextBlock(pa.array([text[starts[i] : ends[i]] for i in order]))
    shift = starts[order] - segments.offsets[:-1]
    keep_first_mask = bytearray(600)
    remove_all_mask = bytearray(600)
    for factors in find_previous_factors(
        segments, anchors[order] - shift, buckets[order], window
    ):
        for later, earlier, length in zip(*factors):
            for mask, position in (
                (keep_first_mask, later),
                (remove_all_mask, later),
                (remove_all_mask, earlier),
            ):
                start = (
                    position
                    + shift[np.searchsorted(segments.offsets, position, "right") - 1]
                )
                mask[start : start + length] = b"\1" * length
    assert [keep_first_mask] == brute_force_removal_masks(
        [text], window, keep_first=True
    )
    assert [remove_all_mask] == brute_force_removal_masks(
        [text], window, keep_first=False
    )


def test_handles_edge_case_rows(spark):
    short_text = generate_text(1, 100)
    long_text = generate_text(2, 160_000)
    chunk_boundary_text = long_text[2**20 - 300 : 2**20 + 150]
    edge_cases = [
        (1, None),
        (2, ""),
        (3, short_text),
        (3, short_text),
        (None, chunk_boundary_text),
        (4, long_text),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, edge_cases), "repeats", "kept_bytes", "start", "data"
    )
    rows = remove_repeated_substrings(docs_df).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed_spans)), len(row.kept_bytes))
        for row in rows
    ]
    assert sorted(actual, key=repr) == [
        (1, [], 0),
        (2, [], 0),
        (3, [], len(short_text)),
        (3, [], len(short_text)),
        (4, [(2**20 - 300, 2**20 + 150)], len(long_text) - 450),
        (None, [], 450),
    ]
    assert all(row.repeats == row.data == ["mine"] for row in rows)
    assert remove_repeated_substrings(docs_df.limit(0)).count() == 0
