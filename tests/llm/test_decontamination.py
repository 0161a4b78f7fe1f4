"""Test block-max WAND against exhaustive scoring, and leak detection on synthetic benchmarks."""

from dataclasses import replace
from math import log

import numpy as np
import pytest

from hoopmill.llm.decontamination import (
    LeakThresholds,
    as_completion_items,
    drop_contaminated,
    find_leaks,
)
from hoopmill.llm.wand import BlockMaxIndex, build_bm25_postings
from hoopmill.runtime import create_small_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)


def make_items_df(spark, rows):
    records = [dict(zip(("item_id", "question", "answer"), row)) for row in rows]
    return create_small_df(
        spark, records, "item_id bigint, question string, answer string"
    )


def test_bm25_weight_matches_manual_calculation():
    terms, items, weights, _ = build_bm25_postings(
        np.array([7, 7, 9, 9]), np.array([0, 0, 0, 1]), 2
    )
    assert list(zip(terms, items)) == [(7, 0), (9, 0), (9, 1)]
    assert weights[0] == pytest.approx(
        log(2) * 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 1.5))
    )


@pytest.mark.parametrize(
    "block_size, threshold", [(1, 4), (4, 1), (4, 6), (32, 9), (500, 5)]
)
def test_search_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    postings = build_bm25_postings(
        rng.zipf(1.3, 4000) % 90, rng.integers(300, size=4000), 300
    )[:3]
    index = BlockMaxIndex(*postings, block_size)
    matrix = np.zeros((len(index.vocabulary), 300))
    matrix[np.searchsorted(index.vocabulary, postings[0]), postings[1]] = postings[2]
    queries = rng.random((60, len(matrix))) < 0.1
    expected_scores = queries @ matrix
    query_ids, item_ids, scores = index.search(*np.nonzero(queries), threshold)
    assert (
        sorted(zip(query_ids, item_ids))
        == list(zip(*np.nonzero(expected_scores >= threshold)))
        != []
    )
    assert np.allclose(scores, expected_scores[query_ids, item_ids])


@pytest.mark.parametrize("index_bytes", [2**23, 4000])
def test_finds_injected_items_at_any_position(spark, index_bytes):
    items = [
        (n, generate_text(n, 20, "fr") + "?", generate_text(-n - 100, 9, "fr"))
        for n in range(30)
    ]
    item_text = f"{items[0][1]} {items[0][2]}"
    reworded = [
        word if i % 7 else "other"
        for i, word in enumerate(" ".join(items[2][1:]).split())
    ]
    texts = [
        f"QUESTION: «{items[1][1].upper()}»\nAnswer: {items[1][2]}",
        " ".join(reworded),
        " ".join(items[3][1].split()[3:16]),
        " ".join(items[4][1].split()[3:15]),
        " ".join(sorted(item_text.split())),
        generate_text(500, 3000, "fr"),
    ]
    texts += [
        f"{generate_text(n, n, 'de')} {item_text} {generate_text(n, 99, 'es')}"
        for n in range(0, 200, 7)
    ]
    leaks = find_leaks(
        make_documents_df(spark, texts),
        make_items_df(spark, items),
        LeakThresholds(index_bytes=index_bytes),
    )
    rows = sorted(leaks.collect())
    assert [row[:2] for row in rows] == [
        (0, 1),
        (1, 2),
        (2, 3),
        *((n, 0) for n in range(6, len(texts))),
    ]
    assert (
        rows[0][2:5] == (1, 1, True)
        and not rows[1].verbatim
        and rows[2][2:5] == (0.65, 0, True)
    )


@pytest.mark.parametrize("index_bytes", [2**23, 60])
def test_finds_short_items_and_unsegmented_text_in_single_pass(
    spark, tmp_path, index_bytes
):
    chinese = "请问一年之中哪一个季节的白天最长而夜晚最短", "答案是夏季因为太阳照得最久"
    items = [(0, "Capital of France?", "Paris"), (1, *chinese), (2, "Quorvanel", None)]
    texts = [
        "Quiz. CAPITAL of France: Paris!",
        "Paris is the capital of Spain",
        "See Quorvanel.",
    ]
    texts += [
        f"他说{chinese[0]}？{chinese[1]}。好",
        f"{chinese[0][:9]}，{chinese[1][::-1]}",
    ]

    def fail_on_repeated_read(batches):
        for batch in batches:
            for doc_id in batch["doc_id"].to_pylist():
                (tmp_path / str(doc_id)).touch(exist_ok=False)
            yield batch

    docs = make_documents_df(spark, texts).mapInArrow(
        fail_on_repeated_read, DOCUMENTS_SCHEMA
    )
    leaks = find_leaks(
        docs, make_items_df(spark, items), LeakThresholds(index_bytes=index_bytes)
    )
    assert sorted(row[:2] for row in leaks.collect()) == [(0, 0), (2, 2), (3, 1)]


def test_reworded_item_detection_approximates_brute_force(spark):
    def compute_overlap(part, text):
        words = part.split()
        match_starts = [
            i for i in range(len(words) - 3) if f" {' '.join(words[i:][:4])} " in text
        ]
        return len({i + offset for i in match_starts for offset in range(4)}) / len(
            words
        )

    def has_verbatim_match(words, text):
        return any(
            f" {' '.join(words[i:][:13])} " in text for i in range(len(words) - 12)
        )

    items = [
        (n, generate_text(n, 10 + n, "fr"), generate_text(n + 500, 5 + n // 3, "fr"))
        for n in range(60)
    ]
    texts = [
        f" {generate_text(n, n, 'de')} {replace_random_words(' '.join(items[n % 60][1:]), n, n % 9)} {generate_text(n, 50)} "
        for n in range(240)
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, *parts in items
        if has_verbatim_match(" ".join(parts).split(), text)
        or min(compute_overlap(part, text) for part in parts) >= 0.6
    }
    leaks = find_leaks(make_documents_df(spark, texts), make_items_df(spark, items))
    actual = {row[:2] for row in leaks.collect()}
    assert (
        100 < len(expected) < 240
        and actual <= expected
        and len(actual) >= 0.95 * len(expected)
    )


@pytest.mark.parametrize(
    "rules", [LeakThresholds(), LeakThresholds(index_bytes=100)], ids=["one", "shards"]
)
def test_handles_null_empty_duplicate_and_large_inputs(spark, rules):
    item = generate_text(1, 15)
    edge_case_rows = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (None, "yes"),
        (4, f"{generate_text(2, 200_000)} {item}"),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, edge_case_rows), "item_id", "bm25", "question"
    )
    items = make_items_df(
        spark, [(1, item, None), (1, item, None), (2, None, None), (None, "yes", "")]
    )
    assert sorted(
        (row[:4] for row in find_leaks(docs, items, rules).collect()), key=repr
    ) == [
        (3, 1, 1, None),
        (3, 1, 1, None),
        (4, 1, 1, None),
        (None, None, 1, None),
    ]
    clean_df = drop_contaminated(docs, items, replace(rules, min_item_words=2))
    assert {row.doc_id for row in clean_df.collect()} == {1, 2, None}
    assert find_leaks(docs.limit(0), items, rules).count() == 0
    assert find_leaks(docs, items.limit(0), rules).count() == 0
    assert find_leaks(docs, items.filter("item_id = 2")).count() == 0


def test_rows_with_null_id_are_filtered_independently(spark):
    item = generate_text(1, 15)
    clean_text = generate_text(2, 40)
    docs = make_documents_df(
        spark, [(None, f"{clean_text} {item}"), (None, clean_text), (None, None)]
    )
    docs = with_clashing_columns(docs, "unwanted_id")
    clean_df = drop_contaminated(docs, make_items_df(spark, [(1, item, None)]))
    assert clean_df.columns == docs.columns
    assert {row.text for row in clean_df.collect()} == {clean_text, None}


def test_completion_items_split_text_in_half(spark):
    benchmark = make_documents_df(spark, ["a b\nc", "a", None]).withColumnRenamed(
        "doc_id", "item_id"
    )
    halves = [row[1:] for row in as_completion_items(benchmark).collect()]
    assert halves == [("a b", "c"), ("a", ""), ("", "")]


def test_overlap_threshold_is_inclusive(spark):
    question, answer = (
        [f"{prefix}{n}" for n in range(10)] for prefix in ("ask", "tell")
    )
    texts = [" ".join([*question[:6], "and", *answer[-n_words:]]) for n_words in (6, 5)]
    items = make_items_df(spark, [(1, " ".join(question), " ".join(answer))])
    (leak,) = find_leaks(make_documents_df(spark, texts), items).collect()
    assert (leak.doc_id, leak.question_overlap, leak.answer_overlap) == (0, 0.6, 0.6)
