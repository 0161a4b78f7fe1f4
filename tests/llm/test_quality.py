"""Tests for quality signals against a Python reference, and the cutoffs' false rejection bound."""

import random
import re
from collections import Counter
from math import comb

import pytest

from hoopmill.llm.quality import (
    max_allowed_rejections,
    evaluate_quality,
    compute_quality_signals,
)
from hoopmill.runtime import create_small_df
from tests.llm.corpora import make_documents_df, generate_text, with_clashing_columns

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def make_labels_df(spark, pairs):
    rows = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs]
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def test_quality_signals_match_python_reference(spark):
    rng = random.Random(5)
    parts = [
        "a ",
        "A ",
        "é😀",
        "\n",
        "\n",
        " \t",
        "\r",
        "\xa0",
        "#|",
        "x" * 70,
        generate_text(1, 9) + "\n",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(200)]
    rows = (
        compute_quality_signals(make_documents_df(spark, texts))
        .select("doc_id", *BASE_COLUMNS)
        .collect()
    )
    assert [row[1:] for row in sorted(rows)] == list(map(plain_counts, texts))


@pytest.mark.parametrize("n_good", [0, 1, 58, 59, 200, 900])
def test_max_allowed_rejections_matches_exact_binomial_cdf(n_good):
    def binomial_cdf(k):
        return sum(
            comb(n_good, i) * 0.05**i * 0.95 ** (n_good - i) for i in range(k + 1)
        )

    max_rejections = max_allowed_rejections(n_good, 0.05, 0.05)
    assert binomial_cdf(max_rejections) <= 0.05 < binomial_cdf(max_rejections + 1)


def test_cutoffs_limit_false_rejections_per_stratum(spark):
    rng, rows, ground_truth = random.Random(6), [], []
    # Good code has as many symbols as bad prose, and the rare stratum has too few labels.
    symbol_ranges = {
        "prose": ((0, 4), (12, 25)),
        "code": ((10, 30), (70, 99)),
        "rare": ((0, 4), (12, 25)),
    }
    for doc_id in range(2000):
        stratum = "rare" if doc_id < 40 else rng.choice(["prose", "code"])
        is_good = rng.random() < 0.8
        n_symbols = rng.randint(*symbol_ranges[stratum][not is_good])
        rows.append((doc_id, generate_text(doc_id, 50) + "#" * n_symbols, stratum))
        ground_truth.append(is_good)
    labels = make_labels_df(
        spark, [(doc_id, int(ground_truth[doc_id])) for doc_id in range(0, 2000, 2)]
    )
    held_out = (
        evaluate_quality(make_documents_df(spark, rows), labels)
        .filter("doc_id % 2 = 1")
        .collect()
    )
    outcomes = Counter(
        (row.stratum, ground_truth[row.doc_id], row.kept) for row in held_out
    )
    for stratum in ("prose", "code"):
        assert outcomes[stratum, True, False] <= 0.05 * outcomes[stratum, True, True]
        assert outcomes[stratum, False, True] <= 0.05 * outcomes[stratum, False, False]
    assert all(
        row.kept and row.max_level is None for row in held_out if row.stratum == "rare"
    )


def test_false_rejection_bound_takes_precedence_over_accuracy(spark):
    rows = [
        (doc_id, generate_text(doc_id, 50) + "#" * (30 if doc_id >= 160 else 0))
        for doc_id in range(500)
    ]
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id < 200)) for doc_id in range(500)]
    )
    assert (
        evaluate_quality(make_documents_df(spark, rows), labels)
        .filter("NOT kept")
        .count()
        == 0
    )


def test_keeps_documents_exactly_at_thresholds(spark):
    rows = [
        (n, generate_text(n, 50) + "#" * (10 if n < 200 else 11), "en")
        for n in range(400)
    ]
    phrase = generate_text(1, 9)
    boundary_texts = [generate_text(2, 20), generate_text(2, 19)]
    boundary_texts += [
        f"{phrase} {generate_text(3, n_words)} {phrase}" for n_words in (42, 41)
    ]
    rows += [(400 + n, text, "unlabelled") for n, text in enumerate(boundary_texts)]
    labels = make_labels_df(spark, [(n, int(n < 200)) for n in range(400)])
    actual = sorted(evaluate_quality(make_documents_df(spark, rows), labels).collect())
    assert all(row.level == row.max_level for row in actual[:200])
    assert [row.kept for row in actual] == [True] * 200 + [False] * 200 + [
        True,
        False,
    ] * 2


def test_handles_edge_case_rows(spark):
    good_text = generate_text(1, 30)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, good_text),
        (3, good_text),
        (None, good_text),
        (4, generate_text(2, 200_000)),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, edge_cases), "level", "kept", "stratum", "quality"
    )
    labels = make_labels_df(
        spark, [(3, 1)] * 200 + [(3, 0), (4, None), (None, 1), (9, 1)]
    )
    rows = sorted(evaluate_quality(docs, labels).collect(), key=str)
    assert [row.kept for row in rows] == [False, False, True, True, True, True]
    assert all(row.max_level is None for row in rows)
    assert evaluate_quality(docs.limit(0), labels.limit(0)).count() == 0
