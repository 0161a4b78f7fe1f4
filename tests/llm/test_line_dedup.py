"""Tests for line deduplication against a pure-Python reference implementation."""

import random
import string
from collections import defaultdict

import pytest

from hoopmill.llm.line_dedup import dedup_lines, build_keep_bitmaps
from tests.llm.corpora import make_documents_df, with_clashing_columns


def brute_force_line_dedup(texts, min_documents, keep_first):
    def normalize(line):
        return line.strip(string.whitespace).encode().lower()

    locations_by_line = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for position, line in enumerate(text.split("\n")):
            locations_by_line[normalize(line)].append((doc_id, position))

    def should_keep(line, location):
        locations = locations_by_line[normalize(line)]
        is_rare = len({doc_id for doc_id, _ in locations}) < min_documents
        return (
            not normalize(line) or is_rare or (keep_first and location == locations[0])
        )

    return [
        "\n".join(
            line
            for i, line in enumerate(text.split("\n"))
            if should_keep(line, (doc_id, i))
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "min_documents, keep_first", [(1, True), (3, True), (4, False)]
)
def test_matches_brute_force_with_skewed_line_frequencies(
    spark, min_documents, keep_first
):
    rng = random.Random(1)
    lines = [f"line {n}" for n in range(120)] + ["Subscribe", " SUBSCRIBE\r"] * 30
    lines += ["", " \t", "É", "é", "Éa", "ÉA", " line 1", "\x0bline 2\x0c"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 15))) for _ in range(80)]
    result = dedup_lines(
        make_documents_df(spark, texts),
        min_documents=min_documents,
        keep_first=keep_first,
    )
    assert [row.text for row in sorted(result.collect())] == brute_force_line_dedup(
        texts, min_documents, keep_first
    )


def test_bitmaps_store_line_runs_for_changed_documents_only(spark):
    (bitmap,) = build_keep_bitmaps(
        make_documents_df(spark, ["a\nb", "c\nd\na\nb\ne", "f"])
    ).collect()
    assert (bitmap.doc_id, bitmap.n_dropped) == (1, 2)
    assert [tuple(run) for run in bitmap.kept_runs] == [(0, 1), (4, 4)]


def test_handles_edge_case_rows(spark):
    numbers = [str(n) for n in range(40_000)]
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "a\nb"),
        (3, "a\nb"),
        (3, "b"),
        (None, "B\nc"),
    ]
    edge_cases.append((4, "\nb\n".join(numbers)))
    docs = with_clashing_columns(
        make_documents_df(spark, edge_cases), "bitmap", "n_lines", "line", "text_hash"
    )
    rows = dedup_lines(docs, min_documents=2, keep_first=False).collect()
    expected = [
        (1, None, 1, 0),
        (2, "", 1, 0),
        (3, "a", 2, 1),
        (3, "a", 2, 1),
        (3, "", 1, 1),
    ]
    expected += [(None, "c", 2, 1), (4, "\n".join(numbers), 79_999, 39_999)]
    actual = [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(row.bitmap == row.text_hash == ["mine"] for row in rows)
    assert dedup_lines(docs.limit(0)).count() == 0
