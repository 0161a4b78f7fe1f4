"""Test the audit's survival bitmasks and carry-save popcounts against sequential filtering."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from hoopmill.llm.filter_audit import (
    TEXT_FILTERS,
    audit_documents,
    audit_filters,
    positional_popcounts,
)
from hoopmill.runtime import create_small_df
from tests.llm.corpora import make_documents_df, with_clashing_columns


def make_labels_df(spark, rows):
    records = [dict(zip(("doc_id", "quality", "toxic"), row)) for row in rows]
    return create_small_df(spark, records, "doc_id bigint, quality int, toxic int")


def brute_force_audit(rows, filters, labels):
    """Audit ``(part, failed filters, labels)`` rows by applying the filters in every order."""
    result, shapley = {}, Counter()
    for part in {row[0] for row in rows}:
        part_rows = [row[1:] for row in rows if row[0] == part]
        for order in permutations(filters):
            remaining = part_rows
            for step, name in enumerate(order, 1):
                removed = [
                    row_labels for failed, row_labels in remaining if name in failed
                ]
                remaining = [
                    (failed, row_labels)
                    for failed, row_labels in remaining
                    if name not in failed
                ]
                shapley[part, name] += len(removed)
                result[part, order, step] = (
                    len(remaining),
                    len(removed),
                    sum(name in failed for failed, _ in part_rows) - len(removed),
                    sum(failed == {name} for failed, _ in part_rows),
                    *(
                        sum(label in row_labels for row_labels in removed)
                        for label in labels
                    ),
                )
    return {
        (part, order, step): (*counts, shapley[part, order[step - 1]])
        for (part, order, step), counts in result.items()
    }


def index_by_step(audit_df):
    rows = audit_df.collect()
    result = {(row.part, tuple(row.filter_order), row.step): row[3:] for row in rows}
    assert len(result) == len(rows)
    return result


def get_failed_filters(doc_id, text, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    duplicate_ids = [
        other[0] for other in docs if (other[1] or "") == text and other[0] is not None
    ]
    failure_flags = (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        re.search("[#$%&*|]", text),
        doc_id is not None and min(duplicate_ids) < doc_id,
    )
    return {name for name, failed in zip(TEXT_FILTERS, failure_flags) if failed}


@pytest.mark.parametrize("sizes", [[1], [62, 63, 64], [1000, 1, 127], [2] * 50])
def test_positional_popcounts_match_naive_bit_counts(sizes):
    rng = np.random.default_rng(len(sizes))
    groups = rng.permutation(np.repeat(np.arange(len(sizes)), sizes))
    words = rng.integers(2**32, size=(len(groups), 3), dtype=np.uint32)
    words[:, 0] = 2**32 - 1
    bits = words[..., None] >> np.arange(32) & 1
    expected = [bits[groups == group].sum(axis=0) for group in range(len(sizes))]
    assert np.array_equal(positional_popcounts(words, groups), expected)


@pytest.mark.parametrize(
    "filters", [["a"], ["a", "b.c", "step"], list("vwxyz")], ids=len
)
def test_audit_filters_matches_brute_force(spark, filters):
    rng = random.Random(3)
    flag_columns = [*filters, "spam"]
    records = [
        {"site": rng.choice(["hot"] * 5 + ["", None, "rare"])}
        | {name: rng.choice([True, False, False, None]) for name in flag_columns}
        for _ in range(400)
    ]
    schema = "site string, " + ", ".join(f"`{name}` boolean" for name in flag_columns)
    audit_df = audit_filters(
        create_small_df(spark, records, schema), filters, "site", ["spam"]
    )
    flagged_rows = [
        (record["site"], {name for name in flag_columns if record[name]})
        for record in records
    ]
    rows = [(site, flags - {"spam"}, flags) for site, flags in flagged_rows]
    assert index_by_step(audit_df) == brute_force_audit(rows, filters, ["spam"])


def test_rejects_more_than_five_filters(spark):
    with pytest.raises(ValueError, match="1 to 5 filters"):
        audit_filters(spark.range(1), list("abcdef"), "id")


def test_audit_documents_handles_edge_cases_and_boundary_values(spark):
    def make_text(n_distinct, n_words):
        return " ".join(f"w{i % n_distinct}" for i in range(n_words))

    texts = [
        make_text(100, 100),
        make_text(99, 99),
        make_text(80, 100),
        make_text(79, 100),
        "A" + "é" * 9,
        "AB.",
    ]
    texts += [
        None,
        "",
        "\x0b\x0c",
        make_text(99, 99) + "\xa0x",
        make_text(300_000, 300_000) + " |",
    ]
    docs = [(i, text, ("en", None, "")[i % 3]) for i, text in enumerate(texts)]
    docs += [docs[0], (50, texts[0], "fr"), (None, texts[0], "fr"), (None, "a#", "fr")]
    docs += [(51, "a#", "fr")]
    labels = [
        (0, 1, 0),
        (1, 1, 1),
        (1, 1, 1),
        (5, None, 1),
        (50, 1, None),
        (None, 1, 1),
    ]
    labels_by_doc_id = {0: {"good"}, 1: {"good", "toxic"}, 5: {"toxic"}, 50: {"good"}}
    docs_df = with_clashing_columns(
        make_documents_df(spark, docs), "part", "words", "copy", "toxic"
    )
    labels_df = with_clashing_columns(make_labels_df(spark, labels), "good", "lang")

    rows = [
        (
            lang or "",
            get_failed_filters(doc_id, text or "", docs),
            labels_by_doc_id.get(doc_id, ()),
        )
        for doc_id, text, lang in docs
    ]
    expected = brute_force_audit(rows, TEXT_FILTERS, ["good", "toxic"])
    assert index_by_step(audit_documents(docs_df, labels_df)) == expected
    assert audit_documents(docs_df.limit(0), labels_df.limit(0)).count() == 0
