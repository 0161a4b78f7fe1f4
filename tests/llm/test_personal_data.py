"""Tests for PII rules against Python's ``re``, and for bootstrapping. All PII is synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import col, explode, lit

from hoopmill.llm.personal_data import BootstrapSettings, find_personal_data, rule_spans
from tests.llm.corpora import (
    make_documents_df,
    get_physical_plan,
    with_clashing_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_rules_match_reference_regexes(spark):
    parts = [
        "a@b.cd",
        "x_",
        "@",
        ".",
        "-",
        " ",
        "\n",
        "é😀",
        "10.0.0.255",
        "1.2.3.256",
        "007",
        "+",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (020) 555-0100",
        "%",
        "e.f",
        " ",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(400)]
    spans = spark.range(1).select(explode(lit(texts)).alias("text"))
    spans = spans.select(rule_spans(col("text")).alias("spans"))
    assert [list(map(tuple, row.spans)) for row in spans.collect()] == list(
        map(plain_spans, texts)
    )
    assert {span[0] for text in texts for span in plain_spans(text)} == set(
        REFERENCE_RULES
    )
    assert "Python" not in get_physical_plan(spans)


def test_trust_propagates_from_seeds_one_hop_per_iteration(spark):
    local_numbers = ["555-0171", "555-0172", "555-0173", "555-0174"]
    texts = [f"Please call me at +1 020 555 01{n:02}" for n in range(30)]
    texts += [f"So call me at {number}" for number in local_numbers]
    texts += [f"Pager: {number}" for number in [*local_numbers, "PG-77410"]]
    texts += [f"The match drew {n}0000 fans" for n in range(1, 9)] + [
        "The match drew 1.2.3.4"
    ] * 9

    def learn_identifiers(iterations):
        settings = BootstrapSettings(
            iterations=iterations, min_confidence=0.5, min_trust=0.4
        )
        rows = find_personal_data(make_documents_df(spark, texts), settings).collect()
        return {
            texts[row.doc_id][s.start : s.end]
            for row in rows
            for s in row.learned_spans
        }

    assert learn_identifiers(1) == set(local_numbers)
    assert learn_identifiers(2) == {*local_numbers, "PG-77410"}


def reference_trust_scores(contexts, seeds, settings):
    """Iterate trust scores to a fixed point. ``contexts`` lists each pattern's identifiers."""
    trust, prev_trust = dict.fromkeys(seeds, 1.0), None
    while trust != prev_trust:
        prev_trust, error_probs = dict(trust), {}
        for values in contexts:
            known_scores = [
                prev_trust[value] for value in values if value in prev_trust
            ]
            confidence = sum(known_scores) / (len(values) + settings.doubt)
            if (
                confidence >= settings.min_confidence
                and len(known_scores) >= settings.min_support
            ):
                error_probs |= {
                    value: error_probs.get(value, 1) * (1 - confidence)
                    for value in values
                }
        for value in error_probs.keys() - set(seeds):
            trust[value] = round(settings.decay * (1 - error_probs[value]), 3)
    return trust


def test_trust_propagates_five_hops_without_leaving_pii_in_checkpoints(spark):
    seeds = [f"user{n}@example.org" for n in range(6)]
    values_by_hop = [
        seeds,
        *([f"{letter}{n}" for n in range(5 - i)] for i, letter in enumerate("VWXYZ")),
    ]
    contexts = [
        *(known + new for known, new in zip(values_by_hop, values_by_hop[1:])),
        ["Z0", "Q1", "Q2"],
    ]
    texts = [
        f"{label}: {value}"
        for label, values in zip("abcdef", contexts)
        for value in values
    ]
    settings = BootstrapSettings(
        None, 2, 2, min_confidence=0.04, min_trust=0.04, doubt=0, decay=0.95
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    rows = find_personal_data(make_documents_df(spark, texts), settings).collect()

    trust_scores = reference_trust_scores(contexts, seeds, settings)
    expected = {value for value, score in trust_scores.items() if score >= 0.04} - set(
        seeds
    )
    assert {
        texts[r.doc_id][s.start : s.end] for r in rows for s in r.learned_spans
    } == expected
    assert "Z0" in expected and "Q1" not in expected
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    file_contents = [str(pq.read_table(path).to_pylist()) for path in new_files]
    assert file_contents and not any(
        "example.org" in data or "Z0" in data for data in file_contents
    )


def test_confidence_and_trust_thresholds_are_inclusive(spark):
    values = [*(f"user{n}@example.org" for n in range(3)), "PG-77410"]
    docs = make_documents_df(spark, [f"Contact: {value}" for value in values])
    for confidence, trust, expected in (
        (0.75, 0.75, 1),
        (0.751, 0.75, 0),
        (0.75, 0.751, 0),
    ):
        settings = BootstrapSettings(
            1, min_confidence=confidence, min_trust=trust, doubt=0, decay=1.0
        )
        rows = find_personal_data(docs, settings).collect()
        assert sum(len(row.learned_spans) for row in rows) == expected


def test_handles_edge_case_rows(spark):
    long_text = "a" * 300_000 + " " + "1" * 300_000 + " x" + " a@b.cd" * 5_000
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "a@b.cd"),
        (3, "a@b.cd"),
        (None, "1.1.1.1"),
        (4, long_text),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, edge_cases),
        "row_no",
        "mentions",
        "rule_spans",
        "value",
    )
    actual = [
        (row.doc_id, len(row.rule_spans)) for row in find_personal_data(docs).collect()
    ]
    assert sorted(actual, key=repr) == [
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 5_000),
        (None, 1),
    ]
    assert find_personal_data(docs.limit(0)).count() == 0
