"""Tests for the CRF against brute force, and scanning held-out text. All secrets are synthetic."""

import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from hoopmill.llm import crf
from hoopmill.llm.secret_examples import inject_secrets
from hoopmill.llm.secret_scan import (
    fit_tagger_on_corpus,
    rule_spans,
    scan_secrets,
    predict_secret_spans,
)
from tests.llm.corpora import make_documents_df, generate_text, with_clashing_columns

BEARER_TOKEN = "q7Zp2Lm9Xc4Vb8Nt1Ks6Jd3Hf5Gw0Ry"


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger_on_corpus(
        make_documents_df(
            spark, [generate_text(seed, 60, "fr") for seed in range(300)] + [None]
        )
    )


@pytest.mark.parametrize("seed", range(25))
def test_viterbi_and_posteriors_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = crf.LinearChainCRF(None, rng.normal(size=(3, 3)))
    emissions = np.pad(rng.normal(-2, 4, size=(7, 2)), ((0, 0), (1, 0)))
    paths = np.array(list(product(range(3), repeat=7)))
    padded_paths = np.pad(paths, ((0, 0), (1, 1)))
    transition_scores = model.transitions[padded_paths[:, :-1], padded_paths[:, 1:]]
    scores = emissions[range(7), paths].sum(axis=1) + transition_scores.sum(axis=1)
    assert model.decode(emissions).tolist() == paths[scores.argmax()].tolist()

    path_probs = np.exp(scores) / np.exp(scores).sum()
    one_hot = np.eye(3)[padded_paths]
    token_marginals, pair_counts = crf.compute_posteriors(
        model, emissions, np.array([0, 7])
    )
    assert np.allclose(
        token_marginals, np.einsum("p,pts->ts", path_probs, one_hot[:, 1:-1])
    )
    assert np.allclose(
        pair_counts,
        np.einsum("p,pta,ptb->ab", path_probs, one_hot[:, :-1], one_hot[:, 1:]),
    )


def test_rules_skip_short_values_and_use_code_point_offsets():
    texts = [
        "😀 API_KEY': 'abc.def'",
        "token=short",
        "AKIA" + "A1" * 8,
        "AKIA" + "A" * 15,
        "f" * 23,
    ]
    texts += ["secret=" + "0a" * 12, "toKen=abcdefg"]
    assert rule_spans(pa.array(texts)) == [
        [("assign", 2, 20)],
        [],
        [("access", 0, 20)],
        [],
        [],
        [("assign", 0, 31), ("hex", 7, 31)],
        [],
    ]


def test_rules_match_reference_regexes():
    key_pattern = "password|passwd|secret|token|api_?key"
    reference_rules = {
        "assign": (
            rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    parts = [
        "Token",
        "API_key",
        "passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "AKIA",
        "é😀",
        "x/",
    ]
    parts += ["0a1b2c3d4e5f", "ABCD1234", "secret="]
    rng = Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(2000)]
    expected = [
        [
            (kind, *match.span())
            for kind, (pattern, min_length) in reference_rules.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        for text in texts
    ]
    assert rule_spans(pa.array(texts)) == expected
    assert {span[0] for spans in expected for span in spans} == set(reference_rules)


def test_decode_leaves_tokens_untagged_on_ties():
    assert not crf.LinearChainCRF(None, np.zeros((3, 3))).decode(np.zeros((5, 3))).any()


def test_held_out_secrets_are_tagged_and_clean_text_is_not(tagger):
    rng = Random(99)
    examples = [
        inject_secrets(generate_text(seed, 20, "de"), rng) for seed in range(1000, 1600)
    ]
    predictions = predict_secret_spans(pa.array([text for text, _ in examples]), tagger)
    actual = {(i, *span[1:]) for i, spans in enumerate(predictions) for span in spans}
    expected = {(i, *span) for i, (_, spans) in enumerate(examples) for span in spans}
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))
    assert not any(
        predict_secret_spans(
            pa.array([generate_text(seed, 300) for seed in range(100)]), tagger
        )
    )


def test_handles_edge_case_rows(spark, tagger):
    long_text = (
        f"{generate_text(1, 200_000, 'fr')}\nAuthorization: Bearer {BEARER_TOKEN}"
    )
    assignment = f'token = "{BEARER_TOKEN}"'
    edge_cases = [
        (1, None),
        (2, ""),
        (3, assignment),
        (3, assignment),
        (4, long_text),
        (None, f"é {BEARER_TOKEN} é"),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, edge_cases), "rule_spans", "chance"
    )
    rows = sorted(scan_secrets(docs, tagger).collect(), key=str)
    assert [len(row.rule_spans) for row in rows] == [0, 0, 1, 1, 0, 0]
    learned_spans = [
        [(span.start, span.end) for span in row.learned_spans] for row in rows
    ]
    assert learned_spans == [
        [],
        [],
        [],
        [],
        [(len(long_text) - 31, len(long_text))],
        [(2, 33)],
    ]
    assert (
        scan_secrets(docs.limit(0), fit_tagger_on_corpus(docs.limit(0), 20)).count()
        == 0
    )
