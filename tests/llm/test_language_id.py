"""Tests for language identification: held-out accuracy and error-correcting decoding."""

import numpy as np
import pytest

from hoopmill.llm.language_id import (
    LanguageModel,
    build_code_matrix,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)


def make_labelled_docs(seeds, n_words):
    languages = list(SYLLABLES)
    return [
        (seed, generate_text(seed, n_words, languages[seed % 5]), languages[seed % 5])
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (900, None, "en"),
        (901, generate_text(1, 9), None),
        (None, "", "fr"),
    ]
    return fit_language_model(
        make_documents_df(spark, make_labelled_docs(range(200), 60) + invalid_rows), 25
    )


def test_classifies_short_held_out_texts(spark, model):
    held_out = make_labelled_docs(range(1000, 1200), 3)
    rows = sorted(
        identify_languages(make_documents_df(spark, held_out), model).collect()
    )
    assert [row.lang_pred for row in rows] == [lang for _, _, lang in held_out]
    assert all(0.5 < row.score <= 1 and not row.ambiguous for row in rows)


def test_flags_even_language_mix_as_ambiguous_and_scores_full_text(spark, model):
    texts = [
        generate_text(1, 900, "en")[:5000] + " " + generate_text(2, 900, "de")[:4400]
    ]
    texts.append(generate_text(3, 2_000, "fr") + " " + generate_text(4, 100_000, "es"))
    mixed, mostly_spanish = sorted(
        identify_languages(make_documents_df(spark, texts), model, 0.3).collect()
    )
    assert mixed.ambiguous and mixed.lang_pred in ("en", "de")
    assert (mostly_spanish.lang_pred, mostly_spanish.ambiguous) == ("es", False)


@pytest.mark.parametrize("n_languages, wrong_bits", [(4, 1), (6, 7), (40, 7)])
def test_decode_corrects_bit_errors(n_languages, wrong_bits):
    code = build_code_matrix(n_languages)
    model = LanguageModel(
        ("x",) * n_languages, code, None, np.full(code.shape, 1 / code.shape[1])
    )
    flips = np.where(np.arange(code.shape[1]) < wrong_bits, -1, 1) * np.ones(code.shape)
    received = code * np.random.default_rng(0).permuted(flips, axis=1)
    assert model.decode(received)[0].tolist() == list(range(n_languages))


def test_decode_minimizes_weighted_loss_and_breaks_ties_by_lowest_index():
    rng = np.random.default_rng(1)
    code = build_code_matrix(5)
    bit_weights = rng.dirichlet(np.ones(code.shape[1]), size=5)
    received = np.vstack(
        [rng.uniform(-1, 1, (200, code.shape[1])), np.zeros(code.shape[1])]
    )
    predictions, scores, margins = LanguageModel(
        ("x",) * 5, code, None, bit_weights
    ).decode(received)
    for bits, prediction, score in zip(received, predictions, scores):
        losses = [sum(bit_weights[i] * (1 - bits * code[i]) / 2) for i in range(5)]
        assert losses[prediction] == pytest.approx(min(losses)) == 1 - score
    assert (predictions[-1], margins[-1]) == (0, 0)


def test_null_id_rows_are_classified_independently(spark, model):
    german = generate_text(5, 20, "de")
    docs = make_documents_df(spark, [(None, german), (None, "1234 !"), (None, None)])
    assert [row.text for row in drop_unidentified(docs, model).collect()] == [german]


def test_handles_edge_case_rows(spark, model):
    german = generate_text(5, 20, "de")
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "12 € — 😀"),
        (4, german, "fr"),
        (4, german),
        (None, german),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, edge_cases), "score", "label", "ambiguous"
    )
    rows = sorted(identify_languages(docs.coalesce(1), model).collect(), key=str)
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert len({(row.lang_pred, round(row.score, 9)) for row in rows[3:]}) == 1
    identified_rows = drop_unidentified(docs, model).collect()
    assert sorted((row.doc_id for row in identified_rows), key=str) == [4, 4, None]
    assert identify_languages(docs.limit(0), model).count() == 0
    for training_docs, expected_lang in ((docs, "fr"), (docs.limit(0), "und")):
        predictions = identify_languages(
            docs, fit_language_model(training_docs)
        ).filter("doc_id = 4")
        assert {row.lang_pred for row in predictions.collect()} == {expected_lang}
