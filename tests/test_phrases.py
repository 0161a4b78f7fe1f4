"""Tests for phrase matching against a brute-force reference."""

import random

import pytest

from hoopmill.operators.phrases import TILE_BYTES, count_substrings, join_on_phrases
from hoopmill.runtime import create_small_df


@pytest.fixture(scope="module")
def samples(spark):
    """Return same-key text/needle pairs and both DataFrames, randomly generated with key skew."""
    rng = random.Random(5)

    def random_phrase(max_words):
        return " ".join(
            rng.choices(["a", "ab", "é", "ba", "🏀"], k=rng.randint(1, max_words))
        )

    keys = ["hot"] * 5 + ["a", "b"]
    texts = [
        {"key": rng.choice([*keys, "c"]), "text_id": n, "text": random_phrase(9)}
        for n in range(80)
    ]
    distinct_needles = sorted({(rng.choice(keys), random_phrase(4)) for _ in range(90)})
    needles = [{"key": key, "needle": needle} for key, needle in distinct_needles]
    pairs = [
        text | needle
        for text in texts
        for needle in needles
        if text["key"] == needle["key"]
    ]
    texts += [{"key": "hot", "text_id": 80, "text": ""}, {"key": "hot", "text_id": 81}]
    return (
        pairs,
        create_small_df(spark, texts, "key string, text_id bigint, text string"),
        create_small_df(spark, needles, "key string, needle string"),
    )


def test_phrase_join_matches_whole_words_without_duplicates(samples):
    pairs, texts, needles = samples
    joined = join_on_phrases(texts, "text", needles, "needle", "key").select(
        "text_id", "needle"
    )
    expected = [pair for pair in pairs if f" {pair['needle']} " in f" {pair['text']} "]
    assert sorted(joined.collect()) == [
        (pair["text_id"], pair["needle"]) for pair in expected
    ]


@pytest.mark.parametrize("tile_bytes", [100, TILE_BYTES])
def test_substring_counts_are_independent_of_tile_size(samples, tile_bytes):
    pairs, texts, needles = samples
    expected = dict.fromkeys((pair["text_id"] for pair in pairs), 0)
    for pair in pairs:
        expected[pair["text_id"]] += pair["needle"] in pair["text"]
    assert dict(count_substrings(texts, needles, tile_bytes).collect()) == expected
    assert count_substrings(texts, needles.limit(0), tile_bytes).isEmpty()
