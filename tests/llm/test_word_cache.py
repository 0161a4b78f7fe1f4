"""Tests that word cache lookups match the tokenizer's output at any cache size."""

import random

import pyarrow as pa
import pytest

from hoopmill.llm.word_cache import WordCache


class SpyTokenizer:
    """A fake tokenizer that records the words passed to it."""

    def __init__(self):
        self.asked = []

    def __call__(self, words):
        self.asked += words.to_pylist()
        ids = [list(word.encode()[::-3]) for word in words.to_pylist()]
        return pa.array(ids, pa.list_(pa.uint32()))


@pytest.mark.parametrize("n_words", [0, 32, 20_000])
@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_handles_slot_collisions_and_shared_prefixes(n_words, kind):
    words = [letter * length for letter in "a\0é" for length in range(40)]
    words += ["a" * length + "b" for length in range(40)]
    rng = random.Random(1)
    cache = WordCache(SpyTokenizer(), n_words)
    for batch_size in [0, 1, 50, 160, 160, 0, 7] * 5:
        batch = pa.array(rng.sample(words, batch_size), kind)
        assert cache.look_up(batch).equals(SpyTokenizer()(batch))


def test_only_uncached_and_oversized_words_are_tokenized():
    tokenizer = SpyTokenizer()
    cache = WordCache(tokenizer)
    cache.look_up(pa.array(["old", "", "x" * 30]))
    tokenizer.asked.clear()
    cache.look_up(pa.array(["new", "old", "", "x" * 30]))
    assert tokenizer.asked == ["new", "x" * 30]


def test_frequently_used_word_is_not_evicted():
    tokenizer = SpyTokenizer()
    cache = WordCache(tokenizer, n_words=8)
    for i in range(50):
        cache.look_up(pa.array(["the", f"rare{i}"]))
    assert tokenizer.asked.count("the") == 1
