"""Detect secrets with three regex rules and a conditional random field (CRF).

The CRF assigns each token a BIO tag (begin, inside, outside). Its features are the token's shape,
the neighbouring words and shapes, and whether the file looks like prose or configuration. This lets
it find bearer tokens, unnamed keys and passwords in URLs, which the rules do not cover.
"""

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from hoopmill.llm import crf
from hoopmill.llm.expressions import SPANS_TYPE
from hoopmill.llm.secret_examples import inject_secrets, generate_source_file
from hoopmill.llm.tables import select_id_and_text
from hoopmill.llm.text_blocks import (
    HASH_MULTIPLIER,
    NON_ASCII,
    NOT_WHITESPACE,
    UTF8_START_BYTES,
    TextBlock,
    iter_blocks,
    hash_ranges,
)
from hoopmill.runtime import repartition_small_input

# Maps each kind to its regex and the minimum length of the last capture group (the secret value).
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED_KIND = "tagged"

Span = tuple[str, int, int]

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_FEATURE_BITS = 18
# To speed up training, long examples are split into sequences of about this many tokens. Splits
# are only made between two OUTSIDE tokens.
_CHAIN_TOKENS = 48
# Pad each text with as many line feeds as the largest feature offset, so that context features do
# not leak between texts.
_SEPARATOR = b"\n" * 4
_WORD_BYTES = (
    frozenset((string.ascii_letters + string.digits + "_").encode()) | NON_ASCII
)
_PUNCTUATION_BYTES = NOT_WHITESPACE - _WORD_BYTES | {ord("\n")}
_SHAPE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"_",
    NON_ASCII,
)
_CLASS_BITS = bytes(
    sum(1 << bit for bit, members in enumerate(_SHAPE_CLASSES) if byte in members)
    for byte in range(256)
)
_LENGTH_BUCKETS = np.searchsorted([2, 4, 7, 10, 16, 24], np.arange(25), "right")
# 2 for letters that are common in words, 0 for rare letters, and 1 for all other bytes.
_LETTER_FREQUENCY_CLASS = bytes(
    1 + (b in b"aeiorstAEIORST") - (b in b"jkqvwxzJKQVWXZ") for b in range(256)
)


def scan_secrets(docs: DataFrame, tagger: crf.LinearChainCRF) -> DataFrame:
    """Return each row's ``doc_id``, ``rule_spans``, and ``learned_spans`` that overlap no rule span.

    A span is ``(kind, start, end)`` in code points, end exclusive. A rule span covers the full
    regex match. Null and empty texts have no spans. Each row is scanned independently, including
    rows with null or duplicate ids. A very long text is tagged in full by a single task. If a token
    sequence scores the same tagged and untagged, it is left untagged. Empty input gives an empty
    result; other columns are ignored.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, size=2**18):
            rule_matches = rule_spans(block["text"])
            learned_spans = map(
                _drop_overlapping_spans,
                rule_matches,
                predict_secret_spans(block["text"], tagger),
            )
            columns = [
                block["doc_id"],
                pa.array(rule_matches, _SPANS_ARROW_TYPE),
                pa.array(learned_spans, _SPANS_ARROW_TYPE),
            ]
            yield pa.record_batch(columns, ["doc_id", "rule_spans", "learned_spans"])

    schema = f"doc_id bigint, rule_spans {SPANS_TYPE}, learned_spans {SPANS_TYPE}"
    return repartition_small_input(select_id_and_text(docs)).mapInArrow(
        scan_batches, schema
    )


def fit_tagger_on_corpus(
    docs: DataFrame,
    n_examples: int = 100,
    max_bytes: int = 8_000,
    n_source_files: int = 500,
) -> crf.LinearChainCRF:
    """Fit the tagger on whole files with injected random secrets: up to ``n_examples`` corpus
    documents of at most ``max_bytes`` each, plus ``n_source_files`` synthetic source files.

    The corpus documents serve as examples of ordinary text, so any that match a rule are excluded.
    """
    sample_key = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40
    sampled_df = docs.filter(sample_key < 4 * n_examples / max(docs.count(), 1))
    texts = (
        select_id_and_text(sampled_df.filter(octet_length("text") <= max_bytes))
        .orderBy(sample_key, "text")
        .limit(n_examples)
        .toArrow()["text"]
    )
    clean_texts = [
        text
        for text, matches in zip(texts.to_pylist(), rule_spans(texts))
        if not matches
    ]
    rng = Random(0)
    examples = [
        inject_secrets(text, rng, rng.randint(1, 2 + len(text) // 200))
        for text in clean_texts
    ]
    return fit_tagger(
        examples + [generate_source_file(rng) for _ in range(n_source_files)]
    )


def fit_tagger(
    examples: Sequence[tuple[str, Sequence[tuple[int, int]]]],
) -> crf.LinearChainCRF:
    """Fit the tagger on texts labelled with ``(start, end)`` secret spans in code points."""
    tokens = _Tokens(pa.array([text for text, _ in examples]))
    tags = np.zeros(len(tokens.starts), np.int8)
    for offset, (text, spans) in zip(tokens.block.offsets, examples):
        for span in spans:
            byte_span = [offset + len(text[:position].encode()) for position in span]
            start, end = np.searchsorted(tokens.starts, byte_span)
            tags[start:end] = crf.INSIDE
            tags[start:end][:1] = crf.BEGIN
    split_points = np.arange(1, len(tags), _CHAIN_TOKENS)
    split_points = split_points[
        (tags[split_points] == crf.OUTSIDE) & (tags[split_points - 1] == crf.OUTSIDE)
    ]
    offsets = np.union1d(
        np.searchsorted(tokens.starts, tokens.block.offsets), split_points
    )
    return crf.fit_crf(
        np.stack(list(tokens.features())), tags, offsets, 1 << _FEATURE_BITS
    )


def rule_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each text's leftmost non-overlapping matches per rule, omitting too-short values."""
    spans = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in RULES.items():
        # Prefilter with Arrow's much faster regex engine; only Python's gives every match position.
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            spans[row] += [
                (kind, *m.span()) for m in matches if len(m.groups()[-1]) >= min_length
            ]
    return spans


def predict_secret_spans(
    texts: pa.Array, tagger: crf.LinearChainCRF
) -> list[list[Span]]:
    """Return each text's secret spans from the tagger's highest-scoring tag sequence.

    Spans never contain whitespace and are never shorter than the rules' minimum value length.
    """
    tokens = _Tokens(texts)
    emissions = tagger.emissions(tokens.features())
    emissions[tokens.is_line_feed, 1:] = crf.IMPOSSIBLE_SCORE
    emissions[~tokens.is_glued, crf.INSIDE] = crf.IMPOSSIBLE_SCORE
    tags = tagger.decode(emissions)
    first = np.flatnonzero(tags == crf.BEGIN)
    last = np.flatnonzero((tags != crf.OUTSIDE) & (np.roll(tags, -1) != crf.INSIDE))
    is_long_enough = tokens.ends[last] - tokens.starts[first] >= RULES["assign"][1]
    first = first[is_long_enough]
    last = last[is_long_enough]

    spans = [[] for _ in range(len(texts))]
    if len(first):
        byte_to_char = np.cumsum(tokens.block.mask(UTF8_START_BYTES))
        for row, start, end in zip(
            tokens.text_no[first], tokens.starts[first], tokens.ends[last]
        ):
            span = byte_to_char[[start, end]] - byte_to_char[tokens.block.offsets[row]]
            spans[row].append((LEARNED_KIND, *span.tolist()))
    return spans


class _Tokens:
    """A tokenized batch of texts. Each word, punctuation character and line feed is one token."""

    def __init__(self, texts: pa.Array):
        self.block = TextBlock(texts, _SEPARATOR)
        in_word = self.block.mask(_WORD_BYTES)
        is_punctuation = self.block.mask(_PUNCTUATION_BYTES)
        self.starts = np.flatnonzero(is_punctuation | in_word & ~np.roll(in_word, 1))
        self.ends = np.flatnonzero(is_punctuation | in_word & ~np.roll(in_word, -1)) + 1
        self.text_no = self.block.text_numbers(self.starts)
        self.is_line_feed = np.frombuffer(self.block.raw, np.uint8)[self.starts] == ord(
            "\n"
        )
        at_line_boundary = self.is_line_feed | np.roll(self.is_line_feed, 1)
        self.is_glued = (self.starts == np.roll(self.ends, 1)) & ~at_line_boundary

    def features(self) -> Iterator[np.ndarray]:
        """Yield one array of hashed feature indices per feature template."""
        word = hash_ranges(self.block.raw.lower(), self.starts, self.ends)
        shape = self._shapes()
        adjacent_to_prev = self.is_glued.astype(np.uint64)
        is_config = 50 * self.block.count(frozenset(b"=:{};")) > np.diff(
            self.block.offsets
        )
        templates = [
            *(np.roll(word, offset) for offset in (-1, 0, 1, 2, 3, 4)),
            *(np.roll(shape, offset) for offset in (-2, -1, 0, 1, 2)),
            shape * np.uint64(4)
            + adjacent_to_prev * np.uint64(2)
            + np.roll(adjacent_to_prev, -1),
            shape * np.uint64(2) + is_config[self.text_no],
            shape + np.roll(word, 1),
            adjacent_to_prev,
            shape * np.uint64(8) + self._wordiness(),
            shape + np.roll(word, 2) * np.uint64(3) + np.roll(word, 1),
        ]
        for template_index, values in enumerate(templates):
            hashes = (values + np.uint64(template_index << 32)) * HASH_MULTIPLIER
            yield (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)

    def _wordiness(self) -> np.ndarray:
        """Score each token's letter frequencies from 0 (uniformly random) to 3 (word-like)."""
        scores = np.frombuffer(
            self.block.raw.translate(_LETTER_FREQUENCY_CLASS), np.uint8
        )
        prefix_sums = np.append(0, np.cumsum(scores, dtype=np.int64))
        mean_scores = (prefix_sums[self.ends] - prefix_sums[self.starts]) / (
            self.ends - self.starts
        )
        return np.searchsorted([1.1, 1.25, 1.4], mean_scores).view(np.uint64)

    def _shapes(self) -> np.ndarray:
        """Encode each token's character classes, length bucket and class transition rate."""
        classes = np.frombuffer(self.block.raw.translate(_CLASS_BITS), np.uint8)
        prev_classes = classes[:-1]
        next_classes = classes[1:]
        transitions = np.flatnonzero(
            (prev_classes != next_classes) & (prev_classes > 0) & (next_classes > 0)
        )
        token_indices = np.searchsorted(self.starts, transitions, "right") - 1
        lengths = self.ends - self.starts
        transition_bucket = np.minimum(
            5 * np.bincount(token_indices, minlength=len(lengths)) // lengths, 2
        )
        class_mask = np.bitwise_or.reduceat(classes, self.starts)
        length_bucket = _LENGTH_BUCKETS.take(lengths, mode="clip")
        return (class_mask | length_bucket << 5 | transition_bucket << 8).view(
            np.uint64
        )


def _drop_overlapping_spans(known: list[Span], found: list[Span]) -> list[Span]:
    """Return the spans in ``found`` that do not overlap any span in ``known``."""
    if not known or not found:
        return found
    is_covered = np.zeros(max(end for _, _, end in known), bool)
    for _, start, end in known:
        is_covered[start:end] = True
    return [span for span in found if not is_covered[span[1] : span[2]].any()]
