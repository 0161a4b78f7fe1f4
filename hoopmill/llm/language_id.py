"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1 and -1 values. For each bit, a binary naive Bayes classifier
over hashed byte n-grams separates the positive languages from the negative ones. Decoding picks
the codeword with the lowest loss, weighting each bit by its training accuracy on that language.
This corrects a few misclassified bits. A text about equally close to two codewords is ambiguous.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, pmod, xxhash64

from hoopmill.llm.tables import select_id_and_text, with_surrogate_ids, exclude_ids
from hoopmill.llm.text_blocks import (
    LOW_BYTE_MASKS,
    HASH_MULTIPLIER,
    NON_ASCII,
    TextBlock,
    iter_blocks,
    sliding_uint64,
    normalize_case_and_symbols,
)
from hoopmill.runtime import Scratch, materialize, repartition_small_input

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTERS = frozenset(string.ascii_lowercase.encode()) | NON_ASCII
_NGRAM_BYTES = (2, 3, 5)
_FEATURE_BITS = 18
# N-grams that cross into the next text map to this sentinel feature, which has zero weight.
_NO_FEATURE = 1 << _FEATURE_BITS
_BACKGROUND_SHARE = 0.01
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
# Pseudo-count of zero-weight n-grams that shrinks a text's mean log odds toward zero.
_SILENT_NGRAMS = 6


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC language classifier.

    ``code`` and ``bit_trust`` have one row per language; ``weights`` has one row per bit.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    bit_trust: np.ndarray

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return each binary classifier's score for each text, in [-1, 1]."""
        features, offsets = _extract_ngram_features(texts)
        log_odds = np.zeros((len(texts), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            log_odds[:, bit] = np.add.reduceat(
                weights.take(features).sum(axis=0), offsets[:-1]
            )
        n_ngrams = np.add.reduceat((features != _NO_FEATURE).sum(axis=0), offsets[:-1])
        return np.tanh(2 * log_odds / (n_ngrams + _SILENT_NGRAMS)[:, None])

    def decode(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest codeword's index, score (1 - loss) and margin over the runner-up.

        The margin is normalized by the margin that error-free bits would give.
        """
        weighted_code = (self.code * self.bit_trust).T
        losses = (1 - bits @ weighted_code) / 2
        ideal_losses = (1 - self.code @ weighted_code) / 2
        rows = np.arange(len(bits))
        ranking = np.argsort(losses, axis=1, kind="stable")
        if len(self.languages) == 1:
            return ranking[:, 0], np.ones(len(bits)), np.ones(len(bits))
        best, second = ranking[:, 0], ranking[:, 1]
        margin = (losses[rows, second] - losses[rows, best]) / ideal_losses[
            best, second
        ]
        return best, np.clip(1 - losses[rows, best], 0, 1), np.clip(margin, 0, 1)


def fit_language_model(
    docs: DataFrame, examples_per_language: int = 5_000
) -> LanguageModel:
    """Train a model on the full texts of about ``examples_per_language`` rows per ``lang``.

    Rows without a ``lang`` or a text contribute no n-grams. With no labelled rows, the model
    predicts only ``und``.
    """
    labelled = docs.filter(col("lang").isNotNull())
    counts = sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(language for language, _ in counts)
    if len(languages) < 2:
        empty_code = np.zeros((1, 0))
        return LanguageModel(
            languages or (UNDETERMINED,), empty_code, empty_code.T, empty_code
        )

    label = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    sample_fractions = lit([examples_per_language / count for _, count in counts])
    is_sampled = pmod(xxhash64("doc_id", "text"), lit(2**40)) / 2**40 < get(
        sample_fractions, label
    )
    with Scratch(docs.sparkSession) as scratch:
        examples = repartition_small_input(
            scratch.table(
                select_id_and_text(labelled.filter(is_sampled), label.alias("label"))
            )
        )
        code = build_code_matrix(len(languages))
        weights = _compute_bit_weights(_count_ngrams(examples, len(languages)), code)
        base_model = LanguageModel(languages, code, weights, np.zeros(code.shape))
        return replace(
            base_model, bit_trust=_estimate_bit_reliability(examples, base_model)
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.1
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``lead`` and ``ambiguous`` for each row.

    ``score`` and ``lead`` (the margin over the runner-up) are in [0, 1]. A text is ambiguous if
    its ``lead`` is below ``min_lead``. A text that is null or has no letters is ``und`` and
    ambiguous, with score 0. Ties are broken alphabetically by language. Each row is classified
    independently, including rows with a null or duplicate id. Each text, however long, is
    processed in a single task. Empty input gives an empty result; other columns are ignored.
    """
    class_names = np.array([*model.languages, UNDETERMINED])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, size=2**18):
            best, score, margin = model.decode(model.bits(block["text"]))
            has_letter = np.asarray(pc.match_substring_regex(block["text"], r"\pL"))
            predicted = class_names[np.where(has_letter, best, -1)]
            is_identified = predicted != UNDETERMINED
            columns = [
                block["doc_id"],
                predicted.tolist(),
                score * is_identified,
                margin * is_identified,
            ]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score", "lead"])

    schema = "doc_id bigint, lang_pred string, score double, lead double"
    predictions = repartition_small_input(select_id_and_text(docs)).mapInArrow(
        predict, schema
    )
    is_undetermined = col("lang_pred") == UNDETERMINED
    return predictions.withColumn(
        "ambiguous", is_undetermined | (col("lead") < min_lead)
    )


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop documents whose language is ambiguous or whose text has no letters.

    Rows that share an id are kept or dropped together. Rows with a null id are evaluated
    individually by their text.
    """
    rejected = identify_languages(with_surrogate_ids(docs), model).filter("ambiguous")
    return exclude_ids(docs, materialize(rejected.select("doc_id")))


def build_code_matrix(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages, else the best-separated of 200 random codes."""
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2 ** (n_languages - 1))
        return 2.0 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.arange(n_languages)[:, None] % 2 * 2.0 - 1, ceil(10 * log2(n_languages))
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    off_diagonal = ~np.eye(n_languages, dtype=bool)
    return min(candidates, key=lambda code: (code @ code.T)[off_diagonal].max())


def _extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed feature at each position (one row per n-gram length) and the text offsets.

    Each text is first normalized to lowercase words, delimited by single spaces.
    """
    block = TextBlock(
        pc.utf8_replace_slice(normalize_case_and_symbols(texts), 0, 0, " ")
    )
    is_letter = block.mask(_LETTERS)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[block.offsets[:-1]] = True
    normalized = np.where(is_letter, np.frombuffer(block.raw, np.uint8), ord(" "))[
        keep_mask
    ]
    end_offsets = np.cumsum(
        np.add.reduceat(keep_mask, block.offsets[:-1], dtype=np.int64)
    )

    byte_windows = sliding_uint64(normalized.tobytes()).copy()
    features = np.empty((len(_NGRAM_BYTES), len(normalized)), np.int64)
    for row, length in zip(features, _NGRAM_BYTES):
        row[:] = (byte_windows & LOW_BYTE_MASKS[length]) * HASH_MULTIPLIER >> np.uint64(
            64 - _FEATURE_BITS
        )
        row[np.maximum(end_offsets[:, None] - np.arange(1, length), 0)] = _NO_FEATURE
    return features, np.append(0, end_offsets)


def _count_ngrams(examples: DataFrame, n_languages: int) -> np.ndarray:
    """Count each feature per language. At most this count matrix is collected to the driver."""
    n_features = _NO_FEATURE + 1

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            features, offsets = _extract_ngram_features(block["text"])
            features += (
                np.repeat(block["label"].to_numpy(), np.diff(offsets)) * n_features
            )
            yield pa.record_batch(
                list(np.unique(features, return_counts=True)), ["cell", "n"]
            )

    partial_counts = examples.mapInArrow(count_features, "cell bigint, n bigint")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_languages * n_features, np.float32)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(n_languages, n_features)[:, :_NO_FEATURE]


def _compute_bit_weights(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute feature log odds per bit, scaled so the least separable language averages one."""
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background = _BACKGROUND_SHARE * (frequencies.mean(axis=0) + 1 / counts.shape[1])
    weights = np.zeros((code.shape[1], _NO_FEATURE + 1), np.float32)
    for row, signs in zip(weights, code.T):
        positive, negative = (
            frequencies[signs == sign].mean(axis=0) + background for sign in (1, -1)
        )
        log_odds = np.log(positive / negative)
        row[:_NO_FEATURE] = log_odds / max(
            (signs * (frequencies @ log_odds)).min(), 0.1
        )
    return weights


def _estimate_bit_reliability(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each bit's smoothed accuracy on each language, normalized per language."""

    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_correct = np.zeros(model.code.shape, np.int64)
        for block in iter_blocks(batches, size=2**18):
            labels = block["label"].to_numpy()
            np.add.at(
                n_correct, labels, model.bits(block["text"]) * model.code[labels] > 0
            )
        yield pa.record_batch(
            [np.arange(n_correct.size), n_correct.ravel()], ["cell", "n"]
        )

    smoothed_counts = np.ones(model.code.shape)
    partial_counts = examples.mapInArrow(count_correct, "cell bigint, n bigint")
    for flat_index, n_correct in partial_counts.groupBy("cell").sum("n").collect():
        smoothed_counts.flat[flat_index] += n_correct
    return smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
