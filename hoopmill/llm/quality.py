"""Quality filters with thresholds calibrated to bound the false rejection rate.

Each rule thresholds a signal, such as symbols per word. All thresholds scale together over a fixed
grid of levels, so the sets of rejected documents are nested. In each stratum, the levels are tested
from lenient to strict against the documents labelled good, using an exact binomial bound, until one
fails. This fixed-sequence testing needs no correction across levels, and a Bonferroni correction
splits the error probability across strata. The guarantee therefore holds simultaneously for all
strata and all certified levels, so the one that best separates good from bad labels can be chosen.
"""

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    log2,
    struct,
    try_divide,
)

from hoopmill.llm.tables import broadcast_if_small, select_id_and_text
from hoopmill.llm.text_blocks import (
    HASH_MULTIPLIER,
    NON_ASCII,
    NOT_WHITESPACE,
    UTF8_START_BYTES,
    TextBlock,
    Words,
    iter_blocks,
)
from hoopmill.runtime import materialize, repartition_small_input

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8

# Rule name -> (numerator column, denominator column, threshold for the ratio at level 0).
RULES = {
    "symbols_per_word": ("n_symbols", "n_words", 0.1),
    "capital_share": ("n_capitals", "word_chars", 0.2),
    "non_letter_share": ("n_non_letters", "word_chars", 0.25),
    "duplicate_line_share": ("n_dup_lines", "n_lines", 0.35),
    "repeated_phrase_share": ("n_repeat_words", "n_words", 0.25),
    "stutter_share": ("n_stutters", "n_words", 0.15),
    "word_length": ("word_chars", "n_words", 12.0),
}

_COUNTED_BYTES = {
    "word_chars": NOT_WHITESPACE & UTF8_START_BYTES,
    "n_symbols": frozenset(b"#*$%&|<>"),
    "n_capitals": frozenset(string.ascii_uppercase.encode()),
    "n_non_letters": NOT_WHITESPACE
    - NON_ASCII
    - frozenset(string.ascii_letters.encode()),
}
_COUNT_COLUMNS = (
    *_COUNTED_BYTES,
    "n_words",
    "n_stutters",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)
_LEVELS_PER_DOUBLING = 4
_STRICTEST_LEVEL, _MOST_LENIENT_LEVEL = -8, 24


@dataclass(frozen=True)
class RiskPolicy:
    """With probability ``confidence``, no stratum rejects over ``max_false_rejection`` of its good
    documents that pass the two base rules, provided that the labelled sample is representative.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    rules: Mapping[str, tuple[str, str, float]] = field(default_factory=RULES.copy)


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the ``compute_quality_signals`` columns, the stratum's ``max_level``, and ``kept``.

    A row is kept unless it fails a base rule or its ``level`` exceeds ``max_level``. If a stratum
    has too few good labels to certify any level, ``max_level`` is null and only the base rules
    apply. Null is treated as its own stratum. Null and empty texts have no words and so fail. Every
    input row is returned, including those with null or duplicate ids. Long texts are processed in
    full, in one task. A text exactly at a threshold or at ``max_level`` is kept. Empty input gives
    an empty result, and other columns are ignored.
    """
    signals = materialize(compute_quality_signals(docs, policy))
    thresholds = broadcast_if_small(
        materialize(calibrate_thresholds(signals, labels, policy))
    )
    same_stratum = signals["stratum"].eqNullSafe(thresholds["stratum"])
    exceeds_max_level = coalesce(col("level") > col("max_level"), lit(False))
    return signals.join(thresholds, same_stratum, "left").select(
        signals["*"],
        "max_level",
        (~col("base_failed") & ~exceeds_max_level).alias("kept"),
    )


def compute_quality_signals(
    docs: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return ``doc_id``, ``stratum``, counts, ``base_failed``, ``worst_rule`` and ``level`` per row.

    ``base_failed`` flags texts with under 20 words, or over 30% of their words in repeated 8-grams.
    ``level`` is the strictest level at which the text passes all remaining rules.
    """

    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            keys = {name: block[name] for name in ("doc_id", "stratum")}
            yield pa.record_batch(keys | _count(TextBlock(block["text"])))

    texts = repartition_small_input(
        select_id_and_text(docs, col(policy.stratum).cast("string").alias("stratum"))
    )
    schema = ", ".join(
        [
            "doc_id bigint, stratum string",
            *(f"{name} bigint" for name in _COUNT_COLUMNS),
        ]
    )
    n_words = col("n_words")
    worst = _worst_rule(policy)
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    log2_excess = log2(worst["excess"])
    level = greatest(ceil(_LEVELS_PER_DOUBLING * log2_excess), lit(_STRICTEST_LEVEL))
    return texts.mapInArrow(compute_counts, schema).withColumns(
        {
            "base_failed": (n_words < MIN_WORDS) | is_repetitive,
            "worst_rule": worst["rule"],
            "level": least(level, lit(_MOST_LENIENT_LEVEL + 1)).cast("int"),
        }
    )


def calibrate_thresholds(
    signals: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return ``n_good``, the chosen ``max_level`` and its ``cutoffs`` for each labelled stratum.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Null labels are ignored,
    duplicates count once, and a document with conflicting labels counts as good.
    """
    holdout = (
        signals.filter(~col("base_failed"))
        .join(labels.select("doc_id", "quality").dropna(), "doc_id")
        .groupBy("doc_id", "stratum")
        .agg(F.max("level").alias("level"), (F.max("quality") > 0).alias("is_good"))
    )
    histogram = materialize(
        holdout.groupBy("stratum", "level").agg(
            count_if("is_good").alias("n_good"),
            count_if(~col("is_good")).alias("n_bad"),
        )
    )
    alpha = (1 - policy.confidence) / max(
        histogram.select("stratum").distinct().count(), 1
    )
    risk = policy.max_false_rejection

    def calibrate_stratum(counts: pa.Table) -> pa.Table:
        levels, good_counts, bad_counts = (
            counts[name].to_numpy() for name in ("level", "n_good", "n_bad")
        )
        max_level = _choose_level(
            levels,
            good_counts,
            bad_counts,
            max_allowed_rejections(good_counts.sum(), risk, alpha),
        )
        columns = [
            counts["stratum"][:1],
            pa.array([good_counts.sum()]),
            pa.array([max_level], pa.int32()),
        ]
        return pa.table(columns, ["stratum", "n_good", "max_level"])

    scale = F.pow(lit(2), col("max_level") / _LEVELS_PER_DOUBLING)
    thresholds = [
        (scale * threshold).alias(name)
        for name, (_, _, threshold) in policy.rules.items()
    ]
    return (
        histogram.groupBy("stratum")
        .applyInArrow(calibrate_stratum, "stratum string, n_good bigint, max_level int")
        .withColumn("cutoffs", struct(*thresholds))
    )


def max_allowed_rejections(n_good: int, risk: float, alpha: float) -> int:
    """Return the largest k with P(Binomial(n_good, risk) <= k) <= alpha, or -1 if there is none.

    With up to k rejections, the Clopper-Pearson upper bound on the true rate is at most ``risk``.
    """
    k = np.arange(1, int(n_good * risk) + 1)
    log_ratios = np.log((n_good - k + 1) / k * risk / (1 - risk))
    log_pmf = n_good * np.log1p(-risk) + np.append(0, np.cumsum(log_ratios))
    return (
        int(np.searchsorted(np.logaddexp.accumulate(log_pmf), np.log(alpha), "right"))
        - 1
    )


def _choose_level(
    levels: np.ndarray,
    good_counts: np.ndarray,
    bad_counts: np.ndarray,
    max_rejections: int,
) -> int | None:
    """Return the certified level with the fewest misclassified labels, taking the median on ties."""
    level_grid = np.arange(_STRICTEST_LEVEL, _MOST_LENIENT_LEVEL + 1)
    is_rejected = levels > level_grid[:, None]
    is_certified = is_rejected @ good_counts <= max_rejections
    if not is_certified.any():
        return None
    gain = is_rejected[is_certified] @ (bad_counts - good_counts)
    best_levels = level_grid[is_certified][gain == gain.max()]
    return int(best_levels[len(best_levels) // 2])


def _worst_rule(policy: RiskPolicy) -> Column:
    """Return the rule with the highest signal-to-threshold ratio, along with that ratio."""

    def score_rule(
        name: str, numerator: str, denominator: str, threshold: float
    ) -> Column:
        excess = coalesce(try_divide(numerator, denominator) / threshold, lit(0.0))
        return struct(excess.alias("excess"), lit(name).alias("rule"))

    return array_max(
        array(*(score_rule(name, *rule) for name, rule in policy.rules.items()))
    )


def _count(block: TextBlock) -> dict[str, np.ndarray]:
    words = block.words()
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        words.text_no[1:] == words.text_no[:-1]
    )
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in block.texts
    ]

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(block.texts))

    return {
        name: block.count(byte_set) for name, byte_set in _COUNTED_BYTES.items()
    } | {
        "n_words": count_per_text(words.text_no),
        "n_stutters": count_per_text(words.text_no[1:][repeats_previous]),
        "n_repeat_words": count_per_text(words.text_no[_in_repeated_phrase(words)]),
        "n_lines": np.array([len(lines) for lines in lines_by_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_text]
        ),
    }


def _in_repeated_phrase(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that is repeated within the same text."""
    phrases, phrase_starts = words.phrases(REPEAT_WINDOW_WORDS)
    keys = phrases.hashes + phrases.text_no.astype(np.uint64) * HASH_MULTIPLIER
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = phrase_starts[
        order[np.append(duplicate_indices, duplicate_indices + 1)]
    ]
    is_covered = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[repeated_starts + offset] = True
    return is_covered
