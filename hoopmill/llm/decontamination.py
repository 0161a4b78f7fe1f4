"""Detect benchmark contamination in training text: retrieve by BM25, then verify the overlap.

Test items are indexed by word bigrams, which are more selective than unigrams. Each document is
split into overlapping passages, and each passage is run as a block-max WAND query that returns all
items scoring above a threshold. The question and answer of each retrieved item are then compared
with the text around the passage. Case and punctuation are ignored throughout, and in scripts
written without spaces each character counts as a word.

An index within the size limit is shipped to every task, so the corpus does not need a shuffle. A
larger benchmark is split into shards that are only loaded on executors, and documents are routed to
the shards they share a phrase with (see ``phrase_routing``). Either way the corpus is scanned once.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    size,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hoopmill.llm.phrase_routing import cogroup_by_phrases
from hoopmill.llm.tables import select_id_and_text, with_surrogate_ids, exclude_ids
from hoopmill.llm.text_blocks import (
    NON_ASCII,
    TextBlock,
    Words,
    iter_blocks,
    normalize_case_and_symbols,
    hash_word_ngrams,
)
from hoopmill.llm.wand import BlockMaxIndex, build_bm25_postings
from hoopmill.runtime import Scratch, materialize, repartition_small_input

LEAKS_SCHEMA = (
    "doc_id bigint, item_id bigint, question_overlap double, answer_overlap double,"
    " verbatim boolean, bm25 double"
)

_WORD_BYTES = frozenset((string.ascii_lowercase + string.digits).encode()) | NON_ASCII
_TERM_NGRAM_SIZE = 2
_OVERLAP_NGRAM_SIZE = 4
# Scripts that are written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds that determine whether an item has leaked into a document.

    An item has leaked if the document contains ``run_words`` consecutive words of it (the whole
    item, if shorter), or if shared 4-grams cover ``min_overlap`` of both its question and its
    answer. It is retrieved as a candidate if a passage reaches ``min_score_share`` of the item's
    BM25 score against itself, or the score of its lowest-scoring run of ``run_words`` words. All
    items are searched by default; raise ``min_item_words`` to skip those short enough to match by
    chance.

    Each index holds about ``index_bytes`` of items; larger benchmarks are sharded.
    """

    run_words: int = 13
    min_overlap: float = 0.6
    min_score_share: float = 0.3
    min_item_words: int = 1
    passage_words: int = 128
    index_bytes: int = 2**23

    def __post_init__(self):
        is_valid_run_length = (
            _OVERLAP_NGRAM_SIZE <= self.run_words <= self.passage_words // 2
        )
        if self.min_item_words < 1 or not is_valid_run_length:
            raise ValueError(
                "need min_item_words >= 1 and 4 <= run_words <= passage_words / 2"
            )


def as_completion_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a question (first half of its words) and an answer (rest)."""
    words = regexp_extract_all(coalesce("text", lit("")), lit(r"\S+"), 0)
    half = F.ceil(size(words) / 2).cast("int")
    return benchmark.select(
        "item_id",
        array_join(F.slice(words, 1, half), " ").alias("question"),
        array_join(F.slice(words, half + 1, half), " ").alias("answer"),
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return one row per document row and leaked item, with the metrics of the best passage.

    ``items`` has ``item_id``, ``question`` and ``answer``. A null question or answer is treated as
    empty, and an empty one is exempt from the overlap threshold. Items are deduplicated. Null and
    empty texts never match. Each row is evaluated on its text alone, even if its id is null or
    duplicated. If either input is empty, so is the result. A very long text is searched in full, in
    a single task. Score and overlap thresholds are inclusive, and ties between passages go to the
    first. Other columns are ignored.
    """
    qa_cols = [
        make_valid_utf8(coalesce(name, lit(""))) for name in ("question", "answer")
    ]
    items = items.select(
        col("item_id").cast("bigint"), qa_cols[0], concat_ws(" ", *qa_cols)
    )
    items = items.toDF("item_id", "question", "text").distinct()
    n_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    texts = repartition_small_input(select_id_and_text(docs))
    leak_type = to_arrow_type(StructType.fromDDL(LEAKS_SCHEMA))
    if n_bytes <= thresholds.index_bytes:
        benchmark = _Benchmark(items.toArrow(), thresholds)
        return texts.mapInArrow(
            lambda batches: _find_leaks_in_batches(benchmark, batches, leak_type),
            LEAKS_SCHEMA,
        )

    def search_shard(routed_docs: pa.Table, shard: pa.Table) -> pa.Table:
        leaks = _find_leaks_in_batches(
            _Benchmark(shard, thresholds), routed_docs.to_batches(), leak_type
        )
        return pa.Table.from_batches(leaks, pa.schema(leak_type))

    n_shards = ceil(n_bytes / thresholds.index_bytes)
    with Scratch(docs.sparkSession) as scratch:
        cogrouped = cogroup_by_phrases(
            texts, items, n_shards, _words, _min_match_lengths, scratch
        )
        return materialize(cogrouped.applyInArrow(search_shard, LEAKS_SCHEMA))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Drop the documents that contain a leaked benchmark item.

    Rows that share an id are dropped together. A row with a null id is evaluated on its own text.
    """
    return exclude_ids(
        docs, materialize(find_leaks(with_surrogate_ids(docs), items, thresholds))
    )


def _find_leaks_in_batches(
    benchmark: "_Benchmark", batches: Iterable[pa.RecordBatch], leak_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        leaks = [
            (block["doc_id"][row].as_py(), benchmark.item_ids[item], *metrics)
            for (row, item), metrics in benchmark.leaks(_words(block["text"])).items()
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(leaks, leak_type, from_pandas=True)
        )


def _words(texts: pa.Array) -> Words:
    spaced = pc.replace_substring_regex(
        normalize_case_and_symbols(texts), _UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    return TextBlock(spaced).words(_WORD_BYTES)


def _extract_terms(words: Words, unigram_mask: np.ndarray) -> tuple[Words, np.ndarray]:
    """Return all bigrams followed by the selected unigrams, and each term's start position."""
    bigrams, bigram_starts = words.phrases(_TERM_NGRAM_SIZE)
    positions = np.append(bigram_starts, np.flatnonzero(unigram_mask))
    return (
        Words(
            np.append(bigrams.hashes, words.hashes[unigram_mask]),
            words.text_no[positions],
        ),
        positions,
    )


def _count_words(texts: pa.Array) -> np.ndarray:
    return np.bincount(_words(texts).text_no, minlength=len(texts))


def _min_match_lengths(items: pa.RecordBatch) -> np.ndarray:
    """Return, per item, the minimum number of consecutive words that any leak must contain."""
    question_lengths = _count_words(items["question"])
    return np.clip(
        np.maximum(question_lengths, _count_words(items["text"]) - question_lengths),
        1,
        _OVERLAP_NGRAM_SIZE,
    )


class _Benchmark:
    """A set of tokenized test items and their BM25 index."""

    def __init__(self, items: pa.Table, thresholds: LeakThresholds):
        items = items.filter(_count_words(items["text"]) >= thresholds.min_item_words)
        self.item_ids = items["item_id"].to_pylist()
        self._rules = thresholds
        self._words = _words(items["text"])
        self._starts = np.searchsorted(self._words.text_no, np.arange(len(items) + 1))
        self._question_words = _count_words(items["question"])
        is_single_word_item = np.diff(self._starts)[self._words.text_no] == 1
        self._lone_words = np.unique(self._words.hashes[is_single_word_item])
        if len(items):
            occurrences, positions = _extract_terms(self._words, is_single_word_item)
            terms, item_idx, weights, posting_idx = build_bm25_postings(
                *occurrences, len(items)
            )
            boundaries = np.cumsum(np.bincount(occurrences.text_no))[:-1]
            item_postings = np.split(posting_idx[np.argsort(positions)], boundaries)
            self._thresholds = np.array(
                [self._threshold(postings, weights) for postings in item_postings]
            )
            # Normalize weights by each item's threshold so one search threshold applies to all.
            self._index = BlockMaxIndex(
                terms, item_idx, weights / self._thresholds[item_idx]
            )

    def leaks(
        self, words: Words
    ) -> dict[tuple[int, int], tuple[float, float, bool, float]]:
        """Map (text index, item index) to (question overlap, answer overlap, verbatim, score)."""
        matches = {}
        for text_no, start, item, score in (
            self._retrieve(words) if len(self.item_ids) else ()
        ):
            if (text_no, item) in matches:
                continue
            item_hashes = self._words.hashes[
                self._starts[item] : self._starts[item + 1]
            ]
            window = slice(
                max(start - len(item_hashes), 0),
                start + self._rules.passage_words + len(item_hashes),
            )
            context = words.hashes[window][words.text_no[window] == text_no]
            question_and_answer = np.split(item_hashes, [self._question_words[item]])
            overlaps = [_overlap_ratio(part, context) for part in question_and_answer]
            verbatim = bool(
                _shared_ngram_mask(item_hashes, context, self._rules.run_words).any()
            )
            if verbatim or np.nanmin(overlaps) >= self._rules.min_overlap:
                matches[text_no, item] = (
                    *overlaps,
                    verbatim,
                    score * self._thresholds[item],
                )
        return matches

    def _retrieve(self, words: Words) -> Iterator[tuple[int, int, int, float]]:
        """Return (text index, passage start, item index, score) candidates by descending score.

        Passages use a stride of half their length and are identified by their first word's index.
        """
        terms, positions = _extract_terms(
            words, np.isin(words.hashes, self._lone_words)
        )
        vocabulary = self._index.vocabulary
        term_ids = np.minimum(
            np.searchsorted(vocabulary, terms.hashes), len(vocabulary) - 1
        )
        in_vocabulary = vocabulary[term_ids] == terms.hashes
        term_ids = term_ids[in_vocabulary]
        positions = positions[in_vocabulary]
        stride = self._rules.passage_words // 2
        text_offsets = positions - np.searchsorted(
            words.text_no, terms.text_no[in_vocabulary]
        )
        current_starts = positions - text_offsets % stride
        previous_starts = np.where(
            text_offsets >= stride, current_starts - stride, current_starts
        )
        queries = np.unique(
            np.stack([previous_starts, current_starts]) * len(vocabulary) + term_ids
        )
        starts, item_idx, scores = self._index.search(
            *np.divmod(queries, len(vocabulary)), 1 - 1e-9
        )
        order = np.lexsort((starts, -scores.round(9)))
        hits = words.text_no[starts], starts, item_idx, scores
        return zip(*(column[order].tolist() for column in hits))

    def _threshold(self, postings: np.ndarray, weights: np.ndarray) -> float:
        """Return the minimum score that retrieves an item, given its postings in text order."""
        run_terms = min(self._rules.run_words - _TERM_NGRAM_SIZE + 1, len(postings))
        runs = np.sort(np.lib.stride_tricks.sliding_window_view(postings, run_terms))
        min_run_score = (
            (weights[runs] * (np.diff(runs, prepend=-1) != 0)).sum(axis=1).min()
        )
        return min(
            self._rules.min_score_share * weights[np.unique(postings)].sum(),
            min_run_score,
        )


def _shared_ngram_mask(
    tokens: np.ndarray, context: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Flag the n-grams of ``tokens`` found in ``context``, with n capped at ``len(tokens)``."""
    ngram_size = min(ngram_size, len(tokens))
    return np.isin(
        hash_word_ngrams(tokens, ngram_size), hash_word_ngrams(context, ngram_size)
    )


def _overlap_ratio(tokens: np.ndarray, context: np.ndarray) -> float:
    """Return the fraction of a question or answer covered by shared n-grams, or NaN if empty."""
    if not len(tokens):
        return np.nan
    shared = _shared_ngram_mask(tokens, context, _OVERLAP_NGRAM_SIZE)
    return float(
        (np.convolve(shared, np.ones(len(tokens) - len(shared) + 1)) > 0).mean()
    )
