"""Exact substring deduplication using suffix arrays and longest previous factors (LPF).

A suffix array over every byte of a corpus would be many times its size, so this module uses a
sparse array partitioned into buckets. Texts are split into segments around minimizers, so that
equal substrings fall in segments of the same bucket, and single-segment buckets are dropped.
Identical segments are deduplicated to their first occurrence before sorting. Tasks sort each
bucket's suffixes, and the previous and next smaller positions give every suffix its longest
earlier match (see ``suffix_arrays``).

A bucket too large for one task, such as at the boundary of a very common passage, is split again
with longer minimizers. The final minimizers span the whole match window, so every bucket ends up
small.

The same steps can also run on a second view of the texts, with each word encoded as a fixed-width
hash, to flag documents that share a given number of consecutive words regardless of byte length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hoopmill.llm.arrays import is_run_start, find_true_runs
from hoopmill.llm.expressions import let
from hoopmill.llm.suffix_arrays import split_at_minimizers, find_previous_factors
from hoopmill.llm.tables import unique_column_name, drop_duplicate_docs
from hoopmill.llm.text_blocks import TextBlock, iter_blocks
from hoopmill.runtime import (
    Scratch,
    materialize,
    get_shuffle_partitions,
    repartition_small_input,
)

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_CHUNK_KEY = [*_DOCUMENT_KEY, "view", "offset"]
_SPAN_COLUMNS = [*_DOCUMENT_KEY, "view", "start", "end"]
_BYTES, _WORDS = range(2)
_WORD_SYMBOL_DTYPE = np.dtype(">u4")
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Settings for substring deduplication.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs earlier, ordered
    by ``doc_id`` and offset. If ``keep_first`` is false, first occurrences are removed too.
    ``bucket_segments`` limits the size of a task's sort and never affects the result. If
    ``passage_words`` is set, documents that share that many consecutive words are also flagged.
    """

    min_bytes: int = 400
    keep_first: bool = True
    bucket_segments: int = 1024
    passage_words: int | None = None

    def __post_init__(self):
        if min(self.windows) < 1:
            raise ValueError("min_bytes and passage_words must be at least 1")

    @property
    def windows(self) -> list[int]:
        """The minimum match length in bytes for each view."""
        if self.passage_words is None:
            return [self.min_bytes]
        return [self.min_bytes, self.passage_words * _WORD_SYMBOL_DTYPE.itemsize]


def remove_repeated_substrings(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Add ``removed_spans`` (maximal UTF-8 byte ranges, end exclusive) and ``kept_bytes``.

    Matches may overlap or lie within one document, but never cross document boundaries.
    ``kept_bytes`` is binary because a span boundary can fall inside a character. If
    ``passage_words`` is set, ``shares_passage`` indicates whether another document shares that many
    consecutive words, split on ASCII whitespace. Very long texts are searched in overlapping chunks.

    All input rows are returned, and null text is treated as empty. Rows with the same id and text
    count as one document, not as duplicates of each other; rows that share only an id, or have a
    null id, are distinguished by text. Empty input gives an empty result. Existing columns with the
    same names as the output columns are overwritten; all others are preserved.
    """
    repeats_name = unique_column_name(docs, "repeats")
    repeats_col = col(repeats_name)
    join_condition = col("doc_id").eqNullSafe(repeats_col["doc_id"]) & (
        xxhash64("text") == repeats_col["text_hash"]
    )
    spans = coalesce(
        repeats_col["spans"], array().cast("array<struct<start: bigint, end: bigint>>")
    )

    def remove_spans(data: Column) -> Column:
        kept_parts = zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], F.length(data)),
            lambda start, end: _slice(data, start, end).cast("string"),
        )
        return array_join(kept_parts, "").cast("binary")

    repeats = find_repeated_spans(docs, settings).select(
        struct("*").alias(repeats_name)
    )
    output_columns = {
        "removed_spans": spans,
        "kept_bytes": let(_text_as_bytes(), remove_spans),
    }
    if settings.passage_words:
        output_columns["shares_passage"] = coalesce(
            repeats_col["shares_passage"], lit(False)
        )
    return (
        docs.join(repeats, join_condition, "left")
        .withColumns(output_columns)
        .drop(repeats_name)
    )


def find_repeated_spans(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Return one row per document with a repeat: ``doc_id``, ``text_hash``, the sorted, disjoint
    ``spans`` to remove, and ``shares_passage``."""
    texts = repartition_small_input(drop_duplicate_docs(docs.select("doc_id", "text")))
    chunks, span_dfs = _split_into_chunks(texts, settings.windows), []
    ngram_sizes = [
        sorted({max(size // 4, 1), size - size // 25, size})
        for size in settings.windows
    ]
    with Scratch(docs.sparkSession) as scratch:
        for level_sizes in zip_longest(*ngram_sizes):
            segment_dfs = (
                _split_into_segments(chunks, view, n, settings)
                for view, n in enumerate(level_sizes)
                if n
            )
            segments = scratch.table(reduce(DataFrame.union, segment_dfs))
            span_dfs.append(
                segments.filter(col("bucket").isNull() & (col("view") == _BYTES))
            )
            candidates = scratch.table(_drop_singleton_buckets(segments, scratch))
            first_occurrences = scratch.table(_get_first_occurrences(candidates))
            span_dfs.append(
                _find_duplicate_segments(candidates, first_occurrences, settings)
            )

            distinct = _drop_singleton_buckets(
                first_occurrences.select("bucket", "first.*"), scratch
            )
            with_bytes = scratch.table(_attach_segment_bytes(distinct, chunks))
            is_last_level = lit(
                [n == size for n, size in zip(level_sizes, settings.windows)]
            )
            fits_in_task = (
                col("n_segments") <= settings.bucket_segments
            ) | is_last_level[col("view")]
            span_dfs.append(
                _find_factor_spans(with_bytes.filter(fits_in_task), settings)
            )
            oversized = with_bytes.filter(~fits_in_task).withColumn(
                "offset", col("start")
            )
            chunks = oversized.select(*_CHUNK_KEY, "data")
            if chunks.isEmpty():
                break
        spans = reduce(DataFrame.union, (df.select(*_SPAN_COLUMNS) for df in span_dfs))
        return materialize(_merge_spans(spans))


def _bigint_schema(names: list[str]) -> str:
    return ", ".join(f"`{name}` bigint" for name in names)


def _text_as_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _slice(data: Column, start: Column, end: Column) -> Column:
    return substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def _split_into_chunks(docs: DataFrame, windows: list[int]) -> DataFrame:
    """Split each view into bounded chunks that overlap so every window lies in exactly one."""
    texts = docs.select(
        col("doc_id").cast("bigint"), xxhash64("text"), _text_as_bytes()
    )
    texts, offset = texts.toDF(*_DOCUMENT_KEY, "data"), col("offset")

    def split_view(view: int, window: int) -> DataFrame:
        last_window_start = greatest(F.length("data") - window, lit(0))
        offsets = sequence(lit(0), last_window_start, lit(_CHUNK_BYTES))
        return (
            (texts if view == _BYTES else _hash_words(texts))
            .filter(F.length("data") >= window)
            .withColumn("view", lit(view).cast("bigint"))
            .withColumn("offset", explode(offsets.cast("array<bigint>")))
            .withColumn(
                "data", _slice(col("data"), offset, offset + _CHUNK_BYTES + window - 1)
            )
            .select(*_CHUNK_KEY, "data")
        )

    return reduce(DataFrame.union, map(split_view, (_BYTES, _WORDS), windows))


def _hash_words(texts: DataFrame) -> DataFrame:
    """Replace ``data`` with the concatenated 32-bit hashes of its words."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_blocks(batches, "data"):
            words = TextBlock(batch["data"]).words()
            boundaries = np.searchsorted(words.text_no, np.arange(1, len(batch)))
            encoded = list(
                map(
                    bytes, np.split(words.hashes.astype(_WORD_SYMBOL_DTYPE), boundaries)
                )
            )
            yield batch.select(_DOCUMENT_KEY).append_column("data", pa.array(encoded))

    return texts.mapInArrow(
        encode_batches, f"{_bigint_schema(_DOCUMENT_KEY)}, data binary"
    )


def _split_into_segments(
    chunks: DataFrame, view: int, ngram_size: int, settings: SubstringDedupSettings
) -> DataFrame:
    """Split one view's chunks into segments, each with a 128-bit digest in place of its bytes.

    Periodic text produces runs of identical segments. The duplicates in each run are resolved here
    and emitted as a single row with a null bucket.
    """
    window = settings.windows[view]
    keep_first = settings.keep_first

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_blocks(batches, "data", 2**17):
            block = TextBlock(batch["data"])
            starts, ends, anchors, buckets = split_at_minimizers(
                block, window, ngram_size
            )
            chunk_idx, buckets = block.text_numbers(starts), buckets << 1 | view
            contents = (
                block.raw[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            )
            digests = np.array(
                [xxhash.xxh3_128_digest(content, view) for content in contents], object
            )
            is_new = is_run_start(digests) | is_run_start(chunk_idx)
            run_starts, run_ends = find_true_runs(~is_new)
            new_idx = np.flatnonzero(is_new)
            first_idx = np.append(new_idx, run_starts if keep_first else run_starts - 1)
            shift = (batch["offset"].to_numpy() - block.offsets[:-1])[
                chunk_idx[first_idx]
            ]
            columns = {
                name: batch[name].take(chunk_idx[first_idx]) for name in _CHUNK_KEY
            } | {
                "start": starts[first_idx] + shift,
                "end": ends[np.append(new_idx, run_ends - 1)] + shift,
                "anchor": anchors[first_idx] - starts[first_idx],
                "bucket": pa.array(
                    buckets[first_idx], mask=np.arange(len(first_idx)) >= len(new_idx)
                ),
                "digest": pa.array(digests[first_idx], pa.binary()),
            }
            yield pa.record_batch(columns)

    bigint_columns = [*_CHUNK_KEY, "start", "end", "anchor", "bucket"]
    schema = f"{_bigint_schema(bigint_columns)}, digest binary"
    return chunks.filter(col("view") == view).mapInArrow(split_batches, schema)


def _drop_singleton_buckets(segments: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep segments in buckets with more than one row and add the bucket size as ``n_segments``."""
    bucket_sizes = segments.groupBy("bucket").agg(count("*").alias("n_segments"))
    return segments.join(
        scratch.table(bucket_sizes.filter(col("n_segments") > 1)), "bucket"
    )


def _location_struct() -> Column:
    return struct(*_SPAN_COLUMNS, "anchor", "offset")


def _get_first_occurrences(segments: DataFrame) -> DataFrame:
    first = F.min(_location_struct())
    last = F.max(_location_struct())
    first_doc, last_doc = (
        struct(*(location[name].alias(name) for name in _DOCUMENT_KEY))
        for location in (first, last)
    )
    has_copies = when(first["view"] == _BYTES, first != last).otherwise(
        first_doc != last_doc
    )
    return segments.groupBy("bucket", "digest").agg(
        first.alias("first"), has_copies.alias("has_copies")
    )


def _find_duplicate_segments(
    segments: DataFrame, first_occurrences: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return the segments to remove or flag as exact duplicates of another segment."""
    duplicates = segments.join(
        first_occurrences.filter("has_copies").select("digest", "first"), "digest"
    )
    is_first_occurrence = (col("view") == _BYTES) & (_location_struct() == col("first"))
    return (
        duplicates.filter(~is_first_occurrence) if settings.keep_first else duplicates
    )


def _attach_segment_bytes(segments: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add ``data`` to segments, grouping them by chunk so that each chunk is joined only once."""
    segment_struct = struct("bucket", "n_segments", "start", "end", "anchor")
    chunk_key = struct(*_CHUNK_KEY).alias("piece")
    segments_by_chunk = segments.groupBy(chunk_key).agg(
        collect_list(segment_struct).alias("segments")
    )
    offset = col("piece.offset")

    def attach_bytes(data: Column) -> Column:
        def slice_segment(segment: Column) -> Column:
            return _slice(data, segment["start"] - offset, segment["end"] - offset)

        return transform(
            "segments",
            lambda segment: segment.withField("data", slice_segment(segment)),
        )

    joined = chunks.select(chunk_key, "data").join(segments_by_chunk, "piece")
    return joined.select("piece.*", inline(let(col("data"), attach_bytes)))


def _find_factor_spans(
    segments: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return the spans of long previous factors, and of their sources unless ``keep_first`` is set.

    In the word view, only cross-document factors count and sources are always included. This still
    covers every document that shares a substring, because the factors connect all its occurrences.
    """
    sort_keys = [(name, "ascending") for name in ("bucket", *_DOCUMENT_KEY, "start")]

    def find_spans(table: pa.Table) -> pa.Table:
        table = table.sort_by(sort_keys, null_placement="at_start")
        block = TextBlock(table["data"].combine_chunks())
        anchors = block.offsets[:-1] + table["anchor"].to_numpy()
        buckets = table["bucket"].to_numpy()
        view = table["view"][0].as_py()
        spans = [np.empty((2, 0), np.int64)]
        key_changes = (
            is_run_start(np.array(table[name].to_pylist(), object))
            for name in _DOCUMENT_KEY
        )
        doc_idx = np.cumsum(np.logical_or(*key_changes))
        for factors in find_previous_factors(
            block, anchors, buckets, settings.windows[view]
        ):
            doc_pairs = doc_idx[
                np.searchsorted(block.offsets, factors[:2], "right") - 1
            ]
            later, earlier, length = np.array(factors)[
                :, (view == _BYTES) | (doc_pairs[0] != doc_pairs[1])
            ]
            spans.append((later, length))
            if view == _WORDS or not settings.keep_first:
                spans.append((earlier, length))
        positions, lengths = np.unique(np.hstack(spans), axis=1)
        row_idx = block.text_numbers(positions)
        starts = table["start"].to_numpy()[row_idx] + positions - block.offsets[row_idx]
        span_keys = table.select([*_DOCUMENT_KEY, "view"]).take(row_idx)
        return pa.table([*span_keys.columns, starts, starts + lengths], _SPAN_COLUMNS)

    n_partitions = get_shuffle_partitions(segments.sparkSession)
    n_batches = max(8 * n_partitions, segments.count() // settings.bucket_segments)
    return (
        segments.withColumn("batch", pmod("bucket", lit(n_batches)))
        .repartition(n_partitions, "batch")
        .groupBy("batch", "view")
        .applyInArrow(find_spans, _bigint_schema(_SPAN_COLUMNS))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent byte spans and collect them per document."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("view", "start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    byte_span = when(col("view") == _BYTES, struct("start", "end"))
    return (
        spans.withColumn("opens_run", col("start") > prev_max_end)
        .withColumn("run_no", count_if("opens_run").over(doc_window))
        .groupBy(*_DOCUMENT_KEY, "view", "run_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            sort_array(collect_list(byte_span)).alias("spans"),
            bool_or(col("view") == _WORDS).alias("shares_passage"),
        )
    )
