"""Audit how up to five filters overlap, for every order in which they could be applied.

Five filters have 32 subsets, so each document is encoded as a 32-bit survival bitmask: bit S is set
if it passes all filters in subset S. The bitmask is the AND of the truth-table columns of the
filters it fails. Tasks count the set bits at each position with carry-save adders, and Spark sums
those into survivor counts per subset, group and label. Every metric for every order derives from
differences of survivor counts, so the corpus is scanned once regardless of the number of orders.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substring,
    transform,
    unhex,
    when,
)

from hoopmill.functions.columns import null_to_false, quoted
from hoopmill.llm.arrays import expand_ranges
from hoopmill.llm.expressions import int_array_literal
from hoopmill.llm.tables import select_id_and_text
from hoopmill.runtime import Scratch, materialize, repartition_small_input

MAX_FILTERS = 5

_N_SUBSETS = 2**MAX_FILTERS
# Carry-save adders reduce this many 32-bit words to six, one per binary digit of the counts.
_BLOCK_WORDS = 63
_STEPS_TYPE = "array<struct<filter_order: array<string>, step: int, filter_no: int, earlier: int>>"


@dataclass(frozen=True)
class TextFilterThresholds:
    """Thresholds for the common text filters listed in ``TEXT_FILTERS``."""

    min_words: int = 100
    min_distinct_percent: int = 80
    max_capitals_percent: int = 10
    symbols: str = "[#$%&*|]"


TEXT_FILTERS = ("short", "repetitive", "shouting", "symbols", "copy")


def audit_documents(
    docs: DataFrame,
    labels: DataFrame,
    group_col: str = "lang",
    thresholds: TextFilterThresholds = TextFilterThresholds(),
) -> DataFrame:
    """Run ``audit_filters`` for ``TEXT_FILTERS``, reporting ``good_lost`` and ``toxic_lost``.

    Words are split on ASCII whitespace and are case-sensitive. A text exactly at a threshold
    passes. A row fails ``copy`` if its text duplicates that of a smaller id in any group. A
    document is good if any ``labels`` row for its id has ``quality`` 1, and likewise for ``toxic``.

    Null texts and group values are treated as empty strings. Texts are never truncated. Every row
    is counted, including repeated rows, but rows that share an id are not duplicates of each other,
    and rows with a null id are excluded from duplicate detection. An empty input returns no rows.
    Other columns are ignored.
    """
    is_good, is_toxic = (bool_or(col(name) == 1) for name in ("quality", "toxic"))
    doc_labels = labels.groupBy("doc_id").agg(
        is_good.alias("good"), is_toxic.alias("toxic")
    )
    with Scratch(docs.sparkSession) as scratch:
        flags_df = _flag_duplicates(
            scratch.table(_evaluate_text_filters(docs, group_col, thresholds))
        )
        labelled_df = flags_df.join(doc_labels, "doc_id", "left")
        return audit_filters(labelled_df, TEXT_FILTERS, "part", ["good", "toxic"])


def audit_filters(
    flags_df: DataFrame,
    filters: Sequence[str],
    group_col: str,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Return filter metrics per ``part`` (``group_col`` value), ``filter_order`` and ``step``.

    ``filters`` and ``labels`` name boolean columns that are true where a row fails the filter or
    has the label; null is treated as false. Steps are 1-based. Each metric counts rows within the
    group, for the filter applied at that step:

    - ``kept`` after the step, and ``removed`` by it;
    - ``redundant``: rows that fail the filter but were removed by an earlier step;
    - ``unique_fails``: rows that fail only this filter;
    - ``<label>_lost``: rows with the label that the step removes;
    - ``shapley``: the filter's ``removed`` summed over all orders.
    """
    survivors = materialize(
        count_subset_survivors(flags_df, filters, group_col, labels)
    )
    n_filters = len(filters)
    filter_bit = expr("shiftleft(1, filter_no)")
    all_filters = lit(2**n_filters - 1)

    def count_kept(subset: Column, lane: int = 0) -> Column:
        return col("survivors")[lane][subset]

    def count_removed(applied: Column, lane: int = 0) -> Column:
        return count_kept(applied, lane) - count_kept(
            applied.bitwiseOR(filter_bit), lane
        )

    # Shapley weights: the number of orders that apply exactly this subset before a given filter.
    sizes = (subset.bit_count() for subset in range(2**n_filters - 1))
    n_orders = int_array_literal(
        [factorial(size) * factorial(n_filters - 1 - size) for size in sizes]
    )
    weighted = transform(n_orders, lambda count, subset: count * count_removed(subset))
    applied = col("earlier")
    return survivors.select("*", inline(_steps(filters))).select(
        "part",
        "filter_order",
        "step",
        count_kept(applied + filter_bit).alias("kept"),
        count_removed(applied).alias("removed"),
        (count_removed(lit(0)) - count_removed(applied)).alias("redundant"),
        count_removed(all_filters - filter_bit).alias("unique_fails"),
        *(
            count_removed(applied, lane).alias(f"{name}_lost")
            for lane, name in enumerate(labels, 1)
        ),
        aggregate(weighted, lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "shapley"
        ),
    )


def count_subset_survivors(
    flags_df: DataFrame,
    filters: Sequence[str],
    group_col: str,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Count the rows per group that pass each subset of filters, as ``survivors[lane][subset]``.

    Bit i of a subset represents filter i. Lane 0 counts all rows, and lane i those with label i.
    Counts are pre-aggregated within each task, so large groups do not cause skew.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"A survival word holds the subsets of 1 to {MAX_FILTERS} filters"
        )
    bitmask = survival_bitmask([quoted(name) for name in filters])
    lanes = [bitmask, *(when(quoted(name), bitmask).otherwise(0) for name in labels)]

    def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            groups = batch["part"].dictionary_encode(null_encoding="encode")
            bitmasks = np.stack([lane.to_numpy() for lane in batch.columns[1:]], axis=1)
            counts = positional_popcounts(
                bitmasks.astype("<u4"), groups.indices.to_numpy()
            )
            group_counts = pa.array(list(counts.reshape(len(counts), -1)))
            yield pa.record_batch({"part": groups.dictionary, "counts": group_counts})

    def sum_lane(lane: int) -> Column:
        indices = range(lane * _N_SUBSETS, (lane + 1) * _N_SUBSETS)
        return expr(f"array({', '.join(f'sum(counts[{index}])' for index in indices)})")

    lane_cols = (lane.alias(f"lane_{i}") for i, lane in enumerate(lanes))
    return (
        flags_df.select(quoted(group_col).cast("string").alias("part"), *lane_cols)
        .mapInArrow(count_bits, "part string, counts array<bigint>")
        .groupBy("part")
        .agg(array(*map(sum_lane, range(len(lanes)))).alias("survivors"))
    )


def survival_bitmask(failures: Sequence[Column]) -> Column:
    """Build the 32-bit mask of the filter subsets that a row passes."""

    def build_filter_mask(filter_no: int, fails: Column) -> Column:
        subsets_without_filter = sum(
            1 << subset for subset in range(_N_SUBSETS) if not subset >> filter_no & 1
        )
        return when(fails, subsets_without_filter).otherwise(2**_N_SUBSETS - 1)

    return reduce(
        lambda a, b: a.bitwiseAND(b),
        map(build_filter_mask, range(len(failures)), failures),
    )


def positional_popcounts(bitmasks: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return ``counts[group, lane, bit]`` for rows of 32-bit words. Group ids must have no gaps.

    A carry-save adder reduces three words of equal weight to their bitwise sum and a carry of twice
    the weight. The adders are vectorized over all blocks and run until one word per weight remains.
    Only those words are unpacked into bits.
    """
    group_sizes = np.bincount(group_ids)
    n_blocks = -(-group_sizes // _BLOCK_WORDS)
    block_offsets = np.cumsum(n_blocks) - n_blocks
    padded = np.zeros((n_blocks.sum() * _BLOCK_WORDS, bitmasks.shape[1]), "<u4")
    padded[expand_ranges(block_offsets * _BLOCK_WORDS, group_sizes)] = bitmasks[
        np.argsort(group_ids)
    ]

    addends = list(padded.reshape(-1, _BLOCK_WORDS, bitmasks.shape[1]).swapaxes(0, 1))
    counts, weight = 0, 1
    while addends:
        sum_bits, carries = addends.pop(), []
        for first, second in zip(addends[::2], addends[1::2]):
            half_sum = first ^ second
            carries.append(first & second | half_sum & sum_bits)
            sum_bits = sum_bits ^ half_sum
        bits = np.unpackbits(
            sum_bits[..., None].view(np.uint8), axis=-1, bitorder="little"
        )
        counts += weight * np.add.reduceat(bits, block_offsets, dtype=np.int64)
        addends, weight = carries, 2 * weight
    return counts


def _steps(filters: Sequence[str]) -> Column:
    """Build one literal of all steps of all orders, each with its filter and preceding subset."""
    steps = [
        {
            "filter_order": [filters[filter_no] for filter_no in order],
            "step": step + 1,
            "filter_no": order[step],
            "earlier": sum(1 << filter_no for filter_no in order[:step]),
        }
        for order in permutations(range(len(filters)))
        for step in range(len(filters))
    ]
    return from_json(lit(json.dumps(steps)), _STEPS_TYPE)


def _evaluate_text_filters(
    docs: DataFrame, group_col: str, thresholds: TextFilterThresholds
) -> DataFrame:
    """Return each row's group, 128-bit text digest, and flags for the row-level text filters."""
    text = col("text")
    n_words = F.size("words").cast("bigint")
    n_distinct = F.size(array_distinct("words")).cast("bigint")
    n_capitals = octet_length(regexp_replace(text, "[^A-Z]+", "")).cast("bigint")
    n_characters = length(text).cast("bigint")
    group_key = coalesce(quoted(group_col).cast("string"), lit("")).alias("part")
    return (
        repartition_small_input(select_id_and_text(docs, group_key))
        .withColumn("words", regexp_extract_all(text, lit(r"\S+"), 0))
        .select(
            "doc_id",
            "part",
            unhex(substring(sha2(text, 256), 1, 32)).alias("digest"),
            (n_words < thresholds.min_words).alias("short"),
            (100 * n_distinct < thresholds.min_distinct_percent * n_words).alias(
                "repetitive"
            ),
            (100 * n_capitals > thresholds.max_capitals_percent * n_characters).alias(
                "shouting"
            ),
            text.rlike(thresholds.symbols).alias("symbols"),
        )
    )


def _flag_duplicates(flags_df: DataFrame) -> DataFrame:
    """Add the ``copy`` flag. The join key includes the id to avoid skew from common texts."""
    originals = flags_df.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    joined = flags_df.join(
        originals.withColumn("is_first", lit(True)), originals.columns, "left"
    )
    return joined.withColumn(
        "copy", col("doc_id").isNotNull() & ~null_to_false(col("is_first"))
    )
