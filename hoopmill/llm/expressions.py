"""Array expressions missing from Spark SQL, composed from its built-in functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    concat_ws,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from hoopmill.functions.columns import null_to_zero

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def int_array_literal(values: Sequence[int]) -> Column:
    """Build an integer array literal, sending all values to the JVM in a single call."""
    if not values:
        return array().cast("array<bigint>")
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def count_at_most(boundaries: Sequence[int], value: Column) -> Column:
    """Count the sorted ``boundaries`` that are at most ``value``, using binary search."""
    lookup = int_array_literal(boundaries)
    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(
            try_element_at(lookup, index + step) <= value, index + step
        ).otherwise(index)

    return aggregate(int_array_literal(steps).cast("array<int>"), lit(0), advance)


def prefix_sums(array_col: Column) -> Column:
    """Compute the inclusive prefix sums of an array with an O(n log n) Hillis-Steele scan."""

    def scan_step(sums: Column, level: Column) -> Column:
        offset = F.pow(lit(2), level).cast("int")
        return transform(sums, lambda x, i: x + null_to_zero(get(sums, i - offset)))

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
        return aggregate(levels, values, scan_step)

    return let(array_col.cast("array<bigint>"), scan)


def format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by start, then ``kinds`` order."""
    kind_order = array(*map(lit, kinds))

    def to_sort_key(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            array_position(kind_order, span["kind"]).alias("kind_no"),
            concat_ws(":", span["kind"], span["start"], span["end"]).alias("label"),
        )

    return array_join(sort_array(transform(spans, to_sort_key))["label"], ",")
