"""Helpers for referencing dynamically named columns and handling nulls and arrays."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, from_json, lit, nanvl
from pyspark.sql.types import NumericType

# Map column for the statistics that have no dedicated column.
OVERFLOW_COLUMN = "other_stats"


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal, sending all values to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def get_statistic(df: DataFrame, name: str) -> Column:
    """Return a statistic as a double, or null if ``df`` has no such numeric column.

    The lookup is case-insensitive because documents use ``sPoints`` and the archive ``spoints``.
    """
    for column_name in numeric_columns(df):
        if column_name.lower() == name.lower():
            return quoted(column_name).cast("double")
    return lit(None).cast("double")


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it passes any threshold."""
    return nanvl(value, lit(None).cast("double"))


def null_to_false(condition: Column) -> Column:
    """Replace a null condition with false."""
    return coalesce(condition, lit(False))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def array_sum(values: Column) -> Column:
    """Sum an array of non-null doubles from left to right. An empty array sums to 0."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
