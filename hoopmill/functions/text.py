"""Column expressions for number formatting, number parsing and template rendering."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, format_number, lit, replace, when

_DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a double to ``decimals`` places, rounding its exact value half to even.

    Null is formatted as ``nan``.
    """
    formatted = replace(format_number(value, decimals), lit(","), lit(""))
    return coalesce(formatted, lit("nan"))


def to_number(text: Column) -> Column:
    """Parse a decimal string as a double, or null. A plain cast would accept ``NaN`` and ``1d``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def fill_template(template: str, **fields: Column) -> Column:
    """Replace each ``{name}`` placeholder in the template with that field's value, verbatim."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is None:
            continue
        if name not in fields:
            raise ValueError(
                f"The template asks for {{{name}}}; it can use {sorted(fields)}"
            )
        parts.append(fields[name])
    return concat(*parts)
