"""Mapping from statistic keys to columns in a stored box-score table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_overlap, col, map_from_arrays, map_keys

from hoopmill.functions.columns import OVERFLOW_COLUMN, string_array_literal
from hoopmill.operators import widening
from hoopmill.runtime import materialize
from hoopmill.sources.keyed_table import KeyedTable


class StatisticRegistry:
    """Tracks which statistic keys have a column. Mappings are stable until the table is replaced.

    Mappings are stored in each write's layout file, so they are committed together with the first
    rows that use them and are shared by every batch job and stream that writes the table.
    Set ``anew`` to ignore existing mappings when a write will overwrite the table.
    """

    def __init__(self, table: KeyedTable, anew: bool = False):
        self.table, self.anew = table, anew

    def columns(self) -> dict[str, str]:
        """Return the column name for each registered key, reading only metadata."""
        return {} if self.anew else widening.get_statistic_columns(self.table.schema())

    def extended(
        self, df: DataFrame, keys: Column, required_keys: Sequence[str], limit: int
    ) -> dict[str, str]:
        """Return the column mapping for the next write: registered keys, ``required_keys``, and
        ``keys`` discovered in ``df`` up to a total of ``limit`` columns."""
        columns = widening.assign_column_names(required_keys, self.columns())
        discovered_keys = widening.discover_statistics(df, keys, columns, limit)
        return widening.assign_column_names(discovered_keys, columns)

    def promote(self, keys: Sequence[str]) -> None:
        """Promote ``keys`` to their own columns, moving their values out of ``other_stats``.

        Only the matches that contain one of these keys are rewritten.
        """
        columns = widening.assign_column_names(keys, self.columns())
        has_any_key = arrays_overlap(
            map_keys(OVERFLOW_COLUMN), string_array_literal(keys)
        )
        affected_keys_df = (
            self.table.read().filter(has_any_key).select(*self.table.keys).distinct()
        )
        affected_df = self.table.read(only=materialize(affected_keys_df))
        self.table.upsert(
            widening.pivot_statistics(widening.unpivot_statistics(affected_df), columns)
        )

    def describe(self) -> DataFrame:
        """Return each stored statistic's coverage and ``column_name`` (null if it has none)."""
        columns = self.columns()
        column_map = map_from_arrays(
            string_array_literal(columns), string_array_literal(columns.values())
        )
        coverage_df = widening.statistic_coverage(self.table.read())
        return coverage_df.withColumn("column_name", column_map[col("stat")])
