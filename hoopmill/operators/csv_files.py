"""Parse and render per-match CSV files, stored one per row as ``file_name`` and ``body``.

Spark's CSV source applies one header to all files by position. These files differ in their
columns and column order, so each is parsed here against its own header.
"""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    length,
    lit,
    map_filter,
    map_from_entries,
    map_zip_with,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring,
    to_csv,
    transform,
    transform_values,
    when,
)

from hoopmill.functions.columns import OVERFLOW_COLUMN, quoted
from hoopmill.functions.file_names import safe_name_part
from hoopmill.functions.text import to_number
from hoopmill.runtime import get_shuffle_partitions, repartition_small_input
from hoopmill.sources.csv_datasets import (
    WRITE_OPTIONS,
    to_csv_columns,
    parse_overflow_stats,
)

TEXT_COLUMNS = ("match_id", "team", "name", "shirt")
EXPORT_PREFIX = "match_"

# A field may start with a quoted section, which can contain commas, line breaks and doubled quotes.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_LINE_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\r?\n?"
_BYTE_ORDER_MARK = r"\A\uFEFF"


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Return one row per data line: ``file_name`` and a ``cells`` map of column to value (null if empty)."""
    lines = regexp_extract_all(
        regexp_replace("body", _BYTE_ORDER_MARK, ""), lit(_LINE_PATTERN)
    )
    cells = F.filter(
        arrays_zip("header", _split_fields(col("line"))),
        lambda pair: pair["header"].isNotNull(),
    )
    return (
        repartition_small_input(files.select("file_name", "body"))
        .select("file_name", array_remove(lines, "").alias("lines"))
        .withColumn("header", _split_fields(get("lines", 0)))
        .select(
            "file_name", "header", posexplode_outer("lines").alias("line_no", "line")
        )
        .filter(col("line_no") > 0)
        .select("file_name", map_from_entries(cells).alias("cells"))
    )


def union_csv_files(
    files: DataFrame, text_columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Union all data lines, keeping text columns as is and parsing the rest into the ``stats`` map.

    ``stats`` includes statistics that an export packed into the overflow column.
    """
    overflow_stats = parse_overflow_stats(col("cells")[OVERFLOW_COLUMN])
    has_overflow = overflow_stats.isNotNull()

    def is_statistic(name: Column, cell: Column) -> Column:
        return ~name.isin(*text_columns) & (
            (name != OVERFLOW_COLUMN) | to_number(cell).isNotNull()
        )

    stat_cells = map_filter("cells", is_statistic)
    column_stats = transform_values(stat_cells, lambda name, cell: to_number(cell))
    merged_stats = map_zip_with(
        column_stats,
        overflow_stats,
        lambda name, value, fallback: coalesce(value, fallback),
    )
    return parse_csv_files(files).select(
        "file_name",
        *(col("cells")[name].alias(name) for name in text_columns),
        when(has_overflow, merged_stats).otherwise(column_stats).alias("stats"),
    )


def export_file_name(match_id: Column) -> Column:
    """Return the CSV file name for a match."""
    return concat(lit(EXPORT_PREFIX), safe_name_part(match_id), lit(".csv"))


def render_match_csvs(box_scores: DataFrame) -> DataFrame:
    """Render one CSV file per match: the header, then its rows in document order.

    A processed match comes from a single document, so its rows are safe to aggregate into one row.
    """
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(box_scores.columns)
    line = to_csv(struct(*map(quoted, box_scores.columns)), WRITE_OPTIONS).alias("line")
    lines = sort_array(collect_list(struct("team_key", "row_pos", "line")))["line"]
    body = concat(lit(header.getvalue()), array_join(lines, "\n"))
    return (
        to_csv_columns(box_scores)
        .repartition(get_shuffle_partitions(box_scores.sparkSession), "match_id")
        .select("match_id", "team_key", "row_pos", line)
        .groupBy("match_id")
        .agg(body.alias("body"))
        .select(export_file_name(col("match_id")).alias("file_name"), "body")
    )


def _split_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return (
            when(field.isin("", '""'), None)
            .when(field.like('"%"'), inner)
            .otherwise(field)
        )

    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return transform(fields, unquote)
