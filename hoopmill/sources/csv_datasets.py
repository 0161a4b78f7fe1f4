"""Read and write CSV datasets that round-trip, keeping IDs as strings and names verbatim."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json

from hoopmill.functions.columns import OVERFLOW_COLUMN, quoted
from hoopmill.functions.text import to_number
from hoopmill.sources.filesystem import literal_path

WRITE_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Explicit types for non-statistic columns. Schema inference would turn ID 007 into 7, and would
# make ``season`` and ``shirt`` numeric features because they share the statistic prefix.
COLUMN_TYPES = {
    "file_name": "string",
    "file_id": "bigint",
    "match_id": "string",
    "season": "string",
    "team_key": "string",
    "team": "string",
    "row_kind": "string",
    "row_pos": "int",
    "player_id": "string",
    "name": "string",
    "shirt": "string",
    "origin": "string",
    "n_stats": "int",
    "played_at": "timestamp_ntz",
    "arrived_at": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
}

# Multiline CSV files are not splittable (one task reads each), so cap their size.
_ROWS_PER_FILE = 500_000


def to_csv_columns(rows: DataFrame) -> DataFrame:
    """Serialize the overflow statistics map, if present, to JSON so it can be written to CSV."""
    return (
        rows.withColumn(OVERFLOW_COLUMN, to_json(OVERFLOW_COLUMN))
        if OVERFLOW_COLUMN in rows.columns
        else rows
    )


def parse_overflow_stats(json_col: Column) -> Column:
    """Parse overflow statistics serialized by ``to_csv_columns``. Other text yields null."""
    return from_json(json_col, "map<string, double>")


def write_csv_dataset(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV files with one header, replacing an earlier export."""
    writer = to_csv_columns(rows).write.options(
        **WRITE_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(path, mode="overwrite", header=True, lineSep="\n")


def read_csv_dataset(
    spark: SparkSession, path: str, column_types: dict[str, str] = COLUMN_TYPES
) -> DataFrame:
    """Read CSV files with a common header, parsing columns not in ``column_types`` as statistics.

    Empty fields and non-numeric statistics, such as ``N/A``, are read as null.
    """

    def cast_column(name: str) -> Column:
        if name == OVERFLOW_COLUMN:
            return parse_overflow_stats(quoted(name)).alias(name)
        if name in column_types:
            return quoted(name).try_cast(column_types[name]).alias(name)
        return to_number(quoted(name)).alias(name)

    raw_df = spark.read.csv(
        literal_path(path), header=True, escape='"', multiLine=True, lineSep="\n"
    )
    return raw_df.select(*map(cast_column, raw_df.columns))
