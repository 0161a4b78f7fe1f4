"""Column expressions for parsing input file names and building output file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    replace,
    sha2,
    substring_index,
    url_encode,
    when,
)

MATCH_FILE_EXTENSION = ".json"
_ID_AND_SEASON_PATTERN = r"\Adata_([^_]+)_([0-9]{4})\z"
# Two parts of this length still fit within the 255-byte file name limit.
_MAX_NAME_PART_LENGTH = 124


def is_match_file(file_name: Column) -> Column:
    """Return true for JSON files at the top level of the landing folder."""
    return file_name.endswith(MATCH_FILE_EXTENSION) & ~file_name.contains("/")


def last_token(file_name: Column) -> Column:
    """Return the part of the stem after the last underscore, or the whole stem if it has none."""
    return substring_index(_stem(file_name), "_", -1)


def match_id(file_name: Column) -> Column:
    """Extract the id from ``data_<id>_<year>.json``, falling back to the name's last token."""
    return coalesce(_extract_name_part(file_name, 1), last_token(file_name))


def season(file_name: Column) -> Column:
    """Extract the year from ``data_<id>_<year>.json``, or return null for any other name."""
    return _extract_name_part(file_name, 2)


def safe_name_part(text: Column) -> Column:
    """Percent-encode text for use in a file name, falling back to a SHA-256 digest if too long."""
    encoded = replace(url_encode(text), lit("*"), lit("%2A"))
    digest = concat(lit("~"), sha2(text, 256))
    return when(length(encoded) <= _MAX_NAME_PART_LENGTH, encoded).otherwise(digest)


def _stem(file_name: Column) -> Column:
    return left(file_name, length(file_name) - len(MATCH_FILE_EXTENSION))


def _extract_name_part(file_name: Column, group: int) -> Column:
    return nullif(
        regexp_extract(_stem(file_name), _ID_AND_SEASON_PATTERN, group), lit("")
    )
