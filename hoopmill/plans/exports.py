"""Queries that merge and export CSV datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_values, size

from hoopmill.functions.columns import array_sum
from hoopmill.functions.metrics import METRICS, points
from hoopmill.jobs import ingest
from hoopmill.jobs.workspace import Workspace
from hoopmill.operators.csv_files import TEXT_COLUMNS
from hoopmill.operators.lines import LINE_KEY
from hoopmill.operators.widening import unpivot_statistics
from hoopmill.plans import shared_sql
from hoopmill.plans.ingest import DOCUMENT_ROW, PROCESS_MATCHES_SQL
from hoopmill.sources.tables import read_table

_SHOWN_STATISTICS = [
    "tot_sPoints",
    "sPoints",
    "sPlusMinusPoints",
    "sBlocks",
    "sFoulsOn",
]
_EXPORTED_TEXT = ["season", "team", "player_id", "name", "shirt"]


def merge_match_csvs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all per-match CSV files by column name and read the result back."""
    files_df = read_table(spark, data_dir, "match_csvs")
    merged_df = ingest.merge_csv_files(files_df, Workspace(spark, output_dir))
    return unpivot_statistics(merged_df).select(
        "file_name",
        *TEXT_COLUMNS,
        *(col("stats")[name].alias(name.lower()) for name in _SHOWN_STATISTICS),
        size("stats").alias("n_stats"),
        array_sum(map_values("stats")).alias("stat_sum"),
    )


_TEXT_CELLS = [
    f"max(cell) FILTER (heading = '{name}') AS {name}" for name in TEXT_COLUMNS
]
_NUMBER_CELLS = [
    f"max(stat) FILTER (heading = '{s}') AS {s.lower()}" for s in _SHOWN_STATISTICS
]
MERGE_MATCH_CSVS_SQL = rf"""
WITH lines AS (
    SELECT file_name, generate_subscripts(found, 1) AS line_no,
        regexp_extract_all(unnest(found) || ',', '((?:"[^"]*"|[^",])*),', 1) AS fields
    FROM (SELECT *, regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+') AS found FROM match_csvs)
),
cells AS (
    SELECT file_name, line_no, place,
        nullif(CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '') AS cell
    FROM (SELECT *, generate_subscripts(fields, 1) AS place, unnest(fields) AS raw FROM lines)
),
named AS (
    SELECT *, CASE WHEN heading NOT IN {TEXT_COLUMNS} AND isfinite(try_cast(cell AS DOUBLE))
        THEN try_cast(cell AS DOUBLE) END AS stat
    FROM cells JOIN (SELECT file_name, place, cell AS heading FROM cells WHERE line_no = 1)
        USING (file_name, place)
    WHERE line_no > 1
)
SELECT file_name, {", ".join(_TEXT_CELLS + _NUMBER_CELLS)},
    count(stat)::INT AS n_stats, coalesce(sum(stat), 0) AS stat_sum
FROM named GROUP BY file_name, line_no
"""


def write_merged_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ingested matches as one CSV dataset and read it back as CSV training would."""
    workspace = Workspace(spark, output_dir)
    stored_df = ingest.store_matches(
        read_table(spark, data_dir, "match_files"), workspace
    ).rows
    exported_df = ingest.export_archive(stored_df, workspace)
    return exported_df.select(
        *DOCUMENT_ROW, points(exported_df).alias("points"), *METRICS
    )


WRITE_MERGED_CSV_SQL = f"""
SELECT * REPLACE ({", ".join(f"nullif({n}, '') AS {n}" for n in ["match_id", *_EXPORTED_TEXT])})
FROM ({PROCESS_MATCHES_SQL})
"""


def export_merged_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the enriched archive through CSV, preserving IDs, names and numeric values."""
    box_scores = read_table(spark, data_dir, "box_scores")
    exported_df = ingest.export_archive(box_scores, Workspace(spark, output_dir))
    return exported_df.select(
        *LINE_KEY, *_EXPORTED_TEXT, "played_at", "tot_spoints", "spoints", *METRICS
    )


EXPORT_MERGED_CSV_SQL = f"""
SELECT nullif(match_id, '') AS match_id, nullif(team_key, '') AS team_key, row_pos,
    {", ".join(f"nullif({name}, '') AS {name}" for name in _EXPORTED_TEXT)},
    played_at, tot_spoints, spoints, possessions, off_efficiency, player_impact
FROM ({shared_sql.with_metrics_sql("box_scores")})
"""
