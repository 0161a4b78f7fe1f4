"""Paths, schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

# Statistic columns of the box-score archive: lowercased document keys, in column order.
TEAM_STATISTICS = (
    "tot_sfieldgoalsmade",
    "tot_sfieldgoalsattempted",
    "tot_sthreepointersmade",
    "tot_sfreethrowsattempted",
    "tot_sreboundsoffensive",
    "tot_sreboundsdefensive",
    "tot_sreboundstotal",
    "tot_sassists",
    "tot_sturnovers",
    "tot_spoints",
)
PLAYER_STATISTICS = (
    "sfieldgoalsmade",
    "sfieldgoalsattempted",
    "sthreepointersmade",
    "sthreepointersattempted",
    "sfreethrowsmade",
    "sfreethrowsattempted",
    "sreboundsoffensive",
    "sreboundsdefensive",
    "sreboundstotal",
    "sassists",
    "sturnovers",
    "ssteals",
    "sblocks",
    "sfoulspersonal",
    "spoints",
    "splusminuspoints",
    "starter",
)

SCHEMAS = {
    "box_scores": (
        "match_id string, season string, team_key string, team string, row_kind string,"
        " row_pos int, player_id string, name string, shirt string,"
        " played_at timestamp_ntz, loaded_at timestamp_ntz, "
        + ", ".join(f"{name} double" for name in TEAM_STATISTICS + PLAYER_STATISTICS)
    ),
    "match_files": "file_id bigint, file_name string, arrived_at timestamp_ntz, body string",
    "match_csvs": "file_name string, body string",
    "model_runs": (
        "run_id string, experiment string, run_name string, launcher string,"
        " start_time timestamp_ntz, end_time timestamp_ntz,"
        " n_estimators string, max_depth string, random_state string,"
        " train_r2 double, test_r2 double, mae double,"
        " importances array<struct<feature: string, weight: double>>"
    ),
    "saved_models": (
        "run_id string, saved_at timestamp_ntz,"
        " features array<struct<feature: string, mean: double, scale: double>>,"
        " nodes array<struct<tree_no: int, node_no: int, feature: string,"
        " threshold: double, estimate: double>>"
    ),
    "prediction_log": (
        "run_id string, match_id string, team_key string, row_pos int, split string,"
        " logged_pred double, scored_at timestamp_ntz"
    ),
    "report_requests": (
        "request_id bigint, match_id string, experiment string, requested_at timestamp_ntz"
    ),
    "report_texts": (
        "report_id bigint, request_id bigint, match_id string, run_name string,"
        " created_at timestamp_ntz, body string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_table_at(spark, table_path(data_dir, name), name)


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an input table from ``path``. Box scores use schema merging, as statistics can vary."""
    if name == "box_scores":
        return spark.read.parquet(path, mergeSchema=True)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
