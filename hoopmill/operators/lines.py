"""Select and deduplicate the box-score rows used as input to the analyses.

The archive may contain duplicate rows. These operators project the requested columns before
deduplicating, which keeps the shuffle narrow and lets duplicates be combined map-side.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, struct, try_divide
from pyspark.sql.types import AtomicType

from hoopmill.functions import metrics
from hoopmill.functions.columns import numeric_columns, quoted
from hoopmill.operators.ranking import top_k
from hoopmill.runtime import get_task_slots
from hoopmill.sources.filesystem import input_bytes

LINE_KEY = ["match_id", "team_key", "row_pos"]
DOCUMENT_ORDER = ["team_key", "row_pos"]
TEAM_ROW_POS = -1

_MOST_HASHED_BYTES = 16 * 2**20
# Rows of small numbers take up to 20 times as much space in a sort as they do in Parquet.
_INPUT_BYTES_PER_SORT = 8 * 2**20
_MOST_SHARES = 3


def with_metrics(box_scores: DataFrame) -> DataFrame:
    """Add ``possessions``, ``off_efficiency`` and ``player_impact`` to every row."""
    return box_scores.withColumn(
        "possessions", metrics.possessions(box_scores)
    ).withColumns(
        {
            "off_efficiency": try_divide(metrics.points(box_scores), "possessions"),
            "player_impact": metrics.player_impact(box_scores),
        }
    )


def get_player_statistic_names(box_scores: DataFrame) -> list[str]:
    """Return the names of the player statistic columns."""
    return [
        name
        for name in numeric_columns(box_scores)
        if name.startswith(metrics.PLAYER_PREFIX)
    ]


def get_rated_rows(box_scores: DataFrame, *columns: str) -> DataFrame:
    """Select the key and given columns or metrics of rows with an impact, keeping duplicates."""
    rated = with_metrics(box_scores).filter(metrics.is_rated(box_scores))
    return rated.select(*map(quoted, dict.fromkeys([*LINE_KEY, *columns])))


def get_rated_lines(box_scores: DataFrame, *columns: str) -> DataFrame:
    """Return the deduplicated result of ``get_rated_rows``."""
    return drop_copies(get_rated_rows(box_scores, *columns))


def drop_copies(rows: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """Deduplicate rows by key. Rows that share a key are identical, so statistics aren't compared.

    ``dropDuplicates`` avoids a sort, but adds a flag to every numeric value, nearly doubling a row
    of statistics. Large tables use ``row_number`` instead, which buffers and shuffles rows as is.

    The window sorts each task's entire input. A table too large for that is first repartitioned
    into ``sort_tasks`` partitions, by its keys or by the ``together`` subset to co-locate. This
    requires a row count per partition: if skewed, each batch is deduplicated before the shuffle.
    """
    keys = get_dedup_keys(rows)
    if rows.isStreaming or input_bytes(rows) <= _MOST_HASHED_BYTES:
        return rows.dropDuplicates(keys)
    if n_tasks := sort_tasks(rows):
        partition_columns = [*map(quoted, together or keys)]
        if _is_skewed(rows, partition_columns, n_tasks):
            rows = _deduplicate_in_batches(rows, keys)
        rows = rows.repartition(n_tasks, *partition_columns)
    window = Window.partitionBy(*map(quoted, dict.fromkeys([*together, *keys])))
    row_number = F.row_number().over(window.orderBy(quoted(keys[0])))
    return (
        rows.withColumn("_copy_no", row_number)
        .filter(col("_copy_no") == 1)
        .drop("_copy_no")
    )


def get_dedup_keys(rows: DataFrame) -> list[str]:
    """Return the deduplication keys: all columns except the statistics."""
    return [
        name
        for name, dtype in rows.dtypes
        if dtype not in ("double", "map<string,double>")
    ]


def sort_tasks(rows: DataFrame) -> int:
    """Return the number of bounded-size tasks needed to sort a table, or 0 if one per core suffices."""
    n_bytes = input_bytes(rows)
    n_tasks = math.ceil(n_bytes / _INPUT_BYTES_PER_SORT)
    is_large = n_bytes > _MOST_HASHED_BYTES and n_tasks > get_task_slots(
        rows.sparkSession
    )
    return n_tasks if is_large else 0


def _is_skewed(rows: DataFrame, partition_columns: list[Column], n_tasks: int) -> bool:
    partition_sizes = rows.groupBy(
        pmod(F.hash(*partition_columns), lit(n_tasks))
    ).count()
    return bool(
        partition_sizes.agg(
            F.max("count") > _MOST_SHARES * F.sum("count") / n_tasks
        ).first()[0]
    )


def _deduplicate_in_batches(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row per key in each Arrow batch. Skips nested keys, which Arrow can't group by."""
    if not all(isinstance(rows.schema[key].dataType, AtomicType) for key in keys):
        return rows
    renamed = rows.toDF(*(f"column_{i}" for i in range(len(rows.columns))))
    renamed_keys = [
        alias for alias, name in zip(renamed.columns, rows.columns) if name in keys
    ]

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            groups = indexed.group_by(renamed_keys, use_threads=False)
            yield batch.take(np.sort(groups.aggregate([("place", "min")])["place_min"]))

    return renamed.mapInArrow(deduplicate, renamed.schema).toDF(*rows.columns)


def get_team_rows(box_scores: DataFrame, *columns: str) -> DataFrame:
    """Select the match, side and given columns or metrics of team rows, keeping duplicates."""
    totals = box_scores.filter(col("row_pos") == TEAM_ROW_POS).drop(
        *get_player_statistic_names(box_scores)
    )
    return with_metrics(totals).select("match_id", "team_key", *columns)


def deduplicate_players(
    rows: DataFrame, identity: Sequence[str] = ("name",)
) -> DataFrame:
    """Keep the first row in document order for each match and value of the ``identity`` columns.

    Null identities compare equal. ``n_dropped`` counts the removed rows, including exact duplicates.
    """
    group_keys = ["match_id", *identity]
    value_columns = [
        quoted(name) for name in rows.columns if name not in group_keys + DOCUMENT_ORDER
    ]
    return (
        rows.groupBy(*group_keys)
        .agg(
            F.min(struct(*DOCUMENT_ORDER, *value_columns)).alias("_first"),
            (count("*") - 1).alias("n_dropped"),
        )
        .select(*group_keys, "_first.*", "n_dropped")
        .select(*map(quoted, rows.columns), "n_dropped")
    )


def top_k_per_match(
    lines: DataFrame, score: str, k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` lines of each match by ``score``, breaking ties by document order."""
    return top_k(lines, [*per, "match_id"], [desc(score), *DOCUMENT_ORDER], k)
