"""Incrementally update box scores and coaching reports from a stream of match files.

Each match's latest version is tracked in Spark's state store, as three numbers per match. A
micro-batch therefore never scans the stored table, and its cost depends only on what it changes.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    lit,
    struct,
    unix_millis,
)

from hoopmill.functions.metrics import METRICS
from hoopmill.jobs.ingest import Intake, build_wide_box_scores
from hoopmill.jobs.workspace import Workspace
from hoopmill.ml.model import ImpactModel
from hoopmill.operators.documents import (
    DELIVERY_ORDER,
    HOME_SIDE,
    REQUIRED,
    accepted,
    explode_box_score_rows,
    list_match_files,
    parse_documents,
    rejected,
    filter_valid_files,
    clear_accepted_bodies,
)
from hoopmill.operators.generation import (
    DRY_RUN_WRITER,
    ReportWriter,
    generate_reports,
    with_prompt,
)
from hoopmill.operators.insights import build_match_briefs
from hoopmill.operators.ranking import get_latest_records
from hoopmill.operators.widening import (
    MAX_STATISTICS,
    pivot_statistics,
    with_lower_case_keys,
)
from hoopmill.runtime import cached, run_concurrently, get_shuffle_partitions
from hoopmill.sources.keyed_table import KeyedTable
from hoopmill.streaming.runner import for_each_batch
from hoopmill.streaming.sources import foreign_writes


def ingest_match_stream(
    deliveries_df: DataFrame,
    workspace: Workspace,
    sides: Sequence[str] = HOME_SIDE,
    max_statistics: int = MAX_STATISTICS,
) -> KeyedTable:
    """Upsert each match's latest accepted version into the box-score table shared with batch jobs.

    A correction replaces all rows of its match. An older file read out of order is ignored, even if
    a batch job wrote the newer version. Statistics first seen in a later micro-batch are also kept.
    """
    table = workspace.box_scores
    config = Intake(max_statistics=max_statistics)

    def upsert_box_scores(documents_df: DataFrame) -> None:
        table.upsert(build_wide_box_scores(documents_df, table, config))

    _process_new_versions(deliveries_df, workspace, table, upsert_box_scores, sides)
    return table


def update_match_reports(
    deliveries_df: DataFrame,
    model: ImpactModel,
    workspace: Workspace,
    writer: ReportWriter = DRY_RUN_WRITER,
    sides: Sequence[str] = HOME_SIDE,
) -> KeyedTable:
    """Maintain a coaching report for each match's latest accepted version.

    The generator is called only for new and corrected matches. If it fails, the row has an
    ``error`` and no ``report``. A match without rated stat lines has an empty ``top3``. Model
    features are matched to statistics by lowercased key.
    """
    table = workspace.table("match_reports", "match_id", bucket_by="match_id")
    stat_keys = sorted(
        {name.lower() for name in [*REQUIRED, *model.tested_features]} - {*METRICS}
    )

    def upsert_reports(documents_df: DataFrame) -> None:
        wide_df = pivot_statistics(
            with_lower_case_keys(explode_box_score_rows(documents_df), REQUIRED),
            stat_keys,
        )
        with cached(wide_df) as box_scores_df:
            versions_df = box_scores_df.select("match_id", *DELIVERY_ORDER).distinct()
            briefs_df = versions_df.join(
                build_match_briefs(box_scores_df, model), "match_id", "left"
            )
            reports_df = generate_reports(
                with_prompt(briefs_df, writer.template), writer
            )
            output_cols = {
                "run_id": lit(model.run_id),
                "top3": coalesce("top3", array()),
            }
            table.upsert(reports_df.withColumns(output_cols))

    _process_new_versions(deliveries_df, workspace, table, upsert_reports, sides)
    return table


def _process_new_versions(
    deliveries_df: DataFrame,
    workspace: Workspace,
    table: KeyedTable,
    write_documents: Callable[[DataFrame], None],
    sides: Sequence[str],
) -> None:
    """Quarantine invalid files, and write the documents that are newer than their match's state.

    Only versions are kept in the state store. Each micro-batch contains its file rows plus one
    state row per affected match, which has a null ``file_id`` and holds the latest version.
    """
    is_file = col("file_id").isNotNull()

    def process_batch(batch_df: DataFrame) -> None:
        with cached(
            clear_accepted_bodies(parse_documents(batch_df, sides)), merge=False
        ) as parsed_df:
            candidates_df = parsed_df.filter(~is_file | col("reason").isNull())
            latest_df = get_latest_records(
                candidates_df, ["match_id"], ["version", "file_id"]
            ).filter(is_file)
            write_quarantine = partial(
                workspace.quarantine.upsert, rejected(parsed_df.filter(is_file))
            )
            run_concurrently(
                workspace.spark,
                [write_quarantine, partial(write_documents, accepted(latest_df))],
            )

    files_df = list_match_files(
        deliveries_df.select("file_name", *DELIVERY_ORDER, "body")
    )
    # A micro-batch may have only a few large partitions, leaving most cores idle during parsing.
    files_df = files_df.repartition(get_shuffle_partitions(workspace.spark), "file_id")
    # The batch timestamp is stable across retries. Negating it prefers the first-read duplicate.
    files_df = files_df.withColumn(
        "version", _version(-unix_millis(current_timestamp()))
    )
    versions_df = filter_valid_files(files_df, sides).select("match_id", "version")
    with foreign_writes(
        workspace, table, files_df.select("match_id", *DELIVERY_ORDER).schema
    ) as external_df:
        versions_df = versions_df.union(
            external_df.select("match_id", _version(lit(None).cast("bigint")))
        )
        state_df = versions_df.groupBy("match_id").agg(
            F.max("version").alias("version")
        )
        combined_df = files_df.unionByName(state_df, allowMissingColumns=True)
        for_each_batch(combined_df, table, process_batch, progress="_versions_progress")


def _version(precedence: Column) -> Column:
    return struct(*DELIVERY_ORDER, precedence.alias("precedence"))
