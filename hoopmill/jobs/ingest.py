"""Jobs that ingest match documents and CSV exports into workspace tables."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    lit,
    lower,
    struct,
    transform,
    when,
)

from hoopmill.functions.text import to_number
from hoopmill.jobs.workspace import Workspace
from hoopmill.operators import csv_files, widening
from hoopmill.operators.documents import (
    HOME_SIDE,
    REQUIRED,
    explode_box_score_rows,
    get_latest_versions,
    list_match_files,
    parse_documents,
    rejected,
    require_match_files,
    statistic_keys,
    clear_accepted_bodies,
)
from hoopmill.operators.lines import with_metrics
from hoopmill.runtime import (
    cached,
    run_concurrently,
    materialize,
    repartition_small_input,
)
from hoopmill.sources.csv_datasets import read_csv_dataset, write_csv_dataset
from hoopmill.sources.filed_table import FileExportTable
from hoopmill.sources.keyed_table import Draft, KeyedTable
from hoopmill.sources.statistic_registry import StatisticRegistry
from hoopmill.sources.whole_files import with_file_contents, write_files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Intake:
    """Configuration for which files to ingest and how to write them to the tables.

    ``selection`` filters the input to files whose names contain that substring. Incoming matches
    are upserted, unless ``rebuild`` is set, in which case the tables are overwritten.

    Discovered statistics get a dedicated column until the table has ``max_statistics`` of them,
    unless an explicit ``statistics`` list is given. The rest are stored in the ``other_stats`` map.
    """

    selection: str | None = None
    sides: Sequence[str] = HOME_SIDE
    rebuild: bool = False
    max_statistics: int = widening.MAX_STATISTICS
    statistics: Sequence[str] | None = None

    @property
    def needed(self) -> list[str]:
        """The statistics that always get a dedicated column."""
        return [*REQUIRED, *(self.statistics or ())]

    @property
    def discovery_limit(self) -> int:
        """The column limit for discovered statistics, or 0 if ``statistics`` is set."""
        return self.max_statistics if self.statistics is None else 0


DEFAULT_INGEST_CONFIG = Intake()


@dataclass(frozen=True)
class IngestResult:
    """The rows written by an ingest, with counts of processed matches and rejected files.

    ``exports`` lists the per-match CSV files written, if any; see ``export_matches``.
    """

    rows: DataFrame
    n_matches: int
    n_rejected: int
    exports: DataFrame | None = None


def quarantine(
    deliveries: DataFrame, workspace: Workspace, sides: Sequence[str] = HOME_SIDE
) -> DataFrame:
    """Quarantine invalid match files with their rejection reason and content, and return them."""
    documents = parse_documents(list_match_files(deliveries), sides)
    return workspace.quarantine.upsert(rejected(documents))


def store_matches(
    deliveries: DataFrame, workspace: Workspace, intake: Intake = DEFAULT_INGEST_CONFIG
) -> IngestResult:
    """Write the box scores and metrics of the incoming matches, and quarantine invalid files."""
    draft, result = _prepare_matches(deliveries, workspace, intake)
    draft.commit()
    return result


def process_matches(
    deliveries: DataFrame,
    workspace: Workspace,
    intake: Intake = DEFAULT_INGEST_CONFIG,
    *,
    merge: bool = True,
) -> IngestResult:
    """Ingest like ``store_matches``, and also export a CSV file for each processed match.

    Matches are committed to the table only after their files are written. If ``merge`` is set, the
    whole table is also written as a single CSV dataset.
    """
    export_table = get_box_score_export_table(workspace)
    export_table.recover()
    draft, result = _prepare_matches(deliveries, workspace, intake)
    write_tasks = [partial(export_table.commit, draft)]
    if merge:
        write_tasks.append(
            partial(write_csv_dataset, draft.preview(), workspace.merged_csv)
        )
    run_concurrently(workspace.spark, write_tasks)
    return replace(result, exports=_list_exports(result.rows, workspace))


def get_box_score_export_table(workspace: Workspace) -> FileExportTable:
    """Return the box-score table paired with its per-match CSV exports."""
    return FileExportTable(
        workspace.box_scores, workspace.match_csvs, csv_files.render_match_csvs
    )


def export_matches(box_scores: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite each match's CSV file. Return its ``match_id``, ``file_name`` and ``location``."""
    write_files(csv_files.render_match_csvs(box_scores), workspace.match_csvs)
    return _list_exports(box_scores, workspace)


def describe_exports(exports: DataFrame, workspace: Workspace) -> DataFrame:
    """Read the files listed by ``export_matches``, and add per-file row counts and total impact."""
    rows_df = csv_files.parse_csv_files(
        with_file_contents(exports, workspace.match_csvs)
    )
    impact = to_number(col("cells")["player_impact"])
    summary_df = rows_df.groupBy("file_name").agg(
        count("*").alias("n_rows"),
        count(impact).alias("n_rated"),
        F.sum(impact).alias("total_impact"),
    )
    export_name = concat(lit(csv_files.EXPORT_PREFIX), "match_id")
    return exports.withColumn("export_name", export_name).join(summary_df, "file_name")


def merge_csv_files(
    files_df: DataFrame,
    workspace: Workspace,
    text_columns: Sequence[str] = csv_files.TEXT_COLUMNS,
) -> DataFrame:
    """Merge CSV files with differing headers into one dataset, then read it back and return it.

    Column names that differ only by case stay distinct, and no values are lost regardless of the
    column count. ``widening.unpivot_statistics`` restores each row's original statistic names.
    """
    with cached(csv_files.union_csv_files(files_df, text_columns)) as rows_df:
        wide_df = widening.pivot_statistics(rows_df)
        write_csv_dataset(wide_df, workspace.merged_csv)
    type_overrides = dict.fromkeys(["file_name", *text_columns], "string")
    merged_df = read_csv_dataset(workspace.spark, workspace.merged_csv, type_overrides)
    return widening.restore_statistic_metadata(
        merged_df, widening.get_statistic_columns(wide_df.schema)
    )


def export_archive(box_scores: DataFrame, workspace: Workspace) -> DataFrame:
    """Write all rows with their metrics as one CSV dataset, then read it back and return it."""
    write_csv_dataset(
        with_metrics(repartition_small_input(box_scores)), workspace.merged_csv
    )
    return read_csv_dataset(workspace.spark, workspace.merged_csv)


def initialize_archive(box_scores: DataFrame, workspace: Workspace) -> None:
    """Create the archive (the merge target for corrections) from deduplicated rows, if missing."""
    if not workspace.archive.exists():
        provenance = {"origin": lit("kept"), "file_id": lit(None).cast("bigint")}
        workspace.archive.replace_by_distinct(box_scores.withColumns(provenance))


def merge_into_archive(
    deliveries: DataFrame, workspace: Workspace, intake: Intake = DEFAULT_INGEST_CONFIG
) -> DataFrame:
    """Upsert matches into the archive, replacing all rows of each corrected side.

    Only changed sides are written. ``origin`` records whether a side was ``inserted`` or
    ``replaced``; a replaced side keeps its ``played_at``, which documents don't provide. Sides
    already loaded from the same file are skipped, so the merge is idempotent. Returns the
    ``match_id`` and ``file_id`` of every match that has an accepted file.
    """
    archive = workspace.archive
    with judged_documents(deliveries, intake) as documents:
        workspace.quarantine.upsert(rejected(documents))
        latest_df = get_latest_versions(documents)
        source_files_df = materialize(latest_df.select("match_id", "file_id"))
        stat_keys = array_distinct(transform(statistic_keys(), lambda key: lower(key)))
        required_keys = [key.lower() for key in intake.needed]
        stat_columns = StatisticRegistry(archive).extended(
            latest_df, stat_keys, required_keys, intake.discovery_limit
        )
        updates_df = widening.pivot_statistics(
            widening.with_lower_case_keys(explode_box_score_rows(latest_df), REQUIRED),
            stat_columns,
        )
        existing_metadata = struct(
            F.max("file_id").alias("file_id"), F.min("played_at").alias("played_at")
        )
        existing_df = archive.read(only=source_files_df.select("match_id"))
        existing_sides_df = existing_df.groupBy(*archive.keys).agg(
            existing_metadata.alias("_stored")
        )
        origin = when(col("_stored").isNull(), "inserted").otherwise("replaced")
        archive.upsert(
            updates_df.join(existing_sides_df, archive.keys, "left")
            .filter(~col("file_id").eqNullSafe(col("_stored.file_id")))
            .withColumns({"origin": origin, "played_at": col("_stored.played_at")})
            .withColumnRenamed("arrived_at", "loaded_at")
            .drop("_stored", "n_stats")
        )
    return source_files_df


@contextmanager
def judged_documents(deliveries: DataFrame, intake: Intake) -> Iterator[DataFrame]:
    """Parse and validate the selected match files, caching the result for the ``with`` block."""
    files_df = list_match_files(deliveries, intake.selection)
    with cached(
        clear_accepted_bodies(parse_documents(files_df, intake.sides))
    ) as documents:
        yield documents


def build_wide_box_scores(
    documents: DataFrame, table: KeyedTable, intake: Intake
) -> DataFrame:
    """Pivot accepted documents into box scores with metrics, extending ``table``'s schema."""
    registry = StatisticRegistry(table, anew=intake.rebuild)
    stat_columns = registry.extended(
        documents, statistic_keys(), intake.needed, intake.discovery_limit
    )
    return with_metrics(
        widening.pivot_statistics(explode_box_score_rows(documents), stat_columns)
    )


def _prepare_matches(
    deliveries: DataFrame, workspace: Workspace, intake: Intake
) -> tuple[Draft, IngestResult]:
    require_match_files(deliveries)
    write_rejected = (
        workspace.quarantine.replace if intake.rebuild else workspace.quarantine.upsert
    )
    with judged_documents(deliveries, intake) as documents:
        box_scores = build_wide_box_scores(
            get_latest_versions(documents), workspace.box_scores, intake
        )
        accepted_match_id = when(col("reason").isNull(), col("match_id"))
        draft, _, (n_matches, n_rejected) = run_concurrently(
            workspace.spark,
            [
                partial(workspace.box_scores.prepare, box_scores, intake.rebuild),
                partial(write_rejected, rejected(documents)),
                documents.agg(count_distinct(accepted_match_id), count("reason")).first,
            ],
        )
    log.info("Processed %d matches and rejected %d files", n_matches, n_rejected)
    return draft, IngestResult(draft.rows, n_matches, n_rejected)


def _list_exports(box_scores: DataFrame, workspace: Workspace) -> DataFrame:
    file_name = csv_files.export_file_name(col("match_id"))
    location = concat(lit(f"{workspace.match_csvs}/"), file_name)
    match_ids_df = box_scores.select("match_id").distinct()
    return match_ids_df.withColumns({"file_name": file_name, "location": location})
