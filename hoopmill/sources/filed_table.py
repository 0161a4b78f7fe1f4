"""A table whose rows are also exported as named files, with a single commit marker for both."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, octet_length, sha2, when

from hoopmill.runtime import Scratch, materialize, create_small_df
from hoopmill.sources.filesystem import exists
from hoopmill.sources.keyed_table import Draft, KeyedTable
from hoopmill.sources.whole_files import list_files, with_file_contents, write_files

SOUND = "sound"
MISSING = "missing"
DIFFERENT = "different"
STRAY = "stray"
FAULTS = (MISSING, DIFFERENT)


@dataclass(frozen=True)
class FileExportTable:
    """A keyed table exported to ``folder``. ``render`` maps its rows to ``file_name`` and ``body``.

    Each write stages its rows as a draft, exports their files, and only then commits, so every
    committed row has a file. An interrupted write can leave some files ahead of the table. The next
    write commits the pending draft first, which restores consistency without recomputing rows.
    """

    table: KeyedTable
    folder: str
    render: Callable[[DataFrame], DataFrame]

    def recover(self) -> None:
        """Complete any writes that were interrupted after their rows were staged."""
        for draft in self.table.drafts():
            self.commit(draft)

    def commit(self, draft: Draft) -> DataFrame:
        """Export a draft's files, commit it to the table and return its rows."""
        write_files(self.render(draft.rows), self.folder)
        return draft.commit()

    def store(self, df: DataFrame, replace: bool = False) -> DataFrame:
        """Upsert ``df`` (overwrite if ``replace``), export its files and return the stored rows."""
        self.recover()
        return self.commit(self.table.prepare(df, replace))

    def audit(self) -> DataFrame:
        """Reconcile the folder with the table, returning each file's ``file_name`` and ``state``.

        An expected file is ``sound`` if its bytes match the currently rendered content, otherwise
        ``different`` or ``missing``. A file with no matching row is ``stray``, except for hidden
        files such as checksums. Only files of the expected length are read, and the join carries
        digests rather than contents.
        """
        content = concat("body", lit("\n"))
        file_name = col("file_name")
        expected_df = self.render(self.table.read()).select(
            file_name,
            octet_length(content).alias("due_length"),
            sha2(content, 256).alias("digest"),
        )
        listing_state = (
            when(col("digest").isNull(), STRAY)
            .when(col("length").isNull(), MISSING)
            .when(col("length") != col("due_length"), DIFFERENT)
        )
        content_state = when(sha2("body", 256) == col("digest"), SOUND).otherwise(
            DIFFERENT
        )
        with Scratch(self.table.spark) as scratch:
            files_df = scratch.table(
                expected_df.join(self._listing(), "file_name", "full")
                .filter(col("digest").isNotNull() | ~file_name.startswith("."))
                .select(file_name, "length", "digest", listing_state.alias("state"))
            )
            audit_df = files_df.filter(col("state").isNotNull()).select(
                file_name, "state"
            )
            unverified_df = files_df.filter(col("state").isNull())
            if not unverified_df.isEmpty():
                audit_df = audit_df.union(
                    with_file_contents(unverified_df, self.folder).select(
                        file_name, content_state
                    )
                )
            return materialize(audit_df)

    def repair(self) -> DataFrame:
        """Rewrite ``missing`` and ``different`` files and return the pre-repair ``audit`` result.

        Interrupted writes are recovered first. ``sound`` and ``stray`` files are left untouched.
        """
        self.recover()
        audit_df = self.audit()
        invalid_df = audit_df.filter(col("state").isin(*FAULTS))
        if not invalid_df.isEmpty():
            files_df = self.render(self.table.read())
            write_files(
                files_df.join(invalid_df, "file_name", "left_semi"), self.folder
            )
        return audit_df

    def _listing(self) -> DataFrame:
        if not exists(self.table.spark, self.folder):
            return create_small_df(
                self.table.spark, [], "file_name string, length bigint"
            )
        return list_files(self.table.spark, self.folder).select("file_name", "length")
