"""Files that go missing or are modified after commit are detected, and only those are rewritten.

The file corruption in these tests is simulated.
"""

from dataclasses import replace
from pathlib import Path

import pytest

from hoopmill import cli
from hoopmill.jobs import ingest, reporting
from hoopmill.sources.task_folders import DIRECT_SETTING
from tests.builders import make_match_file_row, report, table


@pytest.mark.parametrize("by_tasks", ["true", "false"])
def test_repair_classifies_and_restores_damaged_files(
    spark, workspace, tmp_path, set_conf, by_tasks
):
    bodies = {
        "kept": "é🏀\r\n",
        "blank": "",
        "lost": "text",
        "cut": "text",
        "flipped": "12 points",
    }
    texts = [report(n, *item, run_name="x") for n, item in enumerate(bodies.items())]
    reporting.upsert_and_export_reports(table(spark, "report_texts", texts), workspace)
    export_table = reporting.get_report_export_table(workspace)
    written = {
        path.name: path.read_bytes() for path in Path(export_table.folder).glob("*.txt")
    }

    file_names = {Path(name).stem.split("@")[1]: name for name in written}
    restored_dir = tmp_path / "restored"
    restored_dir.mkdir()
    overrides = {
        file_names["cut"]: b"",
        file_names["flipped"]: b"1\xff points\n",
        "notes.txt": b"mine",
    }
    for name, content in (written | overrides).items():
        if name != file_names["lost"]:
            (restored_dir / name).write_bytes(content)
    original_mtime = (restored_dir / file_names["kept"]).stat().st_mtime_ns

    set_conf(DIRECT_SETTING, by_tasks)
    assert dict(replace(export_table, folder=str(restored_dir)).repair().collect()) == {
        file_names["kept"]: "sound",
        file_names["blank"]: "sound",
        file_names["lost"]: "missing",
        file_names["cut"]: "different",
        file_names["flipped"]: "different",
        "notes.txt": "stray",
    }
    repaired = {path.name: path.read_bytes() for path in restored_dir.glob("*.txt")}
    assert repaired == written | {"notes.txt": b"mine"}
    assert (restored_dir / file_names["kept"]).stat().st_mtime_ns == original_mtime


def test_check_files_fails_until_exports_are_repaired(spark, workspace, tmp_path):
    def check_files(*options):
        return cli.main(["check-files", workspace.root, *options], spark)

    assert check_files() == 2
    files_df = table(
        spark,
        "match_files",
        [make_match_file_row(1, "a.json"), make_match_file_row(2, "data_b_2024.json")],
    )
    ingest.process_matches(files_df, workspace, merge=False)
    export_path = Path(workspace.match_csvs) / "match_b.csv"
    content = export_path.read_bytes()
    export_path.write_bytes(content.replace(b"Home", b"Away"))
    assert [check_files(), check_files("--repair"), check_files()] == [1, 0, 0]
    assert export_path.read_bytes() == content

    table_without_folder = replace(
        ingest.get_box_score_export_table(workspace), folder=str(tmp_path / "gone")
    )
    assert [file.state for file in table_without_folder.audit().collect()] == [
        "missing"
    ] * 2

    ingest.initialize_archive(table(spark, "box_scores", []), workspace)
    export_path.write_bytes(b"the archive's export")
    assert (
        check_files("--repair") == 2
        and export_path.read_bytes() == b"the archive's export"
    )
