"""Tests that CSV parsing matches Python's csv module and that datasets round-trip."""

import csv
import io
import random

from hoopmill.jobs.ingest import merge_csv_files
from hoopmill.operators.csv_files import parse_csv_files
from hoopmill.runtime import create_small_df
from hoopmill.sources.csv_datasets import read_csv_dataset, write_csv_dataset
from tests.builders import table
from tests.comparison import assert_same_rows


def make_match_csv_df(spark, body):
    return table(spark, "match_csvs", [{"file_name": "match.csv", "body": body}])


def random_edge_case_text(rng):
    fragments = ["a", "é", "🏀", " ", ",", '"', "\n", "\r\n", "\\", "#", "N/A", "07"]
    return "".join(rng.choices(fragments, k=rng.randrange(6)))


def normalize_csv_row(file_name, cells):
    return file_name, repr(sorted(cells))


def test_parsing_matches_standard_library_on_random_files(spark):
    rng, files, expected = random.Random(1), [], []
    for file_index in range(200):
        header = rng.sample(["a", "b,", 'c"', "d d", "é"], rng.randint(2, 5))
        rows = [
            [random_edge_case_text(rng) for _ in header]
            for _ in range(rng.randrange(4))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerows([header, *rows])
        files.append({"file_name": str(file_index), "body": buffer.getvalue()})
        for cells in rows:
            expected.append(
                normalize_csv_row(
                    str(file_index), zip(header, [cell or None for cell in cells])
                )
            )

    parsed = parse_csv_files(table(spark, "match_csvs", files)).collect()
    assert sorted(
        normalize_csv_row(row.file_name, row.cells.items()) for row in parsed
    ) == sorted(expected)


def test_long_cell_is_not_truncated(spark):
    name = 'a"b,' * 100_000
    body = 'name,sPoints\n"' + name.replace('"', '""') + '",3\n'
    [row] = parse_csv_files(make_match_csv_df(spark, body)).collect()
    assert row.cells == {"name": name, "sPoints": "3"}


def test_csv_dataset_round_trip(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        {
            "name": random_edge_case_text(rng) or None,
            "shirt": "N/A",
            "spoints": rng.gauss(0, 10) ** 9,
        }
        for _ in range(300)
    ]
    path = str(tmp_path / "export")
    schema = "name string, shirt string, spoints double"
    write_csv_dataset(
        create_small_df(spark, [{"name": "an earlier export"}], schema), path
    )
    write_csv_dataset(create_small_df(spark, rows, schema), path)
    assert_same_rows(read_csv_dataset(spark, path), rows, tolerance=0)


def test_merge_handles_single_file(spark, workspace):
    body = "match_id,sPoints,sNever,shirt\n007,1d,,N/A\n007,-.5,N/A,08\n"
    merged_df = merge_csv_files(make_match_csv_df(spark, body), workspace)
    actual = (
        merged_df.select("match_id", "shirt", "sPoints", "sNever")
        .orderBy("shirt")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        ("007", "08", -0.5, None),
        ("007", "N/A", None, None),
    ]
