"""Round-trip tests checking that each row of a CSV export is loaded exactly once."""

import csv
import io
from datetime import datetime
from pathlib import Path

import pytest

from fieldcost.plans.inbox import load_exports
from fieldcost.sources.csv_exports import NULL_VALUES
from fieldcost.sources.schemas import PART_HEADERS, VISIT_HEADERS
from fieldcost.sources.tables import read_table
from tests.builders import read_rows, write_tables

HEADERS = {"visit_rows": VISIT_HEADERS, "part_lines": PART_HEADERS}


def make_export_file(name: str, day: int, table: str, lines: list[dict]) -> dict:
    """Build an inbox file record containing `lines` as CSV, with the columns in reverse order."""
    buffer = io.StringIO()
    csv.DictWriter(buffer, list(reversed(HEADERS[table]))).writerows(
        [HEADERS[table], *lines]
    )
    return {
        "file_name": name,
        "modified_at": datetime(2026, 1, day),
        "file_text": buffer.getvalue(),
    }


def get_expected_cells(row: dict, table: str) -> dict:
    return {
        name: None if row[name] in NULL_VALUES else row[name] for name in HEADERS[table]
    }


def read_loaded_rows(spark, folder: Path, table: str) -> list[dict]:
    return read_table(spark, str(folder), table).toArrow().sort_by("row_id").to_pylist()


@pytest.fixture(scope="module")
def lines(odd_dir):
    return {
        name: [get_expected_cells(row, name) for row in read_rows(odd_dir, name)]
        for name in HEADERS
    }


@pytest.fixture(scope="module")
def tables(spark, lines, tmp_path_factory):
    """Return the tables directory after an interrupted load and a second load with new files."""
    visits = lines["visit_rows"]
    parts = lines["part_lines"]
    first_batch = [
        make_export_file("z.csv", 1, "visit_rows", visits[:100]),
        make_export_file("a.csv", 2, "visit_rows", visits[100:500]),
        make_export_file("b.csv", 2, "visit_rows", visits[500:900]),
        make_export_file("required.csv", 1, "part_lines", parts),
        make_export_file("no lines.csv", 1, "visit_rows", []),
        {
            "file_name": "no shifts.csv",
            "file_text": "Engineer,Job Travel\nAnn,03/06/2025\n",
        },
    ]
    second_batch = [
        *first_batch[1:],
        make_export_file("z.csv", 3, "visit_rows", visits[900:]),
    ]
    folder = tmp_path_factory.mktemp("loading")
    load_exports(
        spark,
        write_tables(folder / "first", inbox_files=first_batch),
        f"{folder}/tables",
    )
    for part_file in folder.glob("tables/part_lines.parquet/*.parquet"):
        part_file.unlink()
    load_exports(
        spark,
        write_tables(folder / "second", inbox_files=second_batch),
        f"{folder}/tables",
    )
    return folder / "tables"


@pytest.mark.parametrize("table", HEADERS)
def test_loads_every_row_exactly_once_in_order(spark, tables, lines, table):
    rows = read_loaded_rows(spark, tables, table)
    assert [{name: row[name] for name in HEADERS[table]} for row in rows] == lines[
        table
    ]
    assert len({row["row_id"] for row in rows}) == len(rows)


def test_reused_file_name_is_loaded_as_separate_export(spark, tables):
    rows = read_loaded_rows(spark, tables, "visit_rows")
    received_day_by_batch = {row["batch_id"]: row["received_at"].day for row in rows}
    assert [batch_id.split("@")[0] for batch_id in received_day_by_batch] == [
        "z.csv",
        "a.csv",
        "b.csv",
        "z.csv",
    ]
    assert list(received_day_by_batch.values()) == [1, 2, 2, 3]
