"""Compare the block-parallel CSV reader with a sequential parser on synthetic malformed text."""

import random
from pathlib import Path

import pytest

from fieldcost.plans.inbox import scan_exports
from fieldcost.sources.csv_exports import NULL_VALUES
from tests.builders import read_rows, write_tables

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def reference_parse_records(text: str) -> list[list[str]] | None:
    """Return the header and data records, or None if the text cannot be parsed."""
    text = text.removeprefix(BOM)
    records, cells, state = [], [""], "line start"
    for pos, char in enumerate(text):
        if state == "quoted":
            state = "closed" if char == '"' else state
            cells[-1] += char.strip('"')
        elif char == '"' and state != "plain":
            cells[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == ",":
            cells, state = [*cells, ""], "cell start"
        elif char == "\n":
            records += [cells] if state != "line start" else []
            cells, state = [""], "line start"
        elif text[pos : pos + 2] != "\r\n":
            cells[-1], state = cells[-1] + char, "plain"
    records += [cells] if state != "line start" else []
    if state == "quoted" or not records or max(map(len, records)) > len(records[0]):
        return None
    return records


def reference_parse_cells(files: dict[str, str]) -> list[tuple]:
    cells = []
    for name, text in files.items():
        header, *records = (
            name.lower().endswith(".csv") and reference_parse_records(text)
        ) or [[]]
        for record_no, record in enumerate(records, 1):
            for column_no, (column_name, cell) in enumerate(
                zip(header, record + [""] * len(header)), 1
            ):
                cells.append(
                    (
                        name,
                        record_no,
                        column_no,
                        column_name,
                        None if cell in NULL_VALUES else cell,
                    )
                )
    return sorted(cells)


def test_sample_exports_match_reference_parser(spark, samples, caplog):
    data_dir = str(samples / "sf0.01")
    files = {
        row["file_name"]: row["file_text"] for row in read_rows(data_dir, "inbox_files")
    }
    assert sorted(scan_exports(spark, data_dir).collect()) == reference_parse_cells(
        files
    )
    for name, text in files.items():
        is_unreadable = name.lower().endswith(".csv") and not reference_parse_records(
            text
        )
        assert (name in caplog.text) == is_unreadable


def test_large_file_is_parsed_on_every_core(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_cores)
    text = "note\n" + f'"{"x" * 1000}\n"\n' * 1100 * num_cores
    data_dir = write_tables(
        tmp_path, inbox_files=[{"file_name": "a.csv", "file_text": text}]
    )
    cells_df = scan_exports(session, data_dir)
    assert cells_df.count() == 1100 * num_cores
    # Each parsing task stages one file, and the export's metadata adds one more.
    assert len(cells_df.inputFiles()) > num_cores
