"""End-to-end tests for ingesting synthetic CSV exports from the inbox and publishing reports."""

import csv
import io
import os
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from fieldcost.plans import inbox as jobs
from fieldcost.plans.inputs import Inputs
from fieldcost.sources.csv_exports import NULL_VALUES
from fieldcost.sources.schemas import VISIT_HEADERS
from fieldcost.streaming.inbox import InboxIngest
from tests.builders import (
    assert_same_rows,
    read_rows,
    run_reference_sql,
    worker,
    write_tables,
)

DROPPED_AT = datetime(2025, 6, 30, 17, 4, 5, tzinfo=UTC)
TIMESTAMP_SUFFIX = "_clean_20250630_180405"
BASE_LINE = {
    **dict.fromkeys(VISIT_HEADERS.values(), ""),
    "Job Number": "Q01",
    "Job Type": "Quoted",
    "Engineer": "Ann",
    "Job Travel": "03/06/2025 08:00",
    "Time on Site": "03/06/2025 09:00",
    "Time off Site": "03/06/2025 10:00",
    "Home Time": "03/06/2025 11:00",
    "Material Cost": "10.002",
    "Material Sell": "20.0025",
    "Total Sell": "1000",
    "Job Ref 1": "77",
}


def make_export_csv(omit_columns=(), lines=2, **overrides) -> str:
    """Return the CSV text of a visit export with `lines` identical rows."""
    row = {
        **BASE_LINE,
        **{VISIT_HEADERS.get(name, name): value for name, value in overrides.items()},
    }
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer,
        [name for name in row if name not in omit_columns],
        extrasaction="ignore",
    )
    writer.writeheader()
    writer.writerows([row] * lines)
    return buffer.getvalue()


FILES = {
    "full.csv": make_export_csv(Van='"A",\nB', Bonus="stale", **{" Engineer": "NA"}),
    "no lines.csv": make_export_csv(lines=0),
    "twin.csv": make_export_csv(),
    "twin.CSV": make_export_csv(),
    "long" * 62 + ".csv": make_export_csv(),
    "cancelled.csv": make_export_csv(status="Cancelled"),
    "no status.csv": make_export_csv(["Status"], status="Cancelled"),
    "no job.csv": make_export_csv(["Job Number"]),
    "no total.csv": make_export_csv(["Total Sell"], job_type="PPM"),
    "no agreed price.csv": make_export_csv(
        ["Job Ref 1", "Job Number"], job_type="PPM", total_sell="0"
    ),
    "no home.CSV": make_export_csv(["Home Time", "Time on Site"]),
    "no sell.csv": make_export_csv(["Material Sell"]),
    "no engineer.csv": make_export_csv(["Engineer", "Time off Site"]),
    "no arrival.csv": make_export_csv(["Time on Site"]),
    "Parts REQUIRED.csv": "Bin, Sell ,Quantity,Sell,JobID\nx,,7,9,007\n",
    "required, one column.csv": "Site\nNA\n",
    "empty.csv": "",
    "notes.txt": "hello",
    "retired": "a stray file",
}
UNPUBLISHED_STATUSES = {
    "no engineer.csv": "failed",
    "no arrival.csv": "failed",
    "empty.csv": "failed",
    "long" * 62 + ".csv": "failed",
    "notes.txt": "ignored",
    "retired": "ignored",
}


def drop(folder: Path, files: dict[str, str]) -> None:
    (folder / "inbox").mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / "inbox" / name).write_bytes(text.encode())
        os.utime(folder / "inbox" / name, (DROPPED_AT.timestamp(),) * 2)


def make_inbox_ingest(spark, folder: Path, **options) -> InboxIngest:
    inputs = Inputs(spark, write_tables(folder / "tables", workers=[worker("Ann")]))
    paths = [str(folder / name) for name in ("inbox", "first", "second", "state")]
    return InboxIngest(
        spark,
        *paths,
        inputs.roster,
        inputs.rate_changes,
        time_zone="Europe/London",
        **options,
    )


def read_report(
    folder: Path, stem: str, part_number: int = 1
) -> tuple[list[str], list[dict]]:
    path = (
        folder
        / "first"
        / f"{stem}{TIMESTAMP_SUFFIX}.csv"
        / f"part-{part_number:06d}.csv"
    )
    with path.open(newline="", encoding="utf-8") as csv_file:
        reader = csv.DictReader(csv_file)
        return reader.fieldnames, list(reader)


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    files = filter(Path.is_file, folder.rglob("*"))
    return {str(file.relative_to(folder)): file.read_bytes() for file in files}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("drop")


@pytest.fixture(scope="module")
def journal(spark, folder):
    drop(folder, FILES)
    ingest = make_inbox_ingest(
        spark, folder, part_lines=3, load_into=str(folder / "loaded")
    )
    return {row.file_name: row for row in ingest.drain().collect()}


def test_journal_records_outcome_for_every_file(journal):
    assert {name: row.outcome for name, row in journal.items()} == dict.fromkeys(
        FILES, "published"
    ) | UNPUBLISHED_STATUSES
    assert journal["no engineer.csv"].problem == "lacks Engineer,Time off Site"
    assert "longer than 255 bytes" in journal["long" * 62 + ".csv"].problem
    assert journal["no home.CSV"].report_name == f"no home{TIMESTAMP_SUFFIX}.csv"


def test_journal_records_input_output_and_mirror_row_counts(journal):
    counts = {
        name: (row.rows_in, row.rows_out, row.mirror_rows)
        for name, row in journal.items()
    }
    assert counts == {
        **dict.fromkeys(FILES, (2, 2, 2)),
        **dict.fromkeys(UNPUBLISHED_STATUSES, (None, None, None)),
        "no lines.csv": (0, 0, 0),
        "cancelled.csv": (2, 0, 0),
        "Parts REQUIRED.csv": (1, 7, 7),
        "required, one column.csv": (1, 1, 1),
    }


def test_mirror_is_identical_and_only_published_files_are_archived(journal, folder):
    assert read_folder_contents(folder / "first") == read_folder_contents(
        folder / "second"
    )
    assert read_folder_contents(folder / "inbox").keys() == UNPUBLISHED_STATUSES.keys()
    assert {
        file.name for file in folder.glob("inbox-retired/*/*")
    } == FILES.keys() - UNPUBLISHED_STATUSES


def test_exports_with_shifts_are_also_loaded_into_raw_tables(journal, folder):
    rows = read_rows(folder / "loaded", "visit_rows") + read_rows(
        folder / "loaded", "part_lines"
    )
    excluded_files = {
        *UNPUBLISHED_STATUSES,
        "no home.CSV",
        "no sell.csv",
        "no lines.csv",
    }
    expected = {name: journal[name].rows_in for name in FILES.keys() - excluded_files}
    assert Counter(row["batch_id"].split("@")[0] for row in rows) == expected


def test_colliding_report_names_get_numeric_suffix(journal):
    assert journal["twin.CSV"].report_name == f"twin{TIMESTAMP_SUFFIX}.csv"
    assert journal["twin.csv"].report_name == f"twin{TIMESTAMP_SUFFIX}_2.csv"


def test_report_without_shifts_leaves_standard_measures_empty(journal, folder):
    header, [_, last_row] = read_report(folder, "no home")
    assert {"Home Time", "Bonus", "Pay Month", "Row Cost"}.isdisjoint(header)
    assert (last_row["Total Pay"], last_row["Real Date"], last_row["Role"]) == (
        "",
        "",
        "Engineer",
    )


@pytest.mark.parametrize(
    ("stem", "expected"),
    [
        ("no status", {"Status": None, "Total Sell": "490.0"}),
        (
            "no job",
            {
                "Labour": "979.9975",
                "Labour Profit": "1276.96",
                "Total Profit": "1296.96",
            },
        ),
        ("no total", {"Total Sell": None, "Labour": "", "Material Sell": "20.0025"}),
        ("no agreed price", {"Total Sell": "0.0"}),
        ("no home", {"Total Sell": "979.9975", "Labour": "959.995"}),
        ("no sell", {"Total Sell": "1000.0", "Labour": ""}),
    ],
)
def test_steps_are_skipped_when_input_columns_are_missing(
    journal, folder, stem, expected
):
    _, [_, last_row] = read_report(folder, stem)
    assert {name: last_row.get(name) for name in expected} == expected


def test_every_part_file_has_header(journal, folder):
    parts = [
        read_report(folder, "Parts REQUIRED", part_number) for part_number in (1, 2, 3)
    ]
    expected_row = {"JobID": "007", "Part Sell": "0.0"}
    assert parts == [
        (["JobID", "Part Sell"], [expected_row] * count) for count in (3, 3, 1)
    ]


def test_restart_does_not_republish_reports(spark, journal, folder):
    mtimes_before = {file: file.stat().st_mtime_ns for file in folder.glob("first/*/*")}
    drop(folder, {"full.csv": FILES["full.csv"]})
    assert make_inbox_ingest(spark, folder, files_per_batch=2).drain().count() == len(
        FILES
    )
    assert {
        file: file.stat().st_mtime_ns for file in folder.glob("first/*/*")
    } == mtimes_before
    assert read_folder_contents(folder / "inbox").keys() == UNPUBLISHED_STATUSES.keys()


def test_write_failure_keeps_inputs_and_archive_failure_only_warns(
    spark, tmp_path, caplog
):
    drop(tmp_path, {"a.csv": make_export_csv(), "b.csv": ""})
    for blocked_dir in ("second", "archive"):
        (tmp_path / blocked_dir).write_text("a file where a folder should be")
    with pytest.raises(Exception, match="second"):
        make_inbox_ingest(spark, tmp_path).drain()
    assert read_folder_contents(tmp_path / "inbox").keys() == {"a.csv", "b.csv"}

    (tmp_path / "second").unlink()
    journal_df = make_inbox_ingest(
        spark, tmp_path, archive=str(tmp_path / "archive")
    ).drain()
    assert sorted(journal_df.select("file_name", "mirror_rows").collect()) == [
        ("a.csv", 2),
        ("b.csv", None),
    ]
    assert os.listdir(tmp_path / "first") == [f"a{TIMESTAMP_SUFFIX}.csv"]
    assert "could not be retired: a.csv" in caplog.text


def test_publishes_only_latest_version_of_file_replaced_during_downtime(
    spark, tmp_path
):
    drop(
        tmp_path,
        {"a.csv": make_export_csv(lines=1), "withdrawn.csv": make_export_csv()},
    )
    with patch(
        "fieldcost.streaming.inbox.scan_csv_files", side_effect=OSError("stopped")
    ):
        with pytest.raises(Exception, match="stopped"):
            make_inbox_ingest(spark, tmp_path).drain()

    (tmp_path / "inbox" / "withdrawn.csv").unlink()
    drop(tmp_path, {"a.csv": make_export_csv(lines=3)})
    journal_df = (
        make_inbox_ingest(spark, tmp_path).drain().select("report_name", "rows_out")
    )
    assert journal_df.collect() == [(f"a{TIMESTAMP_SUFFIX}.csv", 3)]


def test_watch_detects_new_files_and_enqueues_each_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fieldcost.streaming.drop_folder._today", DROPPED_AT.date)
    pending_batches = [{"c.txt": ""}, {}]

    def fake_sleep(_seconds):
        if not pending_batches:
            raise InterruptedError
        drop(tmp_path, pending_batches.pop())

    drop(tmp_path, {"a.txt": "", "b.txt": ""})
    ingest = make_inbox_ingest(spark, tmp_path, files_per_batch=1)
    with patch("fieldcost.streaming.inbox.time", sleep=fake_sleep), pytest.raises(
        InterruptedError
    ):
        ingest.watch()
    queued_df = spark.read.parquet(str(tmp_path / "state/queue/listings"))
    for df in (queued_df, ingest.journal()):
        assert sorted(row.file_name for row in df.collect()) == [
            "a.txt",
            "b.txt",
            "c.txt",
        ]


def test_rejects_inbox_as_report_destination(spark, tmp_path):
    with pytest.raises(ValueError, match="taken for new exports"):
        replace(make_inbox_ingest(spark, tmp_path), mirror=f"file:{tmp_path}/inbox/")


def test_empty_inbox_is_noop_and_corrected_file_is_reprocessed(spark, tmp_path):
    drop(tmp_path, {})
    ingest = make_inbox_ingest(spark, tmp_path)
    assert ingest.drain().collect() == []
    drop(tmp_path, {"a.csv": make_export_csv(["Engineer"])})
    assert [row.outcome for row in ingest.drain().collect()] == ["failed"]
    assert not (tmp_path / "first").exists()
    drop(tmp_path, {"a.csv": make_export_csv()})
    assert sorted(row.outcome for row in ingest.drain().collect()) == [
        "failed",
        "published",
    ]


def test_schema_check_reports_missing_headers(spark, tmp_path):
    files = [{"file_name": name, "file_text": text} for name, text in FILES.items()]
    results = jobs.check_export_schemas(
        spark, write_tables(tmp_path, inbox_files=files)
    ).collect()
    assert set(results) >= {
        ("full.csv", "visits", "accepted", "", 2),
        ("no lines.csv", "visits", "accepted", "", 0),
        ("no home.CSV", "visits", "no_shifts", "Home Time,Time on Site", 2),
        ("no engineer.csv", "visits", "rejected", "Engineer,Time off Site", 2),
        ("no arrival.csv", "visits", "rejected", "Time on Site", 2),
        ("Parts REQUIRED.csv", "parts", "accepted", "", 1),
        ("empty.csv", "visits", "unreadable", None, None),
        ("notes.txt", "visits", "ignored", None, None),
    }


@pytest.mark.parametrize(
    ("job", "stated", "table", "headers", "suffix"),
    [
        (
            jobs.partial_schema_report,
            "visit_report",
            "visit_rows",
            VISIT_HEADERS,
            ".csv",
        ),
    ],
)
def test_report_from_files_equals_report_from_tables(
    spark, odd_dir, tmp_path, job, stated, table, headers, suffix
):
    table_rows = []
    records_by_file = {}
    record_numbers = {}
    for row in read_rows(odd_dir, table):
        name = row["batch_id"] + suffix
        cells = {
            key: None if row[key] in NULL_VALUES else row[key]
            for key in reversed(headers)
        }
        records_by_file.setdefault(name, [list(reversed(headers.values()))]).append(
            list(cells.values())
        )
        table_rows.append(
            {**cells, "batch_id": name, "received_at": datetime(2025, 12, 29)}
        )
        record_numbers[len(table_rows)] = len(records_by_file[name]) - 1
    files = []
    for name, records in records_by_file.items():
        csv.writer(buffer := io.StringIO()).writerows(records)
        files.append(
            {
                "file_name": name,
                "file_text": buffer.getvalue(),
                "modified_at": datetime(2025, 12, 29),
            }
        )
    reference_tables = {
        name: read_rows(odd_dir, name) for name in ("workers", "rate_changes")
    }
    data_dir = write_tables(
        tmp_path, inbox_files=files, **reference_tables, **{table: table_rows}
    )

    actual, expected = job(spark, data_dir).toArrow(), run_reference_sql(
        stated, data_dir
    )
    expected_record_numbers = [
        record_numbers[row_id] for row_id in expected["row_id"].to_pylist()
    ]
    expected = expected.append_column(
        "record_no", [expected_record_numbers]
    ).rename_columns({"batch_id": "file_name"})
    assert_same_rows(actual, expected.select(actual.column_names))
