"""Tests that ingestion cost scales with batch size, not with the drop folder's history."""

import os
from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldcost.cli import main
from fieldcost.sources.file_tasks import SharedFolder
from fieldcost.streaming.batches import for_each_batch
from fieldcost.streaming.drop_folder import DropFolderQueue
from tests.builders import months_read, read_rows
from tests.test_inbox import (
    DROPPED_AT,
    TIMESTAMP_SUFFIX,
    make_export_csv,
    make_inbox_ingest,
)

MONTHLY_EXPORTS = {
    f"export {month}.csv": datetime(2024, month, 15, 12, tzinfo=UTC)
    for month in range(1, 13)
}


def drop(
    folder: Path, arrival_times: dict[str, datetime], text: str = make_export_csv()
) -> None:
    (folder / "inbox").mkdir(exist_ok=True)
    for name, arrived_at in arrival_times.items():
        (folder / "inbox" / name).write_text(text)
        os.utime(folder / "inbox" / name, (arrived_at.timestamp(),) * 2)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("year")


@pytest.fixture(scope="module")
def ingest(spark, folder):
    """Ingest a year of monthly exports, leaving one failed and one ignored file in the inbox."""
    drop(folder, MONTHLY_EXPORTS)
    drop(
        folder,
        {
            "notes.txt": MONTHLY_EXPORTS["export 2.csv"],
            "empty.csv": MONTHLY_EXPORTS["export 2.csv"],
        },
        "",
    )
    ingest = make_inbox_ingest(spark, folder, load_into=str(folder / "loaded"))
    ingest.drain()
    return ingest


def test_late_file_prunes_other_months_and_detects_name_collision(ingest, folder):
    drop(folder, {"export 2.CSV": MONTHLY_EXPORTS["export 2.csv"]})
    with months_read() as months:
        ingest._work_off(ingest._queue())
    assert months == {"journal": {"2024-02"}, "loaded_exports": {"2024-02"}}

    report_names = dict(ingest.journal().select("file_name", "report_name").collect())
    assert report_names["export 2.CSV"] == "export 2_clean_20240215_120000_2.csv"
    row_ids = [row["row_id"] for row in read_rows(folder / "loaded", "visit_rows")]
    assert sorted(row_ids) == list(range(1, 27))


def test_backlog_reports_state_of_each_remaining_file(
    spark, ingest, folder, tmp_path, capsys
):
    assert sorted(
        ingest.backlog().select("file_name", "state", "problem").collect()
    ) == [
        ("empty.csv", "failed", "no header"),
        ("notes.txt", "ignored", "not a CSV file"),
    ]
    drop(
        tmp_path,
        {
            "export 5.csv": MONTHLY_EXPORTS["export 5.csv"],
            "empty.csv": MONTHLY_EXPORTS["export 2.csv"],
        },
    )
    main(["backlog", f"{tmp_path}/inbox", "--state-dir", f"{folder}/state"])
    output = capsys.readouterr().out
    assert (
        "2024-05-15 12:00:00|unretired" in output
        and "2024-02-15 12:00:00|waiting" in output
    )


def test_unreadable_file_is_retried_and_published_with_original_arrival_time(
    spark, tmp_path
):
    def run_ingest() -> list:
        journal_df = make_inbox_ingest(spark, tmp_path).drain()
        return journal_df.select(
            "outcome", "problem", "report_name", "rows_out"
        ).collect()

    def raise_permission_error(_folder, name):
        raise PermissionError(name)

    drop(tmp_path, {"a.csv": DROPPED_AT})
    with patch.object(SharedFolder, "open", raise_permission_error):
        assert run_ingest() == [("failed", "no permission to read", None, None)]
    assert run_ingest() == [("published", None, f"a{TIMESTAMP_SUFFIX}.csv", 2)]
    assert not os.listdir(tmp_path / "inbox")


def test_backlog_is_enqueued_in_batches_of_consecutive_months(spark, tmp_path):
    drop(
        tmp_path,
        MONTHLY_EXPORTS | {"EXPORT 1.csv": MONTHLY_EXPORTS["export 12.csv"]},
        "",
    )
    DropFolderQueue(spark, f"{tmp_path}/inbox", f"{tmp_path}/queue", 4).note_new_files()
    listings = sorted(tmp_path.glob("queue/listings/*/*.parquet"))
    batches = [pq.read_table(listing)["file_name"].to_pylist() for listing in listings]
    months_per_batch = [
        sorted({MONTHLY_EXPORTS[name.lower()].month for name in batch})
        for batch in batches
    ]
    assert len(months_per_batch) == 4
    assert sum(months_per_batch, []) == list(range(1, 13))


def test_new_day_requeues_pending_files_without_reading_old_queue_state(
    spark, tmp_path
):
    queue = DropFolderQueue(spark, f"{tmp_path}/inbox", f"{tmp_path}/queue", 10)

    def poll_queue(day: int) -> list[str]:
        rows = []
        with patch(
            "fieldcost.streaming.drop_folder._today", lambda: date(2025, 1, day)
        ):
            queue.note_new_files()
        for_each_batch(
            queue.stream(),
            lambda batch_df: rows.extend(batch_df.collect()),
            queue.checkpoint(),
        )
        return sorted(row.file_name for row in rows)

    drop(tmp_path, {"a.csv": MONTHLY_EXPORTS["export 1.csv"]})
    assert poll_queue(1) == ["a.csv"]
    drop(tmp_path, {"b.csv": MONTHLY_EXPORTS["export 2.csv"]})
    assert poll_queue(1) == ["b.csv"]
    for file in filter(Path.is_file, (tmp_path / "queue").rglob("*")):
        file.write_text("made unreadable for the test")
    assert poll_queue(2) == ["a.csv", "b.csv"]
