"""Test that in-progress uploads and re-uploads under the same file name cause no data loss."""

import os
from unittest.mock import patch

import pyarrow as pa
import pytest

from fieldcost.sources.csv_exports import scan_csv_files
from fieldcost.sources.file_tasks import archive_files, describe_files
from fieldcost.streaming.drop_folder import DropFolderQueue
from tests.builders import read_rows
from tests.test_inbox import (
    TIMESTAMP_SUFFIX,
    read_folder_contents,
    drop,
    make_export_csv,
    make_inbox_ingest,
)


def test_archive_keeps_all_exports_with_same_name_and_timestamp(tmp_path):
    inbox = str(tmp_path / "inbox")
    archive = tmp_path / "archive"
    for text in ("first", "the second", "and the third"):
        drop(tmp_path, {"a.csv": text})
        [file_metadata] = describe_files(
            [pa.record_batch({"file_name": ["a.csv"]})], inbox
        )
        archive_batch = file_metadata.append_column("shelf", pa.array(["noon"]))
        for _attempt in range(2):
            [failed_files] = archive_files([archive_batch], inbox, str(archive))
            assert not len(failed_files)
    assert read_folder_contents(archive) == {
        "noon/a.csv": b"first",
        "noon_2/a.csv": b"the second",
        "noon_3/a.csv": b"and the third",
    }


def test_modified_export_is_requeued_but_modified_log_is_not(spark, tmp_path):
    queue = DropFolderQueue(spark, f"{tmp_path}/inbox", f"{tmp_path}/queue", 10)

    def upload_and_enqueue(name: str, text: str) -> bool:
        drop(tmp_path, {name: text})
        return queue.note_new_files()

    assert upload_and_enqueue("transfers.log", "one") and not upload_and_enqueue(
        "transfers.log", "one, two"
    )
    assert upload_and_enqueue("a.CSV", "one") and upload_and_enqueue(
        "a.CSV", "one, two"
    )


def test_in_progress_upload_is_published_once_when_complete(spark, tmp_path):
    pending_uploads = [make_export_csv(lines=5), make_export_csv(lines=3)]

    def upload_during_sleep(seconds: float) -> None:
        assert seconds == 30
        if pending_uploads:
            drop(tmp_path, {"a.csv": pending_uploads.pop()})

    drop(tmp_path, {"a.csv": make_export_csv(lines=1)})
    with patch("fieldcost.streaming.inbox.time", sleep=upload_during_sleep):
        journal_df = make_inbox_ingest(spark, tmp_path, settle_seconds=30).drain()
    assert journal_df.select("report_name", "rows_out").collect() == [
        (f"a{TIMESTAMP_SUFFIX}.csv", 5)
    ]
    assert os.listdir(tmp_path / "first") == [f"a{TIMESTAMP_SUFFIX}.csv"]
    assert [*read_folder_contents(tmp_path / "inbox-retired").values()] == [
        make_export_csv(lines=5).encode()
    ]


def test_export_modified_during_read_is_published_and_loaded_once(spark, tmp_path):
    pending_uploads = [make_export_csv(lines=4)]

    def scan_during_upload(*args):
        if pending_uploads:
            drop(tmp_path, {"a.csv": pending_uploads.pop()})
        return scan_csv_files(*args)

    drop(tmp_path, {"a.csv": make_export_csv(lines=1)})
    with patch("fieldcost.streaming.inbox.scan_csv_files", scan_during_upload):
        journal_df = make_inbox_ingest(
            spark, tmp_path, load_into=f"{tmp_path}/loaded"
        ).drain()
    assert journal_df.select("report_name", "rows_out").collect() == [
        (f"a{TIMESTAMP_SUFFIX}.csv", 4)
    ]
    assert len(read_rows(tmp_path / "loaded", "visit_rows")) == 4


def test_rejects_negative_settle_seconds(spark, tmp_path):
    with pytest.raises(ValueError, match="settle"):
        make_inbox_ingest(spark, tmp_path, settle_seconds=-1)
