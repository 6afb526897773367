"""Tests that file write and move tasks are safe to retry, for example after executor loss."""

import pyarrow as pa
import pytest

from fieldcost.sources.file_tasks import (
    archive_files,
    describe_files,
    list_file_names,
    write_files,
)


def read_text_files(directory) -> dict[str, str]:
    return {
        file.name: file.read_text() for file in directory.iterdir() if file.is_file()
    }


def test_interrupted_write_leaves_no_partial_file_and_retry_is_idempotent(tmp_path):
    def generate_batches(fail: bool):
        yield pa.record_batch({"file_name": ["a", "a", "b"], "text": ["1", "2", "3"]})
        if fail:
            raise ConnectionError
        yield pa.record_batch({"file_name": ["b"], "text": ["4"]})

    output_dirs = [tmp_path / "first", tmp_path / "second"]
    locations = [str(directory) for directory in output_dirs]
    with pytest.raises(ConnectionError):
        list(write_files(generate_batches(fail=True), locations))
    assert [read_text_files(directory) for directory in output_dirs] == [
        {"a": "12"}
    ] * 2

    list(write_files(generate_batches(fail=False), locations))
    assert [read_text_files(directory) for directory in output_dirs] == [
        {"a": "12", "b": "34"}
    ] * 2


def test_archive_retry_skips_newer_file_with_same_name(tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("old")
    [file_metadata] = describe_files(
        list_file_names(iter(()), str(tmp_path)), str(tmp_path)
    )
    for _ in range(2):
        batches = [file_metadata.append_column("shelf", pa.array(["june"] * 2))]
        [failures] = archive_files(batches, str(tmp_path), str(tmp_path / "archive"))
        assert failures.num_rows == 0
        assert read_text_files(tmp_path / "archive/june") == {
            "a.csv": "old",
            "b.csv": "old",
        }
        (tmp_path / "a.csv").write_text("corrected")
