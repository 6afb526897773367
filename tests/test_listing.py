"""Tests that directory listings are complete and paginated."""

import os
from pathlib import Path
from unittest.mock import patch

import pytest

from fieldcost.sources import file_tasks

FILE_NAMES = [
    "_hidden",
    ".dot",
    'a "b" & [c], é%20.csv',
    "line\nbreak",
    *map(str, range(19)),
]


@pytest.fixture
def folder(tmp_path: Path) -> Path:
    for name in FILE_NAMES:
        (tmp_path / name).write_text(name[1:])
    (tmp_path / "subfolder").mkdir()
    return tmp_path


def make_remote_uri(spark, folder: Path) -> str:
    """Return a viewfs URI for the folder that only Spark's Hadoop file systems can open."""
    mount_table = folder.name.replace("_", "-")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./inbox", folder.as_uri())
    return f"viewfs://{mount_table}/inbox"


def test_mounted_folder_listing_is_batched_and_handles_unusual_file_names(folder):
    (folder / os.fsdecode(b"not \xff unicode")).touch()
    with patch.object(file_tasks, "_RECORDS_PER_BATCH", 10):
        assert list(map(len, file_tasks.list_file_names(iter(()), str(folder)))) == [
            10,
            10,
            4,
        ]
