"""Tests that the job board avoids small files, regardless of the number of state partitions."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from fieldcost.plans.streams import stream_job_status
from fieldcost.streaming import batches
from tests.builders import make_arrow_table, make_visit_line, write_tables

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def make_export_line(job_number, day=2, **overrides) -> dict:
    """Build a synthetic visit export row."""
    return (
        make_visit_line(
            "Ann",
            "1/6/2025",
            "8:00 9:00",
            job_number,
            received_at=datetime(2025, 6, day),
        )
        | overrides
    )


def test_small_batch_writes_one_file_per_partition(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", visit_rows=[make_export_line(f"J{n}") for n in range(1000)]
    )
    assert stream_job_status(spark, data_dir, str(tmp_path / "out")).count() == 1000
    files = list((tmp_path / "out" / "board").rglob("*.parquet"))
    assert len(files) == len({file.parent for file in files}) > 1


def test_handles_malformed_and_duplicate_rows_across_restarts(spark, tmp_path):
    source_dir = tmp_path / "visit_rows.parquet"
    source_dir.mkdir()
    duplicate = make_export_line("J1", row_id=7, status="Booked")
    input_batches = [
        [
            make_export_line(None),
            make_export_line(" "),
            duplicate,
            duplicate,
            make_export_line("J2", row_id=8, status="Done"),
        ],
        [
            make_export_line(
                " J1", 3, row_id=9, status=" ", engineer=None, time_on_site=None
            )
        ],
        [],
    ]
    for batch_index, rows in enumerate(input_batches):
        pq.write_table(
            make_arrow_table("visit_rows", rows), source_dir / f"{batch_index}.parquet"
        )
        board_df = stream_job_status(spark, str(tmp_path), str(tmp_path / "out"))
    actual_df = board_df.select(
        "job_number", "row_id", "status", "engineer", "total_lines"
    )
    assert sorted(actual_df.collect()) == [
        ("J1", 9, None, None, 3),
        ("J2", 8, "Done", "Ann", 1),
    ]


def test_aqe_setting_is_restored_after_failed_write(spark):
    session = spark.newSession()
    session.conf.set(AQE_ENABLED_KEY, False)
    with pytest.raises(OSError), batches.planned_adaptively(session.range(1)):
        raise OSError
    assert session.conf.get(AQE_ENABLED_KEY) == "false"
