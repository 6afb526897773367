"""Tests that the number of tasks used to sort report lines scales with the row count."""

import pytest
from pyspark.sql.functions import spark_partition_id
from fieldcost.plans.inbox import report_layout
from fieldcost.scale.skew import SMALL_INPUT_BYTES_CONF, ROWS_PER_TASK_CONF
from tests.builders import write_tables

ROWS_PER_TASK = 10


def session_and_reports(spark):
    """Return a session with a low rows-per-task target and a report count too large for one task per core."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set(SMALL_INPUT_BYTES_CONF, 0)
    session.conf.set(ROWS_PER_TASK_CONF, ROWS_PER_TASK)
    return session, 4 * ROWS_PER_TASK * spark.sparkContext.defaultParallelism


def max_rows_per_partition(df) -> int:
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def test_report_layout_distributes_many_files_across_partitions(spark, tmp_path):
    session, num_reports = session_and_reports(spark)
    files = [
        {"file_name": f"required{n}.csv", "file_text": "Quantity\n1\n1\n"}
        for n in range(num_reports)
    ]
    lines_df = report_layout(session, write_tables(tmp_path, inbox_files=files)).filter(
        "line_no > 0"
    )
    assert lines_df.count() == 2 * num_reports
    assert max_rows_per_partition(lines_df) <= 4 * ROWS_PER_TASK
