"""Tests that in-place appends write wide batches from existing tasks, with no shuffle or sort."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from fieldcost.plans.streams import stream_visit_reports
from fieldcost.sources.stored import (
    MergeOnReadTable,
    VersionedTable,
    partition_by_label,
)
from tests.builders import (
    assert_same_rows,
    collect_column,
    run_reference_sql,
    make_visit_line,
    worker,
    write_tables,
)

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def session(spark):
    return spark.newSession()


@pytest.fixture
def table(session, tmp_path):
    return VersionedTable(
        session, str(tmp_path), partition_by_label("month"), append_in_place=True
    )


def load(session, num_months: int, tasks: int = 2):
    """Build a batch in which every task has rows for every month. Month 0 becomes null."""
    month_expr = f"string(nullif(id % {num_months}, 0)) AS month"
    return session.range(400, numPartitions=tasks).selectExpr(
        month_expr, "id AS row_id"
    )


def count_files_per_month(table: VersionedTable) -> set[int]:
    return set(
        Counter(Path(file).parent.name for file in table.read().inputFiles()).values()
    )


def get_write_plans(session, table_dir: Path) -> list[str]:
    session.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = session._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(n).physicalPlanDescription() for n in range(executions.size())
    )
    return [plan for plan in plans if f"Arguments: file:{table_dir}/data" in plan]


def test_streaming_reports_and_lines_are_written_without_shuffle(session, tmp_path):
    late_batch = {"batch_id": "late.csv", "received_at": datetime(2025, 8, 1)}
    lines = [
        make_visit_line("Ann", "2/6/2025", "8:00 9:00 11:00 12:00"),
        make_visit_line("Ann", "3/6/2025", "8:00 9:00 11:00 12:00", **late_batch),
        make_visit_line(None, "4/6/2025", "- - - -", job=None, **late_batch),
    ]
    data_dir = write_tables(
        tmp_path / "data", visit_rows=lines, workers=[worker("Ann")]
    )
    totals = stream_visit_reports(session, data_dir, str(tmp_path)).toArrow()
    assert_same_rows(totals, run_reference_sql("stream_visit_reports", data_dir))
    (lines_plan,) = get_write_plans(session, tmp_path / "lines")
    (reports_plan,) = get_write_plans(session, tmp_path / "reports")
    assert "Exchange" not in lines_plan and "Sort" not in lines_plan
    assert "REBALANCE" not in reports_plan
    assert session.conf.get(MAX_WRITERS_KEY, None) is None


@pytest.mark.parametrize("months", [3, 50])
def test_append_keeps_undated_and_duplicate_rows_for_any_partition_count(
    session, table, months
):
    df = load(session, months)
    version = table.append(df.union(df))
    assert len(version.months) == months
    assert collect_column(table.read(), "row_id") == sorted(2 * [*range(400)])
    assert set(collect_column(table.read(["undated"]), "row_id")) == set(
        range(0, 400, months)
    )


def test_empty_batch_adds_no_partitions(session, table):
    assert table.append(load(session, 3).filter("row_id < 0")).months == []
    assert table.read().count() == 0


def test_merging_batches_compacts_files(session, table):
    merge_table = MergeOnReadTable(table, lambda df: df.distinct(), most_loads=1)
    merge_table.merge(load(session, 3, tasks=4))
    assert count_files_per_month(table) == {4}
    merge_table.merge(load(session, 3, tasks=4))
    assert count_files_per_month(table) == {1}
    assert merge_table.read().count() == 400


def test_user_configured_max_writers_is_preserved(session, table):
    session.conf.set(MAX_WRITERS_KEY, 0)
    table.append(load(session, 3))
    assert session.conf.get(MAX_WRITERS_KEY) == "0"
