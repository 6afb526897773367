"""Test that task count scales with row count, even when the session has few shuffle partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from fieldcost.plans.inputs import Inputs
from fieldcost.plans.streams import stream_visit_reports
from fieldcost.scale.groups import with_running_values
from fieldcost.scale.ordered import row_position
from fieldcost.scale.skew import (
    HOT_GROUP_ROWS_CONF,
    SMALL_INPUT_BYTES_CONF,
    ROWS_PER_TASK_CONF,
)
from fieldcost.settings import DEFAULT_POLICY
from tests.builders import (
    assert_same_rows,
    run_reference_sql,
    make_visit_line,
    worker,
    write_tables,
)

ROWS, ROWS_PER_TASK = 3000, 50


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set(SMALL_INPUT_BYTES_CONF, 0)
    session.conf.set(HOT_GROUP_ROWS_CONF, ROWS_PER_TASK)
    session.conf.set(ROWS_PER_TASK_CONF, ROWS_PER_TASK)
    return session


@pytest.fixture
def many_exports(tmp_path) -> str:
    """Write synthetic exports of five visits each and return the data directory."""
    visits = [
        make_visit_line(
            "Ann",
            f"{n % 5 + 1}/6/2025",
            "8:00 9:00 11:00 12:00",
            batch_id=f"{n // 5}.csv",
        )
        for n in range(ROWS)
    ]
    return write_tables(tmp_path, visit_rows=visits, workers=[worker("Ann")])


def count_rows_per_partition(df) -> list[int]:
    """Return per-partition row counts, hashing every column so no step is optimized away."""
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    return [count for _, count, _ in partition_stats_df.collect()]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_export_costing_is_distributed_across_partitions(
    session, many_exports, broadcast_limit
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    counts = count_rows_per_partition(
        Inputs(session, many_exports).export_costing(DEFAULT_POLICY).shares()
    )
    assert sum(counts) == ROWS
    assert max(counts) <= 3 * ROWS_PER_TASK


def test_exports_shuffle_once_and_avoid_sort_merge_join_with_large_roster(
    session, many_exports, capsys
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "3k")
    inputs = Inputs(session, many_exports)
    inputs.export_costing(DEFAULT_POLICY).visits(inputs.rate_changes).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(batch_id") == 1
    assert "SortMergeJoin" not in plan


def test_streamed_reports_match_reference_with_many_partitions(session, many_exports):
    totals = stream_visit_reports(session, many_exports).toArrow()
    assert_same_rows(totals, run_reference_sql("stream_visit_reports", many_exports))


@pytest.mark.parametrize("groups", [1, 12, 2400])
def test_partition_size_is_bounded_regardless_of_key_cardinality(session, groups):
    df = session.range(4 * ROWS).selectExpr("id AS row_id", f"id % {groups} AS key")
    numbered_df = with_running_values(df, ["key"], ["row_id"], number=row_position())
    counts = count_rows_per_partition(
        numbered_df.filter(f"number = row_id div {groups} + 1")
    )
    assert sum(counts) == 4 * ROWS
    assert max(counts) <= 10 * ROWS_PER_TASK
