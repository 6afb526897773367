"""Test that an incremental load reads and writes only the partitions it can affect."""

import random
from datetime import datetime, timedelta

from fieldcost.operators.history import build_visit_updates
from fieldcost.operators.ledgers import timesheet
from fieldcost.plans.inputs import Inputs
from fieldcost.sources.stored import VersionedTable
from fieldcost.streaming import live_tables
from tests.builders import make_dataframe, months_read, make_visit_line, write_tables
from tests.worked import make_june_visit

LATER_ARRIVAL = {"received_at": datetime(2026, 1, 1)}


def make_visit_at(start_time: datetime, engineer="Ann", **cells) -> dict:
    """Build a one-hour visit line in its own export, received the next day."""
    day = f"{start_time:%d/%m/%Y}"
    batch_metadata = {"batch_id": day, "received_at": start_time + timedelta(1)}
    return make_visit_line(
        engineer,
        day,
        f"- {start_time:%H}:00 {start_time:%H}:59",
        **(batch_metadata | cells),
    )


WEEKLY_VISITS = [
    make_visit_at(datetime(2024, 1, 3, 9) + timedelta(weeks=week)) for week in range(52)
]


def get_scanned_months(
    spark, table: live_tables.LiveTable, table_name: str, line: dict
) -> set[str]:
    table.apply(make_dataframe(spark, "visit_rows", WEEKLY_VISITS))
    with months_read() as months_by_table:
        table.apply(make_dataframe(spark, "visit_rows", [{**line, "row_id": 99}]))
    return months_by_table[table_name]


def test_timesheet_scans_only_months_around_late_arriving_line(spark, tmp_path):
    table = live_tables.LiveTimesheet(spark, str(tmp_path))
    late_line = make_visit_at(datetime(2024, 6, 13, 9), **LATER_ARRIVAL)
    assert get_scanned_months(spark, table, "history", late_line) == {
        "2024-05",
        "2024-06",
        "2024-07",
    }
    assert table.read().count() == 53


def test_incremental_timesheet_matches_full_recompute_across_long_gaps(spark, tmp_path):
    rng = random.Random(0)
    sunday_nights = [
        datetime(2024, 1, 7, 23) + timedelta(weeks=4 * n) for n in range(14)
    ]
    start_times = [
        night + timedelta(hours=hours) for night in sunday_nights for hours in (0, 2)
    ]

    def make_random_line(engineer: int, row_id: int) -> dict:
        random_time = f"{rng.choice(start_times):%d/%m/%Y %H:30}"
        overrides = rng.choice(
            [{}, {}, {"job_travel": random_time}, {"time_off_site": random_time}]
        )
        status = rng.choice([None, None, "Cancelled"])
        return make_visit_at(
            rng.choice(start_times),
            str(engineer),
            row_id=row_id,
            status=status,
            **overrides,
            **LATER_ARRIVAL,
        )

    lines = [make_random_line(row_id % 100, row_id) for row_id in range(1700)]
    table = live_tables.LiveTimesheet(spark, str(tmp_path))
    for batch in (lines[:1500], lines[1500:1600], lines[1600:]):
        table.apply(make_dataframe(spark, "visit_rows", batch))
    expected_df = timesheet(
        build_visit_updates(make_dataframe(spark, "visit_rows", lines))
    )
    assert set(table.read().collect()) == set(
        expected_df.select(live_tables.TIMESHEET_COLUMNS).collect()
    )


def test_reports_scan_only_the_months_of_the_export(spark, tmp_path):
    inputs = Inputs(spark, write_tables(tmp_path))
    table = live_tables.LiveVisitReports(
        spark, str(tmp_path), inputs.roster, inputs.rate_changes
    )
    late_line = make_visit_at(datetime(2024, 1, 3, 12), **LATER_ARRIVAL)
    assert get_scanned_months(spark, table, "lines", late_line) == {
        "2024-01",
        "2026-01",
    }


def test_single_job_update_writes_one_job_board_partition(spark, tmp_path):
    board = live_tables.LiveJobBoard(spark, str(tmp_path))
    for job_ids in (range(300), [7]):
        board.apply(
            board.events(
                make_dataframe(
                    spark,
                    "visit_rows",
                    [make_june_visit("Ann", 3, job=str(n)) for n in job_ids],
                )
            )
        )
    loads_per_partition = VersionedTable(spark, f"{tmp_path}/board").folders().values()
    assert sorted(map(len, loads_per_partition)) == [1] * 31 + [2]


def test_small_batches_do_not_rewrite_a_large_job_board(spark, tmp_path, monkeypatch):
    def make_job_updates(num_jobs: int, batch_id: int):
        return spark.range(num_jobs, numPartitions=1).selectExpr(
            "string(id) job_number", f"{batch_id} n"
        )

    monkeypatch.setattr(live_tables, "_BOARD_PARTITIONS", 4)
    board = live_tables.LiveJobBoard(spark, str(tmp_path))
    versioned_table = VersionedTable(spark, f"{tmp_path}/board")
    board.apply(make_job_updates(100_000, 0))
    initial_folders = versioned_table.folders()
    for batch_id in range(1, 21):
        board.apply(make_job_updates(200, batch_id))
    assert {
        partition: loads[:1] for partition, loads in versioned_table.folders().items()
    } == initial_folders
    assert max(map(len, versioned_table.folders().values())) == 6
    assert dict(board.read().groupBy("n").count().collect()) == {0: 99_800, 20: 200}
