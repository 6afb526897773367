"""Tests for arrears, top-up hours and uninvoiced work against hand-calculated values."""

from datetime import date

import pytest

from fieldcost.plans.jobs import uninvoiced_work
from fieldcost.plans.payroll import guaranteed_hours_cost, home_time_arrears
from tests.builders import make_visit_line, worker, write_tables

TUESDAY, SATURDAY = "03/06/2025", "07/06/2025"


@pytest.fixture(scope="module")
def shifts_dir(tmp_path_factory) -> str:
    short_day = "08:00 09:00 10:00 11:00"
    no_home_time = "07:30 08:00 17:30 -"
    return write_tables(
        tmp_path_factory.mktemp("shifts"),
        workers=[
            *map(worker, ("Ann", "Bob", "Cat")),
            worker("Dev", is_on_site_pay=True),
            worker("Eve", is_management=True),
        ],
        visit_rows=[
            *[
                make_visit_line(name, TUESDAY, short_day)
                for name in ("Ann", "Dev", "Eve")
            ],
            make_visit_line("Ann", SATURDAY, short_day),
            make_visit_line("Bob", TUESDAY, no_home_time),
            make_visit_line("Cat", SATURDAY, no_home_time),
            make_visit_line("Eve", "04/06/2025", no_home_time),
        ],
    )


def test_arrears_are_due_only_for_waged_weekday_shifts(spark, shifts_dir):
    arrears_df = home_time_arrears(spark, shifts_dir).select(
        "engineer", "owed_pay", "employer_cost"
    )
    assert arrears_df.collect() == [("Bob", 9 * 20 + 1.5 * 20, 246.31)]


def test_short_shifts_are_topped_up_to_guaranteed_hours(spark, shifts_dir):
    assert sorted(guaranteed_hours_cost(spark, shifts_dir).collect()) == [
        ("Ann", "2025-06", "weekday", 1, 9 - 3, 6 * 20),
        ("Ann", "2025-06", "weekend", 1, 5 - 1, 4 * 35),
        ("Dev", "2025-06", "on_site", 1, 7 - 1, 6 * 20),
    ]


def test_completed_jobs_are_bucketed_by_age_and_counted_once(spark, tmp_path):
    def make_line(
        job,
        day,
        status="Completed",
        total_sell="100",
        clock="- 09:00 10:00",
        **overrides
    ):
        return make_visit_line(
            "Ann", day, clock, job, status=status, total_sell=total_sell, **overrides
        )

    lines = [
        make_line("29 days", "01/05/2025"),
        make_line("29 days", "01/06/2025", " completed "),
        make_line(
            "30 days", "31/05/2025", total_sell="0", job_type="PPM", job_ref_1="55.505"
        ),
        make_line("a year", "30/06/2024"),
        make_line("never left", TUESDAY, clock="- 09:00 -"),
        make_line("partly billed", TUESDAY, "Invoiced"),
        make_line("partly billed", SATURDAY),
        make_line("free", TUESDAY, job_type="Recall"),
    ]
    aging_df = uninvoiced_work(spark, write_tables(tmp_path, visit_rows=lines)).drop(
        "customer_name"
    )
    assert set(aging_df.collect()) == {
        (0, 1, 100, date(2025, 6, 1)),
        (30, 1, 55.5, date(2025, 5, 31)),
        (90, 1, 100, date(2024, 6, 30)),
        (None, 1, 100, None),
    }
