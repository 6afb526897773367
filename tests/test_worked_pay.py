"""Test the payroll and working-time jobs against hand-calculated results."""

from collections import Counter
from datetime import date, datetime

import pytest

from tests.builders import make_visit_line, worker
from tests.worked import (
    SHORT_DAY,
    make_june_visit,
    make_case,
    june_datetime,
    make_batch_metadata,
)

# Pays nine basic hours, two overtime hours and a one-hour drive home: 180 + 60 + 20.
LONG_DAY = "7:00 8:00 18:00 19:00"
RECEIVED_BEFORE_CUTOFF = {"received_at": datetime(2026, 1, 4, 23, 59, 59)}
RECEIVED_AT_CUTOFF = {"received_at": datetime(2026, 1, 5)}

CASES = [
    make_case(
        "monthly_payroll",
        "engineer pay_month shifts overtime_hours overtime_wage total_pay gross_pay employer_cost",
        ("Ann", "2025-06", 2, 2, 80, 440, 520, 515.48),
        ("Ann", "2025-07", 1, 0, 0, 180, 160, 212),
        (None, None, 1, 0, 0, 0, -20, 0),
        visit_rows=[
            make_june_visit("Ann", 3, LONG_DAY, job="J2", total_sell="2000"),
            *[
                make_june_visit("Ann", 23),
                make_june_visit("Ann", 24),
                make_june_visit(None, 3, ""),
            ],
        ],
    ),
    make_case(
        "payroll_restatements",
        "engineer pay_month paid_shifts final_shifts paid_gross final_gross adjustment",
        ("Ann", "2025-12", 1, 2, 160, 320, 160),
        ("Bob", "2025-12", 1, 0, 160, 0, -160),
        visit_rows=[
            *[
                make_visit_line(name, "2/12/2025", SHORT_DAY, **RECEIVED_BEFORE_CUTOFF)
                for name in ("Ann", "Bob", "Cy")
            ],
            make_visit_line("Ann", "29/12/2025", SHORT_DAY, **RECEIVED_AT_CUTOFF),
            make_visit_line(
                "Bob", "2/12/2025", SHORT_DAY, status="Cancelled", **RECEIVED_AT_CUTOFF
            ),
            make_visit_line("Cy", "30/12/2025", SHORT_DAY, **RECEIVED_AT_CUTOFF),
        ],
    ),
    make_case(
        "unpaid_shifts",
        "shift_id reason",
        *[
            (1, "no_engineer"),
            (2, "no_rate"),
            (3, "home_before_start"),
            (4, "no_home_time"),
        ],
        workers=[worker("Ann"), worker("Bob"), worker("Cy", is_management=True)],
        visit_rows=[
            make_june_visit(None, 3),
            make_june_visit("Zoe", 3, "8:00 9:00 10:00"),
            make_june_visit("Ann", 3, "8:00 9:00 10:00 8:00"),
            make_june_visit("Ann", 4, "8:00 9:00 10:00"),
            make_june_visit("Bob", 4, "8:00 9:00 9:00"),
            make_june_visit("Cy", 3),
        ],
    ),
    make_case(
        "pay_rise_cost",
        "engineer changed_shifts actual_pay base_pay extra_pay extra_employer_cost",
        ("Ann", 1, 450, 360, 90, 106.01),
        ("Bob", 1, 270, 360, -90, -106),
        visit_rows=[
            make_june_visit(name, day)
            for name in ("Ann", "Bob", "Cy")
            for day in (3, 4)
        ],
        rate_changes=[
            {
                "worker": name,
                "effective_on": date(2025, 6, 4),
                "weekday_rate": rate,
                "weekend_rate": 9,
            }
            for name, rate in {"Ann": 30, "Bob": 10, "Cy": 20}.items()
        ],
    ),
    make_case(
        "policy_change_cost",
        "pay_now pay_proposed profit_now profit_proposed bonus_now bonus_proposed bonus_changes",
        # Per-shift profit: 285.49 and -671.14 under the current policy; 243.29 and -741.50 as proposed.
        (435, 480, -385.65, -498.21, 0, -20, 1),
        visit_rows=[
            make_june_visit("Ann", 3, LONG_DAY, total_sell="1060"),
            make_june_visit("Bob", 7, job="J2"),
        ],
    ),
    make_case(
        "engineer_league_table",
        "pay_month engineer total_profit profit_rank previous_rank",
        ("2025-04", "Bob", -683.03, 1, None),
        ("2025-06", "Ann", 316.97, 1, None),
        ("2025-06", "Bob", 316.97, 1, None),
        ("2025-06", "Cy", -683.03, 3, None),
        ("2025-06", "Di", -683.03, 1, None),
        ("2025-07", "Cy", -683.03, 1, 3),
        workers=[
            *map(worker, ["Ann", "Bob", "Cy"]),
            *[worker("Di", is_night=True), worker("Ed", is_assistant=True)],
        ],
        visit_rows=[
            *[
                make_june_visit(name, 3, job=name, total_sell="1000")
                for name in ("Ann", "Bob")
            ],
            *[
                make_june_visit("Cy", 3),
                make_june_visit("Cy", 24),
                make_june_visit("Di", 3),
                make_june_visit("Ed", 3),
            ],
            make_visit_line("Bob", "1/4/2025", SHORT_DAY),
        ],
    ),
    make_case(
        "shifts_paid_twice",
        "engineer business_date",
        ("Ann", date(2025, 6, 3)),
        visit_rows=[
            make_june_visit("Ann", 3, **make_batch_metadata(9)),
            make_june_visit("Ann", 3),
            make_june_visit("Bob", 3),
            make_june_visit("Bob", 3),
        ],
    ),
    make_case(
        "cost_reconciliation",
        "shifts idle_shifts shift_cost job_cost idle_cost rounding",
        (2, 1, 1366.06, 683.04, 683.03, -0.01),
        visit_rows=[
            *[make_june_visit("Ann", 3, job=job) for job in "abc"],
            make_june_visit("Bob", 3, "8:00 - - 11:00"),
        ],
    ),
    make_case(
        "rolling_weekly_hours",
        "week_start shifts week_hours average_hours long_weeks",
        (date(2025, 6, 2), 3, 48, 12, 1),
        (date(2025, 6, 9), 3, 45, 23.25, 1),
        (date(2025, 6, 16), 0, 0, 23.25, 1),
        (date(2025, 6, 23), 0, 0, 23.25, 1),
        (date(2025, 6, 30), 1, 3, 12, 0),
        visit_rows=[
            *[make_june_visit("Ann", day, "7:00 8:00 9:00 23:00") for day in (2, 3, 8)],
            *[
                make_june_visit("Ann", day, "7:00 8:00 9:00 22:00")
                for day in (9, 10, 11)
            ],
            make_june_visit("Ann", 30),
        ],
    ),
    make_case(
        "short_rests",
        "engineer previous_shift_id previous_finish rest_seconds",
        ("Ann", 1, june_datetime(3, 23, 30), 8 * 3600 - 1),
        visit_rows=[
            *[
                make_june_visit(name, 3, "8:00 9:00 23:30 23:00")
                for name in ("Ann", "Bob")
            ],
            make_june_visit("Cy", 3, "23:00 23:30"),
            *[
                make_june_visit("Ann", 4, "7:29:59 9:00"),
                make_june_visit("Bob", 4, "7:30 9:00"),
                make_june_visit("Cy", 4, "- 1:00"),
            ],
        ],
    ),
    make_case(
        "time_utilisation",
        "engineer on_site_hours travel_hours home_drive_hours paid_hours utilisation",
        ("Ann", 9, 1, 1, 12, 0.75),
        ("Bob", 1, 1, 1, 0, None),
        workers=[worker("Ann"), worker("Bob", is_subcontractor=True)],
        visit_rows=[
            make_june_visit("Ann", 3, LONG_DAY),
            make_june_visit("Ann", 3, "12:00 11:00 10:00"),
            make_june_visit("Bob", 3),
        ],
    ),
    make_case(
        "forward_bookings",
        "engineer booked_day visits jobs booked_hours overbooked",
        ("Ann", date(2025, 6, 11), 3, 1, 9, False),
        (None, date(2025, 6, 12), 1, 0, 10, True),
        visit_rows=[
            make_june_visit("Ann", 10, "- 22:00 23:00", **make_batch_metadata(10)),
            *[
                make_june_visit(
                    "Ann", 11, "- 8:00 12:30", job=job, **make_batch_metadata(10)
                )
                for job in ("J1", " J1")
            ],
            make_june_visit("Ann", 11, "- 15:00 14:00", **make_batch_metadata(10)),
            make_june_visit("Ann", 11, status="Cancelled", **make_batch_metadata(10)),
            make_june_visit(None, 12, LONG_DAY, job="", **make_batch_metadata(10)),
        ],
    ),
    make_case(
        "booking_outcomes",
        "row_id visit_row_id attended_by delay_seconds outcome",
        (1, 8, "Ann", 3600, "kept"),
        (2, 10, "Cy", 3 * 86_400, "moved"),
        (3, None, None, None, "unattended"),
        (4, None, None, None, "pending"),
        visit_rows=[
            *[
                make_june_visit("Ann", day, job=job, **make_batch_metadata(10))
                for job, day in zip("abcde", (11, 11, 29, 30, 20))
            ],
            make_june_visit(
                "Ann", 20, job="e", status="Cancelled", **make_batch_metadata(12)
            ),
            *[
                make_june_visit("Bob", 11, "- 8:00", job="a"),
                make_june_visit("Ann", 11, "- 10:00", job="a"),
            ],
            *[
                make_june_visit("Ann", 10, job="b"),
                make_june_visit("Cy", 14, job="b"),
                make_june_visit("Bob", 14, job="b"),
            ],
            make_june_visit("Ann", 29, job="c", site_name="elsewhere"),
        ],
    ),
    make_case(
        "peak_engineers_on_site",
        "calendar_date peak_engineers peak_at engineers",
        (date(2025, 6, 3), 2, june_datetime(3, 23), 3),
        (date(2025, 6, 4), 1, june_datetime(4), 1),
        visit_rows=[
            *[
                make_june_visit("Ann", 3, "- 8:00 10:00"),
                make_june_visit("Ann", 3, "- 9:00 10:00"),
            ],
            make_june_visit("Bob", 3, "- 10:00", time_off_site="4/06/2025 2:00"),
            make_june_visit("Cy", 3, "- 23:00", time_off_site="4/06/2025 0:00"),
            make_june_visit("Di", 3, "- 7:00 23:00:01"),
        ],
    ),
]


@pytest.mark.parametrize("worked", CASES)
def test_job_output_matches_expected_rows(worked, worked_results):
    assert Counter(worked_results[worked].result()) == Counter(worked.expected)
