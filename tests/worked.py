"""Helpers for running small test cases with hand-calculated results. All data is synthetic."""

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

import pytest

from fieldcost.plans.catalog import JOBS
from tests.builders import make_visit_line, worker, write_tables

# On a weekday with no rate change, this shift pays 9 hours at 20, for an employer cost of 212.00.
SHORT_DAY = "8:00 9:00 10:00 11:00"


@dataclass(frozen=True, eq=False)
class JobCase:
    """A test case: running `job` on `tables` must return exactly the `expected` rows for `columns`."""

    job: str
    columns: list[str]
    expected: list[tuple]
    tables: dict[str, list[dict]]


def make_case(job: str, columns: str, *expected: tuple, **tables: list[dict]):
    """Build a JobCase as a pytest parameter. The default roster pays Ann, Bob and Cy 20 an hour."""
    tables.setdefault("workers", [worker(name) for name in ("Ann", "Bob", "Cy")])
    return pytest.param(JobCase(job, columns.split(), list(expected), tables), id=job)


def june_datetime(
    day: int, hour: int = 0, minute: int = 0, second: int = 0
) -> datetime:
    """Return a datetime in June 2025. Mondays fall on the 2nd, 9th, 16th, 23rd and 30th."""
    return datetime(2025, 6, day, hour, minute, second)


def make_june_visit(
    engineer: str | None, day: int, clock: str = SHORT_DAY, job="J1", **cells
) -> dict:
    """Build a visit line for the given day in June 2025."""
    return make_visit_line(engineer, f"{day}/06/2025", clock, job, **cells)


def make_part_line(
    number: str | None, day: int | None = 3, job="J1", quantity=1, cost=1, **cells
) -> dict:
    """Build a part line for Ann at 09:00 on the given day in June 2025."""
    visit_start = day and f"{day}/06/2025 09:00"
    line = {
        "part_number": number,
        "visit_start_date": visit_start,
        "job_id": job,
        "engineer": "Ann",
    }
    return (
        line
        | {"site": "Mill", "quantity": str(quantity), "unit_cost": str(cost)}
        | cells
    )


def make_batch_metadata(day: int) -> dict:
    """Return the batch metadata fields for an export received on the given day in June 2025."""
    return {"batch_id": f"{day}.csv", "received_at": june_datetime(day, 20)}


def submit_cases(
    spark, cases: list[JobCase], tmp_path_factory
) -> dict[JobCase, Future]:
    """Submit the cases to a thread pool. They run concurrently because tiny jobs leave cores idle."""

    def run_case(case: JobCase, data_dir) -> list[tuple]:
        result_df = JOBS[case.job](spark, write_tables(data_dir, **case.tables))
        return [tuple(row) for row in result_df.select(*case.columns).collect()]

    pool = ThreadPoolExecutor(4)
    futures = {
        case: pool.submit(run_case, case, tmp_path_factory.mktemp(case.job))
        for case in cases
    }
    pool.shutdown(wait=False)
    return futures
