"""Synthetic, deliberately malformed export lines and rosters for edge-case tests.

Values come from small pools to force key collisions, tied timestamps and half-penny amounts.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from fieldcost.sources.schemas import ROSTER_FLAGS
from tests.builders import read_rows, write_tables

NBSP = "\N{NO-BREAK SPACE}"
# The last two sort differently by code point and by UTF-16 code unit.
NAMES = [
    *"Ann Bo bo Cy Dee Eli Flo Gus Hal Ivy Zoë".split(),
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}l",
    "\N{MATHEMATICAL BOLD CAPITAL A}l",
]
ENGINEERS = [
    *NAMES,
    *["Ann"] * 8,
    " Bo",
    f"Cy{NBSP}",
    "Zoe",
    "Anne",
    "Nobody",
    "",
    " ",
    None,
    None,
]
JOBS = [
    *["HOT"] * 12,
    *"A A/ A/1 A/001 A/2 A/10 A/-3 A/+2 A/X A/1/2 A/9999 a /1 HOT/1 Q01 q02 Q1".split(),
    *[f"J{number}" for number in range(25)],
    "A/1234567890123456789",
    "A/ 2 ",
    " A",
    "A /1",
    "",
    None,
]
JOB_TYPES = [
    "Reactive",
    "Emergency",
    " recall",
    "Recall",
    "ppm",
    "Quoted\t",
    "Office Visit",
    "",
    None,
]
AMOUNTS = [
    *"0 0.01 0.05 1.005 1.015 2.675 100.01 £1,234.55 (50.00) 1.234,56 -7.25 -0 .5 90. 5000".split(),
    *["POA", "1.2.3", "12-3", "-", ".", "", " ", None],
]
INVALID_TIMESTAMPS = [
    *["31/02/2025 10:00", "2025-10-25 10:00", "25/10/25 10:00", "25/10/2025 24:00"],
    *[
        "25/10/2025 10:00:60",
        "25/10/2025  10:00",
        "01/01/0000",
        "TBC",
        "",
        " ",
        None,
        None,
    ],
    *["26/10/2025", "25/10/2024 09:00", "25/10/2055 09:00"],
]
QUANTITIES = [
    *"1 2 3 0 -1 2.9 +4 1e1 .5 5. 1,000 box 2m 1d NaN Infinity 1e19 1e-9".split(),
    " 6 ",
    "",
    None,
]
RATES = [None, 0.0, 12.5, 15.01, 17.335, 20.0, float("nan"), float("inf")]
# Each period covers a weekend and a pay month boundary; the first two include a DST transition.
PERIOD_STARTS = [datetime(2025, 3, 28), datetime(2025, 10, 24), datetime(2025, 12, 27)]
ARRIVAL_TIMES = [
    datetime(2025, 10, 27, 18),
    datetime(2026, 1, 4, 12),
    datetime(2026, 1, 5),
    datetime(2026, 1, 31, 23),
]


def write_edge_case_tables(sample_dir: Path, output_dir: Path, seed: int = 1) -> str:
    """Write the sample tables to ``output_dir`` with edge-case rows appended."""
    rng = random.Random(seed)
    visits = [_random_visit_line(rng) for _ in range(1200)]
    parts = [_random_part_line(rng, rng.choice(visits[:150])) for _ in range(700)]
    names = [*NAMES[:-1], "Ann ", "\tBo", " "]
    changes = [
        {"change_id": -number, **_random_rate_change(rng)} for number in range(30)
    ]
    return write_tables(
        output_dir,
        visit_rows=read_rows(sample_dir, "visit_rows")
        + _add_duplicates(rng, visits, "status"),
        part_lines=read_rows(sample_dir, "part_lines")
        + _add_duplicates(rng, parts, "quantity"),
        workers=read_rows(sample_dir, "workers")
        + [_random_worker(rng, name) for name in names],
        rate_changes=read_rows(sample_dir, "rate_changes") + changes,
        inbox_files=read_rows(sample_dir, "inbox_files"),
    )


def _add_duplicates(
    rng: random.Random, lines: list[dict], updated_column: str
) -> list[dict]:
    """Add exact duplicates, many versions of one line and a resent batch, then assign row ids."""
    lines = lines + rng.sample(lines, 40)
    hot_key_line = next(line for line in lines if line["engineer"] == "Ann")
    lines += [
        {
            **hot_key_line,
            **_random_batch_metadata(rng),
            updated_column: rng.choice("123"),
        }
        for _ in range(200)
    ]
    lines += [
        {**line, "batch_id": "again.csv"}
        for line in lines
        if line["batch_id"] == "3.csv"
    ]
    row_ids = rng.sample(range(-10_000, 0), len(lines))
    return [{**line, "row_id": row_id} for line, row_id in zip(lines, row_ids)]


def _random_batch_metadata(rng: random.Random) -> dict:
    batch_index = rng.choice([0, 1, 1, 1, 2, 2, 3])
    received_at = (
        rng.choice(ARRIVAL_TIMES) if rng.random() < 0.1 else ARRIVAL_TIMES[batch_index]
    )
    return {"batch_id": f"{batch_index}.csv", "received_at": received_at}


def _random_timestamp_text(rng: random.Random, ts: datetime) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(INVALID_TIMESTAMPS)
    unpadded = f"{ts.day}/{ts.month}/{ts.year} {ts.hour}:{ts:%M:%S}"
    return rng.choice([f"{ts:%d/%m/%Y %H:%M}", unpadded, f"\t{unpadded}{NBSP}"])


def _random_visit_line(rng: random.Random) -> dict:
    travel_start = rng.choice(PERIOD_STARTS) + timedelta(
        minutes=30 * rng.randrange(48 * 6)
    )
    time_on_site = travel_start + timedelta(minutes=rng.choice([0, 30, 30, 60, -30]))
    time_off_site = time_on_site + timedelta(
        minutes=rng.choice([-60, 0, 0.3, 30, 60, 60, 75, 76, 120, 570, 960, 1800])
    )
    home_time = time_off_site + timedelta(minutes=rng.choice([0, 18.9, 60, -30]))
    return {
        **_random_batch_metadata(rng),
        "job_number": (
            rng.choice(JOBS) if rng.random() < 0.7 else f"K{rng.randrange(200)}"
        ),
        "quote_number": rng.choice([None] * 30 + ["TBC", f" QT{rng.randrange(30)}"]),
        "customer_order_number": rng.choice(
            [None] * 20 + ["TBC", "", "01", "1", "QT1"]
        ),
        "job_type": rng.choice(JOB_TYPES),
        "status": rng.choice(
            ["Completed"] * 6 + [f" cancelled{NBSP}", "Cancelled late", "", None]
        ),
        "job_category": rng.choice(["Plumbing", " plumbing", "Heating", "", None]),
        "customer_name": rng.choice(["Acme", "Acme ", "acme", "", None]),
        "site_name": rng.choice(["Mill", "Mill", 'The "Yard",\nEast', " ", None]),
        "engineer": rng.choice(ENGINEERS),
        "job_travel": _random_timestamp_text(rng, travel_start),
        "time_on_site": _random_timestamp_text(rng, time_on_site),
        "time_off_site": _random_timestamp_text(rng, time_off_site),
        "home_time": rng.choice([None, _random_timestamp_text(rng, home_time)]),
        **{
            name: rng.choice(AMOUNTS)
            for name in ("material_cost", "material_sell", "total_sell", "job_ref_1")
        },
        "job_ref_2": rng.choice([None, ""]),
    }


def _random_part_line(rng: random.Random, visit: dict) -> dict:
    batch_metadata = _random_batch_metadata(rng)
    delay = timedelta(hours=rng.choice([0, 0, 24, -24, 24.001, 70]))
    return {
        "batch_id": batch_metadata["batch_id"],
        "received_at": batch_metadata["received_at"] + delay,
        "job_id": visit["job_number"],
        "visit_start_date": visit["job_travel"],
        "visit_end_date": rng.choice([visit["time_off_site"], visit["home_time"]]),
        "site": visit["site_name"],
        "part_number": rng.choice([*"P1 P1 P1 P2 P3 p1 01 1".split(), " P2", "", None]),
        "part_description": rng.choice(["Valve 15mm", " Tap", "tap", " ", None]),
        "engineer": visit["engineer"],
        "quantity": rng.choice(QUANTITIES),
        "unit_cost": rng.choice(AMOUNTS),
        "unit_sell": rng.choice(AMOUNTS),
    }


def _day(rng: random.Random) -> date:
    return rng.choice(PERIOD_STARTS).date() + timedelta(rng.randrange(5))


def _random_worker(rng: random.Random, name: str) -> dict:
    return {
        "worker": name,
        "weekday_rate": rng.choice(RATES),
        "weekend_rate": rng.choice(RATES),
        "promoted_on": rng.choice([None, _day(rng)]),
        **{
            flag: rng.random() < (0.4 if flag == "is_assistant" else 0.15)
            for flag in ROSTER_FLAGS
        },
    }


def _random_rate_change(rng: random.Random) -> dict:
    return {
        "worker": rng.choice([*NAMES, " Ann", "Nobody", ""]),
        "effective_on": _day(rng),
        "weekday_rate": rng.choice(RATES[1:]),
        "weekend_rate": rng.choice(RATES[1:]),
    }
