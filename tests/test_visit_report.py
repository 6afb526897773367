"""Test the visit report against hand-calculated values."""

import csv
from datetime import date
from pathlib import Path

import pytest
from fieldcost.plans.visits import visit_report
from fieldcost.sources.tables import conform_to_schema
from tests.builders import make_dataframe, make_visit_line, worker, write_tables

TUESDAY, SATURDAY = "03/06/2025", "28/06/2025"
REPAIR_FIELDS = {
    "job_type": "Reactive",
    "material_cost": "100",
    "material_sell": "150",
    "total_sell": "750",
}
QUOTE_FIELDS = {
    "job_type": "Quoted",
    "material_cost": "120",
    "material_sell": "200",
    "total_sell": "£1,200.00",
}
LINES = [
    make_visit_line(
        "LEAD",
        TUESDAY,
        "07:30 08:00 12:00 -",
        "J100",
        **REPAIR_FIELDS,
        site_name=' "Mill",\nEast '
    ),
    make_visit_line(
        "LEAD",
        TUESDAY,
        "12:00 12:30 17:30 18:30",
        "J101",
        job_type="PPM",
        job_ref_1="£600.00",
    ),
    make_visit_line(
        "ASST", TUESDAY, "07:30 08:00 12:00 12:30", "J100", **REPAIR_FIELDS
    ),
    make_visit_line(
        "SUB", "04/06/2025", "09:00 09:30 11:05 11:45", "J100/001", job_type="Recall"
    ),
    make_visit_line("LEAD", SATURDAY, "- 09:00 12:00 12:30", "Q0200", **QUOTE_FIELDS),
    make_visit_line(
        "LEAD", "05/06/2025", "08:00 08:30 09:30 10:00", "J102", status="cancelled"
    ),
    make_visit_line("LEAD", "01/07/2025", "08:00 08:30 09:30 10:00", "J103"),
]
POLICY_TABLES = {
    "workers": [
        worker("LEAD"),
        worker("ASST", 12.0, 12.0, is_assistant=True),
        worker("SUB", is_subcontractor=True),
    ],
    "rate_changes": [worker("LEAD", 22.0, 40.0, effective_on=date(2025, 6, 24))],
}
EXPECTED = {
    "row_id": [3, 1, 2, 5, 4],
    "line_no": [1, 2, 3, 4, 5],
    "real_date": [
        date(2025, 6, 3),
        None,
        date(2025, 6, 3),
        date(2025, 6, 28),
        date(2025, 6, 4),
    ],
    "material_cost": [0, 100, 0, 120, 0],
    "material_sell": [0, 150, 0, 200, 0],
    "labour": [0, 600, 600, 800, 0],
    "total_sell": [0, 750, 600, 1000, 0],
    "on_site_hours": [4, None, 9, 3, 95 / 60],
    "shift_hours": [5, None, 11, 3.5, 2.75],
    "first_job_to_last_job_hours": [4, None, 9.5, 3, 1.58],
    "overhead_per_job": [0, 52.34, 52.34, 157.01, 297.49],
    "day_basic_wage": [108, None, 180, 0, 135],
    "day_overtime_wage": [0, None, 50, 200, 0],
    "total_pay": [108, None, 230, 200, 135],
    "wage_pension_ni": [127.20, None, 269.18, 228.70, 135],
    "overhead": [0, None, 471.03, 471.03, 471.03],
    "total_cost": [127.20, None, 740.21, 699.73, 606.03],
    "part_cost": [0, None, 100, 120, 0],
    "part_sell": [0, None, 150, 200, 0],
    "parts_profit": [0, None, 50, 80, 0],
    "labour_turnover": [0, None, 1200, 800, 0],
    "labour_profit": [-127.20, None, 459.79, 100.27, -606.03],
    "labour_margin": [0, None, 38.32, 12.53, 0],
    "combined_margin": [0, None, 37.76, 18.03, 0],
    "total_profit": [-127.20, None, 509.79, 180.27, -606.03],
    "bonus": [-20, None, 50, 0, -20],
    "row_cost": [127.20, 328.98, 411.23, 699.73, 606.03],
    "labour_profit_per_job": [-127.20, 271.02, 188.77, 100.27, -606.03],
    "profit_per_job": [-127.20, 321.02, 188.77, 180.27, -606.03],
    "pay_month": ["2025-06", "2025-06", "2025-06", "2025-07", "2025-06"],
    "parts_profit_per_job": [0, 50, 0, 80, 0],
    "role": ["Assistant", "Engineer", "Engineer", "Engineer", "Sub Contractors"],
    "engineer_recall": [None, None, None, None, "LEAD"],
    "shift_type": ["Day"] * 5,
}


def read_published_report(
    report_dir: Path, export_name: str
) -> tuple[list[str], list[dict]]:
    """Return the header and records of an export's report, reading part files in name order."""
    records = []
    for part_file in sorted((report_dir / export_name).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            reader = csv.DictReader(csv_file)
            records += reader
    return reader.fieldnames, records


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("reports")


@pytest.fixture(scope="module")
def report(spark, out_dir, tmp_path_factory):
    """Return the report rows for one of three identical exports, which must not affect each other."""
    lines = [
        {**line, "batch_id": name}
        for name in ("a.csv", "b.csv", "c.csv")
        for line in LINES
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("data"), visit_rows=lines, **POLICY_TABLES
    )
    return (
        visit_report(spark, data_dir, str(out_dir))
        .filter("batch_id = 'a.csv'")
        .sort("line_no")
        .collect()
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_column_matches_expected_values(report, name):
    assert [row[name] for row in report] == EXPECTED[name]


def test_rerun_overwrites_only_reports_for_its_input_exports(
    spark, report, out_dir, tmp_path
):
    lines = [{**LINES[0], "batch_id": "b.csv"}, {**LINES[5], "batch_id": "c.csv"}]
    visit_report(
        spark, write_tables(tmp_path, visit_rows=lines, **POLICY_TABLES), str(out_dir)
    )
    reports = [
        read_published_report(out_dir, name) for name in ("a.csv", "b.csv", "c.csv")
    ]
    assert [(len(header), len(records)) for header, records in reports] == [
        (50, 5),
        (50, 1),
        (50, 0),
    ]


def test_schema_error_lists_missing_columns(spark):
    with pytest.raises(
        ValueError, match="workers lacks the columns weekend_rate, is_night"
    ):
        conform_to_schema(
            make_dataframe(spark, "workers", []).drop("is_night", "weekend_rate"),
            "workers",
        )
