"""Tests that reports are published in full under unique names and can be loaded back."""

import csv
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fieldcost.inbox.archive import ReportArchive
from fieldcost.plans import inbox as jobs
from fieldcost.plans.visits import visit_report
from tests.builders import read_report_parts, make_visit_line, worker, write_tables
from tests.test_inbox import make_export_csv

TIMESTAMP_SUFFIX = "_clean_20250630_180000"
FITS, TOO_LONG = "f" * 220, "t" * 230
FILES = [
    {
        "file_name": "required.csv",
        "file_text": "JobID,Quantity,Cost\na,249999,12345678.9\nb,11,1\n",
    },
    {"file_name": f"{FITS}.csv", "file_text": make_export_csv(engineer="NA ")},
    {"file_name": f"{TOO_LONG}.csv", "file_text": make_export_csv()},
    *[
        {"file_name": name, "file_text": make_export_csv()}
        for name in ("a.csv", "a.CSV", "a.Csv")
    ],
    {
        "file_name": "early.csv",
        "file_text": make_export_csv(),
        "modified_at": datetime(2025, 6, 2, 23, 59),
    },
    {
        "file_name": "z_clean_1.csv",
        "file_text": make_export_csv(),
        "modified_at": datetime(2025, 6, 3),
    },
    {"file_name": "no shifts.csv", "file_text": make_export_csv(["Home Time"])},
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("data"), inbox_files=FILES, workers=[worker("Ann")]
    )


@pytest.fixture(scope="module")
def outcomes(spark, data_dir):
    return {
        row[0]: row[1:]
        for row in jobs.ingest_inbox(spark, data_dir, data_dir).collect()
    }


def test_large_report_is_published_in_full_without_scientific_notation(
    outcomes, data_dir
):
    report_name = f"required{TIMESTAMP_SUFFIX}.csv"
    assert outcomes["required.csv"] == ("published", report_name, 2, 250_010, 250_010)
    for destination in ("reports", "mirror"):
        assert read_report_parts(Path(data_dir, destination, report_name)) == [
            ["JobID,Part Cost", *["a,12345678.9"] * 249_999, "b,1.0"],
            ["JobID,Part Cost", *["b,1.0"] * 10],
        ]


def test_only_file_exceeding_name_length_limit_fails(outcomes, data_dir):
    assert (
        len(
            read_report_parts(
                Path(data_dir, "reports", f"{FITS}{TIMESTAMP_SUFFIX}.csv")
            )[0]
        )
        == 3
    )
    assert outcomes[f"{TOO_LONG}.csv"] == ("failed", None, None, None, None)
    published_names = {folder.name for folder in Path(data_dir, "reports").iterdir()}
    assert published_names == {outcome[1] for outcome in outcomes.values()} - {None}


def test_colliding_names_are_numbered_and_reports_use_file_modification_time(outcomes):
    report_names = [outcomes[name][1] for name in ("a.CSV", "a.Csv", "a.csv")]
    assert report_names == [
        f"a{TIMESTAMP_SUFFIX}.csv",
        f"a{TIMESTAMP_SUFFIX}_2.csv",
        f"a{TIMESTAMP_SUFFIX}_3.csv",
    ]
    assert outcomes["early.csv"] == (
        "published",
        "early_clean_20250602_235900.csv",
        2,
        0,
        0,
    )


def test_report_layout_matches_published_files(spark, outcomes, data_dir):
    layout_pdf = jobs.report_layout(spark, data_dir).toPandas().sort_values("line_no")
    lines_by_part = (
        layout_pdf.groupby(["report_name", "part_name"]).csv_line.agg(list).to_dict()
    )
    part_files = Path(data_dir, "reports").glob("*/part-*")
    assert lines_by_part == {
        path.parts[-2:]: path.read_text().splitlines() for path in part_files
    }


def test_archive_rebuilds_shifts_from_reports_idempotently(
    spark, outcomes, data_dir, tmp_path
):
    archive = ReportArchive(spark, str(tmp_path))
    archive.load(f"{data_dir}/reports")
    paths_before = set(tmp_path.rglob("*"))
    archive.load(f"{data_dir}/mirror")
    assert set(tmp_path.rglob("*")) == paths_before

    shifts = {row.report_name: row for row in archive.read().collect()}
    assert {
        name: (row.engineer, row.reported_again) for name, row in shifts.items()
    } == {
        "z_clean_1_clean_20250603_000000.csv": ("Ann", True),
        f"a{TIMESTAMP_SUFFIX}.csv": ("Ann", True),
        f"a{TIMESTAMP_SUFFIX}_2.csv": ("Ann", True),
        f"a{TIMESTAMP_SUFFIX}_3.csv": ("Ann", False),
        f"{FITS}{TIMESTAMP_SUFFIX}.csv": ("NA", False),
    }
    assert shifts[f"a{TIMESTAMP_SUFFIX}_3.csv"][1:-1] == (
        *(
            2,
            datetime(2025, 6, 30, 18),
            "Ann",
            date(2025, 6, 3),
            2,
            "2025-06",
            "Engineer",
        ),
        *(2, 180, 683.03, 960, 20, 286.97, 20),
    )


def test_archive_reads_across_part_files_and_skips_incomplete_reports(spark, tmp_path):
    header = "Total Pay,Real Date (Each Row),Engineer\n"
    file_contents = {
        f"parts{TIMESTAMP_SUFFIX}.csv/part-000001.csv": header
        + ",2025-06-03,Ann\n1,,\n",
        f"parts{TIMESTAMP_SUFFIX}.csv/part-000002.csv": header + "180,2025-06-03,Ann\n",
        f"parts{TIMESTAMP_SUFFIX}.csv/_SUCCESS": "",
        f"single{TIMESTAMP_SUFFIX}.csv": header + "2,,\n",
        f"unfinished{TIMESTAMP_SUFFIX}.csv/part-000001.csv": header
        + "9,2025-06-03,Ann\n",
    }
    for name, text in file_contents.items():
        (tmp_path / "reports" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "reports" / name).write_text(text)
    archive = ReportArchive(spark, str(tmp_path / "archive"))
    archive.load(str(tmp_path / "reports"))
    actual = (
        archive.read()
        .select("total_pay", "line_no", "visits", "reported_again")
        .collect()
    )
    assert sorted(actual) == [(1, 2, 1, False), (2, 1, 1, False), (180, 3, 2, False)]


def test_every_unreadable_file_is_recorded_and_logged(spark, tmp_path, caplog):
    files = [{"file_name": f"bad{n:02d}.csv", "file_text": ""} for n in range(60)]
    jobs.scan_exports(
        spark, write_tables(tmp_path, inbox_files=files), str(tmp_path / "out")
    )
    recorded_names = pq.read_table(list(tmp_path.glob("out/**/*.parquet")))[
        "file_name"
    ].to_pylist()
    assert sorted(recorded_names) == [file["file_name"] for file in files]
    assert all(f"{name}: no header" in caplog.text for name in recorded_names)


@pytest.mark.parametrize(("job", "table"), [(visit_report, "visit_rows")])
def test_unsafe_export_names_do_not_block_other_reports(
    spark, tmp_path, caplog, job, table
):
    expected_dirs = {
        "b" * 250: "b" * 250,
        "../up": "..%2Fup",
        "50%": "50%25",
        "..": "%..",
        "é" * 128: None,
    }
    lines = [
        make_visit_line("Ann", "03/06/2025", "8:00", batch_id=name)
        for name in expected_dirs
    ]
    assert (
        job(
            spark, write_tables(tmp_path, **{table: lines}), str(tmp_path / "out")
        ).count()
        == 5
    )
    line_counts = {
        folder.name: len(*read_report_parts(folder))
        for folder in (tmp_path / "out").iterdir()
    }
    assert line_counts == dict.fromkeys(filter(None, expected_dirs.values()), 2)
    assert f"not reported: {'é' * 128}" in caplog.text
