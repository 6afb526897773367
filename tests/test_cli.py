"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from fieldcost.cli import main
from fieldcost.plans.catalog import JOBS
from tests.builders import make_visit_line, worker, write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_runs_with_settings_from_a_file(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        visit_rows=[make_visit_line("Ann", "03/06/2025", "8:00 - - 9:00")],
        workers=[worker("Ann")],
    )
    (tmp_path / "policy.json").write_text(
        '{"basic_day_hours": 7.5, "bonus_tiers": [[10, 5]]}'
    )
    options = ["--policy", f"{tmp_path}/policy.json", "--save", f"{tmp_path}/wages"]
    main(["shift_wages", data_dir, *options])
    assert pq.read_table(tmp_path / "wages")["total_pay"].to_pylist() == [150]


@pytest.mark.parametrize(
    "setting",
    ['"pension_rate": -1', '"rest_hours": NaN', '"night_ends_hour": 6.5', '"typo": 1'],
)
def test_invalid_setting_is_rejected_and_named_in_error(tmp_path, capsys, setting):
    (tmp_path / "policy.json").write_text(f"{{{setting}}}")
    with pytest.raises(SystemExit):
        main(["shift_wages", str(tmp_path), "--policy", f"{tmp_path}/policy.json"])
    assert setting.split('"')[1] in capsys.readouterr().err


def test_drain_reports_outcomes(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "notes.txt").write_text("not an export")
    dirs = [f"{tmp_path}/{name}" for name in ("in", "first", "second")]
    options = ["--state-dir", f"{tmp_path}/state", "--data-dir", write_tables(tmp_path)]
    main(["drain", *dirs, *options])
    assert "ignored" in capsys.readouterr().out


def test_check_reports_missing_column_without_moving_file(spark, tmp_path, capsys):
    (tmp_path / "visits.csv").write_text("Engineer,Home Time\n")
    main(["check", str(tmp_path)])
    assert "lacks Job Travel" in capsys.readouterr().out
    assert [file.name for file in tmp_path.iterdir()] == ["visits.csv"]
