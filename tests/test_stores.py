"""Test stored tables with out-of-order, repeated and interrupted loads."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from fieldcost.plans.inputs import Inputs
from fieldcost.sources.stored import (
    UpsertTable,
    MergeOnReadTable,
    VersionedTable,
    partition_by_label,
)
from fieldcost.stores.ledgers import ShiftLedger
from tests.builders import (
    collect_column,
    make_visit_line,
    worker,
    write_tables,
)


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), partition_by_label("month"))
    versioned_table.replace(months(spark, ("2025-01", 1), ("2025-02", 2), (None, 3)))
    return versioned_table


def months(spark, *rows):
    return spark.createDataFrame(list(rows), "month string, row_id long")


def test_replacing_partitions_leaves_the_others_untouched(spark, table):
    untouched_files = set(table.read(["undated"]).inputFiles())
    table.replace(months(spark, ("2025-01", 4), ("2025-09", 5)), ["2025-01", "2025-02"])
    assert collect_column(table.read(), "row_id") == [3, 4]
    assert untouched_files < set(table.read().inputFiles())
    assert [Path(folder).name[-7:] for folder in table.unused_folders()] == [
        "2025-01",
        "2025-02",
    ]


def test_failed_replace_leaves_table_unchanged(spark, table, tmp_path):
    failing_df = months(spark, ("2025-01", 4)).withColumn(
        "row_id", raise_error("lost").cast("long")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    reopened_table = VersionedTable(spark, str(tmp_path), partition_by_label("month"))
    assert collect_column(reopened_table.read(), "row_id") == [1, 2, 3]


def test_append_returns_only_appended_rows(spark, table):
    load = table.append(months(spark, ("2025-01", 4), (None, 5)))
    assert (collect_column(load.rows, "row_id"), sorted(load.months)) == (
        [4, 5],
        ["2025-01", "undated"],
    )


def test_emptied_table_preserves_schema(spark, table):
    table.replace(months(spark))
    assert (table.read().columns, table.read().count()) == (["month", "row_id"], 0)


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path), partition_by_label("month")).read()


def test_partition_is_compacted_when_load_limit_is_exceeded(spark, table):
    merge_table = MergeOnReadTable(table, lambda df: df.distinct(), most_loads=3)
    january_load_counts = []
    for row_id in (1, 4, 4, 5):
        merge_table.merge(months(spark, ("2025-01", row_id)))
        january_load_counts.append(len(table.folders()["2025-01"]))
    assert january_load_counts == [2, 3, 1, 2]
    assert collect_column(merge_table.read(), "row_id") == [1, 2, 3, 4, 5]
    assert collect_column(merge_table.read(["2025-02"]), "row_id") == [2]


def test_large_load_is_compacted_only_when_later_loads_reach_half_its_size(
    spark, tmp_path
):
    versioned_table = VersionedTable(spark, str(tmp_path))
    merge_table = MergeOnReadTable(
        versioned_table, lambda df: df.distinct(), most_loads=2
    )
    merge_table.merge(spark.range(20))
    [large_load], retained = versioned_table.folders()["undated"], []
    for start_id in (20, 23, 26, 29):
        merge_table.merge(spark.range(start_id, start_id + 3))
        retained.append(large_load in versioned_table.folders()["undated"])
    assert retained == [True, True, True, False]
    assert collect_column(merge_table.read(), "id", "id") == list(range(32))


def test_upsert_replaces_by_key_and_deletes_within_its_scope(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "team string, day int, hours int")

    upsert_table = UpsertTable(VersionedTable(spark, str(tmp_path)), ["team", "day"])
    upsert_table.upsert(make_df(("a", 1, 1), (None, 1, 2), (None, 2, 3), (None, 3, 4)))
    upsert_table.upsert(
        make_df((None, 2, 5)), scope=make_df((None, 0, 0)).select("team")
    )
    upsert_table.upsert(make_df((None, 3, 6)))
    assert collect_column(upsert_table.read(), "hours", "hours") == [1, 5, 6]


def test_later_load_restates_and_removes_shifts(spark, tmp_path):
    lines = [
        make_visit_line(name, "03/06/2025", "8:00 8:00 9:00 10:00", total_sell="100")
        for name in ("Ann", "Bo")
    ]
    lines.append(
        {**lines[1], "status": "Cancelled", "received_at": datetime(2025, 8, 1)}
    )
    inputs = Inputs(
        spark, write_tables(tmp_path, visit_rows=lines, workers=[worker("Ann")])
    )
    ledger = ShiftLedger(
        spark, str(tmp_path / "ledger"), inputs.roster, inputs.rate_changes
    )
    ledger.load(inputs.visit_lines.filter("row_id < 3"))
    assert collect_column(ledger.read(), "labour_turnover", "shift_id") == [50, 50]
    ledger.load(inputs.visit_lines.filter("row_id = 3"))
    assert ledger.read().select("engineer", "labour_turnover").collect() == [
        ("Ann", 100)
    ]


def test_scoped_upsert_writes_only_changed_partitions(spark, tmp_path):
    def make_hours_df(hours_by_month: dict):
        rows = [("Ann", month, hours) for month, hours in hours_by_month.items()]
        return spark.createDataFrame(rows, "name string, month string, hours double")

    versioned_table = VersionedTable(spark, str(tmp_path), partition_by_label("month"))
    table = UpsertTable(versioned_table, ["name", "month"])
    table.upsert(
        make_hours_df({"2025-01": 8.0, "2025-02": None, "2025-03": 8.0, "2025-04": 8.0})
    )
    revised_df = make_hours_df(
        {"2025-01": 8.0, "2025-02": None, "2025-03": None, "2025-05": 8.0}
    )
    for _ in range(2):
        table.upsert(revised_df, scope=revised_df.select("name"))
        assert set(table.read().collect()) == set(revised_df.collect())
        assert [
            len(loads) for _, loads in sorted(versioned_table.folders().items())
        ] == [1, 1, 2, 2, 1]
