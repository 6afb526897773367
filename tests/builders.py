"""Helpers for building small input tables and reading results. All test data is synthetic."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fieldcost.plans.sql import render_statement
from fieldcost.sources.schemas import ROSTER_FLAGS, TABLE_COLUMNS
from fieldcost.sources.stored import VersionedTable

DEFAULT_RECEIVED_AT = datetime(2025, 6, 30, 18)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "double": pa.float64(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}
_DEFAULTS = {
    "batch_id": "export.csv",
    "received_at": DEFAULT_RECEIVED_AT,
    "modified_at": DEFAULT_RECEIVED_AT,
    **dict.fromkeys(ROSTER_FLAGS, False),
}


def make_visit_line(engineer, day: str, clock: str, job="J1", **cells) -> dict:
    """Build a visit line. `clock` lists travel, arrival, departure and home times ('-' = null)."""
    time_columns = ("job_travel", "time_on_site", "time_off_site", "home_time")
    times = {
        name: f"{day} {time}"
        for name, time in zip(time_columns, clock.split())
        if time != "-"
    }
    return {"engineer": engineer, "job_number": job, **times, **cells}


def worker(name: str, weekday_rate=20.0, weekend_rate=35.0, **cells) -> dict:
    """Build a roster row."""
    return {
        "worker": name,
        "weekday_rate": weekday_rate,
        "weekend_rate": weekend_rate,
        **cells,
    }


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling in defaults and 1-based IDs."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_COLUMNS[table_name].items()}
    )
    rows_with_defaults = [
        {**_DEFAULTS, "row_id": n, "change_id": n, **row}
        for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_defaults, schema)


def make_dataframe(spark: SparkSession, table_name: str, rows) -> DataFrame:
    """Build a DataFrame from the rows, using the named table's schema."""
    schema_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in TABLE_COLUMNS[table_name].items()
    )
    return spark.createDataFrame(make_arrow_table(table_name, rows), schema_ddl)


def write_tables(data_dir: Path, **tables) -> str:
    """Write every input table to `data_dir` as Parquet. Tables not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_report_parts(report_dir: Path) -> list[list[str]]:
    """Return the lines of each part file in a report, asserting that `_SUCCESS` exists."""
    assert (report_dir / "_SUCCESS").is_file()
    return [part.read_text().splitlines() for part in sorted(report_dir.glob("*.csv"))]


@contextmanager
def months_read() -> Iterator[dict[str, set[str]]]:
    """Record the month partitions read from each stored table, keyed by its directory name."""
    months_by_table = defaultdict(set)
    original_read = VersionedTable._read_folders

    def record_read(table: VersionedTable, folders, schema) -> DataFrame:
        months_by_table[Path(table._path).name].update(
            folder.partition("=")[2] for folder in folders
        )
        return original_read(table, folders, schema)

    with patch.object(VersionedTable, "_read_folders", record_read):
        yield months_by_table


def collect_column(df: DataFrame, name: str, order_by: str = "row_id") -> list:
    """Collect the values of one column, sorted by the `order_by` column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def run_reference_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in TABLE_COLUMNS:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return pa.table(connection.sql(render_statement(name)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        Counter(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    assert (
        sorted(actual_rows - expected_rows, key=repr)[:3]
        == sorted(expected_rows - actual_rows, key=repr)[:3]
    )
