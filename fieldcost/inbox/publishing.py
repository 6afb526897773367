"""Serialize the reports for scanned files as CSV lines. Columns can vary from file to file."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    element_at,
    lit,
    nullif,
    transform,
    when,
)

from fieldcost.inbox.reports import (
    has_column,
    build_parts_report_lines,
    resolve_parts_layouts,
    resolve_visit_layouts,
    build_visit_reports,
)
from fieldcost.operators.layout import (
    PARTS_REPORT,
    VISIT_REPORT,
    VISIT_REPORT_MAIN,
    ReportColumn,
)
from fieldcost.scale.joins import lookup_join
from fieldcost.scale.staging import stage
from fieldcost.settings import DEFAULT_POLICY, PayPolicy
from fieldcost.sources.csv_exports import CsvScan
from fieldcost.sources.csv_reports import csv_cell, text_cell


def build_report_lines(
    scan: CsvScan,
    routed: DataFrame,
    roster: DataFrame,
    rate_changes: DataFrame,
    policy: PayPolicy = DEFAULT_POLICY,
) -> tuple[DataFrame, DataFrame]:
    """Return the routed files' reports and their CSV lines, in the format `publish` expects."""
    # Materialize layouts and headers: they are expensive to compute and reused by several branches.
    visit_files = stage(resolve_visit_layouts(routed))
    parts_files = stage(resolve_parts_layouts(routed))
    extra_headers = transform("extra_places", lambda pos: element_at("header", pos))
    visit_headers = _build_header_lines(visit_files, VISIT_REPORT, extra_headers)
    reports = stage(
        visit_headers.unionByName(_build_header_lines(parts_files, PARTS_REPORT))
    )
    visits = build_visit_reports(scan, visit_files, roster, rate_changes, policy)
    lines = _lines(visits, VISIT_REPORT, lit(1), col("extras")).unionByName(
        _lines(
            build_parts_report_lines(scan, parts_files), PARTS_REPORT, col("quantity")
        )
    )
    return reports, lookup_join(lines, reports, ["file_name"], "inner")


def _build_header_lines(
    layouts: DataFrame, columns: tuple[ReportColumn, ...], extras: Column | None = None
) -> DataFrame:
    header = _format_csv_record(columns, lambda column: lit(column.header), extras)
    return layouts.select("file_name", "report_name", header.alias("header"))


def _lines(
    report: DataFrame,
    columns: tuple[ReportColumn, ...],
    repeat_count: Column,
    extras: Column | None = None,
) -> DataFrame:
    line = _format_csv_record(
        columns, lambda column: csv_cell(report, column.name), extras
    )
    return report.select(
        col("batch_id").alias("file_name"),
        "line_no",
        repeat_count.alias("repeats"),
        line.alias("csv_line"),
    )


def _format_csv_record(
    columns: tuple[ReportColumn, ...],
    format_cell: Callable[[ReportColumn], Column],
    extras: Column | None,
) -> Column:
    """Format a CSV record from the columns in the row's report, plus any passthrough columns."""
    cells = [when(has_column(column.name), format_cell(column)) for column in columns]
    if extras is not None:
        cells.insert(len(VISIT_REPORT_MAIN), transform(extras, text_cell))
    # Quote a record with a single empty cell so that readers don't skip it as a blank line.
    return coalesce(nullif(concat_ws(",", *cells), lit("")), lit('""'))
