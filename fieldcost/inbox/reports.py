"""Build visit and parts reports from scanned files, resolving columns against each file's header.

Column positions and missing columns are computed once per file and attached to its records as
data, so a single job can cost all files regardless of how many layouts they have.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    col,
    concat,
    element_at,
    expr,
    get,
    lit,
    sequence,
    transform,
    try_element_at,
    when,
)

from fieldcost.functions.columns import ColumnOrName
from fieldcost.functions.text import strip
from fieldcost.inbox.routing import get_reportable_files
from fieldcost.operators.cleaning import UNUSED_COLUMNS
from fieldcost.operators.layout import VISIT_REPORT
from fieldcost.operators.parts import (
    PRICE_COLUMNS,
    TYPED_COLUMN_NAMES,
    build_parts_report,
    number_part_lines,
)
from fieldcost.operators.steps import StepConditions
from fieldcost.operators.visit_report import build_visit_report
from fieldcost.scale.codegen import compiled_apart
from fieldcost.settings import DEFAULT_POLICY, PayPolicy
from fieldcost.sources.csv_exports import CsvScan, cell_value
from fieldcost.sources.schemas import PART_HEADERS, VISIT_HEADERS

_MEASURE_COLUMNS = [
    column for column in VISIT_REPORT if column.name not in VISIT_HEADERS
]


def resolve_visit_layouts(routed: DataFrame) -> DataFrame:
    """Return the reportable visit files with the column layout derived from each header.

    `places` holds the header position of each known column, and `extra_places` the positions of
    unknown passthrough columns. If one shares a header with a measure, the measure takes precedence.
    `absent` lists the columns that are missing from the file or must be omitted from its report.
    """
    no_shifts = col("verdict") == "no_shifts"
    missing = array_except(
        _absent_columns(list(VISIT_HEADERS)), lit(list(UNUSED_COLUMNS))
    )
    shift_measures = lit(
        [column.name for column in _MEASURE_COLUMNS if not column.standard]
    )
    absent = when(no_shifts, concat(missing, shift_measures)).otherwise(missing)

    def is_passthrough(position: Column) -> Column:
        header = element_at("header", position)
        is_standard = header.isin(
            [column.header for column in _MEASURE_COLUMNS if column.standard]
        )
        is_optional = header.isin(
            [column.header for column in _MEASURE_COLUMNS if not column.standard]
        )
        return ~is_standard & (no_shifts | ~is_optional)

    unknown_positions = array_except(sequence(lit(1), array_size("header")), "places")
    return (
        get_reportable_files(routed, "visits")
        .withColumn("places", _header_positions(VISIT_HEADERS))
        .withColumns(
            {
                "absent": absent,
                "extra_places": F.filter(unknown_positions, is_passthrough),
            }
        )
    )


def resolve_parts_layouts(routed: DataFrame) -> DataFrame:
    """Like `resolve_visit_layouts`, for parts files. Trims headers and drops unknown columns."""
    return (
        get_reportable_files(routed, "parts")
        .withColumn("header", transform("header", strip))
        .withColumn("places", _header_positions(PART_HEADERS))
        .withColumn(
            "absent",
            _absent_columns(
                [TYPED_COLUMN_NAMES.get(name, name) for name in PART_HEADERS]
            ),
        )
    )


def build_visit_reports(
    scan: CsvScan,
    layouts: DataFrame,
    roster: DataFrame,
    rate_changes: DataFrame,
    policy: PayPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build each file's visit report, skipping steps whose input columns are missing.

    Each row also includes its file's `absent` list and the passthrough column values as `extras`.
    """
    records = scan.records(layouts, "modified_at", "places", "extra_places", "absent")
    extras = transform(
        "extra_places", lambda pos: cell_value(try_element_at("cells", pos))
    )
    lines = to_raw_lines(records, VISIT_HEADERS, extras.alias("extras"), "absent")
    conditions = StepConditions(
        ppm_fallback=has_column("total_sell") & has_column("job_ref_1"),
        labour=has_column("total_sell") & has_column("material_sell"),
        sharing=has_column("total_sell")
        & has_column("job_number")
        & has_column("pay_month"),
        shifts=has_column("pay_month"),
    )
    return build_visit_report(
        lines, roster, rate_changes, policy, conditions, ["absent", "extras"]
    )


def build_parts_reports(scan: CsvScan, layouts: DataFrame) -> DataFrame:
    """Build each file's parts report, including `absent`. Missing price columns are null, not 0."""
    return _nullify_absent_prices(
        build_parts_report(_read_raw_part_lines(scan, layouts))
    )


def build_parts_report_lines(scan: CsvScan, layouts: DataFrame) -> DataFrame:
    """Build the parts report with one row per part line, with its `quantity` and first `line_no`."""
    return _nullify_absent_prices(
        number_part_lines(_read_raw_part_lines(scan, layouts))
    )


def to_raw_lines(
    records: DataFrame, headers: Mapping[str, str], *extra_columns: ColumnOrName
) -> DataFrame:
    """Map records to the raw table schema for `headers`, using the column positions in `places`."""
    cells = {
        name: expr(f"get(cells, places[{index}] - 1)")
        for index, name in enumerate(headers)
    }
    return compiled_apart(records.withColumns(cells)).select(
        col("record_no").alias("row_id"),
        col("file_name").alias("batch_id"),
        col("modified_at").alias("received_at"),
        *[cell_value(col(name)).alias(name) for name in headers],
        *extra_columns,
    )


def has_column(name: str) -> Column:
    """Return whether the named column is present, i.e. not in the row's `absent` list."""
    return expr(f"NOT array_contains(absent, '{name}')")


def _read_raw_part_lines(scan: CsvScan, layouts: DataFrame) -> DataFrame:
    records = scan.records(layouts, "modified_at", "places", "absent")
    return to_raw_lines(records, PART_HEADERS, "absent")


def _nullify_absent_prices(report: DataFrame) -> DataFrame:
    return report.withColumns(
        {name: when(has_column(name), col(name)) for name in PRICE_COLUMNS}
    )


def _header_positions(headers: Mapping[str, str]) -> Column:
    """Return the 1-based position of each header's first occurrence, or 0 if it is missing."""
    expected_headers = lit(list(headers.values()))
    return transform(
        expected_headers, lambda name: array_position("header", name).cast("int")
    )


def _absent_columns(names: list[str]) -> Column:
    """Return the names missing from the header. `names` must be in the same order as `places`."""
    return F.filter(lit(names), lambda _, index: get("places", index) == 0)
