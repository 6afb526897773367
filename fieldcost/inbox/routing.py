"""Classify pending files by export type and determine how fully each can be costed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    left,
    length,
    lit,
    octet_length,
    row_number,
    translate,
    when,
)

from fieldcost.functions.columns import null_to_zero
from fieldcost.sources.csv_exports import is_csv
from fieldcost.sources.csv_reports import LONGEST_NAME, NAME_TOO_LONG

_REQUIRED_REPORT_HEADERS = ("Engineer", "Job Travel")
_SHIFT_PREREQUISITE_HEADERS = ("Home Time", "Material Cost", "Material Sell")
_REQUIRED_SHIFT_HEADERS = ("Time on Site", "Time off Site")


def route_files(files: DataFrame) -> DataFrame:
    """Add `kind`, `verdict`, `missing_headers` and, if reportable, `report_name` to scanned files.

    A file with 'required' in its name is a parts export and is accepted with any header. A visit
    export is 'accepted', reported with 'no_shifts', or 'rejected', based on its missing headers.
    """
    is_parts = col("file_name").rlike("(?i)required")
    verdict = (
        when(~is_csv(), "ignored")
        .when(col("problem").isNotNull(), "unreadable")
        .when(is_parts, "accepted")
        .when(_has_missing_headers(_REQUIRED_REPORT_HEADERS), "rejected")
        .when(_has_missing_headers(_SHIFT_PREREQUISITE_HEADERS), "no_shifts")
        .when(_has_missing_headers(_REQUIRED_SHIFT_HEADERS), "rejected")
        .otherwise("accepted")
    )
    missing = _missing_headers(
        _REQUIRED_REPORT_HEADERS + _SHIFT_PREREQUISITE_HEADERS + _REQUIRED_SHIFT_HEADERS
    )
    missing_headers = when(is_parts, "").otherwise(array_join(missing, ","))
    rejection_reason = when(
        col("verdict") == "rejected", concat(lit("lacks "), "missing_headers")
    )
    return files.withColumns(
        {
            "kind": when(is_parts, "parts").otherwise("visits"),
            "verdict": verdict,
            "missing_headers": when(isnull("problem"), missing_headers),
        }
    ).withColumns(
        {
            "report_name": when(
                col("verdict").isin("accepted", "no_shifts"), _report_name()
            ),
            "problem": coalesce("problem", rejection_reason),
        }
    )


def with_unique_report_names(
    routed: DataFrame, previous_files: DataFrame | None = None
) -> DataFrame:
    """Ensure each `report_name` is unique and short enough to publish.

    Exports that differ only in the case of '.csv' and arrive in the same second would collide, so
    all but the first get a numeric suffix, continuing from any reported `previous_files`. A file
    whose report name exceeds the file system limit is rejected and gets no report name.
    """
    is_reported = col("report_name").isNotNull()
    candidates = routed.filter(is_reported).select("file_name", "report_name")
    if previous_files is not None:
        existing_names = previous_files.filter(is_reported).select(
            _report_name().alias("report_name")
        )
        candidates = candidates.unionByName(existing_names, allowMissingColumns=True)
    row_num = row_number().over(Window.partitionBy("report_name").orderBy("file_name"))
    stem = concat_ws("_", _stem("report_name"), when(row_num > 1, row_num))
    unique_names = candidates.select(
        "file_name", concat(stem, lit(".csv")).alias("report_name")
    )
    rejected_values = {
        "report_name": None,
        "verdict": "rejected",
        "problem": NAME_TOO_LONG,
    }
    too_long = octet_length("report_name") > LONGEST_NAME
    return (
        routed.drop("report_name")
        .join(unique_names, "file_name", "left")
        .withColumns(
            {c: when(too_long, v).otherwise(col(c)) for c, v in rejected_values.items()}
        )
    )


def get_failed_files(routed: DataFrame) -> DataFrame:
    """Return the name and `problem` of each unreadable or rejected file."""
    has_failed = col("verdict").isin("unreadable", "rejected")
    return routed.filter(has_failed).select("file_name", "problem")


def get_reportable_files(routed: DataFrame, kind: str) -> DataFrame:
    """Return the files of the given kind that will produce a report."""
    return routed.filter(col("report_name").isNotNull() & (col("kind") == kind))


def count_reportable_records(routed: DataFrame) -> int:
    """Count the data records across all files that will produce a report."""
    return (
        routed.filter(col("report_name").isNotNull())
        .agg(null_to_zero(F.sum("records")))
        .first()[0]
    )


def _missing_headers(headers: tuple[str, ...]) -> Column:
    return array_except(lit(list(headers)), "header")


def _has_missing_headers(headers: tuple[str, ...]) -> Column:
    return array_size(_missing_headers(headers)) > 0


def _stem(column_name: str) -> Column:
    return left(column_name, length(column_name) - len(".csv"))


def _report_name() -> Column:
    timestamp = translate(left(col("modified_at").cast("string"), lit(19)), " -:", "_")
    return concat(_stem("file_name"), lit("_clean_"), timestamp, lit(".csv"))
