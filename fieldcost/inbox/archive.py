"""Rebuild the costed shift history from published reports when the source exports are gone."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    get,
    isnull,
    max_by,
    regexp_replace,
    struct,
    when,
)

from fieldcost.functions.columns import null_to_false
from fieldcost.functions.text import empty_to_null
from fieldcost.notices import log_row_warnings
from fieldcost.operators.layout import VISIT_REPORT
from fieldcost.scale.joins import semi_join, anti_join, lookup_join
from fieldcost.scale.staging import scratch_scope, stage
from fieldcost.sources.csv_exports import CsvScan, is_csv, scan_csv_files
from fieldcost.sources.published import list_published_parts, verify_parts
from fieldcost.sources.stored import (
    UpsertTable,
    MergeOnReadTable,
    VersionedTable,
    partition_by_month,
)

_HEADERS = {column.name: column.header for column in VISIT_REPORT}
_EDITION_KEYS = ("report_name", "edition")
_SHIFT_KEY_TYPES = {"engineer": "string", "real_date_each_row": "date"}
_MEASURE_TYPES = {
    "pay_month": "string",
    "role": "string",
    "on_site_hours": "double",
    "total_pay": "double",
    "total_cost": "double",
    "labour_turnover": "double",
    "part_sell": "double",
    "total_profit": "double",
    "bonus": "int",
}
_REPORT_TIMESTAMP_PATTERN = r"(?s)\A.*_clean_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d).*"


class ReportArchive:
    """Archive of the shifts in all loaded visit reports, stored as published under `path`.

    Shifts are tagged with their report's edition and become visible only once that edition is
    committed as current. An interrupted load is never visible, and a new edition replaces the old.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        shifts = VersionedTable(
            spark, f"{path}/shifts", partition_by_month("published_at")
        )
        self._shifts = MergeOnReadTable(shifts, lambda df: df.distinct())
        self._editions = UpsertTable(
            VersionedTable(spark, f"{path}/editions"), ["report_name"]
        )

    @scratch_scope()
    def load(self, folder: str) -> None:
        """Ingest new and replaced reports, each a single file or a folder of part files.

        Only the parts listed in a report's marker are read, and they are verified against it, so
        output from two runs is never mixed. A report that is incomplete, corrupt or concurrently
        replaced is skipped with a warning until a later load. Any earlier edition stays current.
        """
        parts = list_published_parts(self._spark, folder).filter(is_csv("report_name"))
        if not self._editions.is_new():
            parts = anti_join(parts, self._editions.read())
        parts = stage(parts)
        scan = scan_csv_files(parts.dropna(subset="edition"), folder)

        problem = coalesce("fault", when(isnull("edition"), "unfinished")).alias(
            "problem"
        )
        checks = verify_parts(parts, folder).select("report_name", problem)
        invalid_reports = stage(
            checks.union(scan.files.select(*checks.columns)).dropna()
        )
        log_row_warnings(invalid_reports, "not loaded")
        valid_files = anti_join(scan.files, invalid_reports.select("report_name"))
        if self._editions.is_new() or not valid_files.isEmpty():
            self._shifts.merge(_read_report_shifts(scan, valid_files))
            self._editions.upsert(valid_files.select(*_EDITION_KEYS).distinct())

    def read(self) -> DataFrame:
        """Return shifts, flagged `reported_again` if a later report has the same engineer and date."""
        shifts = semi_join(self._shifts.read(), self._editions.read()).drop("edition")
        shift_keys = ["engineer", "business_date"]
        report_order = struct("published_at", "report_name")
        latest = (
            shifts.dropna(subset=shift_keys)
            .groupBy(*shift_keys)
            .agg(F.max(report_order).alias("latest"))
        )
        reported_again = null_to_false(report_order < col("latest")).alias(
            "reported_again"
        )
        return lookup_join(shifts, latest, shift_keys).select(
            *shifts.columns, reported_again
        )


def _read_report_shifts(scan: CsvScan, files: DataFrame) -> DataFrame:
    """Group each report's records by engineer and date, taking measures from the last record."""
    column_types = _SHIFT_KEY_TYPES | _MEASURE_TYPES
    running_total = F.sum("records").over(
        Window.partitionBy("report_name").orderBy("file_name")
    )
    positions = array(
        *[array_position("header", _HEADERS[name]).cast("int") for name in column_types]
    )
    parts = files.filter(
        array_contains("header", _HEADERS["real_date_each_row"])
    ).withColumns({"lines_before": running_total - col("records"), "places": positions})
    typed_columns = {
        name: empty_to_null(get("cells", col("places")[index] - 1)).try_cast(data_type)
        for index, (name, data_type) in enumerate(column_types.items())
    }
    line_no = col("lines_before") + col("record_no")
    return (
        scan.records(parts, *_EDITION_KEYS, "lines_before", "places")
        .withColumns(typed_columns)
        .groupBy(
            *_EDITION_KEYS, "engineer", col("real_date_each_row").alias("business_date")
        )
        .agg(
            count("*").alias("visits"),
            F.max(line_no).alias("line_no"),
            max_by(struct(*_MEASURE_TYPES), line_no).alias("last"),
        )
        .select(
            *_EDITION_KEYS,
            "line_no",
            _parse_published_at().alias("published_at"),
            "engineer",
            "business_date",
            "visits",
            "last.*",
        )
    )


def _parse_published_at() -> Column:
    return regexp_replace(
        "report_name", _REPORT_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")
