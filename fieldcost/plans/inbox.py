"""Jobs that process the CSV exports in the `inbox_files` table after unpacking them to a folder.

To ingest from a real drop folder, use `fieldcost.streaming.inbox.InboxIngest`.
"""

from pyspark.sql import DataFrame, SparkSession

from fieldcost.inbox.loading import ExportLoader
from fieldcost.inbox.publishing import build_report_lines
from fieldcost.inbox.reports import (
    resolve_parts_layouts,
    build_parts_reports,
    resolve_visit_layouts,
    build_visit_reports,
)
from fieldcost.inbox.routing import (
    get_failed_files,
    count_reportable_records,
    route_files,
    with_unique_report_names,
)
from fieldcost.notices import log_row_warnings
from fieldcost.operators.allocation import ALLOCATED_AMOUNT_COLUMNS
from fieldcost.operators.layout import PARTS_REPORT
from fieldcost.plans.inputs import Inputs
from fieldcost.scale.staging import create_scratch_folder, stage
from fieldcost.settings import DEFAULT_POLICY, PayPolicy
from fieldcost.sources.csv_exports import CsvScan, describe_csv_files, scan_csv_files
from fieldcost.sources.csv_reports import laid_out
from fieldcost.sources.files import unpack_files
from fieldcost.sources.stored import VersionedTable
from fieldcost.sources.tables import read_table
from fieldcost.streaming.inbox import InboxIngest

_FILE_COLUMN_ALIASES = {"batch_id": "file_name", "row_id": "record_no"}


def ingest_inbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: PayPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish each file's report to `reports` and `mirror`, and return the outcome per file."""
    inputs, (listing, inbox_dir) = Inputs(spark, data_dir), _unpack_inbox(
        spark, data_dir
    )
    out_dir = out_dir or create_scratch_folder(spark, "reports")
    ingest = InboxIngest(
        spark,
        inbox_dir,
        f"{out_dir}/reports",
        f"{out_dir}/mirror",
        create_scratch_folder(spark, "inbox-state"),
        inputs.roster,
        inputs.rate_changes,
        policy,
        archive=create_scratch_folder(spark, "retired"),
        arrivals=listing,
    )
    return ingest.drain().select(
        "file_name", "outcome", "report_name", "rows_in", "rows_out", "mirror_rows"
    )


def load_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load accepted files into the raw tables idempotently and return the assigned IDs."""
    loader = ExportLoader(spark, out_dir or create_scratch_folder(spark, "tables"))
    return loader.load(*_scan_and_route_inbox(spark, data_dir))


def scan_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every export cell mapped to its file's header, and record unreadable files."""
    scan, routed_files = _scan_and_route_inbox(spark, data_dir)
    _store_failures(
        get_failed_files(routed_files.filter("verdict = 'unreadable'")),
        out_dir,
        "unreadable",
    )
    return scan.cells()


def check_export_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file's schema supports full, partial or no costing."""
    routed_files = route_files(describe_csv_files(*_unpack_inbox(spark, data_dir)))
    return routed_files.select(
        "file_name", "kind", "verdict", "missing_headers", "records"
    )


def partial_schema_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: PayPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Cost each visit file using its available columns, and record the reason for any failure."""
    inputs, (scan, routed_files) = Inputs(spark, data_dir), _scan_and_route_inbox(
        spark, data_dir
    )
    _store_failures(
        get_failed_files(routed_files.filter("kind = 'visits'")), out_dir, "not costed"
    )
    report = build_visit_reports(
        scan,
        resolve_visit_layouts(routed_files),
        inputs.roster,
        inputs.rate_changes,
        policy,
    )
    return report.withColumnsRenamed(_FILE_COLUMN_ALIASES).select(
        "file_name",
        "record_no",
        "line_no",
        "job_number",
        "engineer",
        "job_travel",
        *ALLOCATED_AMOUNT_COLUMNS,
        "pay_month",
        "total_pay",
        "total_profit",
        "bonus",
        "role",
        "engineer_recall",
        "shift_type",
    )


def inbox_parts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report for each parts file, regardless of which headers it has."""
    scan, routed_files = _scan_and_route_inbox(spark, data_dir)
    report = build_parts_reports(
        scan, resolve_parts_layouts(routed_files)
    ).withColumnsRenamed(_FILE_COLUMN_ALIASES)
    return report.select(
        "file_name", "record_no", "unit_no", "line_no", *[c.name for c in PARTS_REPORT]
    )


def report_layout(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the lines of each report's part files as published, with the header as line 0."""
    inputs, (scan, routed_files) = Inputs(spark, data_dir), _scan_and_route_inbox(
        spark, data_dir
    )
    named_files = stage(with_unique_report_names(routed_files))
    reports, lines = build_report_lines(
        scan, named_files, inputs.roster, inputs.rate_changes, policy
    )
    return laid_out(reports, lines, row_count=count_reportable_records(named_files))


def _store_failures(failures: DataFrame, out_dir: str | None, log_label: str) -> None:
    spark = failures.sparkSession
    table = VersionedTable(spark, out_dir or create_scratch_folder(spark, "failures"))
    table.replace(failures)
    log_row_warnings(table.read(), log_label)


def _unpack_inbox(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    inbox_dir = create_scratch_folder(spark, "inbox")
    return (
        unpack_files(read_table(spark, data_dir, "inbox_files"), inbox_dir),
        inbox_dir,
    )


def _scan_and_route_inbox(
    spark: SparkSession, data_dir: str
) -> tuple[CsvScan, DataFrame]:
    scan = scan_csv_files(*_unpack_inbox(spark, data_dir))
    return scan, route_files(scan.files)
