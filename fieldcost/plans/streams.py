"""Streaming jobs. Each processes new files incrementally and returns its stored result.

Rerun a job with the same `out_dir` to resume from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from fieldcost.analytics.payroll import compute_report_totals
from fieldcost.plans.inputs import Inputs
from fieldcost.scale.staging import create_scratch_folder
from fieldcost.settings import DEFAULT_POLICY, PayPolicy
from fieldcost.sources.tables import stream_lines
from fieldcost.streaming.live_tables import (
    LiveCustomerActivity,
    LiveJobBoard,
    LivePartUsage,
    LiveTimesheet,
    LiveUnmatchedParts,
    LiveVisitReports,
)


def stream_visit_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: PayPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Maintain a stored visit report for each export and return the totals per report."""
    inputs = Inputs(spark, data_dir)
    path = out_dir or create_scratch_folder(spark, "live-reports")
    reports = LiveVisitReports(spark, path, inputs.roster, inputs.rate_changes, policy)
    reports.follow(stream_lines(spark, data_dir, "visit_rows"))
    return compute_report_totals(reports.read())


def stream_shift_timesheet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: PayPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Update the timesheet incrementally as visits, corrections and cancellations arrive."""
    timesheet = LiveTimesheet(
        spark, out_dir or create_scratch_folder(spark, "live-timesheet"), policy
    )
    timesheet.follow(stream_lines(spark, data_dir, "visit_rows"))
    return timesheet.read()


def stream_customer_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count visits and recalls per customer in seven-day windows, deduplicating re-sent lines."""
    activity = LiveCustomerActivity(
        spark, out_dir or create_scratch_folder(spark, "live-activity")
    )
    activity.follow(stream_lines(spark, data_dir, "visit_rows"))
    return activity.read()


def stream_job_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each job's latest status and engineer."""
    job_board = LiveJobBoard(
        spark, out_dir or create_scratch_folder(spark, "live-board")
    )
    job_board.follow(stream_lines(spark, data_dir, "visit_rows"))
    return job_board.read()


def stream_part_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain weekly usage per part, retracting lines superseded by a newer parts list."""
    usage = LivePartUsage(spark, out_dir or create_scratch_folder(spark, "live-usage"))
    usage.follow(stream_lines(spark, data_dir, "part_lines"))
    return usage.read()


def stream_unmatched_parts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find part lines for which no visit with the same engineer and job arrives within a day."""
    unmatched = LiveUnmatchedParts(
        spark, out_dir or create_scratch_folder(spark, "live-unmatched")
    )
    unmatched.follow(
        stream_lines(spark, data_dir, "part_lines"),
        stream_lines(spark, data_dir, "visit_rows"),
    )
    return unmatched.read()
