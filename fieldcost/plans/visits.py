"""The visit report and its visit-level steps."""

from pyspark.sql import DataFrame, SparkSession

from fieldcost.operators import pricing
from fieldcost.operators.allocation import ALLOCATED_AMOUNT_COLUMNS
from fieldcost.operators.cleaning import (
    VISIT_AMOUNT_COLUMNS,
    VISIT_TEXT_COLUMNS,
    VISIT_TIME_COLUMNS,
)
from fieldcost.operators.costing import Costing
from fieldcost.operators.layout import VISIT_REPORT
from fieldcost.operators.roster import with_roles, with_worker_attributes
from fieldcost.operators.shifts import with_shift_totals
from fieldcost.operators.timeline import TIMELINE_COLUMNS, build_timelines
from fieldcost.operators.visit_report import build_visit_report
from fieldcost.plans.inputs import Inputs
from fieldcost.scale.staging import create_scratch_folder, stage
from fieldcost.settings import DEFAULT_POLICY, PayPolicy
from fieldcost.sources.csv_reports import write_reports

_VISIT = ("row_id", "batch_id")


def visit_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: PayPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Cost every visit export and write one CSV report per export."""
    inputs = Inputs(spark, data_dir)
    report = stage(
        build_visit_report(
            inputs.visit_lines, inputs.roster, inputs.rate_changes, policy
        )
    )
    write_reports(
        report,
        inputs.visit_lines,
        VISIT_REPORT,
        out_dir or create_scratch_folder(spark, "reports"),
    )
    return report


def clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw visit lines to typed columns and drop cancelled and future visits."""
    return Inputs(spark, data_dir).visits.select(
        *_VISIT, *VISIT_TEXT_COLUMNS, *VISIT_TIME_COLUMNS, *VISIT_AMOUNT_COLUMNS
    )


def price_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the planned-maintenance and quote rules, and derive each line's labour value."""
    priced_visits = pricing.price_visits(Inputs(spark, data_dir).visits)
    return priced_visits.select(
        *_VISIT, "price_rule", "material_cost", "material_sell", "total_sell", "labour"
    )


def assign_shifts(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Fill missing home times, map night work to its business date and assign shift IDs."""
    visits = Inputs(spark, data_dir).visits.select(*TIMELINE_COLUMNS)
    return with_shift_totals(build_timelines(visits, policy), visits).select(
        *_VISIT,
        "engineer",
        "job_travel",
        "home_time",
        "business_date",
        "on_site_seconds",
        "shift_id",
    )


def assign_roles(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Label each visit with the worker's role and shift type on that date."""
    inputs = Inputs(spark, data_dir)
    timeline = build_timelines(inputs.visits.select(*TIMELINE_COLUMNS), policy)
    return with_roles(with_worker_attributes(timeline, inputs.roster)).select(
        *_VISIT, "engineer", "business_date", "assisting", "role", "shift_type"
    )


def allocate_job_value(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Allocate each job's revenue and materials to its visits in proportion to on-site time."""
    allocations = Inputs(spark, data_dir).export_costing(policy).shares()
    return allocations.select(
        *_VISIT, "job_number", "engineer", "share", *ALLOCATED_AMOUNT_COLUMNS
    )


def attribute_recalls(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Order each job family's visits and attribute each recall to the preceding lead engineer."""
    inputs = Inputs(spark, data_dir)
    costing = Costing(
        inputs.visits.select(*TIMELINE_COLUMNS, "job_number"), inputs.roster, policy
    )
    return costing.recalls().select(
        *_VISIT, "engineer", "family", "family_seq", "engineer_recall"
    )


def visit_profit(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Allocate each shift's cost to its visits and compute the profit per visit."""
    inputs = Inputs(spark, data_dir)
    visits = inputs.export_costing(policy).visits(
        inputs.rate_changes, blame_recalls=False
    )
    return visits.select(
        *_VISIT,
        "shift_id",
        "row_cost",
        "labour_profit_per_job",
        "parts_profit_per_job",
        "profit_per_job",
    )
