"""Shift-level steps of the visit report, and the reference tables they depend on."""

from pyspark.sql import DataFrame, SparkSession

from fieldcost.analytics import payroll
from fieldcost.notices import log_row_warnings
from fieldcost.operators import roster
from fieldcost.operators.pay_calendar import build_pay_calendar
from fieldcost.operators.profit import with_overhead
from fieldcost.operators.shifts import roll_up_shifts
from fieldcost.operators.timeline import TIMELINE_COLUMNS, build_timelines
from fieldcost.operators.wages import (
    extra_quarter_hours,
    subcontractor_charge,
    with_paid_hours,
    with_wages,
)
from fieldcost.plans.inputs import Inputs
from fieldcost.scale.joins import semi_join
from fieldcost.settings import DEFAULT_POLICY, PayPolicy

_SHIFT_ID_COLUMNS = ("shift_id", "batch_id", "engineer", "business_date")


def load_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the validated roster, one row per worker, and log a warning for duplicate names."""
    workers = Inputs(spark, data_dir).roster
    log_row_warnings(
        roster.find_duplicate_names(workers), "names on the roster more than once"
    )
    return workers


def rate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build contiguous hourly rate periods for each worker."""
    inputs = Inputs(spark, data_dir)
    return roster.build_rate_periods(inputs.roster, inputs.rate_changes)


def pay_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar of pay periods covering the days worked, with visits per day."""
    return build_pay_calendar(Inputs(spark, data_dir).visits)


def shift_rollup(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate each export's visits into shifts with start and end times, hours and pay month."""
    return _shifts(Inputs(spark, data_dir).visits, policy).select(
        *_SHIFT_ID_COLUMNS,
        "visits",
        "shift_start",
        "first_on_site",
        "last_off_site",
        "shift_end",
        "on_site_hours",
        "shift_hours",
        "first_job_to_last_job_hours",
        "pay_month",
        "office_only",
    )


def rate_as_of(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Look up the hourly rate in effect for each shift."""
    shifts = _build_shifts_with_pay_terms(Inputs(spark, data_dir), policy)
    return shifts.select(*_SHIFT_ID_COLUMNS, "weekend", "hourly_rate", "rate_from")


def shift_paid_hours(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each shift's pay regime and its basic, overtime and paid driving hours."""
    shifts = with_paid_hours(
        _build_shifts_with_worker_attributes(Inputs(spark, data_dir), policy), policy
    )
    return shifts.select(
        *_SHIFT_ID_COLUMNS, "regime", "basic_hours", "overtime_hours", "drive_hours"
    )


def subcontractor_pay(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the charge for each subcontractor shift."""
    inputs = Inputs(spark, data_dir)
    subcontractors = (
        inputs.roster.filter("is_subcontractor").select("worker").toDF("engineer")
    )
    shifts = _shifts(semi_join(inputs.visits, subcontractors), policy)
    return shifts.select(
        *_SHIFT_ID_COLUMNS,
        "pay_month",
        shifts.shift_on_site_seconds.alias("on_site_seconds"),
        extra_quarter_hours().alias("extra_quarters"),
        subcontractor_charge(policy).alias("pay"),
    )


def shift_wages(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each shift's wages and their cost to the employer."""
    return _build_shifts_with_wages(Inputs(spark, data_dir), policy).select(
        *_SHIFT_ID_COLUMNS,
        "day_basic_wage",
        "day_overtime_wage",
        "total_pay",
        "wage_pension_ni",
    )


def shifts_paid_twice(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find days for which the same worker is paid in more than one export's report."""
    return payroll.shifts_paid_twice(
        _build_shifts_with_wages(Inputs(spark, data_dir), policy)
    )


def shift_overhead(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each shift's overhead, in total and per on-site hour."""
    shifts = with_overhead(
        _build_shifts_with_worker_attributes(Inputs(spark, data_dir), policy), policy
    )
    return shifts.select(
        *_SHIFT_ID_COLUMNS, "office_only", "overhead", "overhead_per_job"
    )


def shift_profit(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each shift's turnover, cost, profit and margins."""
    return _build_costed_shifts(Inputs(spark, data_dir), policy).select(
        *_SHIFT_ID_COLUMNS,
        "part_cost",
        "part_sell",
        "parts_profit",
        "labour_turnover",
        "total_cost",
        "labour_profit",
        "total_profit",
        "labour_margin",
        "combined_margin",
    )


def shift_bonus(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each shift's bonus or deduction from its margin."""
    shifts = _build_costed_shifts(Inputs(spark, data_dir), policy)
    return shifts.select(*_SHIFT_ID_COLUMNS, "combined_margin", "exempt", "bonus")


def _shifts(visits: DataFrame, policy: PayPolicy) -> DataFrame:
    return roll_up_shifts(build_timelines(visits.select(*TIMELINE_COLUMNS), policy))


def _build_shifts_with_worker_attributes(
    inputs: Inputs, policy: PayPolicy
) -> DataFrame:
    return roster.with_worker_attributes(_shifts(inputs.visits, policy), inputs.roster)


def _build_shifts_with_pay_terms(inputs: Inputs, policy: PayPolicy) -> DataFrame:
    return roster.with_pay_terms(
        _shifts(inputs.visits, policy), inputs.roster, inputs.rate_changes
    )


def _build_shifts_with_wages(inputs: Inputs, policy: PayPolicy) -> DataFrame:
    return with_wages(
        with_paid_hours(_build_shifts_with_pay_terms(inputs, policy), policy), policy
    )


def _build_costed_shifts(inputs: Inputs, policy: PayPolicy) -> DataFrame:
    return inputs.export_costing(policy).shifts(inputs.rate_changes)
