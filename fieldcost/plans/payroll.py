"""Payroll jobs that run on the merged, firm-wide visit history."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldcost.analytics import payroll
from fieldcost.operators.ledgers import timesheet
from fieldcost.operators.roster import with_pay_terms
from fieldcost.operators.wages import with_paid_hours, with_wages
from fieldcost.plans.inputs import Inputs, open_inputs
from fieldcost.scale.staging import create_scratch_folder
from fieldcost.settings import DEFAULT_POLICY, PayPolicy
from fieldcost.stores.ledgers import Payroll

LAST_PAY_RUN = datetime(2026, 1, 5)
PROPOSED_POLICY = replace(
    DEFAULT_POLICY,
    standard_overhead=500,
    weekday_overtime_factor=1.75,
    weekend_minimum_hours=6,
    employer_factor=1.15,
)


def monthly_payroll(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: PayPolicy = DEFAULT_POLICY,
    pay_month: str | None = None,
) -> DataFrame:
    """Write each worker's pay for all pay months, or overwrite only `pay_month` ('YYYY-MM')."""
    table = Payroll(spark, out_dir or create_scratch_folder(spark, "payroll"))
    table.run(
        open_inputs(spark, data_dir).shift_ledger(policy),
        [pay_month] if pay_month else None,
    )
    return table.read()


def payroll_restatements(
    spark: SparkSession,
    data_dir: str,
    policy: PayPolicy = DEFAULT_POLICY,
    paid_at: datetime = LAST_PAY_RUN,
) -> DataFrame:
    """Compute back pay and clawbacks from late-arriving or corrected visits in paid months."""
    shifts_as_paid = Inputs(spark, data_dir, received_before=paid_at).shift_ledger(
        policy
    )
    return payroll.compute_restatements(
        shifts_as_paid, Inputs(spark, data_dir).shift_ledger(policy), paid_at
    )


def unpaid_shifts(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find worked shifts with no pay, and the reason for each."""
    return payroll.unpaid_shifts(
        _build_shifts_with_wages(open_inputs(spark, data_dir), policy)
    )


def home_time_arrears(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the minimum owed for each weekday shift left unpaid due to a missing home time."""
    return payroll.compute_home_time_arrears(
        _build_shifts_with_pay_terms(open_inputs(spark, data_dir), policy), policy
    )


def guaranteed_hours_cost(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the hours paid but not worked under basic days and retainers, and their cost."""
    return payroll.compute_guaranteed_hours_cost(
        _build_shifts_with_wages(open_inputs(spark, data_dir), policy)
    )


def pay_rise_cost(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the cost of rate changes relative to base rates, per worker and pay month."""
    return payroll.pay_rise_cost(
        _build_shifts_with_wages(open_inputs(spark, data_dir), policy), policy
    )


def policy_change_cost(
    spark: SparkSession,
    data_dir: str,
    policy: PayPolicy = DEFAULT_POLICY,
    proposed: PayPolicy = PROPOSED_POLICY,
) -> DataFrame:
    """Compare pay, profit and bonus per pay month under the current and proposed policies."""
    inputs = open_inputs(spark, data_dir)
    shifts = inputs.firm_costing(policy).shifts(inputs.rate_changes)
    return payroll.policy_change_cost(shifts, policy, proposed)


def engineer_league_table(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Rank engineers by profit within each pay month, separately for day and night rosters."""
    return payroll.rank_engineers_by_profit(
        open_inputs(spark, data_dir).shift_ledger(policy)
    )


def payroll_audit_sample(
    spark: SparkSession,
    data_dir: str,
    policy: PayPolicy = DEFAULT_POLICY,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible, weighted audit sample of shifts, stratified by pay month and regime."""
    return payroll.sample_shifts_for_audit(
        _build_shifts_with_wages(open_inputs(spark, data_dir), policy), seed=seed
    )


def _build_shifts_with_wages(inputs: Inputs, policy: PayPolicy) -> DataFrame:
    return with_wages(
        with_paid_hours(_build_shifts_with_pay_terms(inputs, policy), policy), policy
    )


def _build_shifts_with_pay_terms(inputs: Inputs, policy: PayPolicy) -> DataFrame:
    """Join pay terms to the timesheet, skipping revenue allocation since wages do not need it."""
    return with_pay_terms(
        timesheet(inputs.updates, policy), inputs.roster, inputs.rate_changes
    )
