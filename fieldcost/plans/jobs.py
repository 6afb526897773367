"""Profitability and work pattern analysis for jobs, customers and sites."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from fieldcost.analytics import bridge, chargebacks, jobs, profitability, quotes
from fieldcost.operators.cleaning import VISIT_AMOUNT_COLUMNS
from fieldcost.operators.history import WORK_TYPE_COLUMNS
from fieldcost.operators.ledgers import build_costed_visits
from fieldcost.plans.inputs import open_inputs
from fieldcost.settings import DEFAULT_POLICY, PayPolicy


def job_profitability(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute revenue, costs, profit and margin per job across all visits and exports."""
    return profitability.compute_job_profitability(
        open_inputs(spark, data_dir).visit_ledger(policy)
    )


def customer_site_profit(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Roll up profit by site, by customer and for the whole firm."""
    return profitability.compute_customer_site_profit(
        open_inputs(spark, data_dir).visit_ledger(policy)
    )


def work_mix_margins(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute margins by pay month, job type and trade, with all subtotals."""
    return profitability.compute_work_mix_margins(
        open_inputs(spark, data_dir).visit_ledger(policy)
    )


def profit_bridge(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Break down each pay month's profit change by hours, work mix, prices, materials and staff."""
    return bridge.compute_profit_bridge(
        open_inputs(spark, data_dir).visit_ledger(policy)
    )


def recall_scorecard(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the recall rate and recall cost for each lead engineer."""
    ledger = open_inputs(spark, data_dir).visit_ledger(policy, blame_recalls=True)
    return profitability.build_recall_scorecard(ledger)


def recall_chargebacks(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Charge each recall's loss to the responsible shift; restate both shifts' profit and bonus."""
    inputs = open_inputs(spark, data_dir)
    visits = inputs.firm_costing(policy).visits(
        inputs.rate_changes, blame_recalls=False
    )
    return chargebacks.compute_recall_chargebacks(visits, policy)


def quote_conversion(
    spark: SparkSession,
    data_dir: str,
    policy: PayPolicy = DEFAULT_POLICY,
    today: date | None = None,
) -> DataFrame:
    """Return each quote's origin, time to conversion and value won.

    Open quotes are aged as of `today`, which defaults to the date of the latest export.
    """
    inputs = open_inputs(spark, data_dir)
    today = today or inputs.visit_lines.agg(to_date(F.max("received_at"))).first()[0]
    costing_args = inputs.roster, inputs.rate_changes, policy
    visits = build_costed_visits(
        inputs.updates, *costing_args, blame_recalls=False, carry=["quote_number"]
    )
    return quotes.compute_quote_conversion(visits, today)


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Reconcile each job's allocated revenue with its price, per export."""
    allocations = open_inputs(spark, data_dir).export_costing(policy).shares()
    return profitability.reconcile_revenue(allocations)


def cost_reconciliation(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Reconcile each pay month's shift costs with the amount allocated to jobs."""
    inputs = open_inputs(spark, data_dir)
    visits = inputs.firm_costing(policy).visits(
        inputs.rate_changes, blame_recalls=False
    )
    return profitability.cost_reconciliation(visits)


def first_time_fix_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of call-outs that needed no return visit, by trade and month."""
    history = open_inputs(spark, data_dir).history("time_off_site", *WORK_TYPE_COLUMNS)
    return jobs.compute_first_time_fix_rate(history)


def unpriced_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chargeable jobs that were worked on but have no price, so would never be invoiced."""
    columns = ("job_type", "customer_name", "time_off_site", *VISIT_AMOUNT_COLUMNS)
    return jobs.find_unpriced_jobs(open_inputs(spark, data_dir).history(*columns))


def uninvoiced_work(
    spark: SparkSession, data_dir: str, band_days: int = 30
) -> DataFrame:
    """Bucket each customer's completed, uninvoiced jobs by age, so the oldest are billed first."""
    columns = ("job_type", "customer_name", "time_off_site", "total_sell", "job_ref_1")
    return jobs.summarize_uninvoiced_work(
        open_inputs(spark, data_dir).history(*columns), band_days
    )


def repeat_site_callouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated call-outs for the same site and trade, which suggest unresolved faults."""
    history = open_inputs(spark, data_dir).history(
        "customer_name", "site_name", *WORK_TYPE_COLUMNS
    )
    return jobs.find_repeat_site_callouts(history)


def linked_job_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked call-outs, quotes, follow-on work and recalls into cases."""
    history = open_inputs(spark, data_dir).history(
        "quote_number", "customer_order_number", "customer_name"
    )
    return jobs.group_jobs_into_cases(history)


def unusual_visit_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits whose duration is an outlier for their work type."""
    return jobs.find_visit_length_outliers(
        open_inputs(spark, data_dir).history("time_off_site", *WORK_TYPE_COLUMNS)
    )
