"""Payroll summaries, audits and what-if analyses."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    concat,
    count,
    count_if,
    isnull,
    lag,
    lit,
    to_date,
    when,
    xxhash64,
)

from fieldcost.functions.columns import clip_lower, null_to_zero, percent_of
from fieldcost.functions.money import (
    pounds_to_pence,
    prorate,
    sum_money,
    round_sum_to_penny,
)
from fieldcost.functions.pay_periods import pay_month
from fieldcost.functions.times import (
    HOUR,
    seconds_between,
    sum_hours,
    timestamp_ntz_literal,
)
from fieldcost.operators.costing import cost_shifts
from fieldcost.operators.wages import is_paid_per_shift, with_paid_hours, with_wages
from fieldcost.scale.codegen import compiled_apart, with_columns_no_pushdown
from fieldcost.scale.groups import GroupOperations, within_groups
from fieldcost.scale.ordered import row_position
from fieldcost.scale.staging import stage_if_large
from fieldcost.settings import DEFAULT_POLICY, PayPolicy

_SHIFT_BOUNDARY_SETTINGS = ("rest_hours", "night_ends_hour")


def monthly_payroll(shifts: DataFrame) -> DataFrame:
    """Sum the shift ledger's hours, wages, bonus and employer cost by worker and pay month."""
    return shifts.groupBy("engineer", "pay_month").agg(
        count("*").alias("shifts"),
        sum_hours("on_site_hours").alias("on_site_hours"),
        sum_hours("overtime_hours").alias("overtime_hours"),
        sum_money("day_basic_wage").alias("basic_wage"),
        sum_money("day_overtime_wage").alias("overtime_wage"),
        sum_money("total_pay").alias("total_pay"),
        F.sum("bonus").alias("bonus"),
        sum_money(col("total_pay") + col("bonus")).alias("gross_pay"),
        sum_money("wage_pension_ni").alias("employer_cost"),
    )


def compute_restatements(
    paid_ledger: DataFrame, final_ledger: DataFrame, paid_at: datetime
) -> DataFrame:
    """Compute back pay and clawbacks for the pay months that had closed by `paid_at`.

    `paid_ledger` is the shift ledger as of `paid_at`, and `final_ledger` is the current one.
    """
    is_closed = col("pay_month") < pay_month(timestamp_ntz_literal(paid_at))

    def select_gross_pay(shifts: DataFrame, output_col: str) -> DataFrame:
        gross_pay = (col("total_pay") + col("bonus")).alias(output_col)
        return shifts.select("engineer", "pay_month", gross_pay)

    return (
        select_gross_pay(paid_ledger, "paid")
        .unionByName(select_gross_pay(final_ledger, "final"), allowMissingColumns=True)
        .filter(col("engineer").isNotNull() & is_closed)
        .groupBy("engineer", "pay_month")
        .agg(
            count("paid").alias("paid_shifts"),
            count("final").alias("final_shifts"),
            sum_money("paid").alias("paid_gross"),
            sum_money("final").alias("final_gross"),
        )
        .filter(col("final_gross") != col("paid_gross"))
        .withColumn(
            "adjustment", round_sum_to_penny(col("final_gross") - col("paid_gross"))
        )
    )


def unpaid_shifts(shifts: DataFrame) -> DataFrame:
    """Find worked shifts with zero pay and the likely reason. `shifts` must include wages."""
    reason = (
        when(isnull("engineer"), "no_engineer")
        .when(col("hourly_rate") == 0, "no_rate")
        .when(isnull("shift_end"), "no_home_time")
        .when(col("shift_end") <= col("shift_start"), "home_before_start")
        .otherwise("other")
    )
    worked_shifts = shifts.filter(is_paid_per_shift() & (col("on_site_hours") > 0))
    return (
        with_columns_no_pushdown(
            worked_shifts, {"reason": when(col("total_pay") == 0, reason)}
        )
        .dropna(subset="reason")
        .select(
            "shift_id",
            "engineer",
            "business_date",
            "pay_month",
            "on_site_hours",
            "reason",
        )
    )


def compute_home_time_arrears(
    shifts: DataFrame, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the pay owed for shifts that are unpaid only because the home time is missing.

    `shifts` must include pay terms. Each shift is priced as if it ended on leaving the last site.
    This excludes the drive home, so the result is a lower bound on what is owed.
    """
    imputed_shifts = shifts.filter(isnull("shift_end")).withColumn(
        "shift_end", col("last_off_site")
    )
    # The other regimes pay by time on site, with or without a home time.
    weekday_shifts = with_paid_hours(imputed_shifts, policy).filter(
        col("regime") == "weekday"
    )
    priced_shifts = with_wages(compiled_apart(weekday_shifts), policy)
    arrears_exprs = {
        "owed_pay": col("total_pay"),
        "employer_cost": col("wage_pension_ni"),
    }
    shift_cols = (
        "shift_id",
        "engineer",
        "business_date",
        "pay_month",
        "shift_start",
        "last_off_site",
    )
    return (
        with_columns_no_pushdown(priced_shifts, arrears_exprs)
        .filter(col("owed_pay") > 0)
        .select(*shift_cols, *arrears_exprs)
    )


def compute_guaranteed_hours_cost(shifts: DataFrame) -> DataFrame:
    """Sum the hours and wages paid to reach a guaranteed minimum, by worker, pay month and regime.

    Weekday shifts are topped up to the basic day, measured door to door. Weekend and on-site work
    is topped up to its retainer, measured by time on site. Both are paid at the standard rate.
    """
    is_weekday = col("regime") == "weekday"
    paid_seconds = col("basic_seconds") + when(is_weekday, 0).otherwise(
        col("overtime_seconds")
    )
    shift_seconds = seconds_between("shift_start", "shift_end")
    worked_seconds = when(is_weekday, shift_seconds).otherwise(
        col("shift_on_site_seconds")
    )
    return (
        shifts.withColumn("top_up", paid_seconds - clip_lower(worked_seconds, 0))
        .filter(is_paid_per_shift() & (col("top_up") > 0))
        .groupBy("engineer", "pay_month", "regime")
        .agg(
            count("*").alias("short_shifts"),
            (F.sum("top_up") / HOUR).alias("top_up_hours"),
            sum_money(prorate("hourly_rate", "top_up", lit(HOUR))).alias("top_up_pay"),
        )
    )


def shifts_paid_twice(shifts: DataFrame) -> DataFrame:
    """Find the worker and business date pairs that are paid in more than one export's report.

    Exports can overlap or be resent, and each is costed independently. `excess_pay` is the total
    pay across all reports minus the highest single payment.
    """
    return (
        shifts.dropna(subset=["engineer", "business_date"])
        .withColumn("paying_export", when(col("total_pay") > 0, col("batch_id")))
        .groupBy("engineer", "business_date")
        .agg(
            count("paying_export").alias("exports"),
            F.min("paying_export").alias("first_batch_id"),
            F.max("paying_export").alias("last_batch_id"),
            sum_money("total_pay").alias("total_pay"),
            round_sum_to_penny(sum_money("total_pay") - F.max("total_pay")).alias(
                "excess_pay"
            ),
        )
        .filter(col("exports") > 1)
    )


def pay_rise_cost(shifts: DataFrame, policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Compute the cost of rate changes per worker and pay month by repricing at base rates.

    `shifts` must include wages.
    """
    actual_shifts = compiled_apart(shifts).withColumnsRenamed(
        {"total_pay": "actual_pay", "wage_pension_ni": "actual_cost"}
    )
    repriced_shifts = with_wages(
        actual_shifts.withColumn("hourly_rate", col("base_rate")), policy
    )
    return (
        repriced_shifts.groupBy("engineer", "pay_month")
        .agg(
            count_if(col("actual_pay") != col("total_pay")).alias("changed_shifts"),
            sum_money("actual_pay").alias("actual_pay"),
            sum_money("total_pay").alias("base_pay"),
            sum_money(col("actual_pay") - col("total_pay")).alias("extra_pay"),
            sum_money(col("actual_cost") - col("wage_pension_ni")).alias(
                "extra_employer_cost"
            ),
        )
        .filter(col("changed_shifts") > 0)
    )


def policy_change_cost(
    shifts: DataFrame, current: PayPolicy, proposed: PayPolicy
) -> DataFrame:
    """Compare shifts costed under the `current` policy with the same shifts under `proposed`."""
    if any(
        getattr(current, name) != getattr(proposed, name)
        for name in _SHIFT_BOUNDARY_SETTINGS
    ):
        raise ValueError(
            "a policy that forms other shifts cannot be compared shift by shift"
        )
    baseline_aliases = {
        "total_pay": "pay_now",
        "total_profit": "profit_now",
        "bonus": "bonus_now",
    }
    return (
        cost_shifts(shifts.withColumnsRenamed(baseline_aliases), proposed)
        .groupBy("pay_month")
        .agg(
            count("*").alias("shifts"),
            sum_money("pay_now").alias("pay_now"),
            sum_money("total_pay").alias("pay_proposed"),
            sum_money("profit_now").alias("profit_now"),
            sum_money("total_profit").alias("profit_proposed"),
            F.sum("bonus_now").alias("bonus_now"),
            F.sum("bonus").alias("bonus_proposed"),
            count_if(col("bonus") != col("bonus_now")).alias("bonus_changes"),
        )
    )


def rank_engineers_by_profit(shifts: DataFrame) -> DataFrame:
    """Rank engineers by profit per pay month and shift type, and add the previous month's rank."""
    results = (
        shifts.filter((col("role") == "Engineer") & col("pay_month").isNotNull())
        .groupBy("pay_month", "engineer", "shift_type")
        .agg(
            count("*").alias("shifts"),
            sum_money(col("labour_turnover") + col("part_sell")).alias("turnover"),
            sum_money("total_profit").alias("total_profit"),
            F.sum("bonus").alias("bonus"),
        )
    )
    month_start = to_date(concat("pay_month", lit("-01")))
    # An engineer has one row per month, so the number of months bounds each window partition.
    engineer_window = Window.partitionBy("engineer").orderBy("pay_month")
    is_consecutive_month = lag(month_start).over(engineer_window) == add_months(
        month_start, -1
    )
    return within_groups(
        stage_if_large(results),
        ["pay_month", "shift_type"],
        _rank_by_profit,
        "engineer",
    ).select(
        "pay_month",
        "engineer",
        "shift_type",
        "shifts",
        "turnover",
        "total_profit",
        percent_of("total_profit", "turnover").alias("margin"),
        "bonus",
        "profit_rank",
        when(is_consecutive_month, lag("profit_rank").over(engineer_window)).alias(
            "previous_rank"
        ),
    )


def sample_shifts_for_audit(
    shifts: DataFrame, shifts_per_sample: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a sample of shifts stratified by pay month and regime, with sampling weights.

    Each stratum contributes one shift in every `shifts_per_sample`, rounded up. Shifts are ordered
    by a seeded hash of their ids, so the sample is deterministic.
    """
    stratum_keys = ["pay_month", "regime"]
    columns = ["shift_id", "engineer", "business_date", *stratum_keys, "total_pay"]

    def rank_by_hash(population: DataFrame, group_ops: GroupOperations) -> DataFrame:
        hash_order = [xxhash64(lit(seed), "shift_id"), "shift_id"]
        totals_df = group_ops.totals(population, [], stratum_shifts=count("*"))
        return group_ops.scan(totals_df, hash_order, drawn=row_position())

    sample_size = ceil(col("stratum_shifts") / shifts_per_sample)
    return (
        within_groups(
            stage_if_large(shifts.select(*columns)),
            stratum_keys,
            rank_by_hash,
            "shift_id",
        )
        .filter(col("drawn") <= sample_size)
        .select(
            *columns,
            "stratum_shifts",
            (col("stratum_shifts") / sample_size).alias("weight")
        )
    )


def compute_ledger_totals(shifts: DataFrame) -> DataFrame:
    """Return one row of control totals for each pay month of the shift ledger."""
    return shifts.groupBy("pay_month").agg(
        count("*").alias("shifts"),
        F.sum("visits").alias("visits"),
        sum_money("total_pay").alias("total_pay"),
        sum_money("total_profit").alias("total_profit"),
    )


def compute_report_totals(report: DataFrame) -> DataFrame:
    """Return one row of totals for each export's visit report."""
    return report.groupBy("batch_id").agg(
        count("*").alias("visits"),
        count("total_pay").alias("shifts"),
        count("engineer_recall").alias("recalls"),
        sum_money("total_pay").alias("total_pay"),
        sum_money("total_profit").alias("total_profit"),
        null_to_zero(F.sum("bonus")).alias("bonus"),
    )


def _rank_by_profit(results: DataFrame, leagues: GroupOperations) -> DataFrame:
    numbered = leagues.scan(
        results, [-pounds_to_pence("total_profit"), "engineer"], place=row_position()
    )
    return leagues.totals(numbered, ["total_profit"], profit_rank=F.min("place"))
