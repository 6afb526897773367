"""Post costed shifts to a double-entry journal, by calendar month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct, when

from fieldcost.functions.columns import clip_lower
from fieldcost.functions.money import pounds_to_pence, pence_to_pounds
from fieldcost.functions.times import month_label

PROFIT_AND_LOSS = ("revenue", "material_cost", "overhead_cost", "staff_cost")

# Relative tolerance, since doubles have 15 significant digits. It stays under a penny for totals
# up to 100 billion pounds.
_FLOAT_TOLERANCE = 1e-13


def compute_monthly_totals(shifts: DataFrame) -> DataFrame:
    """Sum the amounts to post, in pence, by role, shift start `month` and pay month."""
    bonus_pence = col("bonus") * 100
    amounts = {
        "sales": pounds_to_pence("labour_turnover") + pounds_to_pence("part_sell"),
        "materials": pounds_to_pence("part_cost"),
        "overhead": pounds_to_pence("overhead"),
        "payroll": pounds_to_pence("wage_pension_ni") + bonus_pence,
        "profit": pounds_to_pence("total_profit") - bonus_pence,
    }
    return shifts.groupBy(
        "role", month_label("shift_start").alias("month"), "pay_month"
    ).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()],
        F.sum(sum(map(F.abs, amounts.values()))).alias("gross"),
    )


def build_journal_postings(totals: DataFrame) -> DataFrame:
    """Return the non-zero net `debit` or `credit` for each period, role, entry and account.

    Payroll is posted in the pay month. Work done after its month's payroll cutoff is accrued in
    that month and reversed in the pay month, so that each period bears the cost of its own shifts.
    Undated shifts are grouped under a null period.
    """

    def build_entry(
        name: str,
        amount: Column,
        period_col: str,
        debit_account: str,
        credit_account: str,
    ) -> list[Column]:
        header_cols = col(period_col).alias("period"), lit(name).alias("entry")
        return [
            struct(
                *header_cols,
                lit(account).alias("account"),
                (sign * amount).alias("net"),
            )
            for account, sign in ((debit_account, 1), (credit_account, -1))
        ]

    accrued_payroll = when(col("month") != col("pay_month"), col("payroll"))
    journal_lines = array(
        *build_entry("sales", col("sales"), "month", "receivables", "revenue"),
        *build_entry("materials", col("materials"), "month", "material_cost", "stock"),
        *build_entry(
            "overhead", col("overhead"), "month", "overhead_cost", "overhead_absorbed"
        ),
        *build_entry("payroll", col("payroll"), "pay_month", "staff_cost", "payables"),
        *build_entry("accrual", accrued_payroll, "month", "staff_cost", "accruals"),
        *build_entry(
            "reversal", accrued_payroll, "pay_month", "accruals", "staff_cost"
        ),
    )
    net = col("net")
    return (
        totals.select("role", inline(journal_lines))
        .groupBy("period", "role", "entry", "account")
        .agg(F.sum(net).alias("net"))
        .filter(net != 0)
        .withColumns(
            {
                "debit": pence_to_pounds(clip_lower(net, 0)),
                "credit": pence_to_pounds(clip_lower(-net, 0)),
            }
        )
        .drop("net")
    )


def find_journal_discrepancies(journal: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the periods that fail reconciliation.

    `out_of_balance` is debits minus credits, and `off_ledger` is ledger profit minus posted profit.
    """
    net = pounds_to_pence("debit") - pounds_to_pence("credit")
    net_loss = when(col("account").isin(*PROFIT_AND_LOSS), net).otherwise(0)
    journal_amounts = journal.select("period", net, net_loss, F.abs(net))
    ledger_amounts = totals.select("month", lit(0), "profit", "gross")
    discrepancy_cols = ["out_of_balance", "off_ledger"]
    return (
        journal_amounts.union(ledger_amounts)
        .toDF("period", *discrepancy_cols, "gross")
        .groupBy("period")
        .agg(*[F.sum(name).alias(name) for name in (*discrepancy_cols, "gross")])
        .filter(
            greatest(*map(F.abs, discrepancy_cols)) > _FLOAT_TOLERANCE * col("gross")
        )
        .select(
            "period",
            *[pence_to_pounds(col(name)).alias(name) for name in discrepancy_cols],
        )
    )
