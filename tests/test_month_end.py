"""Tests that the month-end journal is validated before writing and overwritten by each run."""

from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from fieldcost.analytics import accounts
from fieldcost.stores.ledgers import MonthEndJournal

SHIFT = {
    "role": "Engineer",
    "shift_start": datetime(2025, 6, 24, 8),
    "pay_month": "2025-07",
    "labour_turnover": 900.0,
    "part_sell": 100.0,
    "part_cost": 60.0,
    "overhead": 471.03,
    "wage_pension_ni": 212.0,
    "total_profit": 256.97,
    "bonus": 20,
}


def shifts(spark, *row_overrides: dict):
    return spark.createDataFrame(
        pa.Table.from_pylist([SHIFT | overrides for overrides in row_overrides])
    )


def test_rerun_overwrites_postings_unless_ledger_reconciliation_fails(spark, tmp_path):
    journal = MonthEndJournal(spark, str(tmp_path))
    journal.post(shifts(spark, {}, {"labour_turnover": 1e22, "total_profit": 1e22}))
    journal.post(shifts(spark, {}))
    with pytest.raises(
        ValueError, match="'2025-06', 'out_of_balance': 0.0, 'off_ledger': 0.01"
    ):
        journal.post(shifts(spark, {}, {"total_profit": 256.98}))
    assert journal.read().filter("account = 'revenue'").select("credit").collect() == [
        (1000,)
    ]


def test_missing_posting_puts_period_out_of_balance(spark):
    totals_df = accounts.compute_monthly_totals(shifts(spark, {}))
    journal_df = accounts.build_journal_postings(totals_df).filter(
        col("account") != "payables"
    )
    assert accounts.find_journal_discrepancies(journal_df, totals_df).collect() == [
        ("2025-07", 232, 0)
    ]
