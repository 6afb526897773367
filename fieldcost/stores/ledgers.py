"""Stored tables for the shift ledger, payroll and month-end journal."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from fieldcost.analytics import accounts
from fieldcost.analytics.payroll import monthly_payroll
from fieldcost.operators.ledgers import SHIFT_LEDGER_COLUMNS, firm_costing
from fieldcost.scale.staging import scratch_scope, stage
from fieldcost.settings import DEFAULT_POLICY, PayPolicy
from fieldcost.sources.stored import VersionedTable, partition_by_label
from fieldcost.stores.history import VisitHistory


class ShiftLedger:
    """Company-wide costed shifts, stored alongside the visit history they are derived from."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        roster: DataFrame,
        rate_changes: DataFrame,
        policy: PayPolicy = DEFAULT_POLICY,
    ):
        self._history = VisitHistory(spark, f"{path}/history")
        self._shifts = VersionedTable(
            spark, f"{path}/shifts", partition_by_label("pay_month")
        )
        self._roster = roster
        self._rate_changes = rate_changes
        self._policy = policy

    @scratch_scope()
    def load(self, *batches: DataFrame) -> None:
        """Merge each batch of raw visit lines, then rebuild the ledger in one atomic write.

        All shifts are recomputed. One new visit to a long-running job changes the share of every
        shift that ever worked on it, so a batch can affect weeks other than its own.
        """
        for lines in batches:
            self._history.load(lines)
        costing = firm_costing(self._history.updates(), self._roster, self._policy)
        self._shifts.replace(
            costing.shifts(self._rate_changes).select(*SHIFT_LEDGER_COLUMNS)
        )

    def read(self) -> DataFrame:
        """Return the current shifts."""
        return self._shifts.read()


class Payroll:
    """Pay per worker, partitioned by pay month."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, partition_by_label("pay_month"))

    def run(self, shifts: DataFrame, pay_months: Collection[str] | None = None) -> None:
        """Aggregate a shift ledger into payroll, overwriting only the given pay months."""
        self._table.replace(monthly_payroll(shifts), pay_months)

    def read(self) -> DataFrame:
        """Return the payroll for every month that has been run."""
        return self._table.read()


class MonthEndJournal:
    """Double-entry postings for all shifts, by calendar month."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path)

    @scratch_scope()
    def post(self, shifts: DataFrame) -> None:
        """Overwrite the journal with postings for the costed shifts, which must have `part_cost`.

        Nothing is written unless every period balances and reconciles with its shifts' profit.
        """
        totals = stage(accounts.compute_monthly_totals(shifts))
        journal = accounts.build_journal_postings(totals)
        if (
            discrepancy := accounts.find_journal_discrepancies(journal, totals)
            .orderBy("period")
            .first()
        ):
            raise ValueError(
                f"the journal was not posted, as it does not add up: {discrepancy.asDict()}"
            )
        self._table.replace(journal)

    def read(self) -> DataFrame:
        """Return the journal postings."""
        return self._table.read()
