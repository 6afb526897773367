"""Histories and ledgers stored in one directory, so analyses need not reprocess raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fieldcost.operators.ledgers import (
    SHIFT_LEDGER_COLUMNS,
    VISIT_LEDGER_COLUMNS,
    build_costed_visits,
)
from fieldcost.operators.shifts import is_shift_summary
from fieldcost.scale.staging import scratch_scope
from fieldcost.settings import PayPolicy
from fieldcost.sources.stored import VersionedTable, partition_by_label
from fieldcost.stores.history import PartHistory, VisitHistory


class Warehouse:
    """The visit and part histories, the last-used roster and rates, and the derived ledgers.

    The visit and shift ledgers share one table: shift measures are stored on the shift's summary
    visit row.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.visits = VisitHistory(spark, f"{path}/visit_history")
        self.parts = PartHistory(spark, f"{path}/part_history")
        self.roster = VersionedTable(spark, f"{path}/roster")
        self.rate_changes = VersionedTable(spark, f"{path}/rate_changes")
        self._ledger = VersionedTable(
            spark, f"{path}/ledger", partition_by_label("pay_month")
        )

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether `path` contains a warehouse that has been costed at least once."""
        return VersionedTable(spark, f"{path}/ledger").version() > 0

    @scratch_scope()
    def restate(
        self, roster: DataFrame, rate_changes: DataFrame, policy: PayPolicy
    ) -> None:
        """Recompute costs for all loaded visits and update both ledgers atomically.

        Nothing is written if the visits, roster, rates and policy are unchanged since the last run.
        """
        self.roster.replace_if_changed(roster)
        self.rate_changes.replace_if_changed(rate_changes)
        source_tables = self.visits.table.stored, self.roster, self.rate_changes
        lineage = {
            "policy": repr(policy),
            "versions": [table.version() for table in source_tables],
        }
        if self._ledger.note() == lineage:
            return
        visits = build_costed_visits(
            self.visits.updates(), self.roster.read(), self.rate_changes.read(), policy
        )
        shift_measures = [
            when(is_shift_summary(), col(name)).alias(name)
            for name in SHIFT_LEDGER_COLUMNS
            if name not in VISIT_LEDGER_COLUMNS
        ]
        self._ledger.replace(
            visits.select(*VISIT_LEDGER_COLUMNS, *shift_measures), note=lineage
        )

    def is_costed_under(self, policy: PayPolicy) -> bool:
        """Return whether the ledgers were last computed with this pay policy."""
        return self._ledger.note().get("policy") == repr(policy)

    def visit_ledger(self) -> DataFrame:
        """Return the costed visits."""
        return self._ledger.read().select(*VISIT_LEDGER_COLUMNS)

    def shift_ledger(self) -> DataFrame:
        """Return the costed shifts."""
        return (
            self._ledger.read().filter(is_shift_summary()).select(*SHIFT_LEDGER_COLUMNS)
        )
