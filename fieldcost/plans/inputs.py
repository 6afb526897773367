"""Job inputs, read from the raw tables or from a warehouse built from them."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fieldcost.functions.times import timestamp_ntz_literal
from fieldcost.operators.cleaning import clean_visits
from fieldcost.operators.costing import COSTING_COLUMNS, Costing
from fieldcost.operators.history import (
    select_update_columns,
    build_part_history,
    build_visit_history,
    build_visit_updates,
)
from fieldcost.operators.ledgers import build_costed_visits, firm_costing, timesheet
from fieldcost.operators.roster import load_roster
from fieldcost.settings import PayPolicy
from fieldcost.sources.tables import read_lines, read_table
from fieldcost.stores.warehouse import Warehouse


@dataclass(frozen=True)
class Inputs:
    """Lazily loaded raw tables in `data_dir` and the cleaned DataFrames derived from them.

    Set `received_before` for a point-in-time view of the exports received before that timestamp.
    """

    spark: SparkSession
    data_dir: str
    received_before: datetime | None = None

    @cached_property
    def visit_lines(self) -> DataFrame:
        """The raw lines of the visit exports."""
        return self._lines("visit_rows")

    @cached_property
    def part_lines(self) -> DataFrame:
        """The raw lines of the parts exports."""
        return self._lines("part_lines")

    @cached_property
    def roster(self) -> DataFrame:
        """The validated roster, with one row per worker."""
        return load_roster(read_table(self.spark, self.data_dir, "workers"))

    @cached_property
    def rate_changes(self) -> DataFrame:
        """The effective-dated pay rate changes."""
        return read_table(self.spark, self.data_dir, "rate_changes")

    @cached_property
    def visits(self) -> DataFrame:
        """The cleaned visits of each export."""
        return clean_visits(self.visit_lines)

    @cached_property
    def updates(self) -> DataFrame:
        """The lines of all visit exports, as change records for the firm-wide visit history."""
        return build_visit_updates(self.visit_lines)

    @cached_property
    def parts(self) -> DataFrame:
        """The current part lines across all exports."""
        return build_part_history(self.part_lines)

    def history(self, *columns: str) -> DataFrame:
        """Return the current visits across all exports, with their keys and the given columns."""
        return build_visit_history(self.visit_lines, *columns)

    def export_costing(self, policy: PayPolicy) -> Costing:
        """Return a `Costing` that treats each export independently."""
        return Costing(self.visits.select(*COSTING_COLUMNS), self.roster, policy)

    def firm_costing(self, policy: PayPolicy) -> Costing:
        """Return a `Costing` of the current visits across all exports."""
        return firm_costing(self.updates, self.roster, policy)

    def timesheet(self, policy: PayPolicy) -> DataFrame:
        """Return firm-wide shifts with at least the time and hours columns."""
        return timesheet(self.updates, policy)

    def shift_ledger(self, policy: PayPolicy) -> DataFrame:
        """Return firm-wide shifts with at least the shift ledger columns."""
        return self.firm_costing(policy).shifts(self.rate_changes)

    def visit_ledger(self, policy: PayPolicy, blame_recalls: bool = False) -> DataFrame:
        """Return firm-wide costed visits. Set `blame_recalls` if `engineer_recall` is needed."""
        return build_costed_visits(
            self.updates, self.roster, self.rate_changes, policy, blame_recalls
        )

    def _lines(self, table: str) -> DataFrame:
        lines = read_lines(self.spark, self.data_dir, table)
        if self.received_before is None:
            return lines
        return lines.filter(
            lines.received_at < timestamp_ntz_literal(self.received_before)
        )


class WarehouseInputs(Inputs):
    """Inputs read from a warehouse. Costs are recomputed if the requested policy differs."""

    @cached_property
    def _stored(self) -> Warehouse:
        return Warehouse(self.spark, self.data_dir)

    @cached_property
    def roster(self) -> DataFrame:
        return self._stored.roster.read()

    @cached_property
    def rate_changes(self) -> DataFrame:
        return self._stored.rate_changes.read()

    @cached_property
    def updates(self) -> DataFrame:
        return self._stored.visits.updates()

    @cached_property
    def parts(self) -> DataFrame:
        return self._stored.parts.read()

    def history(self, *columns: str) -> DataFrame:
        visits = self._stored.visits.read()
        return select_update_columns(visits, columns) if columns else visits

    def timesheet(self, policy: PayPolicy) -> DataFrame:
        if self._stored.is_costed_under(policy):
            return self._stored.shift_ledger()
        return super().timesheet(policy)

    def shift_ledger(self, policy: PayPolicy) -> DataFrame:
        if self._stored.is_costed_under(policy):
            return self._stored.shift_ledger()
        return super().shift_ledger(policy)

    def visit_ledger(self, policy: PayPolicy, blame_recalls: bool = False) -> DataFrame:
        if self._stored.is_costed_under(policy):
            return self._stored.visit_ledger()
        return super().visit_ledger(policy, blame_recalls)

    def _lines(self, table: str) -> DataFrame:
        raise ValueError(
            f"this job needs the raw table {table}, which a warehouse does not keep"
        )


def open_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Return the inputs for `data_dir`, which may contain either raw tables or a warehouse."""
    return (WarehouseInputs if Warehouse.is_at(spark, data_dir) else Inputs)(
        spark, data_dir
    )
