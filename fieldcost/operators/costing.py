"""The costing pipeline, from cleaned visits to costed shifts and visits."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from fieldcost.operators.allocation import allocate_job_value
from fieldcost.operators.cleaning import VISIT_AMOUNT_COLUMNS, export_grouping_keys
from fieldcost.operators.pricing import price_visits
from fieldcost.operators.profit import (
    turnover_aggregates,
    with_bonus,
    with_overhead,
    with_profit,
    with_visit_profit,
)
from fieldcost.operators.recalls import with_family, with_recall_blame
from fieldcost.operators.roster import with_assisting, with_pay_terms, with_roles
from fieldcost.operators.shifts import roll_up_shifts, with_shift_totals
from fieldcost.operators.steps import StepConditions
from fieldcost.operators.timeline import TIMELINE_COLUMNS, build_timelines
from fieldcost.operators.wages import with_paid_hours, with_wages
from fieldcost.scale.codegen import compiled_apart
from fieldcost.scale.groups import (
    GroupingStrategy,
    GroupOperations,
    GroupTransform,
    apply_with_single_shuffle,
    within_groups,
)
from fieldcost.settings import DEFAULT_POLICY, PayPolicy

# Cleaned visit columns that costing reads. Others pass through, so drop unneeded ones first.
COSTING_COLUMNS = (*TIMELINE_COLUMNS, "job_number", *VISIT_AMOUNT_COLUMNS)


def cost_shifts(shifts: DataFrame, policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add hours, wages, overhead, profit and bonus to shifts that have turnover and pay terms."""
    return (
        compiled_apart(shifts)
        .transform(with_paid_hours, policy)
        .transform(with_wages, policy)
        .transform(compiled_apart)
        .transform(with_overhead, policy)
        .transform(with_profit)
        .transform(with_bonus, policy)
        .transform(compiled_apart)
    )


@dataclass(frozen=True)
class Costing:
    """Costing pipeline for cleaned visits. Each `batch_id` is processed independently.

    Visits are grouped three times: by engineer, by job family, and by shift. If an export fits in
    one task, all three groupings share a single shuffle.
    """

    cleaned: DataFrame
    roster: DataFrame
    policy: PayPolicy = DEFAULT_POLICY
    steps: StepConditions | None = None
    number_by_file: bool = False

    def shares(self) -> DataFrame:
        """Return one row per visit, with its business date, pricing and share of the job."""
        return self._by_export(partial(self._settle_jobs, settle=self._share_out))

    def recalls(self) -> DataFrame:
        """Return one row per visit, with its position in its job family and recall attribution."""
        return self._by_export(partial(self._settle_jobs, settle=with_recall_blame))

    def shifts(self, rate_changes: DataFrame) -> DataFrame:
        """Return one row per shift, with all shift metrics and the worker's role."""

        def aggregate_shifts(
            visits: DataFrame, grouping: GroupingStrategy
        ) -> DataFrame:
            allocated = self._settle_jobs(visits, grouping, self._share_out)
            return roll_up_shifts(allocated, **turnover_aggregates())

        return self._cost(self._by_export(aggregate_shifts), rate_changes)

    def visits(self, rate_changes: DataFrame, blame_recalls: bool = True) -> DataFrame:
        """Return one row per visit, with its share of the job, profit and shift metrics."""

        def attribute_and_allocate(
            visits: DataFrame, family_ops: GroupOperations
        ) -> DataFrame:
            attributed = (
                with_recall_blame(visits, family_ops) if blame_recalls else visits
            )
            return self._share_out(attributed, family_ops)

        def add_shift_totals(
            visits: DataFrame, grouping: GroupingStrategy
        ) -> DataFrame:
            allocated = self._settle_jobs(visits, grouping, attribute_and_allocate)
            return with_shift_totals(
                allocated, visits, grouping, **turnover_aggregates()
            )

        return with_visit_profit(
            self._cost(self._by_export(add_shift_totals), rate_changes)
        )

    def timelines(self, visits: DataFrame, grouping: GroupingStrategy) -> DataFrame:
        """Assign business dates to visits. This is the first step for every output."""
        return build_timelines(
            visits, self.policy, self.steps, self.number_by_file, grouping
        )

    def _by_export(
        self, transform: Callable[[DataFrame, GroupingStrategy], DataFrame]
    ) -> DataFrame:
        if export_keys := export_grouping_keys(self.cleaned):
            return apply_with_single_shuffle(self.cleaned, export_keys, transform)
        return transform(self.cleaned, within_groups)

    def _settle_jobs(
        self, visits: DataFrame, grouping: GroupingStrategy, settle: GroupTransform
    ) -> DataFrame:
        """Assign business dates, flag assistants, then apply `settle` to each job family."""
        dated = with_family(
            with_assisting(self.timelines(visits, grouping), self.roster)
        )
        return grouping(
            dated,
            export_grouping_keys(visits, "family"),
            settle,
            measure=with_family(visits),
        )

    def _share_out(self, visits: DataFrame, family_ops: GroupOperations) -> DataFrame:
        return allocate_job_value(
            price_visits(visits, self.steps), family_ops, self.steps
        )

    def _cost(self, shifts: DataFrame, rate_changes: DataFrame) -> DataFrame:
        shifts_with_terms = with_pay_terms(shifts, self.roster, rate_changes)
        return cost_shifts(with_roles(shifts_with_terms), self.policy)
