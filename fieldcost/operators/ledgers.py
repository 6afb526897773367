"""Firm-wide ledgers that cost the merged history as a single export.

These functions take `updates`, either from `history.build_visit_updates` or from storage, and
merge them before costing. Updates have no `batch_id`, so timelines, shifts and jobs can span
multiple files.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame

from fieldcost.functions.columns import null_to_zero
from fieldcost.functions.money import round_sum_to_penny
from fieldcost.operators.cleaning import VISIT_AMOUNT_COLUMNS, VISIT_TIME_COLUMNS
from fieldcost.operators.costing import Costing
from fieldcost.operators.history import (
    latest_updates,
    select_update_columns,
    drop_cancelled_visits,
)
from fieldcost.operators.shifts import roll_up_shifts
from fieldcost.operators.timeline import build_timelines
from fieldcost.scale.groups import GroupingStrategy, apply_with_single_shuffle
from fieldcost.settings import DEFAULT_POLICY, PayPolicy

SHIFT_LEDGER_COLUMNS = """
    shift_id engineer business_date pay_month role shift_type regime visits
    shift_start last_off_site shift_end
    on_site_hours shift_hours basic_hours overtime_hours drive_hours
    day_basic_wage day_overtime_wage total_pay wage_pension_ni overhead total_cost
    labour_turnover part_sell total_profit combined_margin bonus
""".split()
VISIT_LEDGER_COLUMNS = """
    row_id shift_id job_number family job_type job_category customer_name site_name
    engineer assisting time_on_site time_off_site business_date pay_month on_site_seconds
    material_cost material_sell labour revenue row_cost profit_per_job engineer_recall
""".split()

# Update columns that each output needs in addition to the visit key.
_TIMESHEET_INPUTS = ("job_type", *VISIT_TIME_COLUMNS)
_SHIFT_LEDGER_INPUTS = (*_TIMESHEET_INPUTS, *VISIT_AMOUNT_COLUMNS)
_VISIT_LEDGER_INPUTS = (
    *_SHIFT_LEDGER_INPUTS,
    "job_category",
    "customer_name",
    "site_name",
)


def timesheet(
    updates: DataFrame, policy: PayPolicy = DEFAULT_POLICY, **totals: Column
) -> DataFrame:
    """Return firm-wide shifts with times only, which requires no roster or job totals."""
    return roll_up_shifts(
        _build_merged_timelines(
            select_update_columns(updates, _TIMESHEET_INPUTS), policy
        ),
        **totals
    )


def firm_costing(
    updates: DataFrame, roster: DataFrame, policy: PayPolicy = DEFAULT_POLICY
) -> Costing:
    """Return the firm-wide costing, excluding descriptive visit columns."""
    return _MergingCosting(
        select_update_columns(updates, _SHIFT_LEDGER_INPUTS), roster, policy
    )


def build_costed_visits(
    updates: DataFrame,
    roster: DataFrame,
    rate_changes: DataFrame,
    policy: PayPolicy = DEFAULT_POLICY,
    blame_recalls: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each visit with the `VISIT_LEDGER_COLUMNS` and its shift's `SHIFT_LEDGER_COLUMNS`.

    If `blame_recalls` is false, `engineer_recall` is omitted, which avoids sorting job families.
    `carry` lists additional update columns to pass through.
    """
    costing = _MergingCosting(
        select_update_columns(updates, (*_VISIT_LEDGER_INPUTS, *carry)), roster, policy
    )
    revenue = round_sum_to_penny(null_to_zero("labour") + null_to_zero("material_sell"))
    return costing.visits(rate_changes, blame_recalls).withColumn("revenue", revenue)


class _MergingCosting(Costing):
    """A `Costing` that takes visit updates as input instead of cleaned visits."""

    def timelines(self, visits: DataFrame, grouping: GroupingStrategy) -> DataFrame:
        return _build_merged_timelines(visits, self.policy)


def _build_merged_timelines(updates: DataFrame, policy: PayPolicy) -> DataFrame:
    """Merge updates and build timelines. One shuffle suffices, as `engineer` is in the visit key."""

    def merge_and_build_timelines(
        df: DataFrame, grouping: GroupingStrategy
    ) -> DataFrame:
        history = drop_cancelled_visits(latest_updates(df)).drop(
            "received_at", "status"
        )
        return build_timelines(history, policy, grouping=partial(grouping, measure=df))

    return apply_with_single_shuffle(updates, ["engineer"], merge_and_build_timelines)
