"""Build the visit report: one row per exported visit, with shift totals on each shift's last row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from fieldcost.operators.cleaning import (
    VISIT_AMOUNT_COLUMNS,
    VISIT_TEXT_COLUMNS,
    VISIT_TIME_COLUMNS,
    clean_visits,
)
from fieldcost.operators.costing import Costing
from fieldcost.operators.layout import VISIT_REPORT, Scope
from fieldcost.operators.shifts import is_shift_summary
from fieldcost.operators.steps import StepConditions
from fieldcost.settings import DEFAULT_POLICY, PayPolicy

# Maps report columns to their source costing columns where the names differ.
_REPORT_COLUMN_SOURCES = {
    "real_date": "business_date",
    "real_date_each_row": "business_date",
    "shift_first_job_travel": "shift_start",
    "shift_first_time_on_site": "first_on_site",
    "shift_last_time_off_site": "last_off_site",
    "shift_home_time": "shift_end",
}


def build_visit_report(
    lines: DataFrame,
    roster: DataFrame,
    rate_changes: DataFrame,
    policy: PayPolicy = DEFAULT_POLICY,
    steps: StepConditions | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Cost raw visit lines separately for each file, and number each file's rows in `line_no`.

    `carry` lists additional input columns to pass through, including any referenced by `steps`.
    """
    steps = steps or StepConditions()
    cleaned = clean_visits(lines).select(
        "row_id",
        "batch_id",
        *VISIT_TEXT_COLUMNS,
        *VISIT_TIME_COLUMNS,
        *VISIT_AMOUNT_COLUMNS,
        *carry
    )
    costing = Costing(cleaned, roster, policy, steps, number_by_file=True)
    scope_conditions = {
        Scope.SHIFT_VISITS: steps.shifts,
        Scope.SHIFT_SUMMARY: steps.shifts & is_shift_summary(),
    }
    columns = [
        (
            when(
                scope_conditions[c.scope],
                col(_REPORT_COLUMN_SOURCES.get(c.name, c.name)),
            ).alias(c.name)
            if c.scope in scope_conditions
            else c.name
        )
        for c in VISIT_REPORT
    ]
    return costing.visits(rate_changes).select(
        "batch_id", "line_no", "row_id", *columns, *carry
    )
