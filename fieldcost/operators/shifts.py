"""Aggregate visits into shifts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, max_by

from fieldcost.functions.columns import clip_lower, null_to_zero
from fieldcost.functions.pay_periods import pay_month
from fieldcost.functions.text import matches_label
from fieldcost.functions.times import HOUR, rounded_hours, seconds_between
from fieldcost.operators.cleaning import export_grouping_keys
from fieldcost.scale.groups import GroupingStrategy, GroupOperations, within_groups


def roll_up_shifts(timeline: DataFrame, **totals: Column) -> DataFrame:
    """Return one row per shift with its start and end times, hours, pay month and any extra `totals`.

    A shift is an engineer's visits on one business date. Grouping is null-safe, so a worker's
    undated visits also form one shift.
    """
    shift_keys = export_grouping_keys(timeline, "engineer", "business_date")
    aggregates = [
        total.alias(name) for name, total in (_shift_aggregates() | totals).items()
    ]
    return _with_hours(timeline.groupBy(*shift_keys).agg(*aggregates))


def with_shift_totals(
    timeline: DataFrame,
    measure: DataFrame | None = None,
    grouping: GroupingStrategy = within_groups,
    **totals: Column,
) -> DataFrame:
    """Add the shift-level columns computed by `roll_up_shifts` to each visit.

    `measure` may be the visits from before their timelines were built; see `within_groups`.
    """

    def add_totals(visits: DataFrame, group_ops: GroupOperations) -> DataFrame:
        return group_ops.totals(
            visits, ["business_date"], **_shift_aggregates(), **totals
        )

    engineer_keys = export_grouping_keys(timeline, "engineer")
    return _with_hours(grouping(timeline, engineer_keys, add_totals, measure=measure))


def is_shift_summary() -> Column:
    """Return whether a visit is its shift's summary row (the last visit). Requires shift totals."""
    return col("row_id") == col("shift_id")


def _shift_aggregates() -> dict[str, Column]:
    return {
        "shift_id": max_by("row_id", "line_no"),
        "visits": count("*"),
        "shift_start": F.min("job_travel"),
        "first_on_site": F.min("time_on_site"),
        "last_off_site": F.max("time_off_site"),
        "shift_end": F.max("home_time"),
        "shift_on_site_seconds": F.sum("on_site_seconds"),
        "office_only": bool_and(matches_label("job_type", "OFFICE VISIT")),
    }


def _with_hours(shifts: DataFrame) -> DataFrame:
    shift_seconds = clip_lower(seconds_between("shift_start", "shift_end"), 0)
    first_to_last_job_seconds = null_to_zero(
        seconds_between("first_on_site", "last_off_site")
    )
    return shifts.withColumns(
        {
            "on_site_hours": col("shift_on_site_seconds") / HOUR,
            "shift_hours": rounded_hours(shift_seconds),
            "first_job_to_last_job_hours": rounded_hours(first_to_last_job_seconds),
            "pay_month": pay_month("shift_start"),
        }
    )
