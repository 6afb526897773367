"""Order each engineer's visits chronologically to determine working day boundaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_sub, hour, to_date, when

from fieldcost.functions.columns import nulls_last, null_to_zero
from fieldcost.functions.times import seconds_between, hours_to_seconds
from fieldcost.operators.cleaning import VISIT_TIME_COLUMNS, export_grouping_keys
from fieldcost.operators.steps import StepConditions
from fieldcost.scale.groups import GroupingStrategy, GroupOperations, within_groups
from fieldcost.scale.ordered import next_row, row_position, previous_row
from fieldcost.settings import DEFAULT_POLICY, PayPolicy

# Cleaned visit columns required to build timelines and shifts.
TIMELINE_COLUMNS = ("row_id", "batch_id", "engineer", "job_type", *VISIT_TIME_COLUMNS)


def build_timelines(
    visits: DataFrame,
    policy: PayPolicy = DEFAULT_POLICY,
    steps: StepConditions | None = None,
    number_by_file: bool = False,
    grouping: GroupingStrategy = within_groups,
) -> DataFrame:
    """Impute `home_time` and add `business_date` and `on_site_seconds`, separately for each file.

    A missing home time defaults to the off-site time if the gap to the next visit exceeds the
    rest period. A visit that starts at night after a gap shorter than the rest period is assigned
    to the previous day. Neither rule applies to visits with a null engineer.

    `line_no` is the row number within each timeline. A report lists a file's timelines
    consecutively, so `number_by_file` reuses the same sort to number the whole report.
    """
    steps = steps or StepConditions()
    if number_by_file:
        partition_keys, order_by = ["batch_id"], nulls_last("engineer", "job_travel")
    else:
        partition_keys, order_by = export_grouping_keys(visits, "engineer"), nulls_last(
            "job_travel"
        )

    def add_adjacent_visits(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        return group_ops.scan(
            df,
            [*order_by, "row_id"],
            _before=previous_row("engineer", "time_off_site"),
            _after=next_row("engineer", "job_travel"),
            line_no=row_position(),
        )

    with_adjacent = grouping(visits, partition_keys, add_adjacent_visits)
    engineer = col("engineer")
    rest_seconds = hours_to_seconds(policy.rest_hours)
    has_rest_after = (col("_after.engineer") == engineer) & (
        seconds_between("time_off_site", "_after.job_travel") > rest_seconds
    )
    is_overnight_continuation = (
        (col("_before.engineer") == engineer)
        & (seconds_between("_before.time_off_site", "job_travel") < rest_seconds)
        & (hour("job_travel") < policy.night_ends_hour)
    )
    days_back = when(steps.shifts & is_overnight_continuation, 1).otherwise(0)
    return with_adjacent.withColumns(
        {
            "home_time": coalesce(
                "home_time", when(has_rest_after, col("time_off_site"))
            ),
            "business_date": date_sub(to_date("job_travel"), days_back),
            "on_site_seconds": on_site_seconds(),
        }
    ).drop("_before", "_after")


def on_site_seconds() -> Column:
    """Return the visit duration in seconds: 0 if unknown, negative if its timestamps are reversed."""
    return null_to_zero(seconds_between("time_on_site", "time_off_site"))
