"""Match advance bookings to actual visits and classify their outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline_outer,
    isnotnull,
    struct,
    to_date,
    when,
)

from fieldcost.functions.times import epoch_seconds, seconds_between
from fieldcost.operators.cleaning import is_future
from fieldcost.operators.history import (
    latest_updates,
    drop_cancelled_visits,
    normalize_visits,
)
from fieldcost.scale.groups import GroupOperations, within_groups
from fieldcost.scale.joins import first_per_key, lookup_join
from fieldcost.scale.ordered import last_non_null_before
from fieldcost.scale.staging import stage, stage_if_large

_JOB_SITE_KEYS = ["job_number", "site_name"]


def booking_outcomes(raw_lines: DataFrame) -> DataFrame:
    """Match each booking in the raw lines to the nearest visit in time for the same job and site.

    The visit must be after the day the booking was received. Ties go to the booked engineer. The
    outcome is 'kept' if the visit is on the booked day and 'moved' otherwise. An unmatched booking
    is 'unattended' once an export has arrived after the booked day, and 'pending' until then.
    """
    visit_date = to_date("time_on_site")
    received_date = to_date("received_at")
    updates = stage(
        normalize_visits(raw_lines)
        .dropna(subset=["job_number", "time_on_site"])
        .withColumn("ahead", is_future())
        .select(
            "row_id",
            "received_at",
            *_JOB_SITE_KEYS,
            "engineer",
            "time_on_site",
            "status",
            "ahead"
        )
    )
    bookings, visits = (
        drop_cancelled_visits(latest_updates(updates.filter(condition))).drop("status")
        for condition in (visit_date > received_date, ~col("ahead"))
    )
    visits = stage(visits)
    arrival = col("time_on_site").alias("arrived_at")
    engineer_visits = visits.select(
        *_JOB_SITE_KEYS, "engineer", arrival, col("row_id").alias("own_row_id")
    )
    eligible_visits = F.filter(
        array("before", "after"), lambda x: to_date(x.arrived_at) > received_date
    )
    candidates = _with_adjacent_visits(bookings, visits).select(
        "*", inline_outer(eligible_visits)
    )

    is_booked_engineer = isnotnull("own_row_id")
    delay = seconds_between("time_on_site", "arrived_at")
    scored_candidates = lookup_join(
        candidates, engineer_visits, [*_JOB_SITE_KEYS, "engineer", "arrived_at"]
    ).withColumns(
        {
            "distance": F.abs(delay),
            "by_another": ~is_booked_engineer,
            "visit_row_id": coalesce("own_row_id", "visit_row_id"),
            "attended_by": when(is_booked_engineer, col("engineer")).otherwise(
                col("attended_by")
            ),
        }
    )
    outcome = (
        when(to_date("arrived_at") == visit_date, "kept")
        .when(isnotnull("arrived_at"), "moved")
        .when(visit_date < raw_lines.agg(F.max(received_date)).scalar(), "unattended")
        .otherwise("pending")
    )
    return first_per_key(
        scored_candidates, ["row_id"], ["distance", "by_another", "visit_row_id"]
    ).select(
        "row_id",
        "job_number",
        "engineer",
        col("time_on_site").alias("booked_at"),
        "visit_row_id",
        "attended_by",
        delay.alias("delay_seconds"),
        outcome.alias("outcome"),
    )


def _with_adjacent_visits(bookings: DataFrame, visits: DataFrame) -> DataFrame:
    """Add the nearest visits `before` and `after` each booking, using sorts instead of a join.

    Visits with the same job, site and arrival time are deduplicated to the lowest `row_id`.
    """
    deduplicated_visits = first_per_key(
        visits, [*_JOB_SITE_KEYS, "time_on_site"], ["row_id"]
    )
    aliases = {
        "time_on_site": "arrived_at",
        "row_id": "visit_row_id",
        "engineer": "attended_by",
    }
    visit_struct = when(
        ~col("ahead"),
        struct(*[col(name).alias(alias) for name, alias in aliases.items()]),
    )
    arrival_epoch = epoch_seconds("time_on_site")

    def scan_both_directions(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        df = group_ops.scan(
            df,
            [arrival_epoch, "ahead", "row_id"],
            before=last_non_null_before(visit_struct),
        )
        return group_ops.scan(
            df,
            [-arrival_epoch, "ahead", "row_id"],
            after=last_non_null_before(visit_struct),
        )

    combined = stage_if_large(bookings.unionByName(deduplicated_visits))
    return within_groups(combined, _JOB_SITE_KEYS, scan_both_directions).filter("ahead")
