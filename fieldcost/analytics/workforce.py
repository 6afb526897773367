"""Workforce analytics: hours, rest periods, double bookings, capacity and crews."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    make_dt_interval,
    min_by,
    rint,
    row_number,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from fieldcost.functions.columns import clip_lower, null_to_false, null_to_zero
from fieldcost.functions.text import strip_to_null
from fieldcost.functions.times import (
    DAY,
    HOUR,
    seconds_between,
    hours_to_seconds,
    week_start,
)
from fieldcost.operators.cleaning import (
    is_cancelled,
    is_future,
    visit_end_day,
    parse_visits,
)
from fieldcost.operators.history import filter_plausible_visits, timed_visits
from fieldcost.operators.ledgers import timesheet
from fieldcost.operators.roster import with_worker_attributes
from fieldcost.operators.timeline import on_site_seconds
from fieldcost.operators.wages import with_paid_hours
from fieldcost.scale.components import connected_components
from fieldcost.scale.groups import GroupOperations, with_group_totals, within_groups
from fieldcost.scale.intervals import (
    find_overlapping_pairs,
    stretches,
    with_longest_open_interval,
)
from fieldcost.scale.staging import stage, stage_if_large
from fieldcost.settings import DEFAULT_POLICY, PayPolicy

_JOB_SITE_KEYS = ["job_number", "site_name"]


def rolling_weekly_hours(
    shifts: DataFrame, weeks: int = 4, long_week_hours: float = 45
) -> DataFrame:
    """Compute weekly hours per worker, including idle weeks, with a rolling average over `weeks`.

    Window partitions hold one row per week for a worker, so the date range bounds their size.
    """
    weekly_totals = (
        shifts.dropna(subset=["engineer", "business_date"])
        .groupBy("engineer", week_start("business_date").alias("worked_week"))
        .agg(
            count("*").alias("shifts"),
            F.sum(rint(col("shift_hours") * 100)).alias("hundredths"),
        )
    )
    next_worked_week = lead("worked_week").over(
        Window.partitionBy("engineer").orderBy("worked_week")
    )
    days_covered = coalesce(datediff(next_worked_week, "worked_week"), lit(7))
    is_worked_week = col("days_on") == 0
    gap_filled = (
        weekly_totals.withColumn("days_covered", days_covered)
        .withColumn(
            "days_on", explode(sequence(lit(0), col("days_covered") - 7, lit(7)))
        )
        .select(
            "engineer",
            date_add("worked_week", "days_on").alias("week_start"),
            *[
                when(is_worked_week, col(name)).otherwise(0).alias(name)
                for name in ("shifts", "hundredths")
            ],
        )
    )
    rolling_window = (
        Window.partitionBy("engineer").orderBy("week_start").rowsBetween(1 - weeks, 0)
    )
    week_hours = col("hundredths") / 100
    return gap_filled.select(
        "engineer",
        "week_start",
        "shifts",
        week_hours.alias("week_hours"),
        (F.sum("hundredths").over(rolling_window) / (100 * weeks)).alias(
            "average_hours"
        ),
        count_if(week_hours > long_week_hours)
        .over(rolling_window)
        .cast("int")
        .alias("long_weeks"),
    )


def short_rests(shifts: DataFrame, policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Find company-wide shifts starting within the rest period after the worker's previous shift.

    A worker has one shift per date, so the date range bounds the window partition size.
    """
    engineer_window = Window.partitionBy("engineer").orderBy("shift_start", "shift_id")
    return (
        shifts.dropna(subset=["engineer", "shift_start"])
        .select(
            "shift_id",
            "engineer",
            "shift_start",
            lag("shift_id").over(engineer_window).alias("previous_shift_id"),
            lag(greatest("shift_end", "last_off_site"))
            .over(engineer_window)
            .alias("previous_finish"),
        )
        .withColumn("rest_seconds", seconds_between("previous_finish", "shift_start"))
        .filter(col("rest_seconds") < hours_to_seconds(policy.rest_hours))
    )


def time_utilisation(
    updates: DataFrame, roster: DataFrame, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compare paid hours with on-site, travel and home-drive hours per worker and pay month."""
    travel_seconds = F.sum(clip_lower(seconds_between("job_travel", "time_on_site"), 0))
    shifts = timesheet(
        updates.dropna(subset="engineer"), policy, travel_seconds=travel_seconds
    )
    site_seconds = F.sum("shift_on_site_seconds")
    home_drive_seconds = F.sum(
        clip_lower(seconds_between("last_off_site", "shift_end"), 0)
    )
    paid_seconds = F.sum(
        col("basic_seconds") + col("overtime_seconds") + col("drive_seconds")
    )
    return (
        with_paid_hours(
            with_worker_attributes(shifts.dropna(subset="pay_month"), roster), policy
        )
        .groupBy("engineer", "pay_month")
        .agg(
            (site_seconds / HOUR).alias("on_site_hours"),
            (F.sum("travel_seconds") / HOUR).alias("travel_hours"),
            (home_drive_seconds / HOUR).alias("home_drive_hours"),
            (paid_seconds / HOUR).alias("paid_hours"),
            try_divide(site_seconds, paid_seconds).alias("utilisation"),
        )
    )


def forward_bookings(lines: DataFrame, policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Summarize future visits per export, engineer and day, flagging days over the basic hours."""
    booked_seconds = F.sum(clip_lower(on_site_seconds(), 0))
    return (
        parse_visits(lines)
        .filter(is_future() & ~is_cancelled())
        .groupBy("batch_id", "engineer", visit_end_day().alias("booked_day"))
        .agg(
            count("*").alias("visits"),
            count_distinct(strip_to_null("job_number")).alias("jobs"),
            (booked_seconds / HOUR).alias("booked_hours"),
            (booked_seconds > hours_to_seconds(policy.basic_day_hours)).alias(
                "overbooked"
            ),
        )
    )


def peak_engineers_on_site(history: DataFrame) -> DataFrame:
    """Compute the daily peak of engineers on site concurrently, and when it was first reached.

    Arrivals and departures are netted per second before the running sum, so a window partition
    holds at most one row per second of the day.
    """
    visit_dates = array_distinct(
        array(to_date("time_on_site"), to_date("time_off_site"))
    )
    midnight = col("calendar_date").cast("timestamp_ntz")
    arrival_second = clip_lower(seconds_between(midnight, "time_on_site"), 0)
    departure_second = least(seconds_between(midnight, "time_off_site"), lit(DAY))
    events = (
        filter_plausible_visits(history.dropna(subset="engineer"))
        .withColumn("calendar_date", explode(visit_dates))
        .filter(departure_second > 0)
        .select(
            "calendar_date",
            "engineer",
            inline(
                array(
                    _headcount_event(arrival_second, 1),
                    _headcount_event(departure_second, -1),
                )
            ),
        )
        .groupBy("calendar_date", "engineer", "second")
        .agg(F.sum("change").alias("change"))
    )

    engineer_day_window = Window.partitionBy("engineer", "calendar_date").orderBy(
        "second"
    )
    open_visits = F.sum("change").over(engineer_day_window)
    headcount_delta = (open_visits > 0).cast("int") - (
        open_visits > col("change")
    ).cast("int")
    by_second = (
        events.withColumns(
            {
                "heads": headcount_delta,
                "is_first": row_number().over(engineer_day_window) == 1,
            }
        )
        .groupBy("calendar_date", "second")
        .agg(F.sum("heads").alias("heads"), count_if("is_first").alias("newcomers"))
    )

    headcount = F.sum("heads").over(
        Window.partitionBy("calendar_date").orderBy("second")
    )
    peak_second = min_by("second", struct(-col("present"), "second"))
    return (
        by_second.withColumn("present", headcount)
        .groupBy("calendar_date")
        .agg(
            F.max("present").alias("peak_engineers"),
            (midnight + make_dt_interval(secs=peak_second)).alias("peak_at"),
            F.sum("newcomers").alias("engineers"),
        )
    )


def find_overlapping_visits(history: DataFrame) -> DataFrame:
    """Find pairs of visits by the same engineer whose on-site intervals overlap."""
    periods = stage(
        _select_on_site_periods(history, ["engineer"], "row_id", "job_number")
    )
    same_job = null_to_false(col("outer.job_number") == col("inner.job_number"))
    return find_overlapping_pairs(periods, ["engineer"], "row_id").select(
        col("outer.row_id").alias("first_row_id"),
        col("inner.row_id").alias("second_row_id"),
        "engineer",
        "overlap_seconds",
        same_job.alias("same_job"),
    )


def find_crew_pairs(history: DataFrame) -> DataFrame:
    """Find pairs of engineers who overlapped at the same job and site, with their total overlap."""
    return (
        _find_shared_intervals(history)
        .groupBy("engineer_a", "engineer_b")
        .agg(
            F.sum("meetings").alias("meetings"),
            F.sum("shared_seconds").alias("shared_seconds"),
            count_distinct("job_number").alias("jobs"),
            F.max("overlap_end").alias("last_met"),
        )
    )


def find_crew_networks(history: DataFrame) -> DataFrame:
    """Assign each engineer to a network: a connected component of the on-site overlap graph."""
    history = stage(history)
    pairs = (
        _find_shared_intervals(history).select("engineer_a", "engineer_b").distinct()
    )
    pair_member = explode(array("engineer_a", "engineer_b"))
    partner_counts = (
        pairs.select(pair_member.alias("engineer")).groupBy("engineer").count()
    )
    components = connected_components(_build_crew_edges(history)).withColumnRenamed(
        "node", "engineer"
    )
    members = stage_if_large(
        history.select("engineer")
        .dropna()
        .distinct()
        .join(components, "engineer", "left")
        .join(partner_counts, "engineer", "left")
        .select(
            "engineer",
            coalesce("component", "engineer").alias("component"),
            null_to_zero("count").alias("partners"),
        )
    )
    network_aggregates = {"network": F.min("engineer"), "network_size": count("*")}
    return with_group_totals(
        members, ["component"], "engineer", **network_aggregates
    ).select("engineer", *network_aggregates, "partners")


def _build_crew_edges(history: DataFrame) -> DataFrame:
    """Build at most one edge per visit, to an engineer who was already on site.

    These edges are enough to preserve the connected components of the full overlap graph.
    """

    def add_open_engineer(visits: DataFrame, group_ops: GroupOperations) -> DataFrame:
        return with_longest_open_interval(
            visits, group_ops, unique="row_id", label="engineer"
        )

    periods = _select_on_site_periods(history, [*_JOB_SITE_KEYS, "engineer"], "row_id")
    return (
        within_groups(periods, _JOB_SITE_KEYS, add_open_engineer)
        .select("engineer", "open")
        .toDF("a", "b")
    )


def _find_shared_intervals(history: DataFrame) -> DataFrame:
    """Find intervals two engineers shared at a job site, with the `meetings` that start in each.

    Each engineer's visits are first flattened into disjoint intervals. However many visits overlap,
    two engineers then produce at most twice as many rows as they have visits, rather than one row
    per pair of visits. Most job sites have only one engineer and are filtered out before the join.
    """

    def flatten_intervals(visits: DataFrame, group_ops: GroupOperations) -> DataFrame:
        with_engineer_range = group_ops.totals(
            visits, [], first=F.min("engineer"), last=F.max("engineer")
        )
        shared_site_visits = with_engineer_range.filter(
            col("first") != col("last")
        ).drop("first", "last")
        return stretches(shared_site_visits, group_ops, ["engineer"])

    periods = stage_if_large(
        _select_on_site_periods(history, [*_JOB_SITE_KEYS, "engineer"])
    )
    disjoint_intervals = stage(
        within_groups(
            periods, _JOB_SITE_KEYS, flatten_intervals, struct("engineer", "start")
        )
    )
    outer, inner = col("outer"), col("inner")
    visit_pairs = outer.depth * inner.depth
    outer_new = when(outer.start == inner.start, outer.new).otherwise(0)
    already_counted_pairs = (outer.depth - outer_new) * (inner.depth - inner.new)
    return find_overlapping_pairs(
        disjoint_intervals, _JOB_SITE_KEYS, "engineer"
    ).select(
        least(outer.engineer, inner.engineer).alias("engineer_a"),
        greatest(outer.engineer, inner.engineer).alias("engineer_b"),
        "job_number",
        "overlap_end",
        (visit_pairs - already_counted_pairs).alias("meetings"),
        (visit_pairs * col("overlap_seconds")).alias("shared_seconds"),
    )


def _select_on_site_periods(
    history: DataFrame, keys: list[str], *extra_columns: str
) -> DataFrame:
    period_bounds = col("time_on_site").alias("start"), col("time_off_site").alias(
        "end"
    )
    return (
        timed_visits(history)
        .dropna(subset=keys)
        .select(*keys, *extra_columns, *period_bounds)
    )


def _headcount_event(second: Column, delta: int) -> Column:
    return struct(second.alias("second"), lit(delta).alias("change"))
