"""Job analytics: repeat call-outs, unbilled jobs, case grouping and visit length outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    floor,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from fieldcost.functions.columns import clip_lower, null_to_false, null_to_zero
from fieldcost.functions.money import round_money, sum_money
from fieldcost.functions.text import matches_label
from fieldcost.functions.times import DAY, HOUR, month_label, seconds_between
from fieldcost.operators.history import (
    WORK_TYPE_COLUMNS,
    MAX_PLAUSIBLE_SECONDS,
    get_first_visits,
    timed_visits,
)
from fieldcost.operators.recalls import job_family
from fieldcost.operators.timeline import on_site_seconds
from fieldcost.scale.components import connected_components
from fieldcost.scale.groups import GroupOperations, with_group_totals, within_groups
from fieldcost.scale.intervals import with_longest_open_interval
from fieldcost.scale.joins import lookup_join
from fieldcost.scale.ordered import previous_row, sum_before
from fieldcost.scale.staging import stage, stage_if_large

CALL_OUT_TYPES = ("REACTIVE", "EMERGENCY", "RECALL")
UNCHARGED_TYPES = ("RECALL", "OFFICE VISIT")


def find_repeat_site_callouts(history: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Find runs of two or more call-outs per site and trade, at most `max_gap_days` apart."""
    group_keys = ["site_name", "customer_name", "job_category"]
    order_cols = ["time_on_site", "row_id"]
    visits = history.select("job_number", "job_type", *group_keys, *order_cols)
    call_outs = (
        get_first_visits(visits)
        .filter(col("job_type").isin(*CALL_OUT_TYPES))
        .dropna(subset=group_keys)
    )
    continues_run = (
        seconds_between("last.time_on_site", "time_on_site") <= max_gap_days * DAY
    )

    def sessionize(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        lagged = group_ops.scan(df, order_cols, last=previous_row("time_on_site"))
        flagged = lagged.withColumn(
            "opens", (~null_to_false(continues_run)).cast("int")
        )
        return group_ops.scan(flagged, order_cols, opened=sum_before("opens"))

    return (
        within_groups(stage_if_large(call_outs), group_keys, sessionize)
        .groupBy(*group_keys, (col("opened") + col("opens")).alias("run"))
        .agg(
            min_by("job_number", struct(*order_cols)).alias("first_job"),
            count("*").alias("jobs"),
            count_if(col("job_type") == "RECALL").alias("recalls"),
            F.min("time_on_site").alias("first_at"),
            F.max("time_on_site").alias("last_at"),
        )
        .filter(col("jobs") > 1)
        .select(
            "first_job",
            "customer_name",
            "site_name",
            "job_category",
            "jobs",
            "recalls",
            "first_at",
            "last_at",
        )
    )


def compute_first_time_fix_rate(history: DataFrame) -> DataFrame:
    """Compute the share of call-outs fixed at the first attendance, per trade and month.

    A call-out is a job family whose first visit is reactive or an emergency. It is a first-time
    fix if it has no recall and its visits overlap to form a single attendance. A visit without a
    plausible end time is assumed to last until midnight.
    """
    first_work_type = min_by(struct(*WORK_TYPE_COLUMNS), struct("start", "row_id"))
    is_recalled = col("recalled")
    is_revisited = col("attendances") > 1
    midnight = date_add("time_on_site", 1).cast("timestamp_ntz")
    plausible_end = when(
        on_site_seconds().between(1, MAX_PLAUSIBLE_SECONDS), col("time_off_site")
    )
    visits = history.dropna(subset=["job_number", "time_on_site"]).select(
        "row_id",
        *WORK_TYPE_COLUMNS,
        job_family().alias("family"),
        col("time_on_site").alias("start"),
        plausible_end.otherwise(midnight).alias("end"),
    )

    def mark_overlaps(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        return with_longest_open_interval(
            df, group_ops, unique="row_id", label="row_id"
        )

    return (
        within_groups(stage_if_large(visits), ["family"], mark_overlaps)
        .groupBy("family")
        .agg(
            first_work_type.alias("first"),
            F.min("start").alias("first_at"),
            count_if(isnull("open")).alias("attendances"),
            bool_or(col("job_type").eqNullSafe("RECALL")).alias("recalled"),
        )
        .filter(col("first.job_type").isin("REACTIVE", "EMERGENCY"))
        .groupBy("first.job_category", month_label("first_at").alias("month"))
        .agg(
            count("*").alias("call_outs"),
            count_if(is_recalled).alias("recalled"),
            count_if(is_revisited & ~is_recalled).alias("revisited"),
            (count_if(~is_revisited & ~is_recalled) / count("*")).alias("fix_rate"),
        )
    )


def find_unpriced_jobs(history: DataFrame) -> DataFrame:
    """Find chargeable jobs that have time on site but no price on any visit.

    Recalls and office visits are never charged. `material_cost` is what the parts cost the firm.
    """
    is_ppm = col("job_type").eqNullSafe("PPM")
    is_priced = (null_to_zero("total_sell") != 0) | (
        is_ppm & (null_to_zero("job_ref_1") != 0)
    )
    return (
        _filter_chargeable(history)
        .groupBy("job_number")
        .agg(
            F.min("customer_name").alias("customer_name"),
            count("*").alias("visits"),
            (F.sum(clip_lower(on_site_seconds(), 0)) / HOUR).alias("on_site_hours"),
            F.max(null_to_zero("material_cost")).alias("material_cost"),
            F.max("time_off_site").alias("last_off_site"),
            bool_or(is_priced).alias("is_priced"),
        )
        .filter(~col("is_priced") & (col("on_site_hours") > 0))
        .drop("is_priced")
    )


def summarize_uninvoiced_work(
    history: DataFrame, bucket_days: int = 30, max_bucket: int = 3
) -> DataFrame:
    """Summarize the count and value of completed, uninvoiced jobs by customer and ageing bucket.

    A chargeable job is included if all its visits have the status Completed. Its age runs from its
    last departure to the latest received date of any chargeable visit. `waited_days` is that age
    rounded down to whole buckets, the last of which is open-ended; it is null if no departure is
    known.
    """
    is_unpriced_ppm = col("job_type").eqNullSafe("PPM") & (
        null_to_zero("total_sell") == 0
    )
    price = when(is_unpriced_ppm, col("job_ref_1")).otherwise(col("total_sell"))
    jobs = stage(
        _filter_chargeable(history)
        .groupBy("job_number")
        .agg(
            F.min("customer_name").alias("customer_name"),
            F.max(null_to_zero(price)).alias("price"),
            bool_and(matches_label("status", "COMPLETED")).alias("is_waiting"),
            to_date(F.max("time_off_site")).alias("finished_on"),
            to_date(F.max("received_at")).alias("reported_on"),
        )
    )
    age_days = datediff(jobs.agg(F.max("reported_on")).scalar(), "finished_on")
    bucket = when(age_days >= max_bucket * bucket_days, max_bucket).otherwise(
        floor(age_days / bucket_days)
    )
    return (
        jobs.filter("is_waiting")
        .withColumn("waited_days", bucket * bucket_days)
        .groupBy("customer_name", "waited_days")
        .agg(
            count("*").alias("jobs"),
            sum_money(round_money("price")).alias("value"),
            F.min("finished_on").alias("oldest_finish"),
        )
    )


def group_jobs_into_cases(history: DataFrame) -> DataFrame:
    """Group jobs into cases: connected components over shared families, quotes and customer orders.

    Job families are the nodes. Families that share a quote or order number are each linked to the
    minimum family among them, so a number shared by n families yields n edges instead of all pairs.
    """
    customer = col("customer_name")
    order_number = when(
        customer.isNotNull(), _placeholder_to_null("customer_order_number")
    )
    link_keys = array(
        struct(
            lit(None).alias("customer"),
            _placeholder_to_null("quote_number").alias("number"),
        ),
        struct(customer.alias("customer"), order_number.alias("number")),
    )
    visit_counts = stage(
        history.dropna(subset="job_number")
        .groupBy("job_number", "quote_number", "customer_order_number", "customer_name")
        .agg(count("*").alias("visits"))
        .withColumn("family", job_family())
    )
    family_keys = (
        visit_counts.select("family", inline(link_keys))
        .dropna(subset="number")
        .distinct()
    )
    hubs = family_keys.groupBy("number", "customer").agg(F.min("family").alias("hub"))
    edges = (
        lookup_join(family_keys, hubs, ["number", "customer"])
        .select("family", "hub")
        .toDF("a", "b")
    )
    components = connected_components(edges).withColumnRenamed("node", "family")

    jobs = visit_counts.groupBy("job_number", "family").agg(
        F.sum("visits").alias("visits")
    )
    job_components = lookup_join(jobs, components, ["family"])
    case_aggs = {
        "case_id": F.min("job_number"),
        "case_jobs": count("*"),
        "case_visits": F.sum("visits"),
    }
    labelled_jobs = stage_if_large(
        job_components.withColumn("component", coalesce("component", "family"))
    )
    return with_group_totals(
        labelled_jobs, ["component"], "job_number", **case_aggs
    ).select("job_number", *case_aggs)


def find_visit_length_outliers(
    history: DataFrame, mad_threshold: float = 6, min_visits: int = 20
) -> DataFrame:
    """Find visits over `mad_threshold` median absolute deviations from their work type's median."""
    visits = stage(
        timed_visits(history).select(
            "row_id", "engineer", *WORK_TYPE_COLUMNS, "on_site_seconds"
        )
    )
    length_counts = visits.groupBy(*WORK_TYPE_COLUMNS, "on_site_seconds").agg(
        count("*").alias("visits")
    )
    deviation = col("on_site_seconds") - col("median_seconds")

    def with_median_and_mad(
        histogram: DataFrame, group_ops: GroupOperations
    ) -> DataFrame:
        totals_df = group_ops.totals(histogram, [], all_visits=F.sum("visits"))
        median_df = _with_median(
            totals_df, group_ops, col("on_site_seconds"), "median_seconds"
        )
        return _with_median(median_df, group_ops, F.abs(deviation), "spread_seconds")

    outlier_lengths = (
        within_groups(
            stage_if_large(length_counts),
            WORK_TYPE_COLUMNS,
            with_median_and_mad,
            "on_site_seconds",
        )
        .filter((col("all_visits") >= min_visits) & (col("spread_seconds") > 0))
        .filter(F.abs(deviation) > mad_threshold * col("spread_seconds"))
    )
    return lookup_join(
        visits, outlier_lengths, [*WORK_TYPE_COLUMNS, "on_site_seconds"], "inner"
    ).select(
        *visits.columns,
        "median_seconds",
        "spread_seconds",
        (deviation / col("spread_seconds")).alias("score"),
    )


def _filter_chargeable(history: DataFrame) -> DataFrame:
    is_uncharged = null_to_false(col("job_type").isin(*UNCHARGED_TYPES))
    return history.dropna(subset="job_number").filter(~is_uncharged)


def _with_median(
    histogram: DataFrame, group_ops: GroupOperations, value: Column, output_col: str
) -> DataFrame:
    """Add the exact median of `value` over a histogram of `visits` by length.

    The median is located with a cumulative count, so a group's values are never held in memory.
    """
    cumulative = group_ops.scan(
        histogram, [value, "on_site_seconds"], below=sum_before("visits")
    )
    count_below = col("below")
    is_median_bin = (col("all_visits") / 2).between(
        count_below, count_below + col("visits")
    )
    return group_ops.totals(
        cumulative, [], **{output_col: avg(when(is_median_bin, value))}
    )


def _placeholder_to_null(col_name: str) -> Column:
    """Return the quote or order number, or null for a placeholder without digits such as 'TBC'."""
    return when(col(col_name).rlike("[0-9]"), col(col_name))
