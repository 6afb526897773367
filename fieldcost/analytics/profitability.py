"""Profitability by job, customer and work type, plus reconciliations and recall metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    element_at,
    grouping,
    grouping_id,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from fieldcost.functions.columns import null_to_zero, percent_of
from fieldcost.functions.money import exact_difference, sum_money, round_sum_to_penny
from fieldcost.functions.times import HOUR
from fieldcost.operators.shifts import is_shift_summary
from fieldcost.scale.joins import lookup_join
from fieldcost.scale.staging import stage


def compute_job_profitability(ledger: DataFrame) -> DataFrame:
    """Aggregate the visit ledger into revenue, costs, profit and margin per job."""
    return (
        ledger.dropna(subset="job_number")
        .groupBy("job_number")
        .agg(
            count("*").alias("visits"),
            count_distinct("engineer").alias("engineers"),
            F.min("business_date").alias("first_day"),
            F.max("business_date").alias("last_day"),
            (F.sum("on_site_seconds") / HOUR).alias("on_site_hours"),
            sum_money("revenue").alias("revenue"),
            sum_money("material_cost").alias("material_cost"),
            sum_money("row_cost").alias("staff_cost"),
            sum_money("profit_per_job").alias("profit"),
        )
        .withColumn("margin", percent_of("profit", "revenue"))
    )


def compute_customer_site_profit(ledger: DataFrame) -> DataFrame:
    """Roll up profit by site, customer and overall, with each row's share of parent revenue."""
    by_job = ledger.groupBy("customer_name", "site_name", "job_number").agg(
        *_profit_aggregates()
    )
    grain = element_at(lit(["site", "customer", "all"]), bit_count(grouping_id()) + 1)
    totals = stage(
        by_job.rollup("customer_name", "site_name").agg(
            grain.alias("grain"),
            count_distinct("job_number").alias("jobs"),
            *_profit_rollup_aggregates(),
        )
    )
    is_site = col("grain") == "site"
    children = totals.withColumns(
        {
            "parent_grain": when(is_site, "customer").when(
                col("grain") == "customer", "all"
            ),
            "parent_name": when(is_site, col("customer_name")),
        }
    )
    parents = totals.filter(~is_site).select(
        col("grain").alias("parent_grain"),
        col("customer_name").alias("parent_name"),
        col("revenue").alias("parent_revenue"),
    )
    revenue_share = try_divide("revenue", "parent_revenue") + 0.0
    return lookup_join(children, parents, ["parent_grain", "parent_name"]).select(
        "grain",
        "customer_name",
        "site_name",
        "visits",
        "jobs",
        "revenue",
        "profit",
        revenue_share.alias("revenue_share"),
    )


def compute_work_mix_margins(ledger: DataFrame) -> DataFrame:
    """Compute margins for every combination of pay month, job type and trade, with all subtotals.

    Visits are pre-aggregated so that the cube does not expand each one into eight rows.
    """
    dimensions = ["pay_month", "job_type", "job_category"]
    pre_aggregated = ledger.groupBy(*dimensions).agg(
        F.sum("on_site_seconds").alias("seconds"), *_profit_aggregates()
    )
    grouped_by = concat_ws(
        ",", *[when(grouping(name) == 0, name) for name in dimensions]
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            grouped_by.alias("grouped_by"),
            (F.sum("seconds") / HOUR).alias("on_site_hours"),
            *_profit_rollup_aggregates(),
        )
        .select(
            "grouped_by", *dimensions, "visits", "on_site_hours", "revenue", "profit"
        )
        .withColumn("margin", percent_of("profit", "revenue"))
    )


def reconcile_revenue(allocated_visits: DataFrame) -> DataFrame:
    """Reconcile each job's allocated `total_sell` against the `job_price` on its visits."""
    price = null_to_zero("job_price")
    gap = col("gap")
    status = (
        when(col("least_price") != col("job_value"), "prices_differ")
        .when(gap == 0, "balanced")
        .when(F.abs(gap) <= col("visits") / 200, "rounding")
        .when(col("allocated") == 0, "lost")
        .otherwise("distorted")
    )
    return (
        allocated_visits.dropna(subset="job_number")
        .groupBy("batch_id", "job_number")
        .agg(
            count("*").alias("visits"),
            F.max(price).alias("job_value"),
            sum_money("total_sell").alias("allocated"),
            F.min(price).alias("least_price"),
        )
        .withColumn("gap", exact_difference("job_value", "allocated"))
        .withColumn("verdict", status)
        .drop("least_price")
    )


def cost_reconciliation(visits: DataFrame) -> DataFrame:
    """Reconcile shift costs against the costs allocated to visits, per pay month.

    `idle_cost` is the cost of shifts with no on-site time, which is not allocated to any job. The
    remaining difference is `rounding`. `visits` must include the shift-level measures.
    """
    is_summary = is_shift_summary()
    is_idle = is_summary & (col("on_site_hours") <= 0)
    residual = col("shift_cost") - col("job_cost") - col("idle_cost")
    return (
        visits.groupBy("pay_month")
        .agg(
            count_if(is_summary).alias("shifts"),
            count_if(is_idle).alias("idle_shifts"),
            sum_money(when(is_summary, col("total_cost"))).alias("shift_cost"),
            sum_money("row_cost").alias("job_cost"),
            sum_money(when(is_idle, col("total_cost"))).alias("idle_cost"),
        )
        .withColumn("rounding", round_sum_to_penny(residual))
    )


def build_recall_scorecard(ledger: DataFrame) -> DataFrame:
    """Summarize jobs led, attributed recalls and recall cost per lead engineer.

    Each lead visit is exploded into one row for the attending engineer and one for the engineer
    the recall is attributed to, so both are aggregated in a single pass.
    """
    attributions = array(
        struct(col("engineer").alias("name"), lit(False).alias("blamed")),
        struct(col("engineer_recall").alias("name"), lit(True).alias("blamed")),
    )
    is_recall = col("blamed")
    by_job = (
        ledger.filter(~col("assisting"))
        .select("*", inline(attributions))
        .dropna(subset="name")
        .groupBy("name", "job_number", "blamed")
        .agg(
            count_if(is_recall & (col("engineer") == col("name"))).alias(
                "self_attended"
            ),
            sum_money(
                when(is_recall, col("row_cost") + null_to_zero("material_cost"))
            ).alias("cost"),
        )
    )
    return (
        by_job.groupBy(col("name").alias("engineer"))
        .agg(
            count(when(~is_recall, col("job_number"))).alias("jobs_led"),
            count(when(is_recall, col("job_number"))).alias("recalls"),
            F.sum("self_attended").alias("self_attended"),
            sum_money("cost").alias("recall_cost"),
        )
        .withColumn("recall_rate", try_divide("recalls", "jobs_led"))
    )


def _profit_aggregates() -> list[Column]:
    return [
        count("*").alias("visits"),
        sum_money("revenue").alias("revenue"),
        sum_money("profit_per_job").alias("profit"),
    ]


def _profit_rollup_aggregates() -> list[Column]:
    return [
        F.sum("visits").alias("visits"),
        sum_money("revenue").alias("revenue"),
        sum_money("profit").alias("profit"),
    ]
