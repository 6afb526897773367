"""Approximate aggregates from mergeable sketches, where exact results need a large shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
)

from fieldcost.functions.pay_periods import pay_month
from fieldcost.functions.text import strip, strip_to_null
from fieldcost.functions.times import seconds_between

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_DISTINCT_COUNT_METRICS = ("jobs", "sites", "customers")
# 2^15 registers give a standard error of about 0.6 percent.
_HLL_BITS = 15
# At this size, the frequent-items sketch's count error is below 0.03 percent of the line count.
_MAX_TRACKED_PARTS = 10_000


def estimate_time_quantiles(
    history: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of travel and on-site seconds per trade."""
    durations = history.select(
        "job_category",
        seconds_between("job_travel", "time_on_site").alias("travel"),
        seconds_between("time_on_site", "time_off_site").alias("on_site"),
    ).unpivot("job_category", ["travel", "on_site"], "measure", "seconds")
    estimates = percentile_approx(
        "seconds", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        durations.filter(col("seconds") > 0)
        .groupBy("job_category", "measure")
        .agg(
            count("*").alias("visits"),
            *[
                estimates[index].cast("double").alias(name)
                for index, name in enumerate(_QUANTILES)
            ],
        )
    )


def build_hll_sketches(visits: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of jobs, sites and customers per pay month from cleaned visits."""
    customer = col("customers")
    # The length prefix stops different (customer, site) pairs from concatenating to the same key.
    site_key = concat(length(customer), lit(":"), customer, strip_to_null("site_name"))
    return (
        visits.dropna(subset="job_travel")
        .withColumn("customers", strip_to_null("customer_name"))
        .withColumns({"jobs": strip_to_null("job_number"), "sites": site_key})
        .groupBy(pay_month("job_travel").alias("pay_month"))
        .agg(
            count("*").alias("total_lines"),
            *[
                hll_sketch_agg(name, _HLL_BITS).alias(name)
                for name in _DISTINCT_COUNT_METRICS
            ],
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct jobs, sites and customers per pay month, plus a merged 'all' row."""
    return (
        sketches.withColumn("pay_month", explode(array("pay_month", lit("all"))))
        .groupBy("pay_month")
        .agg(
            F.sum("total_lines").alias("total_lines"),
            *[
                _deterministic_estimate(hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_METRICS
            ],
        )
    )


def find_frequent_parts(lines: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find parts estimated to appear on at least `min_share` of the raw part lines, in one pass."""
    max_candidates = min(int(2 / min_share), _MAX_TRACKED_PARTS)
    top_k = call_function(
        "approx_top_k", col("part_number"), lit(max_candidates), lit(_MAX_TRACKED_PARTS)
    )
    return (
        lines.select(strip("part_number").alias("part_number"))
        .filter(col("part_number") != "")
        .agg(top_k.alias("top"), count("*").alias("total_lines"))
        .select(inline("top").alias("part_number", "estimated_lines"), "total_lines")
        .filter(col("estimated_lines") >= min_share * col("total_lines"))
    )


def _deterministic_estimate(sketch: Column) -> Column:
    """Return a distinct count estimate that does not depend on insertion order.

    By default a sketch uses an incrementally maintained estimate, which varies with input order.
    Unioning the sketch with itself forces it to estimate from its registers instead.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
