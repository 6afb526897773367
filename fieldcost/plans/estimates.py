"""Approximate aggregations, forecasts and other statistical jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldcost.analytics import sketches
from fieldcost.models import (
    daily_hours,
    job_category,
    pace,
    recall_risk,
    site_segments,
    visit_hours,
)
from fieldcost.operators.history import WORK_TYPE_COLUMNS
from fieldcost.plans.inputs import open_inputs
from fieldcost.scale.staging import create_scratch_folder
from fieldcost.sources.stored import VersionedTable, partition_by_label


def approx_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of travel and on-site time for each trade."""
    history = open_inputs(spark, data_dir).history(
        "job_category", "job_travel", "time_off_site"
    )
    return sketches.estimate_time_quantiles(history)


def approx_monthly_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches per pay month and estimate distinct jobs, sites and customers."""
    sketch_table = VersionedTable(
        spark,
        out_dir or create_scratch_folder(spark, "reach"),
        partition_by_label("pay_month"),
    )
    sketch_table.replace(
        sketches.build_hll_sketches(open_inputs(spark, data_dir).visits)
    )
    return sketches.estimate_distinct_counts(sketch_table.read())


def approx_frequent_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent parts in the parts exports."""
    return sketches.find_frequent_parts(open_inputs(spark, data_dir).part_lines)


def engineer_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each engineer's pace, controlling for work mix."""
    return pace.estimate_engineer_pace(
        open_inputs(spark, data_dir).history("time_off_site", *WORK_TYPE_COLUMNS)
    )


def predict_visit_hours(
    spark: SparkSession, data_dir: str, learn_before: date = date(2026, 1, 5)
) -> DataFrame:
    """Return predicted and actual visit hours, for scheduling and quoting."""
    history = open_inputs(spark, data_dir).history("time_off_site", *WORK_TYPE_COLUMNS)
    return visit_hours.predict_visit_hours(history, learn_before)


def predict_recall_risk(
    spark: SparkSession, data_dir: str, learn_before: date = date(2025, 12, 8)
) -> DataFrame:
    """Predict each newly attended job's three-week recall risk, to target quality checks."""
    history = open_inputs(spark, data_dir).history("material_cost", *WORK_TYPE_COLUMNS)
    return recall_risk.predict_recall_risk(history, learn_before)


def forecast_daily_hours(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 1, 12),
    half_life_weeks: int = 13,
) -> DataFrame:
    """Forecast daily on-site hours per trade over a two-week horizon, for staffing."""
    history = open_inputs(spark, data_dir).history("job_category", "time_off_site")
    return daily_hours.forecast_daily_hours(
        history, first_day, half_life_weeks=half_life_weeks
    )


def suggest_job_category(
    spark: SparkSession, data_dir: str, learn_before: date = date(2026, 1, 5)
) -> DataFrame:
    """Predict the trade of each new or uncategorised job from its parts."""
    inputs = open_inputs(spark, data_dir)
    return job_category.suggest_job_category(
        inputs.history("job_category"), inputs.parts, learn_before
    )


def segment_sites(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Cluster customer sites by service profile, for pricing."""
    history = open_inputs(spark, data_dir).history(
        "customer_name", "site_name", "job_type", "time_off_site"
    )
    return site_segments.segment_sites(history, segments)
