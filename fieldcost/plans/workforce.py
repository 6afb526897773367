"""Working time and crew analysis on the merged, firm-wide visit history."""

from pyspark.sql import DataFrame, SparkSession

from fieldcost.analytics import bookings, workforce
from fieldcost.plans.inputs import open_inputs
from fieldcost.settings import DEFAULT_POLICY, PayPolicy


def rolling_weekly_hours(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each worker's weekly hours and four-week rolling average, to detect overwork."""
    return workforce.rolling_weekly_hours(
        open_inputs(spark, data_dir).timesheet(policy)
    )


def short_rests(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find shifts that start without enough rest after the worker's previous shift."""
    return workforce.short_rests(open_inputs(spark, data_dir).timesheet(policy), policy)


def time_utilisation(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each worker's paid hours with time spent on site, travelling and driving home."""
    inputs = open_inputs(spark, data_dir)
    return workforce.time_utilisation(inputs.updates, inputs.roster, policy)


def forward_bookings(
    spark: SparkSession, data_dir: str, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Summarise each export's future bookings, which the visit report excludes."""
    return workforce.forward_bookings(open_inputs(spark, data_dir).visit_lines, policy)


def booking_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each booking as kept, moved or unattended, with the attending engineer and delay."""
    return bookings.booking_outcomes(open_inputs(spark, data_dir).visit_lines)


def peak_engineers_on_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak number of engineers on site concurrently, for capacity planning."""
    return workforce.peak_engineers_on_site(
        open_inputs(spark, data_dir).history("time_off_site")
    )


def overlapping_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping visits by the same engineer, which double-count their hours."""
    return workforce.find_overlapping_visits(
        open_inputs(spark, data_dir).history("time_off_site")
    )


def crew_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of engineers who work together, with their shared time on site."""
    return workforce.find_crew_pairs(
        open_inputs(spark, data_dir).history("site_name", "time_off_site")
    )


def crew_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams as connected components of engineers linked by shared time on site."""
    history = open_inputs(spark, data_dir).history("site_name", "time_off_site")
    return workforce.find_crew_networks(history)
