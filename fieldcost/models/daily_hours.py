"""Forecast daily on-site hours for each job category."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    datediff,
    explode,
    least,
    lit,
    percentile,
    sequence,
    to_date,
    weekday,
)

from fieldcost.functions.columns import null_to_zero
from fieldcost.functions.times import HOUR, week_start
from fieldcost.operators.history import filter_plausible_visits
from fieldcost.scale.staging import stage

# Cap the exponential decay so that the weights of very old records do not underflow to zero.
_MAX_HALF_LIVES = 900
# The weighted median needs integer frequencies, so weekly weights are scaled to about this total.
_WEIGHT_SCALE = 10**6


def forecast_daily_hours(
    history: DataFrame, start_date: date, days: int = 14, half_life_weeks: float = 13
) -> DataFrame:
    """Return forecast and actual hours per known job category for `days` days from `start_date`.

    The forecast is the company-wide median hours for that weekday, which is robust to holidays,
    times the category's share of all hours. Both use the full history before `start_date`,
    weighted by exponential decay with a half-life of `half_life_weeks`.
    """
    day = col("calendar_date")
    daily = stage(
        filter_plausible_visits(history.dropna(subset="job_category"))
        .groupBy("job_category", to_date("time_on_site").alias("calendar_date"))
        .agg(F.sum("on_site_seconds").alias("seconds"))
    )
    half_lives = datediff(lit(start_date), day) / (7 * half_life_weeks)
    weight = col("seconds") * F.pow(0.5, least(half_lives, lit(_MAX_HALF_LIVES)))
    training = daily.filter(day < start_date).withColumn("weight", weight)
    forecast_dates = sequence(lit(start_date), lit(start_date + timedelta(days - 1)))
    forecast = (
        col("weight") / training.agg(F.sum("weight")).scalar() * col("usual_seconds")
    )
    return (
        training.groupBy("job_category")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("calendar_date", explode(forecast_dates))
        .withColumn("weekday", weekday(day))
        .join(_median_seconds_by_weekday(training, start_date), "weekday", "left")
        .join(daily, ["job_category", "calendar_date"], "left")
        .select(
            "job_category",
            "calendar_date",
            (null_to_zero("seconds") / HOUR).alias("actual_hours"),
            F.round(null_to_zero(forecast) / HOUR, 6).alias("forecast_hours"),
        )
    )


def _median_seconds_by_weekday(training: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the company-wide weighted median seconds per weekday, counting idle days as 0.

    Each week is weighted by its decayed hours, so a week that appears only because of a mistyped
    year has little influence.
    """
    daily_totals = training.groupBy("calendar_date").agg(
        F.sum("seconds").alias("seconds")
    )
    weekly_weights = training.groupBy(week_start("calendar_date").alias("monday")).agg(
        F.sum("weight").alias("weight")
    )
    frequency = ceil(
        _WEIGHT_SCALE * col("weight") / training.agg(F.sum("weight")).scalar()
    )
    week_dates = explode(sequence("monday", date_add("monday", 6)))
    return (
        weekly_weights.select("monday", frequency.alias("votes"))
        .withColumn("calendar_date", week_dates)
        .filter(col("calendar_date") < cutoff_date)
        .join(daily_totals, "calendar_date", "left")
        .groupBy(weekday("calendar_date").alias("weekday"))
        .agg(
            percentile(null_to_zero("seconds"), 0.5, col("votes")).alias(
                "usual_seconds"
            )
        )
    )
