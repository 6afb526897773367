"""Predict visit duration from the features available at booking time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit, log

from fieldcost.functions.times import HOUR, timestamp_ntz_literal
from fieldcost.models.effects import fit_group_effects
from fieldcost.operators.history import filter_plausible_visits
from fieldcost.scale.staging import stage

# Prior strength: the number of visits at which a group's effect is shrunk by half.
_PRIORS = {"job_category": 2, "job_type": 2, "engineer": 10}


def predict_visit_hours(history: DataFrame, learn_before: date) -> DataFrame:
    """Train on visits before `learn_before` and predict hours for visits on or after it.

    Job category, job type and engineer have multiplicative effects on duration, so the model is
    additive in log hours. It predicts the typical duration, which is robust to a few long visits.
    """
    hours = (col("on_site_seconds") / HOUR).alias("actual_hours")
    is_training = (col("time_on_site") < timestamp_ntz_literal(learn_before)).alias(
        "is_past"
    )
    visits = stage(
        filter_plausible_visits(history).select("row_id", *_PRIORS, hours, is_training)
    )
    model = fit_group_effects(
        visits.filter("is_past"), log("actual_hours"), lit(1), _PRIORS
    )
    return model.estimate(visits.filter("NOT is_past")).select(
        "row_id", "actual_hours", exp("estimate").alias("predicted_hours")
    )
