"""Predict a job's category from the parts fitted."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    regexp_extract_all,
    rint,
    struct,
    when,
)

from fieldcost.functions.times import timestamp_ntz_literal
from fieldcost.operators.history import get_first_visits
from fieldcost.scale.joins import lookup_join
from fieldcost.scale.staging import stage


def suggest_job_category(
    history: DataFrame, parts: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on categorised jobs before `cutoff_date` and suggest a category for every other job.

    Each part number and description word is a feature. A feature votes for its most frequent
    category, weighted by the square of that category's share of its jobs, so features common to
    all categories have little influence. Jobs with no known features get the most common category.
    """
    is_before_cutoff = col("time_on_site") < timestamp_ntz_literal(cutoff_date)
    is_training = is_before_cutoff & col("job_category").isNotNull()
    first_visits = get_first_visits(
        history.select("job_number", "time_on_site", "row_id", "job_category")
    )
    jobs = first_visits.select(
        "job_number", "job_category", is_training.alias("is_example")
    )
    features = stage(
        lookup_join(_extract_job_features(parts), jobs, ["job_number"], "inner")
    )

    share = F.max("count") / (F.sum("count") + 1)
    # Integer votes make the sum order-independent. The bias feature is only a tie-breaker.
    weight = when(col("clue") == "", 1e6).otherwise(1e9)
    votes = (
        features.filter("is_example")
        .groupBy("clue", "job_category")
        .count()
        .groupBy("clue")
        .agg(
            F.max(struct("count", "job_category"))["job_category"].alias("category"),
            rint(share * share * weight).alias("vote"),
        )
    )
    return (
        lookup_join(features.filter("NOT is_example"), votes, ["clue"])
        .groupBy("job_number", "job_category", "category")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("job_number", "job_category")
        .agg(F.max(struct("votes", "category"))["category"].alias("suggested_category"))
    )


def _extract_job_features(parts: DataFrame) -> DataFrame:
    """Return each job's distinct features, including an empty-string bias feature for every job."""
    description = lower(coalesce("part_description", lit("")))
    words = regexp_extract_all(description, lit(r"\p{L}+"), 0)
    part_number = concat(lit("#"), "part_number")
    return (
        parts.dropna(subset="job_id")
        .select(
            col("job_id").alias("job_number"),
            explode(concat(array(lit(""), part_number), words)).alias("clue"),
        )
        .dropna()
        .distinct()
    )
