"""Warranty claims for parts that failed and were refitted on a recall."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    equal_null,
    least,
    struct,
    substring_index,
    when,
)

from fieldcost.functions.money import pounds_to_pence, pence_to_pounds
from fieldcost.operators.recalls import job_family
from fieldcost.scale.groups import GroupOperations, within_groups
from fieldcost.scale.joins import semi_join, lookup_join
from fieldcost.scale.ordered import last_non_null_before, next_row, previous_row
from fieldcost.scale.staging import stage

_PART_LOCATION_KEYS = ["family", "site", "part_number"]
_FITTING_COLUMNS = ["visit_start", "job_id", "quantity", "unit_cost"]


def find_warranty_claims(parts: DataFrame, history: DataFrame) -> DataFrame:
    """Match each fitting on a recall job to the original it replaces, and value it at that cost.

    The original is the latest earlier fitting of the same part at the same site on another job in
    the same family, with ties broken by lowest job ID. Sorting avoids a pairwise self-join.
    """
    recall_visits = history.filter(col("job_type") == "RECALL")
    recall_jobs = stage(
        recall_visits.select("job_number", job_family())
        .toDF("job_id", "family")
        .distinct()
    )
    valid_parts = parts.dropna(
        subset=["job_id", "site", "part_number", "visit_start"]
    ).withColumn("family", substring_index("job_id", "/", 1))
    fittings = stage(
        semi_join(valid_parts, recall_jobs.select("family"))
        .groupBy(*_PART_LOCATION_KEYS, "visit_start", "job_id")
        .agg(F.sum("quantity").alias("quantity"), F.max("part_cost").alias("unit_cost"))
    )
    previous_fittings = within_groups(
        fittings,
        _PART_LOCATION_KEYS,
        _find_previous_fittings,
        struct("visit_start", "job_id"),
    )
    latest = col("latest")
    original = col("original")
    latest_on_other_job = when(latest.job_id != col("job_id"), latest).otherwise(
        col("other")
    )
    units = least("quantity", original.quantity)
    return (
        lookup_join(
            semi_join(fittings, recall_jobs),
            previous_fittings,
            [*_PART_LOCATION_KEYS, "visit_start"],
        )
        .withColumn("original", latest_on_other_job)
        .filter(original.isNotNull())
        .select(
            "job_id",
            "site",
            "part_number",
            col("visit_start").alias("refitted_at"),
            original.job_id.alias("original_job_id"),
            original.visit_start.alias("fitted_at"),
            datediff("visit_start", original.visit_start).alias("days_in_service"),
            units.alias("units"),
            pence_to_pounds(units * pounds_to_pence(original.unit_cost)).alias(
                "claim_value"
            ),
        )
    )


def _find_previous_fittings(fittings: DataFrame, sockets: GroupOperations) -> DataFrame:
    """Return two earlier fittings per timestamp: the `latest`, and the latest on any `other` job."""
    order_by = ["visit_start", "job_id"]
    first_per_timestamp = sockets.scan(
        fittings,
        order_by,
        above=previous_row("visit_start"),
        below=next_row(*_FITTING_COLUMNS),
    ).filter(~equal_null("above.visit_start", "visit_start"))
    with_latest = sockets.scan(
        first_per_timestamp, order_by, latest=previous_row(*_FITTING_COLUMNS)
    )
    other_job_fitting = when(
        col("below.visit_start") == col("visit_start"), col("below")
    ).when(col("latest.job_id") != col("job_id"), col("latest"))
    forward_filled = sockets.scan(
        with_latest, order_by, other=last_non_null_before(other_job_fitting)
    )
    return forward_filled.select(*_PART_LOCATION_KEYS, "visit_start", "latest", "other")
