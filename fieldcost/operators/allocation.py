"""Allocate each job's value across its visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, when

from fieldcost.functions.columns import clip_lower, null_to_zero
from fieldcost.functions.money import prorate
from fieldcost.operators.steps import StepConditions
from fieldcost.scale.groups import GroupOperations

ALLOCATED_AMOUNT_COLUMNS = ("material_cost", "material_sell", "labour", "total_sell")


def allocate_job_value(
    visits: DataFrame, family_ops: GroupOperations, steps: StepConditions | None = None
) -> DataFrame:
    """Prorate the job-level amounts on each visit by its `share` of the time on site.

    Only engineers with positive time on a job with positive total time are eligible. Assistants
    get zero if a lead attended. A visit with no engineer on such a job gets a null share and null
    amounts. Rows are rounded independently, so they may not sum exactly to `job_price`.

    `visits` must already be priced and have `on_site_seconds` and `assisting` columns.
    """
    steps = steps or StepConditions()
    seconds = col("on_site_seconds")
    assisting = col("assisting")
    is_eligible = col("engineer").isNotNull() & (col("_own_seconds") > 0)
    by_engineer = family_ops.totals(
        visits, ["job_number", "engineer"], _own_seconds=F.sum(seconds)
    )
    by_job = family_ops.totals(
        by_engineer,
        ["job_number"],
        _job_seconds=F.sum(seconds),
        _lead_seconds=F.sum(when(is_eligible & ~assisting, seconds)),
        _has_lead=bool_or(~assisting),
    )

    credited_seconds = (
        when(isnull("job_number") | (col("_job_seconds") <= 0), 0)
        .when(is_eligible & ~(assisting & col("_has_lead")), seconds)
        .when(col("engineer").isNotNull(), 0)
    )
    lead_seconds = col("_lead_seconds")
    total_seconds = when(lead_seconds > 0, lead_seconds).otherwise(
        clip_lower("_job_seconds", 1)
    )

    def allocate(amount: Column) -> Column:
        prorated = prorate(null_to_zero(amount), "_earning", "_pool")
        return when(steps.sharing, prorated).otherwise(amount)

    allocated = {name: allocate(col(name)) for name in ALLOCATED_AMOUNT_COLUMNS}
    return (
        by_job.withColumns(
            {
                "_earning": credited_seconds,
                "_pool": total_seconds,
                "job_price": col("total_sell"),
            }
        )
        .withColumns({"share": col("_earning") / col("_pool"), **allocated})
        .drop(
            "_own_seconds",
            "_job_seconds",
            "_lead_seconds",
            "_has_lead",
            "_earning",
            "_pool",
        )
    )
