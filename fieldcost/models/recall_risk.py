"""Score newly attended jobs by their risk of a recall."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from fieldcost.functions.columns import clip_lower, null_to_false
from fieldcost.functions.times import DAY, seconds_between, timestamp_ntz_literal
from fieldcost.models.effects import fit_group_effects
from fieldcost.operators.history import get_first_visits
from fieldcost.operators.recalls import job_family
from fieldcost.scale.joins import lookup_join
from fieldcost.scale.staging import stage

# Prior strength: the number of fully observed jobs at which a group's effect is shrunk by half.
_PRIORS = {"job_category": 20, "used_materials": 100, "job_type": 300, "engineer": 80}
# Additive effects can give a negative estimate, but every job has some risk, so apply a floor.
_MIN_RELATIVE_RISK = 0.05


def predict_recall_risk(
    history: DataFrame, learn_before: date, within_days: int = 21
) -> DataFrame:
    """Return the risk and actual outcome of job families first visited on or after `learn_before`.

    Training uses only data from before that date. A family first visited shortly before it is
    right-censored, so its exposure is the fraction of the recall window that was observed.
    """
    cutoff = timestamp_ntz_literal(learn_before)
    window_seconds = within_days * DAY
    families = stage(_label_family_recalls(history, window_seconds))
    is_training = col("time_on_site") < cutoff
    model = fit_group_effects(
        families.filter(is_training),
        outcome=null_to_false(col("recalled_at") < cutoff).cast("int"),
        exposure=least(
            seconds_between("time_on_site", cutoff) / window_seconds, lit(1)
        ),
        priors=_PRIORS,
    )
    return model.estimate(families.filter(~is_training)).select(
        "family",
        "row_id",
        col("recalled_at").isNotNull().alias("recalled"),
        least(clip_lower("estimate", model.mean * _MIN_RELATIVE_RISK), lit(1.0)).alias(
            "risk"
        ),
    )


def _label_family_recalls(history: DataFrame, window_seconds: int) -> DataFrame:
    """Return each family's first non-recall visit and earliest recall time within the window."""
    visits = stage(
        history.dropna(subset=["job_number", "time_on_site"])
        .withColumns(
            {
                "family": job_family(),
                "used_materials": null_to_false(col("material_cost") > 0),
            }
        )
        .select("family", "row_id", "time_on_site", *_PRIORS)
    )
    is_recall = col("job_type").eqNullSafe("RECALL")
    first_visits = get_first_visits(visits.filter(~is_recall), "family")
    recalls = visits.filter(is_recall).select(
        "family", col("time_on_site").alias("recalled_at")
    )
    first_recalls = (
        lookup_join(
            recalls, first_visits.select("family", "time_on_site"), ["family"], "inner"
        )
        .filter(
            seconds_between("time_on_site", "recalled_at").between(1, window_seconds)
        )
        .groupBy("family")
        .agg(F.min("recalled_at").alias("recalled_at"))
    )
    return first_visits.join(first_recalls, "family", "left")
