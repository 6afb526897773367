"""Charge recall losses back to the shifts that did the original work."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from fieldcost.functions.money import pounds_to_pence, pence_to_pounds, rounded_percent
from fieldcost.operators.profit import with_bonus
from fieldcost.operators.recalls import with_recall_blame
from fieldcost.operators.shifts import is_shift_summary
from fieldcost.scale.groups import GroupOperations, within_groups
from fieldcost.scale.joins import semi_join
from fieldcost.scale.staging import stage
from fieldcost.settings import DEFAULT_POLICY, PayPolicy

_VISIT = """
    row_id shift_id engineer assisting family family_seq job_travel job_type profit_per_job
""".split()
_SHIFT_COLUMNS = """
    pay_month total_profit bonus labour_turnover part_sell is_on_site_pay is_management office_only
""".split()


def compute_recall_chargebacks(
    visits: DataFrame, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Restate profit and bonus for shifts that are `relieved` of or `charged` with a recall loss.

    `visits` holds the firm's costed visits with their shift-level measures. Each loss is
    transferred once, to the shift of the visit the recall is attributed to, even if that visit is
    also a recall. Turnover is not transferred, so only `adjusted_profit` affects `adjusted_bonus`.
    """
    costed_visits = stage(visits.select(*_VISIT, *_SHIFT_COLUMNS))
    is_recall_loss = (col("job_type") == "RECALL") & (col("profit_per_job") < 0)
    families = costed_visits.filter(is_recall_loss).select("family").dropna()
    affected_visits = semi_join(costed_visits.select(*_VISIT), families)
    transfers = within_groups(affected_visits, ["family"], _with_causing_shift).filter(
        is_recall_loss & (col("cause") != col("shift_id"))
    )

    def build_adjustment(
        shift_id_col: str, relieved: Column, charged: Column
    ) -> Column:
        amounts = relieved.alias("relieved"), charged.alias("charged")
        return struct(col(shift_id_col).alias("shift_id"), *amounts)

    loss = -pounds_to_pence("profit_per_job")
    zero = lit(0.0)
    adjustment_pair = array(
        build_adjustment("shift_id", loss, zero), build_adjustment("cause", zero, loss)
    )
    shift_adjustments = (
        transfers.select(inline(adjustment_pair))
        .groupBy("shift_id")
        .agg(
            *[
                pence_to_pounds(F.sum(name)).alias(name)
                for name in ("relieved", "charged")
            ]
        )
    )
    adjusted_profit = pence_to_pounds(
        pounds_to_pence("total_profit")
        + pounds_to_pence("relieved")
        - pounds_to_pence("charged")
    )
    margin = rounded_percent(adjusted_profit, col("labour_turnover") + col("part_sell"))
    restated_shifts = (
        costed_visits.filter(is_shift_summary())
        .join(shift_adjustments, "shift_id")
        .withColumns({"awarded": col("bonus"), "combined_margin": margin})
    )
    return with_bonus(restated_shifts, policy).select(
        "shift_id",
        "engineer",
        "pay_month",
        "total_profit",
        "relieved",
        "charged",
        adjusted_profit.alias("adjusted_profit"),
        col("awarded").alias("bonus"),
        col("bonus").alias("adjusted_bonus"),
    )


def _with_causing_shift(visits: DataFrame, families: GroupOperations) -> DataFrame:
    return with_recall_blame(visits, families, cause="shift_id")
