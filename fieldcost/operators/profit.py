"""Calculate overhead, profit, margins and bonus per shift, and profit per visit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, to_date, when

from fieldcost.functions.columns import null_to_zero
from fieldcost.functions.money import (
    divide_pence,
    pounds_to_pence,
    rounded_percent,
    round_sum_to_penny,
)
from fieldcost.functions.times import HOUR
from fieldcost.operators.roster import is_assistant_on
from fieldcost.settings import DEFAULT_POLICY, PayPolicy

# Maps each shift turnover column to the visit amount column it sums.
_TURNOVER_COLUMNS = {
    "part_cost": "material_cost",
    "part_sell": "material_sell",
    "labour_turnover": "labour",
}


def turnover_aggregates() -> dict[str, Column]:
    """Return the per-shift aggregate expressions required by `with_profit`.

    Amounts are summed in whole millionths of a pound, because unallocated amounts retain their
    sub-penny precision.
    """
    return {
        f"_{name}": F.sum(rint(null_to_zero(amount) * 1e6))
        for name, amount in _TURNOVER_COLUMNS.items()
    }


def with_overhead(shifts: DataFrame, policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add the shift's flat `overhead` and `overhead_per_job`, the overhead per on-site hour.

    Management, zero-overhead workers, assistants and office-only shifts incur no overhead.
    `field_overhead` is the overhead before the office-only exemption. Assistant status is
    evaluated on the shift start date for the hourly amount and on the business date for the
    flat amount.
    """
    charge = (
        when(col("is_zero_overhead") | col("is_management"), 0.0)
        .when(col("is_special_overhead"), float(policy.special_overhead))
        .otherwise(float(policy.standard_overhead))
    )
    is_field_shift = ~col("office_only")
    shift_seconds = col("shift_on_site_seconds")
    field_overhead = when(is_assistant_on("business_date"), 0.0).otherwise(charge)
    hourly_overhead = when(
        is_field_shift & (shift_seconds > 0) & ~is_assistant_on(to_date("shift_start")),
        divide_pence(pounds_to_pence(charge) * HOUR, shift_seconds),
    )
    return shifts.withColumns(
        {
            "field_overhead": field_overhead,
            "overhead": when(is_field_shift, field_overhead).otherwise(0.0),
            "overhead_per_job": hourly_overhead.otherwise(0.0),
        }
    )


def with_profit(shifts: DataFrame) -> DataFrame:
    """Add cost, profit and margins to shifts that have turnover, wages and overhead.

    For office-only shifts, overhead is excluded from profit but still deducted in the margins.
    """
    labour = col("labour_turnover")
    part_sell = col("part_sell")
    wages = col("wage_pension_ni")
    parts_profit = part_sell - col("part_cost")
    return (
        shifts.withColumns({name: col(f"_{name}") / 1e6 for name in _TURNOVER_COLUMNS})
        .withColumns(
            {
                "parts_profit": round_sum_to_penny(parts_profit),
                "total_cost": round_sum_to_penny(wages + col("overhead")),
                "labour_profit": round_sum_to_penny(labour - wages - col("overhead")),
                "_field_profit": round_sum_to_penny(
                    labour - wages - col("field_overhead")
                ),
            }
        )
        .withColumns(
            {
                "total_profit": round_sum_to_penny(col("labour_profit") + parts_profit),
                "labour_margin": rounded_percent("_field_profit", labour),
                "combined_margin": rounded_percent(
                    round_sum_to_penny(col("_field_profit") + parts_profit),
                    labour + part_sell,
                ),
            }
        )
        .drop("_field_profit")
    )


def with_bonus(shifts: DataFrame, policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add the `exempt` flag and a `bonus` tiered by combined margin. Exempt shifts get 0."""
    is_exempt = col("is_on_site_pay") | col("is_management") | col("office_only")
    margin = col("combined_margin")
    bonus = when(is_exempt, 0).when(margin <= 0, policy.loss_bonus)
    for min_margin, amount in sorted(policy.bonus_tiers, reverse=True):
        bonus = bonus.when(margin >= min_margin, amount)
    return shifts.withColumns({"exempt": is_exempt, "bonus": bonus.otherwise(0)})


def with_visit_profit(visits: DataFrame) -> DataFrame:
    """Allocate each shift's `total_cost` to its visits by time on site, and add per-visit profit.

    If a shift has no positive time on site, its cost is left unallocated.
    """
    shift_seconds = col("shift_on_site_seconds")
    row_cost = when(
        shift_seconds > 0,
        divide_pence(
            pounds_to_pence("total_cost") * col("on_site_seconds"), shift_seconds
        ),
    ).otherwise(0.0)
    labour_profit = null_to_zero("labour") - col("row_cost")
    parts_profit = null_to_zero("material_sell") - null_to_zero("material_cost")
    return visits.withColumn("row_cost", row_cost).withColumns(
        {
            "labour_profit_per_job": round_sum_to_penny(labour_profit),
            "parts_profit_per_job": round_sum_to_penny(parts_profit),
            "profit_per_job": round_sum_to_penny(labour_profit + parts_profit),
        }
    )
