"""Profit bridge: variance analysis of profit between consecutive pay months."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    rint,
    when,
)

from fieldcost.functions.columns import null_to_zero
from fieldcost.functions.money import pounds_to_pence, pence_to_pounds
from fieldcost.functions.times import month_label
from fieldcost.operators.history import WORK_TYPE_COLUMNS
from fieldcost.scale.joins import lookup_join
from fieldcost.scale.staging import stage

_AMOUNT_COLUMNS = ("profit_per_job", "revenue", "material_cost", "row_cost")
_TOTAL_COLUMNS = (*_AMOUNT_COLUMNS, "seconds", "visits")
_DECIMAL_TYPE = "decimal(38, 0)"

# Takes an accessor for the integer-valued columns; returns a numerator and a positive denominator.
Ratio = Callable[[Callable[[str], Column]], tuple[Column, Column]]


def compute_profit_bridge(ledger: DataFrame) -> DataFrame:
    """Decompose each work type's month-over-month change in profit into six effects.

    Volume reflects the firm-wide change in hours, and mix the work type's change beyond that.
    Price, material and staff reflect the changes in revenue and costs per hour. `other_effect` is
    the residual: rounding, or the entire change if either month has no hours.
    """
    monthly_totals = (
        ledger.dropna(subset="pay_month")
        .groupBy("pay_month", *WORK_TYPE_COLUMNS)
        .agg(
            *[F.sum(pounds_to_pence(name)).alias(name) for name in _AMOUNT_COLUMNS],
            F.sum("on_site_seconds").alias("seconds"),
            count("*").alias("visits"),
        )
    )
    next_month = month_label(add_months(col("pay_month").try_cast("date"), 1))
    is_old = col("side") == "old"
    month_pairs = stage(
        monthly_totals.withColumn("side", explode(lit(["old", "new"])))
        .withColumn("pay_month", when(is_old, next_month).otherwise(col("pay_month")))
        .groupBy("pay_month", *WORK_TYPE_COLUMNS)
        .pivot("side", ["old", "new"])
        .agg(*[F.sum(name).alias(name) for name in _TOTAL_COLUMNS])
        .fillna(0)
    )
    volume_cols = ("old_seconds", "new_seconds", "old_visits", "new_visits")
    firm_totals = month_pairs.groupBy("pay_month").agg(
        *[F.sum(name).alias(f"firm_{name}") for name in volume_cols]
    )
    comparable_months = firm_totals.filter(
        "firm_old_visits > 0 AND firm_new_visits > 0"
    )

    effects = {
        "volume_effect": _round_to_pence(_volume_effect),
        "mix_effect": _round_to_pence(_mix_effect),
        "price_effect": _round_to_pence(_per_hour_effect("revenue")),
        "material_effect": -_round_to_pence(_per_hour_effect("material_cost")),
        "staff_effect": -_round_to_pence(_per_hour_effect("row_cost")),
    }
    has_hours = (
        least("old_seconds", "new_seconds", "firm_old_seconds", "firm_new_seconds") > 0
    )
    old_profit = col("old_profit_per_job")
    new_profit = col("new_profit_per_job")
    return (
        lookup_join(month_pairs, comparable_months, ["pay_month"], "inner")
        .withColumns(
            {
                name: null_to_zero(when(has_hours, effect))
                for name, effect in effects.items()
            }
        )
        .select(
            "pay_month",
            *WORK_TYPE_COLUMNS,
            pence_to_pounds(old_profit).alias("previous_profit"),
            pence_to_pounds(new_profit).alias("profit"),
            *[pence_to_pounds(col(name)).alias(name) for name in effects],
            pence_to_pounds(new_profit - old_profit - sum(map(col, effects))).alias(
                "other_effect"
            ),
        )
    )


def _volume_effect(read: Callable[[str], Column]) -> tuple[Column, Column]:
    firm_old_seconds = read("firm_old_seconds")
    firm_new_seconds = read("firm_new_seconds")
    return (
        read("old_profit_per_job") * (firm_new_seconds - firm_old_seconds),
        firm_old_seconds,
    )


def _mix_effect(read: Callable[[str], Column]) -> tuple[Column, Column]:
    old_seconds = read("old_seconds")
    firm_old_seconds = read("firm_old_seconds")
    excess_growth = (
        read("new_seconds") * firm_old_seconds - read("firm_new_seconds") * old_seconds
    )
    return read("old_profit_per_job") * excess_growth, old_seconds * firm_old_seconds


def _per_hour_effect(amount_col: str) -> Ratio:
    def ratio(read: Callable[[str], Column]) -> tuple[Column, Column]:
        old_seconds = read("old_seconds")
        new_seconds = read("new_seconds")
        return (
            read(f"new_{amount_col}") * old_seconds
            - read(f"old_{amount_col}") * new_seconds,
            old_seconds,
        )

    return ratio


def _round_to_pence(ratio: Ratio) -> Column:
    """Round the ratio to an integer, half to even.

    Uses exact decimal arithmetic, falling back to doubles for values that could overflow it.
    """
    approx_numerator, approx_denominator = ratio(lambda name: col(name).cast("double"))
    numerator, denominator = ratio(lambda name: col(name).try_cast(_DECIMAL_TYPE))
    remainder = pmod(numerator, denominator)
    quotient = call_function("div", numerator - remainder, denominator)
    rounds_up = (2 * remainder > denominator) | (
        (2 * remainder == denominator) & (quotient % 2 != 0)
    )
    max_abs_amount = greatest(
        *[
            F.abs(f"{side}_{name}")
            for side in ("old", "new")
            for name in _AMOUNT_COLUMNS
        ]
    )
    estimate = approx_numerator / approx_denominator
    fits_decimal = (
        (max_abs_amount < 1e16)
        & (F.abs(approx_numerator) < 1e36)
        & (F.abs(estimate) < 1e16)
    )
    return when(fits_decimal, quotient + rounds_up.cast("int")).otherwise(
        rint(estimate)
    )
