"""Calculate paid hours, wages and employer cost from shift times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, least, lit, when

from fieldcost.functions.columns import clip_lower
from fieldcost.functions.money import (
    as_fraction,
    divide_pence,
    pounds_to_pence,
    prorate,
    round_sum_to_penny,
)
from fieldcost.functions.times import (
    HOUR,
    is_weekend,
    seconds_between,
    hours_to_seconds,
)
from fieldcost.settings import DEFAULT_POLICY, PayPolicy

_QUARTER_HOUR_SECONDS = HOUR // 4


def with_paid_hours(shifts: DataFrame, policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add the pay `regime` and the basic, overtime and drive time, in seconds and in hours.

    * subcontractor: paid by `subcontractor_charge` rather than hourly.
    * on_site: time on site at the standard rate, subject to a minimum.
    * weekend: time on site as overtime, subject to a minimum.
    * weekday: a full basic day regardless of shift length, or none if the home time is missing.
      Beyond the overtime threshold, work is overtime and the drive home is paid at the standard rate.
    """
    regime = (
        when(col("is_subcontractor"), "subcontractor")
        .when(col("is_on_site_pay"), "on_site")
        .when(is_weekend("shift_start"), "weekend")
        .otherwise("weekday")
    )
    on_site, weekend, weekday = (
        col("regime") == r for r in ("on_site", "weekend", "weekday")
    )
    overtime_threshold = hours_to_seconds(policy.overtime_after_hours)
    shift_seconds = seconds_between("shift_start", "shift_end")
    work_seconds = seconds_between("shift_start", "last_off_site")
    drive_seconds = clip_lower(seconds_between("last_off_site", "shift_end"), 0)
    is_long_weekday = weekday & (shift_seconds > overtime_threshold)
    basic_day_seconds = when(
        col("is_ten_hour"), hours_to_seconds(policy.long_day_hours)
    ).otherwise(hours_to_seconds(policy.basic_day_hours))
    paid_seconds = {
        "basic": when(on_site, _retainer_seconds(policy.on_site_minimum_hours)).when(
            weekday & (shift_seconds > 0), basic_day_seconds
        ),
        "overtime": when(weekend, _retainer_seconds(policy.weekend_minimum_hours)).when(
            is_long_weekday, clip_lower(work_seconds - overtime_threshold, 0)
        ),
        "drive": when(
            is_long_weekday, least(drive_seconds, shift_seconds - overtime_threshold)
        ),
    }
    return (
        shifts.withColumn("regime", regime)
        .withColumns(
            {
                f"{kind}_seconds": seconds.otherwise(0)
                for kind, seconds in paid_seconds.items()
            }
        )
        .withColumns(
            {f"{kind}_hours": col(f"{kind}_seconds") / HOUR for kind in paid_seconds}
        )
    )


def with_wages(shifts: DataFrame, policy: PayPolicy = DEFAULT_POLICY) -> DataFrame:
    """Calculate wages from paid hours and `hourly_rate`, rounding each intermediate amount.

    `wage_pension_ni` is the employer cost; for subcontractors it is just their charge.
    Management and special-overhead workers have zero wages.
    """
    is_subcontractor = col("is_subcontractor")
    is_unwaged = ~is_paid_per_shift()

    overtime_factor = as_fraction(policy.weekday_overtime_factor)
    overtime_weight = when(
        col("regime") == "weekday", overtime_factor.numerator
    ).otherwise(overtime_factor.denominator)
    weighted_extra_seconds = (
        col("overtime_seconds") * overtime_weight
        + col("drive_seconds") * overtime_factor.denominator
    )
    basic_wage = (
        when(is_unwaged, 0.0)
        .when(is_subcontractor, subcontractor_charge(policy))
        .otherwise(prorate("hourly_rate", "basic_seconds", lit(HOUR)))
    )
    overtime_wage = when(is_unwaged, 0.0).otherwise(
        prorate("hourly_rate", "_beyond_basic", lit(HOUR * overtime_factor.denominator))
    )

    pension_rate = as_fraction(policy.pension_rate)
    employer_factor = as_fraction(policy.employer_factor)
    scaled_pay_with_pension = (
        pounds_to_pence("day_basic_wage") * pension_rate.numerator
        + pounds_to_pence("total_pay") * pension_rate.denominator
    )
    employer_cost = when(is_subcontractor, col("total_pay")).otherwise(
        divide_pence(
            scaled_pay_with_pension * employer_factor.numerator,
            pension_rate.denominator * employer_factor.denominator,
        )
    )
    return (
        shifts.withColumn("_beyond_basic", weighted_extra_seconds)
        .withColumns({"day_basic_wage": basic_wage, "day_overtime_wage": overtime_wage})
        .withColumn(
            "total_pay",
            round_sum_to_penny(col("day_basic_wage") + col("day_overtime_wage")),
        )
        .withColumn("wage_pension_ni", employer_cost)
        .drop("_beyond_basic")
    )


def is_paid_per_shift() -> Column:
    """Return whether the worker is paid per shift."""
    return ~(col("is_management") | col("is_special_overhead"))


def extra_quarter_hours() -> Column:
    """Return the number of on-site quarter hours after the shift's first hour, rounded up."""
    return clip_lower(
        ceil((col("shift_on_site_seconds") - HOUR) / _QUARTER_HOUR_SECONDS), 0
    )


def subcontractor_charge(policy: PayPolicy = DEFAULT_POLICY) -> Column:
    """Return a subcontractor's shift charge: the first hour plus each extra quarter hour, rounded up."""
    extra_charge = extra_quarter_hours() * float(policy.subcontractor_quarter_hour)
    return when(
        col("shift_on_site_seconds") > 0,
        round_sum_to_penny(extra_charge + policy.subcontractor_first_hour),
    ).otherwise(0.0)


def _retainer_seconds(minimum_hours: float) -> Column:
    return clip_lower("shift_on_site_seconds", hours_to_seconds(minimum_hours))
