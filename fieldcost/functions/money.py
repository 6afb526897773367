"""Penny-exact arithmetic on amounts in pounds.

An amount is a double that represents the decimal it prints as. Sums and ratios are computed in
whole pence, which doubles hold exactly up to 90 trillion pounds. Results therefore do not depend
on row order, run at native speed, and cannot overflow on an extreme input value. Decimals are
used only for the few rows where double precision is insufficient. Rounding is half-even.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    lit,
    nullif,
    regexp_replace,
    rint,
    try_divide,
    when,
)

from fieldcost.functions.columns import ColumnOrName, as_column, null_to_zero

_AMOUNT_DECIMAL_TYPE = "decimal(25,15)"
# Floating-point error below this fraction of a penny is ignored. A power of two keeps whole and
# half pence exact.
_PENNY_GRID_SCALE = 2**20


def parse_money(text: ColumnOrName) -> Column:
    """Parse an amount, keeping only digits, '.' and '-'. Return null if that is not a number."""
    numeric_text = regexp_replace(text, r"[^0-9.\-]+", "")
    return nullif(numeric_text, lit("")).try_cast("double") + 0.0


def as_fraction(value: float) -> Fraction:
    """Convert a float to the exact fraction of its decimal form, so that 0.03 becomes 3/100."""
    return Fraction(str(value))


def pounds_to_pence(amount: ColumnOrName) -> Column:
    """Convert an amount already rounded to the penny to a whole number of pence."""
    return rint(as_column(amount) * 100)


def pence_to_pounds(pence: Column) -> Column:
    """Convert whole pence to pounds. Adding 0.0 normalizes negative zero."""
    return pence / 100 + 0.0


def round_sum_to_penny(total: Column) -> Column:
    """Round a sum or difference of a few amounts to the penny, ignoring floating-point error."""
    return pence_to_pounds(
        rint(rint(total * (100 * _PENNY_GRID_SCALE)) / _PENNY_GRID_SCALE)
    )


def divide_pence(pence: Column, divisor: Column | int) -> Column:
    """Divide whole pence by an integer and return pounds, rounded to the penny.

    This is exact: a quotient of integer-valued doubles ends in .5 only if the true quotient does.
    """
    return pence_to_pounds(rint(pence / divisor))


def rounded_percent(numerator: ColumnOrName, denominator: Column) -> Column:
    """Return 100 * numerator / denominator to two decimal places, or 0 if the denominator is 0.

    `numerator` must already be rounded to the penny.
    """
    denominator_pence = (
        rint(denominator * (100 * _PENNY_GRID_SCALE)) / _PENNY_GRID_SCALE
    )
    return pence_to_pounds(
        null_to_zero(
            rint(try_divide(pounds_to_pence(numerator) * 10_000, denominator_pence))
        )
    )


def prorate(
    amount: ColumnOrName, weight: ColumnOrName, total_weight: ColumnOrName
) -> Column:
    """Compute amount * weight / total_weight exactly, rounded to the penny.

    The amount may have any number of decimal places. `weight` and `total_weight` must be integers,
    and `total_weight` must be positive.
    """
    amount = as_column(amount)
    weight = as_column(weight)
    total_weight = as_column(total_weight)
    approx_pence = amount * 100 * weight / total_weight
    rounded_pence = rint(approx_pence)
    exact_pounds = bround(
        amount.try_cast(_AMOUNT_DECIMAL_TYPE)
        * weight.try_cast("decimal(12,0)")
        / total_weight,
        2,
    )
    is_near_midpoint = F.abs(approx_pence - rounded_pence) > 0.499
    return coalesce(
        when(is_near_midpoint, exact_pounds.cast("double")),
        pence_to_pounds(rounded_pence),
    )


def round_money(amount: ColumnOrName) -> Column:
    """Round an amount with any number of decimal places to the penny."""
    return prorate(amount, lit(1), lit(1))


def exact_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return left - right, unrounded, matching the result of decimal arithmetic."""
    left, right = as_column(left), as_column(right)
    has_fractional_pence = (pounds_to_pence(left) / 100 != left) | (
        pounds_to_pence(right) / 100 != right
    )
    exact = (
        left.try_cast(_AMOUNT_DECIMAL_TYPE) - right.try_cast(_AMOUNT_DECIMAL_TYPE)
    ).cast("double")
    return coalesce(
        when(has_fractional_pence, exact),
        pence_to_pounds(pounds_to_pence(left - right)),
    )


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate: return the exact sum of amounts rounded to the penny, or 0 if all are null."""
    return pence_to_pounds(null_to_zero(F.sum(pounds_to_pence(amount))))
