"""Column helpers for null handling, ratios and sort keys."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, try_divide

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def null_to_zero(column: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def null_to_false(column: ColumnOrName) -> Column:
    """Replace null with false so that the condition can be negated safely."""
    return coalesce(column, lit(False))


def clip_lower(column: ColumnOrName, lower_bound: float) -> Column:
    """Replace nulls and values below `lower_bound` with `lower_bound`."""
    return greatest(column, lit(lower_bound))


def percent_of(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return 100 * numerator / denominator, unrounded, or 0 if the denominator is 0."""
    return null_to_zero(try_divide(as_column(numerator) * 100, denominator)) + 0.0


def nulls_last(*column_names: str) -> list[Column]:
    """Return sort keys that put nulls last in plain ascending order, including inside a struct."""
    return [key for name in column_names for key in (isnull(name), col(name))]
