"""Ordered window calculations that can be computed per slice of a group and then merged."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from fieldcost.functions.columns import ColumnOrName, as_column, null_to_zero


@dataclass(frozen=True)
class RunningCalculation:
    """An ordered window calculation on the `source` column.

    `across` is the window function. When a group is split into slices, it is applied to the rows of
    each slice and then to the per-slice `summary` aggregates, and `combine` merges the two results.
    """

    source: Column
    across: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def previous_row(*columns: ColumnOrName) -> RunningCalculation:
    """Get `columns` from the previous row as a struct, or null for a group's first row."""
    return RunningCalculation(
        struct(*columns), lambda value, window: lag(value).over(window), max_by
    )


def next_row(*columns: ColumnOrName) -> RunningCalculation:
    """Get `columns` from the next row as a struct, or null for a group's last row."""
    return RunningCalculation(
        struct(*columns), lambda value, window: lead(value).over(window), min_by
    )


def last_non_null_before(column: ColumnOrName) -> RunningCalculation:
    """Get the last non-null value in the preceding rows, or null if there is none."""
    return RunningCalculation(
        as_column(column),
        lambda value, window: last(value, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        lambda value, sort_key: max_by(value, when(value.isNotNull(), sort_key)),
    )


def min_before(column: ColumnOrName) -> RunningCalculation:
    """Compute the minimum non-null value in the preceding rows, or null if there is none."""
    return RunningCalculation(
        as_column(column),
        lambda value, window: F.min(value).over(_preceding_rows_frame(window)),
        lambda value, sort_key: F.min(value),
        least,
    )


def sum_before(column: ColumnOrName, start: int = 0) -> RunningCalculation:
    """Compute `start` plus the cumulative sum of the preceding rows."""
    return RunningCalculation(
        as_column(column),
        lambda value, window: null_to_zero(
            F.sum(value).over(_preceding_rows_frame(window))
        )
        + start,
        lambda value, sort_key: F.sum(value),
        lambda partial_sum, carry: partial_sum + null_to_zero(carry - start),
    )


def row_position() -> RunningCalculation:
    """Compute the one-based row number within the group."""
    return sum_before(lit(1), start=1)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
