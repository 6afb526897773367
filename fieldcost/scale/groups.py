"""Skew-aware window calculations over groups of any size.

A window is the cheapest way to add group aggregates or values from adjacent rows, but it
processes each group in one task, and a single file, engineer or job can account for a third of a
table. Group sizes are therefore estimated first. Non-skewed groups use plain windows that share
one shuffle. Hot groups take a separate path in which no task processes a whole group. On both
paths, the number of tasks grows with the table so that task size stays bounded.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    col,
    collect_list,
    from_json,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from fieldcost.functions.columns import ColumnOrName, as_column
from fieldcost.scale.joins import lookup_join
from fieldcost.scale.ordered import RunningCalculation
from fieldcost.scale.skew import (
    HotGroups,
    group_hash,
    estimate_group_sizes,
    hash_sample_filter,
    estimate_sort_tasks,
)
from fieldcost.scale.staging import stage

_GROUP_HASH_COLUMN = "_group"
_SAMPLES_PER_SLICE = 64


class GroupOperations(Protocol):
    """Per-group operations provided by `within_groups`. Both implementations give the same results."""

    def totals(
        self, rows: DataFrame, extra_keys: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        """Add `aggregates`, given without `.over()`, computed by the group keys and `extra_keys`."""

    def scan(
        self,
        rows: DataFrame,
        order_by: Sequence[ColumnOrName],
        **calculations: RunningCalculation,
    ) -> DataFrame:
        """Add running values in ascending order. The last `order_by` key must be unique per group."""


GroupTransform = Callable[[DataFrame, GroupOperations], DataFrame]
# `within_groups` or a drop-in replacement for it.
GroupingStrategy = Callable[..., DataFrame]


def within_groups(
    rows: DataFrame,
    by: Sequence[str],
    work: GroupTransform,
    unique: ColumnOrName = "row_id",
    measure: DataFrame | None = None,
) -> DataFrame:
    """Apply the transform `work`, which must use its `GroupOperations` for all cross-row logic.

    `rows` is sampled, then read twice more if there are hot groups. If it is expensive to compute,
    pass a cheaper DataFrame with the same keys as `measure`, so that `rows` is computed only once.
    """
    sizes = estimate_group_sizes(rows if measure is None else measure, by, unique)
    hot_groups = sizes.hot
    num_partitions = estimate_sort_tasks(rows, sizes.ordinary_rows)
    if hot_groups is None:
        return _apply_without_skew_handling(
            _repartition_by_keys(rows, by, num_partitions), by, work
        )

    if measure is not None:
        rows = stage(rows, hot_groups.fair_share)
    is_hot = group_hash(by).isin(*hot_groups.hashes)
    non_skewed_df = _apply_without_skew_handling(
        _repartition_by_keys(rows.filter(~is_hot), by, num_partitions), by, work
    )
    return non_skewed_df.unionByName(
        work(rows.filter(is_hot), _SkewedGroupOperations(by, hot_groups))
    )


def apply_with_single_shuffle(
    rows: DataFrame,
    by: Sequence[str],
    steps: Callable[[DataFrame, GroupingStrategy], DataFrame],
) -> DataFrame:
    """Apply `steps` that use several groupings, each of which subdivides the `by` groups.

    Non-skewed groups are shuffled once, and all steps reuse that partitioning. Only hot groups
    are reshuffled for each step.
    """
    sizes = estimate_group_sizes(rows, by, "row_id")
    hot_groups = sizes.hot
    num_partitions = estimate_sort_tasks(rows, sizes.ordinary_rows)

    def apply_within_partitions(
        df: DataFrame,
        keys: Sequence[str],
        work: GroupTransform,
        measure: DataFrame | None = None,
    ) -> DataFrame:
        # Spark eliminates this shuffle unless a join between steps has changed the partitioning.
        return _apply_without_skew_handling(
            _repartition_by_keys(df, by, num_partitions) if num_partitions else df,
            keys,
            work,
        )

    if hot_groups is None:
        return steps(
            _repartition_by_keys(rows, by, num_partitions), apply_within_partitions
        )
    is_hot = group_hash(by).isin(*hot_groups.hashes)
    non_skewed_df = steps(
        _repartition_by_keys(rows.filter(~is_hot), by, num_partitions),
        apply_within_partitions,
    )
    return non_skewed_df.unionByName(steps(rows.filter(is_hot), within_groups))


def with_running_values(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **calculations: RunningCalculation,
) -> DataFrame:
    """Add running values within the `by` groups. See `GroupOperations.scan` and `within_groups`."""
    return within_groups(
        rows,
        by,
        lambda df, groups: groups.scan(df, order_by, **calculations),
        order_by[-1],
    )


def with_group_totals(
    rows: DataFrame,
    by: Sequence[str],
    unique: ColumnOrName = "row_id",
    **aggregates: Column,
) -> DataFrame:
    """Add aggregates over the `by` groups. See `GroupOperations.totals` and `within_groups`."""
    return within_groups(
        rows, by, lambda df, groups: groups.totals(df, [], **aggregates), unique
    )


def _repartition_by_keys(
    rows: DataFrame, by: Sequence[str], num_partitions: int | None
) -> DataFrame:
    return (
        rows.repartition(num_partitions, *by)
        if num_partitions
        else rows.repartition(*by)
    )


def _apply_without_skew_handling(
    rows: DataFrame, by: Sequence[str], work: GroupTransform
) -> DataFrame:
    """Apply `work` to groups that are known to fit in one task, skipping size estimation."""
    return work(
        rows.withColumn(_GROUP_HASH_COLUMN, group_hash(by)), _WindowGroupOperations(by)
    ).drop(_GROUP_HASH_COLUMN)


@dataclass(frozen=True)
class _WindowGroupOperations:
    """Uses plain windows, sorting by the group hash first as it is faster to compare than the keys."""

    by: Sequence[str]

    def totals(
        self, rows: DataFrame, extra_keys: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        window = Window.partitionBy(_GROUP_HASH_COLUMN, *self.by, *extra_keys)
        return rows.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def scan(
        self,
        rows: DataFrame,
        order_by: Sequence[ColumnOrName],
        **calculations: RunningCalculation,
    ) -> DataFrame:
        return _apply_window_functions(
            rows,
            calculations,
            Window.partitionBy(_GROUP_HASH_COLUMN, *self.by).orderBy(*order_by),
        )


@dataclass(frozen=True)
class _SkewedGroupOperations:
    """Uses partial aggregation and a join for totals, and range-partitioned slices for scans."""

    by: Sequence[str]
    hot: HotGroups

    def totals(
        self, rows: DataFrame, extra_keys: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        rows = stage(rows, self.hot.rows_per_task)
        keys = [*self.by, *extra_keys]
        aggregated_df = rows.groupBy(*keys).agg(
            *[agg.alias(name) for name, agg in aggregates.items()]
        )
        return lookup_join(rows, aggregated_df, keys)

    def scan(
        self,
        rows: DataFrame,
        order_by: Sequence[ColumnOrName],
        **calculations: RunningCalculation,
    ) -> DataFrame:
        sort_columns = [group_hash(self.by), *map(as_column, order_by)]
        sort_key = struct(
            *[column.alias(f"key_{i}") for i, column in enumerate(sort_columns)]
        )
        keys = ["_slice", *self.by]
        sliced_df = self._cut_into_slices(stage(rows, self.hot.rows_per_task), sort_key)
        partitioned_df = sliced_df.repartitionById(self.hot.tasks, "_slice")
        partial_df = _apply_window_functions(
            partitioned_df, calculations, Window.partitionBy(*keys).orderBy(*order_by)
        )
        # Safe to broadcast: the row count is at most slices plus hot groups, and both are capped.
        carry_df = broadcast(self._carry_over(sliced_df, sort_key, calculations))
        combined = {
            name: calc.combine(col(name), col(f"_carried.{name}"))
            for name, calc in calculations.items()
        }
        return (
            lookup_join(partial_df, carry_df, keys)
            .withColumns(combined)
            .drop("_slice", "_carried")
        )

    def _cut_into_slices(self, rows: DataFrame, sort_key: Column) -> DataFrame:
        """Add `_slice`, the number of range boundaries at or before the row, using binary search."""
        boundaries = self._fences(rows, sort_key, slices=self.hot.tasks)

        def advance_index(index: Column, step: Column) -> Column:
            reached_boundary = get(boundaries, index + step - 1) <= col("_rank")
            return when(reached_boundary, index + step).otherwise(index)

        steps = lit([1 << bit for bit in reversed(range(self.hot.tasks.bit_length()))])
        keyed_df = rows.withColumn("_rank", sort_key)
        return keyed_df.withColumn(
            "_slice", aggregate(steps, lit(0), advance_index)
        ).drop("_rank")

    def _fences(self, rows: DataFrame, sort_key: Column, slices: int) -> Column:
        """Return a sorted array of range boundaries that split the rows evenly, from a bounded sample."""
        stride = max(1, self.hot.rows // (_SAMPLES_PER_SLICE * slices))
        sample_df = rows.filter(hash_sample_filter(stride, sort_key)).agg(
            sort_array(collect_list(sort_key))
        )
        quantiles = transform(
            sequence(lit(1), lit(slices - 1)),
            lambda i: get("ranks", (i / slices * array_size("ranks")).cast("int")),
        )
        boundaries_df = sample_df.toDF("ranks").select(quantiles.alias("fences"))
        # Round-trip through JSON to build a correctly typed literal for any sort key types.
        boundaries_json = boundaries_df.select(to_json("fences")).first()[0]
        return from_json(lit(boundaries_json), boundaries_df.schema["fences"].dataType)

    def _carry_over(
        self,
        sliced_df: DataFrame,
        sort_key: Column,
        calculations: dict[str, RunningCalculation],
    ) -> DataFrame:
        """For each slice of each group, compute what the other slices contribute to its running values."""
        summaries = [
            calc.summary(calc.source, sort_key).alias(name)
            for name, calc in calculations.items()
        ]
        slice_window = Window.partitionBy(*self.by).orderBy("_slice")
        carry_columns = [
            calc.across(col(name), slice_window).alias(name)
            for name, calc in calculations.items()
        ]
        return (
            sliced_df.groupBy("_slice", *self.by)
            .agg(*summaries)
            .select("_slice", *self.by, struct(*carry_columns).alias("_carried"))
        )


def _apply_window_functions(
    rows: DataFrame, calculations: dict[str, RunningCalculation], window: WindowSpec
) -> DataFrame:
    return rows.withColumns(
        {name: calc.across(calc.source, window) for name, calc in calculations.items()}
    )
