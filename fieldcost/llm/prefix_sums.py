"""Distributed prefix sums over a whole table or within arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from fieldcost.scale.joins import lookup_join
from fieldcost.scale.staging import stage


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    values: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each entry in `values`, holding its exclusive prefix sum within the group.

    Rows are range-partitioned into roughly equal partitions, so a large group spans several. Each
    partition is summed by one task and offset by the totals of the preceding partitions. The
    partitioned data is staged because range boundaries are sampled, and both downstream reads must
    see the same partitioning. `df` is read twice.
    """
    partitioned = df.repartitionByRange(*within, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    staged = stage(partitioned)
    keys = [*within, "_range"]
    partition_totals = staged.groupBy(*keys).agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    offsets = partition_totals.select(
        *keys,
        *[
            _exclusive_prefix_sum(col(name), within, ["_range"]).alias(f"_base_{name}")
            for name in values
        ],
    )
    sums = {
        name: _exclusive_prefix_sum(value, keys, order_by) + col(f"_base_{name}")
        for name, value in values.items()
    }
    return (
        lookup_join(staged, offsets, keys)
        .withColumns(sums)
        .select(*df.columns, *values)
    )


def _exclusive_prefix_sum(
    value: Column, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(preceding_rows), lit(0))
