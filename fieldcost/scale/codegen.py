"""Optimizer and codegen barriers that speed up long expression chains without changing results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, struct


def with_columns_no_pushdown(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown through them.

    Use this for expensive expressions that are filtered on later. Spark pushes a filter through a
    projection by inlining the expressions, so they are evaluated at least twice per row. Filters
    on a generator's output are not pushed down.
    """
    computed = struct(
        *[column.alias(f"_new_{name}") for name, column in columns.items()]
    )
    return (
        rows.select("*", inline(array(computed)))
        .drop(*columns)
        .withColumnsRenamed({f"_new_{name}": name for name in columns})
    )


def compiled_apart(rows: DataFrame) -> DataFrame:
    """Split the generated code into separate methods at this point, leaving the rows unchanged.

    Whole-stage codegen fuses adjacent projections into one Java method. The JVM does not
    JIT-compile methods over 8,000 bytes, which makes shift costing five times slower. A generator
    starts a new method without blocking column pruning or predicate pushdown.
    """
    return rows.select("*", explode(array(lit(0))).alias("_once")).drop("_once")
