"""Many-to-one lookup joins that stay parallel on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import equal_null, max_by, min_by, struct


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join `lookup_df` to `df` on null-safe `keys` and an optional `where` condition.

    Aggregating and joining the result back replaces a window over the whole group, which would
    put a hot group in one task. The group is partially aggregated before the shuffle, and adaptive
    query execution (AQE) splits the skewed side of the join. Null-safe keys also give each side
    its own shuffle, which Spark requires for skew join optimization. No join hint is set, so
    `lookup_df` is broadcast only if Spark estimates that it is small enough.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that have a null-safe match on all columns of `keys_df`."""
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that have no null-safe match on all columns of `keys_df`."""
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_anti")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`, with partial aggregation before the shuffle."""
    return _pick_row_per_key(df, keys, min_by, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`, with partial aggregation before the shuffle."""
    return _pick_row_per_key(df, keys, max_by, order_by)


def _pick_row_per_key(df, keys, agg_func, order_by) -> DataFrame:
    values = struct(*[name for name in df.columns if name not in keys])
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_picked")
    )
    return deduplicated_df.select(
        *[name if name in keys else f"_picked.{name}" for name in df.columns]
    )
