"""Many-to-many joins whose output is far larger than their input."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fieldcost.scale.joins import lookup_join
from fieldcost.scale.staging import stage

# Session config: the approximate number of pairs that one task produces for one join key.
PAIRS_PER_TILE_CONF = "spark.fieldcost.pairsPerTile"
_DEFAULT_PAIRS_PER_TILE = 250_000
_TILES_PER_TASK = 200


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on `keys`, spreading keys with a high fan-out across many tasks.

    Adaptive query execution detects skew by input size, so it would assign a few thousand rows to
    one task even if they produce millions of pairs. This join counts the pairs first, salts skewed
    keys into blocks on both sides, and joins each pair of blocks (a tile) independently. Both
    inputs are read twice.
    """
    spark = left.sparkSession
    pairs_per_tile = int(
        spark.conf.get(PAIRS_PER_TILE_CONF, str(_DEFAULT_PAIRS_PER_TILE))
    )
    tagged_keys_df = left.select(*keys, lit(True)).union(
        right.select(*keys, lit(False))
    )
    left_count = count_if("_is_left")
    right_count = count_if(~col("_is_left"))
    fan_out_df = stage(
        tagged_keys_df.toDF(*keys, "_is_left")
        .groupBy(*keys)
        .agg(
            ceil(left_count / math.isqrt(pairs_per_tile)).alias("_left_blocks"),
            ceil(right_count / math.isqrt(pairs_per_tile)).alias("_right_blocks"),
            (left_count.cast("double") * right_count - left_count - right_count).alias(
                "_more_rows"
            ),
        )
        .filter(col("_more_rows") > 0)
    )
    num_tiles = (
        int(fan_out_df.agg(F.sum("_more_rows")).first()[0] or 0) // pairs_per_tile
    )
    if not num_tiles:
        return left.join(right, list(keys))

    skewed_keys_df = fan_out_df.filter("_left_blocks * _right_blocks > 1").drop(
        "_more_rows"
    )
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        num_tiles // _TILES_PER_TASK,
    )
    tile_keys = [*keys, "_left", "_right"]

    def salt_and_replicate(df: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        own_blocks, other_blocks = (
            coalesce(f"{side}_blocks", lit(1)) for side in (own_salt, other_salt)
        )
        return (
            lookup_join(df, skewed_keys_df, keys)
            .withColumn(own_salt, pmod(xxhash64(*df.columns), own_blocks))
            .withColumn(other_salt, explode(sequence(lit(0), other_blocks - 1)))
            .select(*df.columns, own_salt, other_salt)
            .repartition(num_partitions, *tile_keys)
        )

    # Force a sort-merge join: Spark's size estimate ignores replication, so it might broadcast a side.
    joined_df = (
        salt_and_replicate(left, "_left", "_right")
        .hint("merge")
        .join(salt_and_replicate(right, "_right", "_left"), tile_keys)
    )
    return joined_df.drop("_left", "_right")
