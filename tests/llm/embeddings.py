"""Small synthetic embedding tables, including edge cases that every operator must handle."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fieldcost.llm.regions import Tiling

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "score rank region length floor windows is_anchor sketch cluster distance".split()
)


def make_invalid_vectors(dim: int) -> list:
    """Return vectors that operators must skip: null, or containing null, NaN or infinity."""
    return [
        None,
        *([1.0] * (dim - 1) + [x] for x in (None, math.nan, math.inf, -math.inf)),
    ]


def make_clustered_vectors(
    num_clusters: int, cluster_size: int, dim: int, noise_std: float, seed: int = 0
) -> np.ndarray:
    """Generate roughly unit-length vectors, with vector n near centroid `n % num_clusters`."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(num_clusters, dim))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return np.tile(centroids, (cluster_size, 1)) + rng.normal(
        0, noise_std, (num_clusters * cluster_size, dim)
    )


def make_vectors_df(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (id, vector[, label]) rows, with conflicting columns added."""
    column_types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.string(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).coalesce(num_partitions)


def quantize_vector(vector: list | None, scale: int) -> list[int] | None:
    """Quantize a vector to Python integers, or return None if it is invalid."""
    if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
        return [math.floor(scale * x) for x in vector]
    return None


def score(left: list[int], right: list[int]) -> int:
    """Return the inner product, clamped to the signed 64-bit range."""
    return min(max(sum(a * b for a, b in zip(left, right)), -(2**63)), 2**63 - 1)


@contextmanager
def pairs_in_tiles(spark: SparkSession) -> Iterator:
    """Yield an accumulator that counts the query-candidate pairs compared within tiles."""
    pair_count = spark.sparkContext.accumulator(0)
    original_apply = Tiling.apply

    def apply_with_count(tiling, queries, candidates, compare, schema):
        def compare_with_count(tile_queries, tile_candidates):
            pair_count.add(len(tile_queries) * len(tile_candidates))
            return compare(tile_queries, tile_candidates)

        return original_apply(tiling, queries, candidates, compare_with_count, schema)

    with patch.object(Tiling, "apply", apply_with_count):
        yield pair_count
