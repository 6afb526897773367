"""Exact integer k-means that prunes most centroids using low-dimensional lower bounds.

Points are rotated onto their principal axes. A point's sketch is its leading rotated coordinates
followed by the norm of the remaining ones. The squared distance between two sketches is the
projected distance plus the squared difference of the residual norms, and is a lower bound on the
true squared distance. Once the exact distance to one centroid is known, any centroid whose lower
bound exceeds it can be skipped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, sha2, size, when

from fieldcost.llm.arrays import run_start_mask
from fieldcost.llm.vectors import (
    INT64_INFO,
    Batches,
    to_list_array,
    to_matrix,
    quantize_embeddings,
    cast_to_exact_dtype,
    slice_batches,
    is_finite,
)
from fieldcost.scale.staging import stage

# The centroid and rotation matrices are sent to every task, so the size of each is capped.
_MAX_MATRIX_ELEMENTS = 1 << 24
_ELEMENTS_PER_BATCH = 1 << 19
# Candidate distances are computed in chunks that fit the CPU cache, regardless of candidate count.
_DIFFERENCES_PER_BATCH = 1 << 15
# Sketches are stored as float32, so lower bounds are relaxed by this fraction of the squared norms.
_ROUNDING_TOLERANCE = 1e-6
# Components are clipped to this magnitude when computing the principal axes.
_MAX_MOMENT = 2.0**40
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"


class ClusteringResult(NamedTuple):
    """The final `centroids` and a staged table of each row's `vec_id`, `cluster` and `distance`."""

    centroids: list[list[int]]
    assignments: DataFrame

    def inertias(self) -> list[int | None]:
        """Return the sum of distances per cluster, or None for a cluster with a null distance."""
        total = F.sum(col("distance").cast("decimal(28, 0)"))
        inertia = when(count("distance") == count("*"), total)
        inertia_by_cluster = dict(
            self.assignments.groupBy("cluster").agg(inertia).collect()
        )
        sums = (
            inertia_by_cluster.get(cluster, 0) for cluster in range(len(self.centroids))
        )
        return [None if value is None else int(value) for value in sums]


def cluster_vectors(
    vectors: DataFrame,
    k: int,
    dimensions: int,
    rounds: int = 10,
    scale: int = 64,
    seed: int = 1,
    leading: int = 16,
) -> ClusteringResult:
    """Cluster the rows of `vectors` (`vec_id`, `embedding`) into `k` clusters with k-means.

    Each component x is quantized to floor(`scale` * x). The initial centroids are the vectors with
    the smallest SHA-256 of `<seed>:<vec_id>`, in that order. Each of the `rounds` assigns every
    vector to the nearest centroid by squared distance, breaking ties by lowest cluster index, and
    updates each non-empty cluster's centroid to the floor of its mean. A final assignment pass
    follows. The arithmetic is exact, so the result is independent of partitioning and of the number
    of `leading` coordinates in a sketch. The vectors are never shuffled.

    Rows are dropped unless the vector has exactly `dimensions` components, all non-null and finite.
    If fewer than `k` rows remain, there is one centroid per row (none for empty input). Duplicate
    rows are each counted. A row with a null id is clustered, but is picked last as an initial
    centroid. A distance that overflows a long is null. Other columns are ignored.
    """
    if rounds < 0:
        raise ValueError("the number of rounds must be at least 0")
    _validate_matrix_size(k, dimensions, leading)
    valid_df = _filter_valid_vectors(vectors, dimensions, scale)
    moments = _sum_across_partitions(
        valid_df,
        partial(_compute_moments, dimensions, scale),
        "double",
        (dimensions + 1) ** 2,
    )
    rotation = Rotation.of(moments.reshape(dimensions + 1, -1), leading)
    schema = f"{valid_df.schema.toDDL()}, sketch array<float>"
    sketched_df = stage(
        valid_df.mapInArrow(partial(_with_sketches, rotation, scale), schema)
    )

    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    initial_rows = (
        sketched_df.orderBy(sample_key.asc_nulls_last(), "embedding").limit(k).toArrow()
    )
    centroids = cast_to_exact_dtype(
        np.inf, quantize_embeddings(initial_rows["embedding"], scale)
    )
    for _ in range(rounds if len(centroids) else 0):
        previous = centroids
        centroids = _update_centroids(
            sketched_df, Centroids(centroids, rotation, scale)
        )
        if (previous == centroids).all():
            break
    assign = Centroids(centroids, rotation, scale).assign
    return ClusteringResult(
        centroids.tolist(), stage(sketched_df.mapInArrow(assign, _ASSIGNMENT_SCHEMA))
    )


def assign_to_centroids(
    vectors: DataFrame,
    centroids: Sequence[Sequence[int]],
    scale: int = 64,
    leading: int = 16,
) -> DataFrame:
    """Assign rows to previously fitted `centroids`, returning `vec_id`, `cluster` and `distance`.

    `scale` must match the value used to fit the centroids. Rows are handled as in
    `cluster_vectors`, and the result is also exact. The principal axes are computed from the
    centroids, so this is a single pass with no staging or shuffle, and `vectors` may be a stream.
    """
    centroid_matrix = np.array(centroids, object)
    if centroid_matrix.ndim != 2:
        raise ValueError("there must be some centroids, all of one length")
    _validate_matrix_size(*centroid_matrix.shape, leading)
    rotation = Rotation.of(_sum_outer_products(centroid_matrix.astype(float)), leading)
    assign = Centroids(centroid_matrix, rotation, scale).assign
    return _filter_valid_vectors(vectors, centroid_matrix.shape[1], scale).mapInArrow(
        lambda rows: assign(_with_sketches(rotation, scale, rows)), _ASSIGNMENT_SCHEMA
    )


@dataclass(frozen=True)
class Rotation:
    """A PCA rotation: the points' `mean` and principal `axes` (columns, by descending variance)."""

    mean: np.ndarray
    axes: np.ndarray
    leading: int

    @classmethod
    def of(cls, moments: np.ndarray, leading: int) -> "Rotation":
        """Build a rotation from the summed outer products of the points, each prefixed with a 1."""
        mean_moments = moments / max(moments[0, 0], 1)
        mean = mean_moments[0, 1:]
        _, axes = np.linalg.eigh(mean_moments[1:, 1:] - np.outer(mean, mean))
        return cls(mean, axes[:, ::-1].copy(), leading)

    def sketch(self, points: np.ndarray, dtype: type = float) -> np.ndarray:
        """Return each point's leading rotated coordinates, followed by its residual norm."""
        with np.errstate(all="ignore"):
            projected, residual = np.hsplit(
                (points - self.mean) @ self.axes, [self.leading]
            )
            return np.column_stack(
                [projected, np.linalg.norm(residual, axis=1)]
            ).astype(dtype)


class Centroids:
    """One iteration's centroids, built from Python integers and prepared for use in tasks."""

    def __init__(self, exact_centroids: np.ndarray, rotation: Rotation, scale: int):
        float_centroids = exact_centroids.astype(float).reshape(-1, len(rotation.mean))
        self._largest = np.abs(float_centroids).max(initial=0)
        self._scale = scale
        self._sketches = rotation.sketch(float_centroids)
        self.points = cast_to_exact_dtype(self._largest, exact_centroids, [np.int64])

    def nearest(
        self, points: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each integer point's nearest centroid and its squared distance."""
        point_idx, cluster_idx = self.survivors(points, sketches)
        distances = self._distances(points, point_idx, cluster_idx)
        min_distances = np.minimum.reduceat(
            distances, np.flatnonzero(run_start_mask(point_idx))
        )
        nearest_idx = np.flatnonzero(distances == min_distances[point_idx])
        return (
            cluster_idx[nearest_idx[run_start_mask(point_idx[nearest_idx])]],
            min_distances,
        )

    def survivors(
        self, points: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (point, centroid) index pairs left after lower-bound pruning."""
        point_sq_norms, centroid_sq_norms = (
            np.square(x, dtype=float).sum(axis=1) for x in (sketches, self._sketches)
        )
        lower_bounds = (1 - _ROUNDING_TOLERANCE) * (
            point_sq_norms[:, None] + centroid_sq_norms
        ) - 2 * (sketches @ self._sketches.T)
        lower_bounds[~np.isfinite(lower_bounds)] = 0
        upper_bounds = self._distances(
            points, np.arange(len(points)), lower_bounds.argmin(axis=1)
        )
        return np.nonzero(lower_bounds <= upper_bounds[:, None])

    def assign(self, rows: Batches) -> Batches:
        """Yield batches with each row's `vec_id`, `cluster` and `distance`."""
        for batch, _, cluster_idx, distances in self._assigned(rows):
            overflow_mask = (distances > INT64_INFO.max).astype(bool)
            distance_array = pa.array(
                np.where(overflow_mask, 0, distances).astype(np.int64),
                mask=overflow_mask,
            )
            columns = [
                batch["vec_id"],
                pa.array(cluster_idx, pa.int32()),
                distance_array,
            ]
            yield pa.record_batch(columns, names=["vec_id", "cluster", "distance"])

    def totals(self, rows: Batches) -> np.ndarray:
        """Return per-cluster counts and sums as base 2**32 digits, which sum exactly as longs."""
        totals = np.zeros((len(self.points), 1 + self.points.shape[1]), object)
        for _, points, cluster_idx, _ in self._assigned(rows):
            order = np.argsort(cluster_idx)
            starts = np.flatnonzero(run_start_mask(cluster_idx[order]))
            augmented = np.insert(points[order], 0, 1, axis=1)
            totals[cluster_idx[order[starts]]] += np.add.reduceat(
                augmented, starts
            ).astype(object)
        digits = []
        while totals.any():
            digits.append((totals + 2**31) % 2**32 - 2**31)
            totals = (totals - digits[-1]) >> 32
        return np.array(digits, np.int64)

    def _assigned(self, rows: Batches):
        for batch in slice_batches(
            rows, max(_ELEMENTS_PER_BATCH // max(self.points.shape), 1)
        ):
            points = quantize_embeddings(batch["embedding"], self._scale)
            with np.errstate(all="ignore"):
                max_distance = points.shape[1] * np.square(
                    np.abs(points).max() + self._largest
                )
                points = cast_to_exact_dtype(max_distance, points, [np.int64])
                assignments = self.nearest(points, to_matrix(batch["sketch"]))
            yield batch, points, *assignments

    def _distances(
        self, points: np.ndarray, point_idx: np.ndarray, cluster_idx: np.ndarray
    ) -> np.ndarray:
        distances = np.empty(len(point_idx), points.dtype)
        chunk_size = max(_DIFFERENCES_PER_BATCH // points.shape[1], 1)
        for start in range(0, len(point_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            diffs = points[point_idx[chunk]]
            diffs -= self.points[cluster_idx[chunk]].astype(points.dtype, copy=False)
            distances[chunk] = np.einsum("ij,ij->i", diffs, diffs)
        return distances


def _validate_matrix_size(k: int, dimensions: int, leading: int) -> None:
    if min(k, dimensions, leading) < 1:
        raise ValueError("k and both numbers of dimensions must be positive")
    if max(k, dimensions) * dimensions > _MAX_MATRIX_ELEMENTS:
        raise ValueError(
            f"the centroids or the rotation would exceed {_MAX_MATRIX_ELEMENTS} numbers"
        )


def _filter_valid_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    valid_df = vectors.filter((size("embedding") == dimensions) & is_finite(scale))
    return valid_df.select(col("vec_id").cast("long").alias("vec_id"), "embedding")


def _update_centroids(sketched_df: DataFrame, centroids: Centroids) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    k, dimensions = centroids.points.shape
    digits = _sum_across_partitions(
        sketched_df.drop("vec_id"), centroids.totals, "long", k * (1 + dimensions)
    )
    totals = sum(
        digit.astype(object) << 32 * position for position, digit in enumerate(digits)
    )
    counts, sums = np.hsplit(totals.reshape(k, -1), [1])
    return np.where(
        counts > 0, sums // np.maximum(counts, 1), centroids.points.astype(object)
    )


def _sum_across_partitions(
    rows: DataFrame,
    aggregate_fn: Callable[[Batches], np.ndarray],
    value_type: str,
    row_size: int,
) -> np.ndarray:
    """Sum the partitions' `aggregate_fn` results element-wise, in one or more `row_size` rows."""

    def emit_nonzero_cells(batches: Batches) -> Batches:
        values = aggregate_fn(batches).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(values), "value": values[values != 0]}
        )

    sums_df = (
        rows.mapInArrow(emit_nonzero_cells, f"cell long, value {value_type}")
        .groupBy("cell")
        .sum("value")
    )
    cell_idx, values = (column.to_numpy() for column in sums_df.toArrow().columns)
    result = np.zeros((cell_idx.max(initial=0) // row_size + 1, row_size), values.dtype)
    result.flat[cell_idx] = values
    return result


def _compute_moments(dimensions: int, scale: int, rows: Batches) -> np.ndarray:
    moments = np.zeros((dimensions + 1, dimensions + 1))
    for batch in slice_batches(rows, max(_ELEMENTS_PER_BATCH // dimensions, 1)):
        moments += _sum_outer_products(quantize_embeddings(batch["embedding"], scale))
    return moments


def _sum_outer_products(points: np.ndarray) -> np.ndarray:
    augmented = np.insert(points.clip(-_MAX_MOMENT, _MAX_MOMENT), 0, 1, axis=1)
    return augmented.T @ augmented


def _with_sketches(rotation: Rotation, scale: int, rows: Batches) -> Batches:
    for batch in slice_batches(rows, max(_ELEMENTS_PER_BATCH // len(rotation.mean), 1)):
        sketches = rotation.sketch(
            quantize_embeddings(batch["embedding"], scale), np.float32
        )
        yield batch.append_column("sketch", to_list_array(sketches))
