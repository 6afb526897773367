"""Test filtered k-means against a brute-force reference that uses exact Python integers."""

import hashlib
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fieldcost.llm import jobs
from fieldcost.llm.clustering import (
    Centroids,
    Rotation,
    assign_to_centroids,
    cluster_vectors,
)
from fieldcost.llm.vectors import to_list_array
from tests.llm.corpora import write_tables
from tests.llm.embeddings import (
    make_invalid_vectors,
    make_clustered_vectors,
    quantize_vector,
    make_vectors_df,
)

ROWS = [
    *enumerate((3 * make_clustered_vectors(5, 40, 6, 0.3)).tolist()),
    *[(n, [0.5] * 6) for n in range(200, 300)],
    *enumerate([*make_invalid_vectors(6), [], [1.0] * 5, [1.0] * 7], 300),
    *[(None, [1.0] * 6), (-7, [2.0] * 6), (-7, [2.0] * 6), (-7, [-2.0] * 6)],
]
GRID_ROWS = [(n, [n % 3 / 64, n // 3 % 3 / 64, 0.0, 0.0, 0.0, 0.0]) for n in range(45)]
LARGE_OFFSET_ROWS = [
    (n, [2.0**44 + n % 13 / 64, n % 7 / 64, 0.0, 0.0, 0.0, 0.0]) for n in range(60)
]
EXTREME_VALUE_ROWS = [
    *GRID_ROWS,
    *[(50 + n, [(-3.0) ** (40 + n), 1e300 * (n == 3), *[1.0] * 4]) for n in range(9)],
]


def brute_force_kmeans(rows, k: int, rounds: int) -> tuple[list, Counter]:
    valid_rows = [
        (vec_id, x)
        for vec_id, vector in rows
        if len(x := quantize_vector(vector, 64) or []) == 6
    ]

    def init_sort_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest(x: list[int]) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(x, c)), n)
            for n, c in enumerate(centroids)
        )

    centroids = [x for _, x in sorted(valid_rows, key=init_sort_key)[:k]]
    for _ in range(rounds):
        clusters = [
            [x for _, x in valid_rows if find_nearest(x)[1] == n]
            for n in range(len(centroids))
        ]
        means = [
            [sum(axis) // len(axis) for axis in zip(*members)] for members in clusters
        ]
        centroids = [mean or centroid for mean, centroid in zip(means, centroids)]
    assignments = ((vec_id, *find_nearest(x)) for vec_id, x in valid_rows)
    return centroids, Counter(
        (n, cluster, d if d < 2**63 else None) for n, d, cluster in assignments
    )


@pytest.mark.parametrize(
    ("rows", "leading"),
    [
        (ROWS, 2),
        (GRID_ROWS, 9),
        (LARGE_OFFSET_ROWS, 1),
        (EXTREME_VALUE_ROWS, 3),
        (ROWS[:3], 2),
        ([], 2),
    ],
    ids=[
        "odd rows",
        "ties",
        "far from the origin",
        "beyond longs",
        "fewer than k",
        "empty",
    ],
)
def test_clustering_matches_brute_force(spark, rows, leading):
    result = cluster_vectors(
        make_vectors_df(spark, rows), 7, 6, rounds=2, leading=leading
    )
    assert (
        result.centroids,
        Counter(result.assignments.collect()),
    ) == brute_force_kmeans(rows, 7, 2)


@pytest.mark.parametrize(
    "rows",
    [ROWS, GRID_ROWS, LARGE_OFFSET_ROWS, EXTREME_VALUE_ROWS, ROWS[:1]],
    ids=["odd rows", "ties", "far from the origin", "beyond longs", "one centroid"],
)
def test_centroid_assignment_matches_brute_force(spark, rows):
    centroids, expected = brute_force_kmeans(rows, 7, 1)
    assignments_df = assign_to_centroids(
        make_vectors_df(spark, rows), centroids, leading=2
    )
    assert Counter(assignments_df.collect()) == expected


def test_streaming_assignment_matches_batch(spark, tmp_path):
    (centroids, expected), batch_df = brute_force_kmeans(ROWS, 7, 1), make_vectors_df(
        spark, ROWS
    )
    batch_df.write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema(batch_df.schema).parquet(f"{tmp_path}/in")
    writer = assign_to_centroids(stream_df, centroids).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    assert Counter(spark.read.parquet(f"{tmp_path}/out").collect()) == expected
    assert assign_to_centroids(make_vectors_df(spark, []), centroids).collect() == []


@pytest.mark.parametrize("centroids", [[], [[]], [[1, 2], [3]]], ids=str)
def test_rejects_empty_or_ragged_centroids(spark, centroids):
    with pytest.raises(ValueError):
        assign_to_centroids(make_vectors_df(spark, []), centroids)


def test_sketches_prune_most_centroids_but_keep_the_nearest():
    rng = np.random.default_rng(0)
    low_rank = rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 64))
    points = np.floor(64 * (5 + low_rank + rng.normal(0, 0.2, low_rank.shape)))
    augmented = np.insert(points, 0, 1, axis=1)
    rotation = Rotation.of(augmented.T @ augmented, leading=8)
    int_points = points.astype(np.int64)
    sketches = rotation.sketch(points, np.float32)
    centroids = Centroids(int_points[:100].astype(object), rotation, 64)

    distances = np.square(int_points[:, None] - int_points[:100]).sum(axis=2)
    cluster_ids, min_distances = centroids.nearest(int_points, sketches)
    assert cluster_ids.tolist() == distances.argmin(axis=1).tolist()
    assert min_distances.tolist() == distances.min(axis=1).tolist()
    assert len(centroids.survivors(int_points, sketches)[0]) < 0.02 * distances.size


def test_large_model_assigns_full_batch_in_bounded_memory_without_pruning():
    points = np.random.default_rng(0).integers(-500, 500, (1000, 512))
    rotation = Rotation(np.zeros(512), np.eye(512), 2)
    centers = points[:500]
    vectors = points[500:]
    columns = {
        "vec_id": np.arange(len(vectors)),
        "embedding": to_list_array(vectors / 64),
        "sketch": to_list_array(rotation.sketch(vectors, np.float32)),
    }
    centroids = Centroids(centers.astype(object), rotation, 64)
    tracemalloc.start()
    batches = list(centroids.assign([pa.record_batch(columns)]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    distances = np.array([np.square(centers - x).sum(axis=1) for x in vectors])
    assert len(batches) == 1 and peak_bytes < 32 << 20
    assert batches[0]["cluster"].to_pylist() == distances.argmin(axis=1).tolist()
    assert batches[0]["distance"].to_pylist() == distances.min(axis=1).tolist()


@pytest.mark.parametrize(("k", "dimensions"), [(0, 6), (2, 0), (1 << 20, 64)])
def test_rejects_invalid_or_oversized_models(spark, k, dimensions):
    with pytest.raises(ValueError):
        cluster_vectors(make_vectors_df(spark, []), k, dimensions)


def test_job_returns_no_rows_when_all_vectors_are_invalid(spark, tmp_path):
    table = make_vectors_df(spark, enumerate(make_invalid_vectors(64))).toArrow()
    assert (
        jobs.vector_clusters(spark, write_tables(tmp_path, embeddings=table)).collect()
        == []
    )
