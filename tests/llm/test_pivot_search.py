"""Test top-k search with pivot-based pruning against brute-force scoring of all pairs."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from fieldcost.llm.pivot_search import (
    compute_score_bounds,
    search_top_k,
    find_top_inner_products,
)
from tests.llm import embeddings

SCHEMA = "vec_id long, embedding array<double>, score int, point int, is_query int"
RANDOM_VECTORS = np.random.default_rng(0).normal(size=(300, 6))
ROWS = [
    *[(n, (RANDOM_VECTORS[n] * (1 + n % 7)).tolist()) for n in range(300)],
    *[(n, [3.0] * 6) for n in range(300, 360)],
    *zip(
        range(360, 460, 10),
        [None, [1.0, None], [math.nan], [math.inf], [], [0.0] * 6, [9.0]],
    ),
    *[
        (None, [50.0] * 6),
        (0, RANDOM_VECTORS[0].tolist()),
        (10, [1.0] * 8),
        (470, [1e30]),
    ],
]


def brute_force_top_k(rows, k: int) -> list[tuple]:
    points = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    scores = defaultdict(dict)
    for query_id, query in points:
        for vec_id, point in points:
            if query_id % 10 == 0 and vec_id != query_id:
                score = min(
                    max(sum(a * b for a, b in zip(query, point)), -(2**63)), 2**63 - 1
                )
                scores[query_id][vec_id] = max(
                    score, scores[query_id].get(vec_id, score)
                )
    return sorted(
        (query_id, rank, *pair)
        for query_id, candidate_scores in scores.items()
        for rank, pair in enumerate(
            sorted(candidate_scores.items(), key=lambda x: (-x[1], x[0]))[:k], 1
        )
    )


@pytest.mark.parametrize(
    "rows",
    [
        ROWS,
        ROWS[:4],
        [],
        [(n, [1 + n % 7 / 1024, 1 - n % 11 / 1024]) for n in range(200)],
        [(n, [2.0**20 + n / 1024, 1.0]) for n in range(30)],
        [(0, [1e12]), (1, [-1e12]), (2, [1e12]), (10, [0.5]), (3, [0.25, 1e300])],
    ],
    ids=[
        "ties and odd rows",
        "fewer than k",
        "empty",
        "close",
        "beyond floats",
        "beyond longs",
    ],
)
def test_search_matches_brute_force(spark, rows):
    vectors_df = spark.createDataFrame([(*row, 0, 0, 0) for row in rows], SCHEMA)
    block_sizes = {"queries_per_block": 16, "candidates_per_block": 100}
    top_k_df = find_top_inner_products(
        vectors_df, col("vec_id") % 10 == 0, **block_sizes
    )
    assert sorted(map(tuple, top_k_df.collect())) == brute_force_top_k(rows, 10)


def test_clustered_queries_generate_few_candidate_pairs(spark):
    rows = list(enumerate(embeddings.make_clustered_vectors(21, 80, 16, 0.03).tolist()))
    vectors_df = embeddings.make_vectors_df(spark, rows)
    is_query = col("vec_id") % 10 == 0
    with embeddings.pairs_in_tiles(spark) as pair_count:
        actual = find_top_inner_products(
            vectors_df, is_query, candidates_per_block=40
        ).collect()
    assert sorted(actual) == brute_force_top_k(rows, 10)
    assert pair_count.value < 0.07 * 168 * 1680


def test_bounds_prune_most_clustered_points():
    rng = np.random.default_rng(1)
    points = np.floor(
        1000 * rng.normal(size=(20, 16)).repeat(100, 0) + rng.normal(0, 30, (2000, 16))
    )
    pivots = np.vstack([np.zeros(16), points[::100]])
    pivot_distances = np.linalg.norm(points[:, None] - pivots, axis=2)
    [bounds] = compute_score_bounds(pivot_distances[7:8], pivot_distances)
    assert (bounds >= points @ points[7]).all()
    ids, _, num_scored = search_top_k(points[7], points, np.arange(2000), bounds, 10)
    assert ids.tolist() == np.argsort(-points @ points[7])[:10].tolist()
    assert num_scored <= 200


@pytest.mark.parametrize("length", [1e3, 1e5, 1e7])
def test_bounds_hold_for_collinear_points_with_float32_distances(length):
    points = np.floor(np.random.default_rng(2).uniform(-length, length, (500, 1))) * [
        1,
        2,
        3,
    ]
    pivots = np.vstack([np.zeros(3), points[:8]])
    pivot_distances = np.linalg.norm(points[:, None] - pivots, axis=2).astype(
        np.float32
    )
    assert (
        compute_score_bounds(pivot_distances, pivot_distances) >= points @ points.T
    ).all()
