"""Exact top-k inner-product search, pruned with a table of distances to pivots.

By the triangle inequality, |d(q, p) - d(x, p)| <= d(q, x) for any pivot p. The maximum over all
pivots is a lower bound on that distance, and so gives an upper bound on the inner product,
(|q|^2 + |x|^2 - d(q, x)^2) / 2. Candidates are scored in descending order of their bounds until
the next bound is below the k-th best score. See Micó, Oncina and Vidal, "A new version of the
nearest-neighbour approximating and eliminating search algorithm" (1994).

Each query first searches its own region (see `regions`). The k-th best score found there determines
which other regions it is routed to, and is the pruning threshold in those regions.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number

from fieldcost.llm.regions import Regions, Tiling, sample_points
from fieldcost.llm.vectors import (
    INT64_INFO,
    Batches,
    to_list_array,
    clip_to_int64,
    to_matrix,
    quantize_embeddings,
    cast_to_exact_dtype,
    is_finite,
    pad_to_same_width,
)
from fieldcost.scale.staging import stage

_QUERIES_PER_BATCH = 16
# Distances are float32, so bounds are relaxed by this fraction of the squared distances.
_ROUNDING_TOLERANCE = 2e-6
_SCORE_SCHEMA = "query_id long, vec_id long, score long"


def find_top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    pivots: int = 32,
    queries_per_block: int = 4096,
    candidates_per_block: int = 8192,
) -> DataFrame:
    """Find the `k` highest-scoring vectors for each row matching `is_query`, excluding its own id.

    `vectors` has `vec_id` and `embedding`. Each component x is quantized to floor(`scale` * x), and
    the score is the integer inner product. Returns `query_id`, `rank` (1-based), `vec_id` and
    `score`, with ties broken by the smaller id. Pivots and regions are chosen from a sample of
    4,096 rows and affect only performance.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter
    vectors are zero-padded. Scores are clipped to the int64 range. With duplicate ids, each pair of
    ids gets its maximum score. Empty input returns no rows.
    """
    if min(k, pivots) < 1:
        raise ValueError("k and the number of pivots must be positive")
    tiling = Tiling(queries_per_block, candidates_per_block)
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_finite(scale)).select(
        col("vec_id").cast("long").alias("vec_id"),
        is_query.alias("is_query"),
        "embedding",
    )
    sample = sample_points(valid_vectors, scale)
    add_distances = partial(
        _with_pivot_distances, _select_farthest_first_pivots(sample, pivots), scale
    )
    with_distances = valid_vectors.mapInArrow(
        add_distances, f"{valid_vectors.schema.toDDL()}, distances array<float>"
    )
    regions = Regions(
        with_distances, sample, -(-vectors.count() // candidates_per_block), scale
    )

    def score_queries(queries: DataFrame) -> DataFrame:
        return tiling.apply(
            queries, regions.rows, partial(_search_tile, k, scale), _SCORE_SCHEMA
        )

    queries = regions.rows.filter("is_query").withColumn("floor", lit(INT64_INFO.min))
    home_top_k = stage(_rank_top_k(score_queries(queries), k))
    kth_scores = home_top_k.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), "score"
    )
    with_thresholds = queries.join(kth_scores, "vec_id", "left").withColumn(
        "floor", coalesce("score", "floor")
    )
    routed = regions.in_reach(
        with_thresholds.withColumnRenamed("region", "home").drop("score"), "floor"
    )
    cross_region_scores = score_queries(routed.filter(col("region") != col("home")))
    return _rank_top_k(home_top_k.drop("rank").unionByName(cross_region_scores), k)


def search_top_k(
    query: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    bounds: np.ndarray,
    k: int,
    min_score: int = INT64_INFO.min,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Find the top `k` points that score at least `min_score`.

    `bounds` holds upper bounds on the scores; points with a bound of -inf are excluded. Returns the
    ids, their scores, and the number of points that had to be scored.
    """
    order = np.flatnonzero(bounds >= min_score)
    order = order[np.argsort(-bounds[order])]
    top_ids = ids[:0]
    top_scores = ids[:0]
    num_scored = 0
    while num_scored < len(order) and bounds[order[num_scored]] >= min_score:
        batch = order[num_scored : 4 * (num_scored + k)]
        batch = batch[bounds[batch] >= min_score]
        scores = clip_to_int64(points.take(batch, 0) @ query)
        meets_threshold = scores >= min_score
        merged = np.append(top_ids, ids[batch[meets_threshold]]), np.append(
            top_scores, scores[meets_threshold]
        )
        top_ids, top_scores = _select_top_k(*merged, k)
        num_scored = num_scored + len(batch)
        min_score = top_scores[-1] if len(top_scores) == k else min_score
    return top_ids, top_scores, num_scored


def compute_score_bounds(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute pairwise score upper bounds from pivot distances. The first pivot is the origin."""
    max_diff, diff = np.zeros((2, len(queries), len(candidates)), candidates.dtype)
    for query_dists, candidate_dists in zip(queries.T, candidates.T):
        np.subtract(query_dists[:, None], candidate_dists, out=diff)
        np.maximum(max_diff, np.abs(diff, out=diff), out=max_diff)
    square = partial(np.square, dtype=float)
    query_sq_norms, candidate_sq_norms = (
        square(x[:, 0]) + _ROUNDING_TOLERANCE * square(x.max(1))
        for x in (queries, candidates)
    )
    bounds = np.maximum(
        (query_sq_norms[:, None] + candidate_sq_norms - square(max_diff)) / 2,
        INT64_INFO.min,
    )
    # Overflowed distances can produce NaN bounds. Map them to +inf so they prune nothing.
    return np.fmin(bounds, np.inf)


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    max_scores = scores.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return max_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _select_farthest_first_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    points = np.vstack([np.zeros(sample.shape[1]), sample])
    pivots = []
    min_dists = np.full(len(points), np.inf)
    while len(pivots) < num_pivots and min_dists.max() > 0:
        pivots.append(points[min_dists.argmax()])
        min_dists = np.minimum(min_dists, np.linalg.norm(points - pivots[-1], axis=1))
    return np.array(pivots)


def _with_pivot_distances(pivots: np.ndarray, scale: int, rows: Batches) -> Batches:
    for batch in rows:
        points, padded_pivots = pad_to_same_width(
            quantize_embeddings(batch["embedding"], scale), pivots
        )
        distances = np.column_stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in padded_pivots]
        )
        yield batch.append_column(
            "distances", to_list_array(distances.astype(np.float32))
        )


def _search_tile(
    k: int, scale: int, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates):
        top_k_by_query = {}
        for query_id, ids, scores in _search_queries(queries, candidates, k, scale):
            if query_id in top_k_by_query:
                ids, scores = _select_top_k(
                    *np.hstack([top_k_by_query[query_id], (ids, scores)]), k
                )
            top_k_by_query[query_id] = ids, scores
        results += [
            (np.full(len(ids), qid), ids, scores)
            for qid, (ids, scores) in top_k_by_query.items()
        ]
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _search_queries(queries: pa.Table, candidates: pa.Table, k: int, scale: int):
    tables = queries, candidates
    query_ids, candidate_ids = (table["vec_id"].to_numpy() for table in tables)
    query_dists, candidate_dists = (
        np.asfortranarray(to_matrix(table["distances"])) for table in tables
    )
    # Upper bound on the magnitude of any component or partial sum of a score.
    max_magnitude = (float(query_dists[:, 0].max()) + 1) * (
        float(candidate_dists[:, 0].max()) + 1
    )
    padded = pad_to_same_width(
        *(quantize_embeddings(table["embedding"], scale) for table in tables)
    )
    query_points, candidate_points = (
        cast_to_exact_dtype(max_magnitude, matrix) for matrix in padded
    )
    min_scores = queries["floor"].to_numpy()
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        batch_bounds = compute_score_bounds(query_dists[batch], candidate_dists)
        batch_bounds[query_ids[batch, None] == candidate_ids] = -np.inf
        for i, bounds in enumerate(batch_bounds, start):
            yield query_ids[i], *search_top_k(
                query_points[i],
                candidate_points,
                candidate_ids,
                bounds,
                k,
                min_scores[i],
            )[:2]


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` distinct ids and their scores, by descending score then ascending id."""
    order = np.lexsort((ids, ~scores))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], scores[top_indices]
