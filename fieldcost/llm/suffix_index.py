"""Inner-product threshold search using an inverted index over a prefix of each point.

Dimensions are sorted by descending sum of squares. A suffix's contribution to a score is bounded
by the product of the two suffix norms, so each point's longest suffix that cannot reach the
threshold on its own is left out of the index. Queries accumulate partial scores from the postings,
then score the suffixes, pruning a pair as soon as its remaining norms rule out a match.
See Anastasiu and Karypis, "L2AP: fast cosine similarity search with prefix L-2 norm bounds" (2014).
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from fieldcost.llm.vectors import (
    EXACT_INTEGER_LIMITS,
    INT64_INFO,
    clip_to_int64,
    cast_to_exact_dtype,
)

# Adjacent dimensions share a posting list, which caps the number of lists at any dimensionality.
_MAX_BANDS = 16
# Bounds are computed in float64 and widened by this fraction of the product of the norms.
_ROUNDING_TOLERANCE = 1e-9


class SuffixIndex:
    """An index of `points`, tuned for queries whose threshold is at least `ratio` times their norm.

    Other queries still return correct results, but with less pruning.
    """

    def __init__(self, points: np.ndarray, ratio: float):
        self._order = np.argsort(-np.square(points).sum(axis=0))
        self._points = points[:, self._order]
        n_dims = points.shape[1]
        self._edges = np.linspace(0, n_dims, min(n_dims, _MAX_BANDS) + 1).astype(int)
        self._bands = [slice(*bounds) for bounds in pairwise(self._edges)]
        self._rests = self._remaining_norms(self._points)
        self.indexed_bands = np.count_nonzero(self._rests[:-1] >= ratio, axis=0)
        self._postings = list(self._posting_lists())

    def matches(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        pair_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, point index and exact score of pairs in their query's score range.

        `pair_mask` has one row per point and one column per query, and selects the pairs to score.
        """
        query_idx, point_idx, scores = self.candidates(
            queries, min_scores, max_scores, pair_mask
        )
        queries = queries[:, self._order]
        query_suffix_norms = self._remaining_norms(queries)
        for band_idx in range(self.indexed_bands.min(), len(self._bands)):
            band = self._bands[band_idx]
            is_unindexed = self.indexed_bands[point_idx] <= band_idx
            scores[is_unindexed] += np.vecdot(
                self._points[point_idx[is_unindexed], band],
                queries[query_idx[is_unindexed], band],
            )
            scored_bands = np.maximum(self.indexed_bands[point_idx], band_idx + 1)
            suffix_bounds = (
                self._rests[scored_bands, point_idx]
                * query_suffix_norms[scored_bands, query_idx]
            )
            is_candidate = _may_be_in_range(
                scores, suffix_bounds, min_scores[query_idx], max_scores[query_idx]
            )
            query_idx, point_idx, scores = (
                query_idx[is_candidate],
                point_idx[is_candidate],
                scores[is_candidate],
            )

        score_bound = query_suffix_norms.max() * self._rests.max()
        if not score_bound < EXACT_INTEGER_LIMITS[np.float64]:
            exact_queries = cast_to_exact_dtype(score_bound, queries)
            exact_points = cast_to_exact_dtype(score_bound, self._points)
            scores = np.array(
                [
                    exact_queries[q] @ exact_points[p]
                    for q, p in zip(query_idx, point_idx)
                ],
                exact_queries.dtype,
            )
        scores = clip_to_int64(scores)
        in_range = (min_scores[query_idx] <= scores) & (scores <= max_scores[query_idx])
        return query_idx[in_range], point_idx[in_range], scores[in_range]

    def candidates(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        pair_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like `matches`, but use only the postings and return candidates with partial scores."""
        queries = queries[:, self._order]
        partial_scores = np.zeros(pair_mask.shape)
        for dimensions, rows, values in self._postings:
            partial_scores[rows] += values @ queries[:, dimensions].T
        unindexed_norms = self._rests[self.indexed_bands, np.arange(len(self._points))]
        suffix_bounds = (
            unindexed_norms[:, None]
            * self._remaining_norms(queries)[self.indexed_bands]
        )
        point_idx, query_idx = np.nonzero(
            pair_mask
            & _may_be_in_range(partial_scores, suffix_bounds, min_scores, max_scores)
        )
        return query_idx, point_idx, partial_scores[point_idx, query_idx]

    def _posting_lists(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (dimensions, point indices, values), merging adjacent bands with the same points."""
        has_posting = np.logical_or.reduceat(
            self._points != 0, self._edges[:-1], axis=1
        )
        has_posting &= np.arange(len(self._bands)) < self.indexed_bands[:, None]
        boundaries = np.flatnonzero(np.diff(has_posting).any(axis=0)) + 1
        for start, end in pairwise([0, *boundaries, len(self._bands)]):
            dimensions = slice(*self._edges[[start, end]])
            rows = np.flatnonzero(has_posting[:, start])
            yield dimensions, rows, self._points[rows, dimensions]

    def _remaining_norms(self, points: np.ndarray) -> np.ndarray:
        """Return each point's suffix norm at every band edge, padded for rounding error."""
        band_squares = np.add.reduceat(np.square(points), self._edges[:-1], axis=1).T
        suffix_squares = np.vstack(
            [np.cumsum(band_squares[::-1], axis=0)[::-1], np.zeros(len(points))]
        )
        return np.sqrt(suffix_squares + _ROUNDING_TOLERANCE * suffix_squares[0])


def _may_be_in_range(
    partial_scores, suffix_bounds, min_scores, max_scores
) -> np.ndarray:
    """Mask the pairs that can still match. Scores saturate at int64; a NaN bound never prunes."""
    upper_bounds = np.maximum(partial_scores + suffix_bounds, INT64_INFO.min)
    lower_bounds = np.minimum(partial_scores - suffix_bounds, INT64_INFO.max)
    return ~((upper_bounds < min_scores) | (lower_bounds > max_scores))
