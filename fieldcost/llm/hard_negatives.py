"""Hard negative mining for contrastive training, using inner-product threshold joins.

Each top-k search has a score window, which is scanned from the highest score down. A join with a
high threshold is cheap: most regions are pruned, and most of each vector is left out of the index
(see `regions` and `suffix_index`). Each window is therefore first searched just below its upper
bound. Only windows with fewer than k matches are retried with a lower threshold, down to their
lower bound.

Thresholds are lowered locally within each tile, so the vectors are shuffled at most three times:
by label for the positives, by region for the top of the negatives' windows, and by region again
for the fallback search of the remainder. The fallback is a separate join because it touches far
more regions and few windows need it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    floor,
    least,
    lit,
    pmod,
    struct,
    try_subtract,
    xxhash64,
)

from fieldcost.llm.arrays import segment_ids, concat_ranges
from fieldcost.llm.regions import Regions, Tiling, sample_points
from fieldcost.llm.suffix_index import SuffixIndex
from fieldcost.llm.vectors import (
    INT64_INFO,
    to_matrix,
    quantize_embeddings,
    is_finite,
    pad_to_same_width,
)
from fieldcost.scale.joins import first_per_key
from fieldcost.scale.staging import stage

# Search for positives above these fractions of the anchor's self-score, then with no threshold.
_POSITIVE_THRESHOLDS = (0.7, 0.25)
# Search for negatives in the top 1/16 of their window, then the top 1/4, then the full window.
_TOP_WINDOW_DIVISORS = (16, 4)
_ANCHORS_PER_BATCH = 32
_MAX_LABEL_REGIONS = 1 << 16

_WINDOW_COLUMNS = ["anchor_id", "positive_id", "positive_score"]
# A window with `filled` matches so far, to be searched from `ceiling` down to each of `floors`.
_SEARCH_COLUMNS = [*_WINDOW_COLUMNS, "filled", "ceiling", "floors"]
_MATCH_COLUMNS = [*_WINDOW_COLUMNS, "filled", "vec_id", "score"]


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Find the hardest negatives within a score window for each (anchor, positive) pair.

    `vectors` has `vec_id`, `embedding` and `label`. Each component x is quantized to
    floor(`scale` * x), and a row's score is its integer inner product with the anchor. Positives
    are the top `positives` other rows with the anchor's label. Negatives are the top `negatives`
    rows with a different label whose score is within the inclusive `percent` range of the
    positive's score: harder ones are likely to be mislabelled, and easier ones give no training
    signal. Ties are broken by the smaller id. The result is exact.

    Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and
    `negative_score`. A positive that scores below 0 has no negatives. Empty input returns no rows.

    Rows are dropped if the id, label or vector is null, or a component is null or not finite. Rows
    are deduplicated by id, keeping the first when ordered by label and vector. Shorter vectors are
    zero-padded. Scores are clamped to the range of a long. Other columns are ignored.
    """
    if min(positives, negatives) < 1 or not 0 <= percent[0] <= percent[1] <= 100:
        raise ValueError(
            "both counts must be positive, and the percentages rise within 0 to 100"
        )
    valid_df = vectors.filter(is_finite(scale)).dropna(subset=["vec_id", "label"])
    rows = valid_df.select(
        col("vec_id").cast("long").alias("vec_id"),
        "label",
        "embedding",
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    num_rows, num_ids = rows.agg(count("*"), count_distinct("vec_id")).first()
    if num_ids < num_rows:
        rows = stage(first_per_key(rows, ["vec_id"], rows.columns))
    num_blocks = max(-(-num_ids // tiling.candidates_per_block), 1)
    regions = Regions(rows, sample_points(rows, scale), num_blocks, scale)
    anchors = stage(regions.rows.filter("is_anchor"))
    candidates = regions.rows.select("vec_id", "label", "embedding", "region")

    def run_searches(same_label: bool, wanted: int, searches: DataFrame) -> DataFrame:
        queries = _with_searches(anchors, searches)
        if same_label:
            label_bucket = pmod(
                xxhash64("label"), lit(min(num_blocks, _MAX_LABEL_REGIONS))
            )
            sides = [
                side.withColumn("region", label_bucket)
                for side in (queries, candidates)
            ]
        else:
            sides = [regions.in_reach(queries, "floor"), candidates]
        schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
        matches = tiling.apply(
            *sides, partial(_join_tile, same_label, wanted, scale), schema
        )
        return _rank_matches(matches, wanted)

    windows = _build_score_windows(
        stage(run_searches(True, positives, _build_full_range_searches(anchors))),
        percent,
    )
    top_matches = stage(run_searches(False, negatives, _build_top_searches(windows)))
    fallback_matches = run_searches(
        False, negatives, _build_fallback_searches(windows, top_matches, negatives)
    )
    return top_matches.union(fallback_matches).select(
        "anchor_id",
        "positive_id",
        col("rank").cast("int"),
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _build_full_range_searches(anchors: DataFrame) -> DataFrame:
    """Build an unbounded search for each anchor, using the anchor as a placeholder positive."""
    self_score = least(col("length") ** 2, lit(2.0**62))
    thresholds = [
        (self_score * fraction).cast("long") for fraction in _POSITIVE_THRESHOLDS
    ]
    bounds = lit(INT64_INFO.max), array(*thresholds, lit(INT64_INFO.min))
    searches = anchors.select(
        "vec_id", "vec_id", self_score.cast("long"), lit(0), *bounds
    )
    return searches.toDF(*_SEARCH_COLUMNS)


def _build_score_windows(pairs: DataFrame, percent: tuple[int, int]) -> DataFrame:
    """Compute the score range [`bottom`, `top`] for each (anchor, positive) pair's negatives."""
    low, high = (col("score").cast("decimal(19, 0)") * pct / 100 for pct in percent)
    bottom = ceil(low).cast("long")
    top = floor(high).cast("long")
    windows = pairs.filter(bottom <= top).select(
        "anchor_id", "vec_id", "score", bottom, top
    )
    return windows.toDF(*_WINDOW_COLUMNS, "bottom", "top")


def _build_top_searches(windows: DataFrame) -> DataFrame:
    """Build a search over the highest-scoring part of each window."""
    floors = array(*map(_score_floor, _TOP_WINDOW_DIVISORS))
    return windows.select(*_WINDOW_COLUMNS, lit(0), "top", floors).toDF(
        *_SEARCH_COLUMNS
    )


def _build_fallback_searches(
    windows: DataFrame, top_matches: DataFrame, wanted: int
) -> DataFrame:
    """Build a search over the remainder of each window with fewer than `wanted` matches."""
    with_counts = windows.join(
        top_matches.groupBy(*_WINDOW_COLUMNS).count(), _WINDOW_COLUMNS, "left"
    )
    match_count = coalesce("count", lit(0))
    ceiling = try_subtract(_score_floor(_TOP_WINDOW_DIVISORS[-1]), lit(1))
    incomplete = with_counts.filter((match_count < wanted) & (col("bottom") <= ceiling))
    return incomplete.select(
        *_WINDOW_COLUMNS, match_count, ceiling, array("bottom")
    ).toDF(*_SEARCH_COLUMNS)


def _score_floor(parts: int) -> Column:
    """Return the lower bound of the top 1/`parts` of a score window."""
    return col("top") - call_function("div", col("top") - col("bottom"), lit(parts))


def _with_searches(anchors: DataFrame, searches: DataFrame) -> DataFrame:
    """Inner join the anchors to their list of `searches` and its minimum `floor`."""
    searches_by_anchor = searches.groupBy(col("anchor_id").alias("vec_id")).agg(
        collect_list(struct(*_SEARCH_COLUMNS)).alias("searches"),
        F.min(array_min("floors")).alias("floor"),
    )
    return anchors.select("vec_id", "label", "embedding").join(
        searches_by_anchor, "vec_id"
    )


def _rank_matches(matches: DataFrame, wanted: int) -> DataFrame:
    """Keep each window's top matches across all tiles, offsetting `rank` by its earlier matches."""
    row_number = F.row_number().over(
        Window.partitionBy(*_WINDOW_COLUMNS).orderBy(desc("score"), "vec_id")
    )
    top_matches = matches.withColumn("place", row_number).filter(col("place") <= wanted)
    return top_matches.withColumn("rank", col("filled") + col("place")).filter(
        col("rank") <= wanted
    )


def _join_tile(
    same_label: bool, wanted: int, scale: int, anchors: pa.Table, candidates: pa.Table
) -> pa.Table:
    match_batches = [np.zeros((len(_MATCH_COLUMNS), 0), np.int64)]
    if len(anchors) and len(candidates):
        with np.errstate(all="ignore"):
            match_batches += _find_top_matches(
                same_label, wanted, scale, anchors, candidates
            )
    return pa.table(list(np.hstack(match_batches)), names=_MATCH_COLUMNS)


def _find_top_matches(
    same_label: bool, wanted: int, scale: int, anchors: pa.Table, candidates: pa.Table
) -> Iterator[np.ndarray]:
    queries, points = pad_to_same_width(
        *(quantize_embeddings(x["embedding"], scale) for x in (anchors, candidates))
    )
    norms = np.linalg.norm(queries, axis=1).clip(min=1)
    anchor_ids = anchors["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    labels = pa.concat_arrays(anchors["label"].chunks + candidates["label"].chunks)
    anchor_labels, labels = np.split(
        labels.dictionary_encode().indices.to_numpy(), [len(anchors)]
    )
    state = _SearchState(anchors["searches"].combine_chunks(), wanted)
    for active_anchors, floors, ceilings in state.lowered():
        index = SuffixIndex(points, (floors / norms[active_anchors]).min())
        for offset in range(0, len(active_anchors), _ANCHORS_PER_BATCH):
            batch = slice(offset, offset + _ANCHORS_PER_BATCH)
            batch_anchors = active_anchors[batch]
            bounds = (floors[batch], ceilings[batch])
            eligible = (labels[:, None] == anchor_labels[batch_anchors]) == same_label
            eligible &= candidate_ids[:, None] != anchor_ids[batch_anchors]
            anchor_idx, candidate_idx, scores = index.matches(
                queries[batch_anchors], *bounds, eligible
            )
            yield state.take(
                batch_anchors[anchor_idx], candidate_ids[candidate_idx], scores
            )


class _SearchState:
    """Tracks the current score bounds and remaining capacity of each search in a tile."""

    def __init__(self, search_lists: pa.ListArray, wanted: int):
        *key_columns, ceilings, floors = search_lists.flatten().flatten()
        self._names = np.array([column.to_numpy() for column in key_columns], np.int64)
        self._anchor = segment_ids(search_lists.value_lengths().to_numpy())
        self._room = wanted - self._names[_SEARCH_COLUMNS.index("filled")]
        self._steps = to_matrix(floors).T
        self._floors = self._steps[0]
        self._ceilings = ceilings.to_numpy()

    def lowered(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """At each threshold step, yield the anchors that need more matches and their bounds."""
        for floors in self._steps:
            self._floors = floors
            is_active = (self._room > 0) & (floors <= self._ceilings)
            if is_active.any():
                active_anchors, starts = np.unique(
                    self._anchor[is_active], return_index=True
                )
                min_floors = np.minimum.reduceat(floors[is_active], starts)
                yield active_anchors, min_floors, np.maximum.reduceat(
                    self._ceilings[is_active], starts
                )
            self._ceilings = np.minimum(self._ceilings, floors - 1)

    def take(
        self, anchor_idx: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Assign each search its anchor's top matches within the current bounds, up to capacity."""
        sort_order = np.lexsort((candidate_ids, ~scores, anchor_idx))
        starts, ends = np.searchsorted(
            anchor_idx[sort_order], [self._anchor, self._anchor + 1]
        )
        search_idx = segment_ids(ends - starts)
        match_idx = sort_order[concat_ranges(starts, ends - starts)]
        in_bounds = (self._floors[search_idx] <= scores[match_idx]) & (
            scores[match_idx] <= self._ceilings[search_idx]
        )
        search_idx = search_idx[in_bounds]
        match_idx = match_idx[in_bounds]
        within_capacity = (
            np.arange(len(search_idx)) - np.searchsorted(search_idx, search_idx)
            < self._room[search_idx]
        )
        search_idx = search_idx[within_capacity]
        match_idx = match_idx[within_capacity]
        self._room -= np.bincount(search_idx, minlength=len(self._room))
        return np.vstack(
            [self._names[:, search_idx], candidate_ids[match_idx], scores[match_idx]]
        )
