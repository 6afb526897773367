"""Partition vectors into regions and route queries only to the blocks that could contain matches.

Each vector is assigned to the region of its nearest centre. For a region with centre c and radius
r, the inner product of q with any of its vectors is at most q . c + |q| r. A query is routed only
to regions whose bound meets its score threshold. Within a region, queries and candidates are split
into blocks of bounded size, and each pair of blocks forms a tile processed by one task, so a skewed
region produces more tiles rather than larger ones.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, from_json, lit, pmod, xxhash64

from fieldcost.llm.corpus import get_task_count
from fieldcost.llm.expressions import indices
from fieldcost.llm.vectors import (
    INT64_INFO,
    Batches,
    quantize_embeddings,
    slice_batches,
    pad_to_same_width,
)
from fieldcost.scale.staging import stage

SAMPLE_ROWS = 4096
_MAX_REGIONS = 1024
_ROWS_PER_BATCH = 1024
_TILES_PER_TASK = 32
_MAX_TASKS = 1 << 20
# Bounds are computed in float64 and relaxed by this relative tolerance.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Tiling:
    """Approximate number of query rows and candidate rows per tile."""

    queries_per_block: int = 4096
    candidates_per_block: int = 8192

    def __post_init__(self) -> None:
        if min(self.queries_per_block, self.candidates_per_block) < 1:
            raise ValueError("the block sizes must be positive")

    def apply(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        compare: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `compare` to every pair of query block and candidate block in the same `region`.

        Both inputs must have `vec_id` and are read twice. Regions are numbered from 0, and their
        row counts are collected to the driver, so the number of regions must be bounded. Either
        side of a tile may be empty.
        """
        block_counts = self._blocks(queries, candidates)
        num_tiles = int(block_counts["query_block"] @ block_counts["candidate_block"])
        num_tasks = max(
            min(num_tiles // _TILES_PER_TASK, _MAX_TASKS),
            get_task_count(queries.sparkSession),
        )

        def get_block_count(block_col: str) -> Column:
            return from_json(lit(str(block_counts[block_col].tolist())), "array<long>")[
                col("region")
            ]

        def group_by_tile(rows: DataFrame, block_col: str, other_block_col: str):
            # Re-alias the columns to avoid ambiguity when both sides derive from one DataFrame.
            return (
                rows.toDF(*rows.columns)
                .filter(get_block_count(block_col) > 0)
                .withColumn(
                    block_col, pmod(xxhash64("vec_id"), get_block_count(block_col))
                )
                .withColumn(
                    other_block_col, explode(indices(get_block_count(other_block_col)))
                )
                .repartition(min(num_tasks, 4 * num_tiles + 1), "region", *block_counts)
                .groupBy("region", *block_counts)
            )

        return (
            group_by_tile(queries, "query_block", "candidate_block")
            .cogroup(group_by_tile(candidates, "candidate_block", "query_block"))
            .applyInArrow(lambda left, right: compare(left, right), schema)
        )

    def _blocks(
        self, queries: DataFrame, candidates: DataFrame
    ) -> dict[str, np.ndarray]:
        """Count query and candidate blocks per region; both are zero if either side is empty."""
        tagged = queries.select("region", lit(0)).union(
            candidates.select("region", lit(1))
        )
        counts_table = (
            tagged.toDF("region", "side").groupBy("region", "side").count().toArrow()
        )
        region, side, count = (column.to_numpy() for column in counts_table.columns)
        row_counts = np.zeros((2, region.max(initial=0) + 1), np.int64)
        row_counts[side, region] = count
        block_counts = -(
            -row_counts // [[self.queries_per_block], [self.candidates_per_block]]
        )
        return dict(
            zip(
                ["query_block", "candidate_block"],
                block_counts * block_counts.all(axis=0),
            )
        )


class Regions:
    """A staged copy of `rows` (`vec_id`, `embedding`) with `region` and `length` (L2 norm) added.

    There is roughly one region per block of rows, up to 1,024. Centres are chosen from `sample`
    and affect only pruning efficiency.
    """

    def __init__(
        self, rows: DataFrame, sample: np.ndarray, num_blocks: int, scale: int
    ):
        centres = _init_kmeans_plus_plus(sample, min(max(num_blocks, 1), _MAX_REGIONS))
        schema = f"{rows.schema.toDDL()}, region long, gap double, length double"
        assigned = stage(
            rows.mapInArrow(partial(_assign_regions, centres, scale), schema)
        )
        region_stats = (
            assigned.groupBy("region").agg(F.max("gap"), F.max("length")).toArrow()
        )
        region_ids, radii, max_norms = (
            column.to_numpy() for column in region_stats.columns
        )
        self.rows = assigned.drop("gap")
        self._bounds = _RegionBounds(
            region_ids, centres[region_ids], radii, max_norms, scale
        )

    def in_reach(self, queries: DataFrame, min_score_col: str) -> DataFrame:
        """Return one row per query and `region` whose score bound is at least `min_score_col`."""
        schema = f"{queries.schema.toDDL()}, regions array<long>"
        routed = stage(
            queries.mapInArrow(partial(self._bounds.route, min_score_col), schema)
        )
        return routed.select(*queries.columns, explode("regions").alias("region"))


def sample_points(rows: DataFrame, scale: int) -> np.ndarray:
    """Sample up to `SAMPLE_ROWS` quantized embeddings by id hash, clipping extreme components."""
    sampled = (
        rows.select("vec_id", "embedding")
        .orderBy(xxhash64("vec_id"))
        .limit(SAMPLE_ROWS)
    )
    return quantize_embeddings(sampled.toArrow()["embedding"], scale).clip(
        -(2.0**60), 2.0**60
    )


@dataclass(frozen=True)
class _RegionBounds:
    """The id, centre, radius and maximum vector norm of each non-empty region."""

    numbers: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    lengths: np.ndarray
    scale: int

    def route(self, min_score_col: str, queries: Batches) -> Batches:
        for batch in slice_batches(queries, _ROWS_PER_BATCH):
            bounds = self._highest_scores(
                quantize_embeddings(batch["embedding"], self.scale)
            )
            # Negate the comparison so that NaN bounds caused by overflow prune nothing.
            query_idx, region_idx = np.nonzero(
                ~(bounds < batch[min_score_col].to_numpy()[:, None])
            )
            offsets = np.searchsorted(query_idx, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            region_lists = pa.ListArray.from_arrays(offsets, self.numbers[region_idx])
            yield batch.append_column("regions", region_lists)

    def _highest_scores(self, queries: np.ndarray) -> np.ndarray:
        queries, centres = pad_to_same_width(queries, self.centres)
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        bounds = np.minimum(
            queries @ centres.T + norms * self.radii, norms * self.lengths
        )
        relaxed_bounds = bounds + _ROUNDING_TOLERANCE * norms * (
            self.lengths + self.radii
        )
        return np.maximum(relaxed_bounds, INT64_INFO.min)


def _init_kmeans_plus_plus(sample: np.ndarray, num_centres: int) -> np.ndarray:
    """Sample centres with probability proportional to squared distance from the nearest centre."""
    if not len(sample):
        return np.zeros((1, 1))
    rng = np.random.default_rng(0)
    centres = [sample[0]]
    min_sq_dists = np.inf
    while len(centres) < num_centres:
        min_sq_dists = np.minimum(
            min_sq_dists, np.square(sample - centres[-1]).sum(axis=1)
        )
        if not min_sq_dists.any():
            break
        centres.append(rng.choice(sample, p=min_sq_dists / min_sq_dists.sum()))
    return np.array(centres)


def _assign_regions(centres: np.ndarray, scale: int, rows: Batches) -> Batches:
    for batch in slice_batches(rows, _ROWS_PER_BATCH):
        points, padded_centres = pad_to_same_width(
            quantize_embeddings(batch["embedding"], scale), centres
        )
        region_ids = (
            np.square(padded_centres).sum(axis=1) - 2 * points @ padded_centres.T
        ).argmin(axis=1)
        yield (
            batch.append_column("region", pa.array(region_ids))
            .append_column(
                "gap",
                pa.array(np.linalg.norm(points - padded_centres[region_ids], axis=1)),
            )
            .append_column("length", pa.array(np.linalg.norm(points, axis=1)))
        )
