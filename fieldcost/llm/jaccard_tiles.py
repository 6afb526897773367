"""Pairwise comparison of the shingle sets in one tile: within a block, or between two blocks."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from fieldcost.llm.arrays import (
    segment_ids,
    concat_ranges,
    segment_sums,
    segment_offsets,
)
from fieldcost.llm.shingles import build_shingle_sets

BUCKET_MEMBER_SCHEMA = "hub long, band int, set_key binary, guest boolean"
LINK_SCHEMA = "a binary, b binary, n_links long"


def screen(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Return the bucket members with at least one pair that passes the size and bitmap filters."""
    candidate_pairs = _find_candidate_pairs(tile, threshold)
    members = tile.select(["hub", "band", "set_key", "guest"])
    return members.filter(candidate_pairs.any(axis=0) | candidate_pairs.any(axis=1))


def verify(
    threshold: Fraction, width: int, count_links: bool, tile: pa.Table
) -> pa.Table:
    """Verify candidate pairs, returning each linked set `a` with its component's representative `b`.

    With `count_links`, `n_links` is the number of documents linked to `a` in this tile, and a pair
    that shares several buckets is compared only in the first. Without it, sets that are already in
    the same component are not compared.
    """
    candidate_pairs = _find_candidate_pairs(tile, threshold)
    if count_links:
        candidate_pairs &= ~_compared_in_earlier_bucket(tile)
    sets = build_shingle_sets(tile["text"], width)
    starts = segment_offsets(sets.sizes)
    sizes = sets.sizes
    copies = tile["copies"].to_numpy()
    component = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for i in np.flatnonzero(candidate_pairs.any(axis=1)):
        candidates = np.flatnonzero(
            candidate_pairs[i] & (count_links | (component != component[i]))
        )
        left_hashes = sets.hashes[starts[i] : starts[i] + sizes[i]]
        right_hashes = sets.hashes[concat_ranges(starts[candidates], sizes[candidates])]
        is_shared = (
            left_hashes.take(np.searchsorted(left_hashes, right_hashes), mode="clip")
            == right_hashes
        )
        overlap = segment_sums(is_shared, sizes[candidates], np.int64)
        matches = candidates[
            _meets_threshold(overlap, sizes[i] + sizes[candidates], threshold)
        ]
        link_counts[i] += copies[matches].sum()
        link_counts[matches] += copies[i]
        component[np.isin(component, component[matches])] = component[i]
    keys = tile["set_key"]
    return pa.table(
        {"a": keys, "b": keys.take(component), "n_links": link_counts}
    ).filter(link_counts > 0)


def compute_overlap_bounds(
    sizes: np.ndarray, bitmaps: list[bytes], left: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the shingle overlap between each `left` set and every set.

    See Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins" (2020).
    """
    num_words = min(map(len, bitmaps)) // 8
    folded = np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(b, np.uint64).reshape(-1, num_words))
            for b in bitmaps
        ]
    )
    hamming_distances = np.array(
        [np.bitwise_count(folded ^ folded[i]).sum(1, np.int64) for i in left]
    )
    left_sizes = sizes[left, None]
    return np.minimum(
        (left_sizes + sizes - hamming_distances) // 2, np.minimum(left_sizes, sizes)
    )


def _find_candidate_pairs(tile: pa.Table, threshold: Fraction) -> np.ndarray:
    sizes = tile["n_shingles"].to_numpy()
    block = tile["block"].to_numpy()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    candidate_pairs = np.zeros((len(tile), len(tile)), bool)
    left = np.flatnonzero(block == low_block)
    if len(left):
        bounds = compute_overlap_bounds(sizes, tile["bitmap"].to_pylist(), left)
        candidate_pairs[left] = _meets_threshold(
            bounds, sizes[left, None] + sizes, threshold
        ) & (block == high_block)
    return np.triu(candidate_pairs, 1) if low_block == high_block else candidate_pairs


def _meets_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _compared_in_earlier_bucket(tile: pa.Table) -> np.ndarray:
    """Flag pairs that also share this band under a smaller `hub`, unless both are probe-only there."""
    memberships = tile["seats"].combine_chunks()
    blocking_key, band, is_probe_only = (
        np.array(memberships.flatten().field(x)) for x in ("hub", "band", "guest")
    )
    set_idx = segment_ids(memberships.value_lengths().to_numpy())
    is_earlier = (blocking_key < tile["hub"][0].as_py()) & (
        band == tile["band"][0].as_py()
    )
    earlier_keys, member_counts = np.unique(
        blocking_key[is_earlier], return_counts=True
    )
    compared = np.zeros((len(tile), len(tile)), bool)
    for shared_key in earlier_keys[member_counts > 1]:
        in_bucket = is_earlier & (blocking_key == shared_key)
        compared[np.ix_(set_idx[in_bucket & ~is_probe_only], set_idx[in_bucket])] = True
    return compared | compared.T
