"""Build shingle sets and profile them against corpus-wide shingle frequencies."""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash

from fieldcost.llm.arrays import (
    extend_hash,
    segment_ids,
    concat_ranges,
    run_start_mask,
    split_words,
    segment_offsets,
)
from fieldcost.llm.tallies import ChunkRequest, KeyAggregation


@dataclass(frozen=True)
class ShingleSets:
    """Each text's sorted, distinct 64-bit shingle `hashes`, concatenated, and the set `sizes`."""

    hashes: np.ndarray
    sizes: np.ndarray

    def each(self) -> list[np.ndarray]:
        """Split the hashes into one array per text."""
        return np.split(self.hashes, segment_offsets(self.sizes)[1:])


def build_shingle_sets(texts: pa.ChunkedArray, width: int) -> ShingleSets:
    """Hash all `width`-word shingles. A shorter text yields one, or none if it has no words."""
    words = split_words(texts)
    word_hashes = words.hashes()[words.ids]
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0)
    starts = concat_ranges(segment_offsets(words.lengths), counts)
    text_lengths = np.repeat(words.lengths, counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        next_hashes = word_hashes.take(starts + offset, mode="clip") * (
            offset < text_lengths
        )
        hashes = extend_hash(hashes, next_hashes)
    for shingles in ShingleSets(hashes, counts).each():
        shingles.sort()
    text_idx = segment_ids(counts)
    is_first = run_start_mask(text_idx, hashes)
    return ShingleSets(
        hashes[is_first], np.bincount(text_idx[is_first], minlength=len(counts))
    )


def build_bitmap_signature(shingles: np.ndarray) -> bytes:
    """Build a parity bitmap of two to four bits per shingle, in which each shingle flips one bit.

    The Hamming distance between two signatures is a lower bound on the size of the sets' symmetric
    difference. The width is a power of two, so a signature can be folded to a smaller set's width.
    """
    n_bits = max(64, 2 << len(shingles).bit_length())
    flip_counts = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(flip_counts & 1).tobytes()


@dataclass(frozen=True)
class ShingleSetProfiler(KeyAggregation):
    """Computes each document's `hubs`, the blocking keys that join it to every similar set.

    Uses prefix filtering. With shingles globally ordered rarest first, two sets of similarity at
    least t share one of the first n - ceil(t n) + 1 shingles of each (Bayardo, Ma and Srikant,
    "Scaling up all pairs similarity search", 2007). A shingle's hub is the first document that
    contains it, so the sets also share a hub. Shingles of similar frequency are ordered by hub, so
    a group of near duplicates maps to only a few hubs. A document whose prefix shingles are all
    unique to it needs none. Each hub carries `rest`, the number of shingles from that position on,
    which is an upper bound on the overlap of sets that first match there.

    Shingles are counted by the top `key_bits` of their hashes. A collision only overestimates a
    shingle's frequency, which can add a comparison but never loses a match.
    """

    width: int
    threshold: Fraction
    key_bits: int

    reducers = (np.add, np.minimum)
    result_schema = (
        "doc_id long, text_hash long, n_shingles long, set_key binary, bitmap binary,"
        " hubs array<struct<hub: long, rest: long>>"
    )

    def ask(self, chunk_id: int, docs: pa.Table) -> ChunkRequest:
        sets = build_shingle_sets(docs["text"], self.width)
        unused_bits = np.uint64(64 - self.key_bits)
        global_doc_idx = segment_ids(sets.sizes) + (chunk_id << 32)
        values = np.vstack([np.ones_like(global_doc_idx), global_doc_idx])
        return ChunkRequest(
            sets.hashes >> unused_bits << unused_bits,
            values,
            partial(self._profile, docs, sets),
        )

    def _profile(
        self, docs: pa.Table, sets: ShingleSets, totals: np.ndarray, _
    ) -> pa.Table:
        hubs = self._hubs(sets.sizes, *totals)
        set_keys = [None] * len(docs)
        bitmaps = [None] * len(docs)
        doc_shingles = sets.each()
        for row in np.flatnonzero(hubs.value_lengths()):
            set_keys[row], bitmaps[row] = xxhash.xxh3_128_digest(
                doc_shingles[row]
            ), build_bitmap_signature(doc_shingles[row])
        # Matches Spark's `xxhash64`, including its seed.
        text_hashes = [
            xxhash.xxh64_intdigest(text.as_buffer(), 42) for text in docs["text"]
        ]
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "text_hash": np.array(text_hashes, np.uint64).view(np.int64),
                "n_shingles": sets.sizes,
                "set_key": pa.array(set_keys, pa.binary()),
                "bitmap": pa.array(bitmaps, pa.binary()),
                "hubs": hubs,
            }
        )

    def _hubs(
        self, sizes: np.ndarray, doc_freq: np.ndarray, hub_ids: np.ndarray
    ) -> pa.ListArray:
        doc_idx = segment_ids(sizes)
        n_shared = np.bincount(doc_idx[doc_freq > 1], minlength=len(sizes))
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        # Shingles unique to a document sort first; shared ones fill the remainder of its prefix.
        prefix_lengths = np.maximum(n_shared - min_overlap + 1, 0) * (sizes > 0)
        eligible = np.flatnonzero((doc_freq > 1) & (prefix_lengths[doc_idx] > 0))
        doc_idx, hub_ids, (_, freq_exponent) = (
            doc_idx[eligible],
            hub_ids[eligible],
            np.frexp(doc_freq[eligible]),
        )
        prefix = np.lexsort((hub_ids, freq_exponent, doc_idx))[
            concat_ranges(
                segment_offsets(n_shared * (prefix_lengths > 0)), prefix_lengths
            )
        ]
        doc_idx = doc_idx[prefix]
        hub_ids = hub_ids[prefix]
        remaining = -concat_ranges(-n_shared, prefix_lengths)
        hub_order = np.lexsort((hub_ids, doc_idx))
        first_idx = hub_order[run_start_mask(doc_idx[hub_order], hub_ids[hub_order])]
        offsets = np.searchsorted(doc_idx[first_idx], np.arange(len(sizes) + 1)).astype(
            np.int32
        )
        hub_structs = pa.StructArray.from_arrays(
            [hub_ids[first_idx], remaining[first_idx]], ["hub", "rest"]
        )
        return pa.ListArray.from_arrays(offsets, hub_structs)
