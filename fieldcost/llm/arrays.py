"""Words, hashes and ragged arrays within a task, in Arrow and NumPy."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2**64 divided by the golden ratio, the usual multiplier for spreading bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts, end to end, as `ids` into a `vocabulary`; `lengths` per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word of the vocabulary."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array | pa.ChunkedArray, trim: str = "") -> TokenizedTexts:
    """Lower the case of A to Z, split at ASCII white space, and strip `trim` from each word."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(to_contiguous_array(texts)))
    words = pc.ascii_trim(pieces.flatten(), trim) if trim else pieces.flatten()
    present = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(present).dictionary_encode()
    lengths = segment_sums(present, pieces.value_lengths().to_numpy(), np.int64)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def to_contiguous_array(texts: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """The texts in one new array, with null as the empty string.

    Even a lone array is copied, because Arrow's `ascii_lower` misreads slices of large strings.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    return pa.concat_arrays(
        texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    )


def slice_by_bytes(texts: pa.Array | pa.ChunkedArray, limit: int) -> Iterator[slice]:
    """Cut the texts into runs that exceed `limit` bytes by less than one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(run_start_mask(segment_offsets(sizes) // limit)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def extend_hash(prefix: np.ndarray, item: np.ndarray) -> np.ndarray:
    """The 64-bit hashes of sequences, from those of their prefixes and their last items."""
    mixed = prefix * _HASH_MULTIPLIER + item
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each run starts when runs of these lengths lie end to end."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of runs that lie end to end, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all the ranges, end to end."""
    return np.repeat(starts - segment_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(
    values: np.ndarray, lengths: np.ndarray, dtype=np.float64
) -> np.ndarray:
    """The sum of each run of the values; 0 for an empty run."""
    totals = np.zeros(len(lengths), dtype)
    totals[lengths > 0] = np.add.reduceat(
        values, segment_offsets(lengths)[lengths > 0], dtype=dtype
    )
    return totals


def sort_and_group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts unsigned 64-bit keys, where each value starts in it, and the ranks.

    Sorting numbers is far quicker than sorting indices. So the keys' leading bits are sorted with
    their indices attached, which leaves a merge sort next to nothing to put right.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    leading = (
        keys << np.uint64(64 - int(keys.max(initial=1)).bit_length()) & ~index_mask
    )
    order = (
        np.sort(leading | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    in_order = keys[order]
    if (in_order[1:] < in_order[:-1]).any():
        repair = np.argsort(in_order, kind="stable")
        order, in_order = order[repair], in_order[repair]
    is_new = run_start_mask(in_order)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return order, np.flatnonzero(is_new), ranks


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs
