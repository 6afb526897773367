"""Batch text encoding with a `tokenizers` vocabulary, caching token ids for each distinct word."""

import json
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fieldcost.llm.arrays import to_contiguous_array, segment_sums, segment_offsets

_PIECES_PER_CALL = 100
_TEXTS_PER_CALL = 32
_REMEMBERED_BYTES = 24 << 20


class Encoder:
    """Batch equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation.

    A plain byte-level tokenizer never merges across a space that follows a visible character.
    Texts are split into pieces at those points and only uncached pieces are encoded, which is
    several times faster. Other tokenizers fall back to encoding whole texts. An unused encoder
    is small enough to serialize and send to tasks.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self.id_type = np.min_scalar_type(
            max(Tokenizer.from_str(definition).get_vocab().values())
        )
        self._token_bytes = _bytes_per_token(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count. Nulls count as empty."""
        texts = to_contiguous_array(texts)
        if self._token_bytes is None:
            return self._encode_whole(texts)
        data, offsets = _strings_to_buffers(texts)
        is_split = _find_safe_split_points(data)
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        pieces = _buffers_to_strings(data, splits).dictionary_encode()
        cache_indices = self._remember(pieces.dictionary)[pieces.indices.to_numpy()]
        lengths = self._bounds[cache_indices + 1] - self._bounds[cache_indices]
        ids = (
            pa.ListArray.from_arrays(self._bounds, self._ids)
            .take(cache_indices)
            .values.to_numpy()
        )
        return ids, segment_sums(
            lengths, np.diff(np.searchsorted(splits, offsets)), np.int64
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._ids, self._bounds = np.zeros(0, self.id_type), np.zeros(1, np.int32)

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache any uncached distinct `pieces`, and return each piece's cache index."""
        if self._pieces.nbytes > _REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(uncached))

        # Tokenizer calls are expensive, so concatenate pieces and split their ids by byte offset.
        data, offsets = _strings_to_buffers(uncached)
        is_break = ~_find_safe_split_points(data)[offsets] | (
            np.arange(len(offsets)) % _PIECES_PER_CALL == 0
        )
        ids, _ = self._encode_whole(_buffers_to_strings(data, offsets[is_break]))
        end_offsets = len(self._ids) + np.searchsorted(
            segment_offsets(self._token_bytes[ids]), offsets[1:]
        )
        self._pieces = pa.concat_arrays([self._pieces, uncached])
        self._ids = np.append(self._ids, ids)
        self._bounds = np.append(self._bounds, end_offsets.astype(np.int32))
        return cache_indices

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks = [np.zeros(0, self.id_type)]
        lengths = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encoded = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            ids = [encoding.ids for encoding in encoded]
            id_chunks.append(np.fromiter(chain.from_iterable(ids), self.id_type))
            lengths += map(len, ids)
        return np.concatenate(id_chunks), np.array(lengths, np.int64)


def _bytes_per_token(definition: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None if the tokenizer is not plain byte-level."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_plain_byte_level = (
        not definition["normalizer"]
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            x["lstrip"] or x["rstrip"] or " " in x["content"] for x in added_tokens
        )
    )
    if not is_plain_byte_level:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces known to follow a visible character, with an extra end position."""
    spaces = np.flatnonzero(data[1:] == ord(" ")) + 1
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    maybe_whitespace = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[spaces] = (prev1 > ord(" ")) & ~maybe_whitespace
    return is_safe


def _strings_to_buffers(strings: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' bytes and their offsets, rebased to start at 0."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, [offsets, data])
    )
