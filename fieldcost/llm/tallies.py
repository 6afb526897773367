"""Compute corpus-wide n-gram totals and return them to each chunk of documents.

Equivalent to grouping by n-gram and joining back to the texts, without exploding to one row per
word. Each chunk pre-aggregates its n-grams and sends one compressed request block to each key
range. The receiver aggregates its blocks and responds in request order, so responses need no keys.
Even a hot n-gram appears only once per block, and nothing is broadcast.

Chunks have a fixed size. When there are too many for an all-to-all exchange, totals are combined
over several steps, as in a tree aggregation, and responses follow the reverse path. The bytes and
blocks held by one task are therefore bounded regardless of corpus size.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fieldcost.llm.arrays import sort_and_group_keys, slice_by_bytes
from fieldcost.llm.corpus import limit_arrow_batches, get_task_count
from fieldcost.llm.memory import returned_memory

FAN_OUT = 4096
_PIECES_PER_CHUNK = 32
_GOLDEN_RATIO_CONJUGATE = (math.sqrt(5) - 1) / 2
_HALF_WORD_BITS = np.uint64(32)
_BLOCK_SCHEMA = "sender int, receiver int, block binary"
_RESPONSE_SCHEMA = f"{_BLOCK_SCHEMA}, summary array<long>"
_TEXT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.large_string()})


@dataclass(frozen=True)
class ChunkRequest:
    """A chunk's 64-bit hash `keys`, its `values` for them, and a callback for the response.

    `values` has one row per aggregate and one column per key. `finish` receives the corpus-wide
    totals in the same shape, along with the aggregation's summary, and returns the chunk's result.
    """

    keys: np.ndarray
    values: np.ndarray
    finish: Callable[[np.ndarray, list[int]], pa.Table]


class KeyAggregation(ABC):
    """Base class for per-key aggregations. `reducers` holds one reduce function per row of values.

    A Python worker needs memory of about 50 times `chunk_bytes`, or 50 times the longest text.
    """

    reducers: Sequence[np.ufunc] = (np.add,)
    chunk_bytes = 4 << 20
    result_schema: str

    @abstractmethod
    def ask(self, chunk_id: int, docs: pa.Table) -> ChunkRequest:
        """Build the request for one chunk of documents. Called twice, so must be deterministic."""

    def summarise(self, keys: np.ndarray, totals: np.ndarray) -> list[int]:
        """Return statistics for a subset of the distinct keys, to be summed across all subsets."""
        return []


@dataclass(frozen=True)
class Route:
    """A butterfly exchange from chunks to as many key ranges, in `steps` rounds of `fan_out`.

    Node ids have one base-`fan_out` digit per step. In each step, a node sends to the nodes whose
    other digits match its own, and each of them receives one subrange of its keys.
    """

    fan_out: int
    steps: int

    @classmethod
    def between(cls, chunks: int) -> "Route":
        """Return the shortest route with at least `chunks` nodes and a fan-out within `FAN_OUT`."""
        steps = next(steps for steps in count(1) if FAN_OUT**steps >= chunks)
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**steps >= chunks), steps
        )

    @property
    def nodes(self) -> int:
        """The number of chunks, which is also the number of receivers in each step."""
        return self.fan_out**self.steps

    def receivers(self, node: int, step: int) -> np.ndarray:
        """Return the nodes that `node` sends to in this step, in key order."""
        stride = self.fan_out**step
        return (
            node
            + (np.arange(self.fan_out, dtype=np.int32) - node // stride % self.fan_out)
            * stride
        )

    def cuts(self, keys: np.ndarray, step: int) -> np.ndarray:
        """Return the split points that partition a node's sorted keys among its receivers."""
        range_ids = (keys >> _HALF_WORD_BITS) * np.uint64(
            self.fan_out ** (step + 1)
        ) >> _HALF_WORD_BITS
        return np.searchsorted(
            range_ids.view(np.int64) % self.fan_out, np.arange(1, self.fan_out)
        )


def apply_key_aggregation(
    docs: DataFrame, tally: KeyAggregation, corpus_bytes: int
) -> DataFrame:
    """Run the aggregation and return all chunk results. `docs` needs `doc_id` and non-null `text`."""
    spark = docs.sparkSession
    chunks = max(
        -(-corpus_bytes // tally.chunk_bytes), spark.sparkContext.defaultParallelism
    )
    route = Route.between(chunks)
    n_partitions = min(route.nodes, max(get_task_count(spark), FAN_OUT))

    def group_by_receiver(rows: DataFrame):
        # Re-aliasing lets both cogroup sides derive from one DataFrame. Spark still shuffles it once.
        return (
            rows.toDF(*rows.columns)
            .repartitionById(n_partitions, "receiver")
            .groupBy("receiver")
        )

    def run_handler(handler: Callable[..., pa.Table], *args) -> pa.Table:
        with returned_memory():
            return handler(tally, *args)

    def forward(blocks: DataFrame, step: int) -> DataFrame:
        return group_by_receiver(blocks).applyInArrow(
            lambda group: run_handler(_forward_requests, route, step, group),
            _BLOCK_SCHEMA,
        )

    def apply_responses(
        input_df: DataFrame, answers: DataFrame, handler: Callable, schema: str
    ) -> DataFrame:
        cogrouped = group_by_receiver(input_df).cogroup(group_by_receiver(answers))
        return cogrouped.applyInArrow(
            lambda left, right: run_handler(handler, left, right), schema
        )

    limit_arrow_batches(spark)
    distribute = partial(
        _distribute_to_chunks,
        route.nodes,
        corpus_bytes // (route.nodes * _PIECES_PER_CHUNK) + 1,
    )
    # Sort so that a retried task produces the same pieces.
    sorted_docs = docs.select(*_TEXT_SCHEMA.names).sortWithinPartitions(
        *_TEXT_SCHEMA.names
    )
    text_blocks = sorted_docs.mapInArrow(distribute, "receiver int, block binary")
    requests_by_step = [
        group_by_receiver(text_blocks).applyInArrow(
            lambda pieces: run_handler(_send_requests, route, pieces), _BLOCK_SCHEMA
        )
    ]
    for step in range(1, route.steps):
        requests_by_step.append(forward(requests_by_step[-1], step))
    responses = group_by_receiver(requests_by_step.pop()).applyInArrow(
        lambda group: run_handler(_build_responses, group), _RESPONSE_SCHEMA
    )
    for requests in reversed(requests_by_step):
        responses = apply_responses(
            requests, responses, _build_responses, _RESPONSE_SCHEMA
        )
    return apply_responses(text_blocks, responses, _finalize_chunk, tally.result_schema)


def _distribute_to_chunks(
    chunks: int, piece_bytes: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign compressed row slices to chunks round-robin, so even duplicate rows are spread out."""
    counter = count(
        int(TaskContext.get().partitionId() * _GOLDEN_RATIO_CONJUGATE * chunks)
    )
    compressor = zstandard.ZstdCompressor(level=5)
    for batch in rows:
        sub_batches = (
            batch[row_slice].cast(_TEXT_SCHEMA)
            for row_slice in slice_by_bytes(batch["text"], piece_bytes)
        )
        pieces = pa.array(
            [compressor.compress(sub_batch.serialize()) for sub_batch in sub_batches],
            pa.binary(),
        )
        receivers = pa.array([next(counter) % chunks for _ in pieces], pa.int32())
        yield pa.record_batch({"receiver": receivers, "block": pieces})


def _send_requests(tally: KeyAggregation, route: Route, pieces: pa.Table) -> pa.Table:
    request = _build_request(tally, pieces)
    return _route_blocks(
        tally, route, 0, _get_receiver_id(pieces), request.keys, request.values
    )


def _forward_requests(
    tally: KeyAggregation, route: Route, step: int, questions: pa.Table
) -> pa.Table:
    keys, values, _ = _unpack_requests(tally, questions)
    return _route_blocks(tally, route, step, _get_receiver_id(questions), keys, values)


def _route_blocks(
    tally: KeyAggregation,
    route: Route,
    step: int,
    node: int,
    keys: np.ndarray,
    values: np.ndarray,
) -> pa.Table:
    keys, values, _ = _reduce(tally, keys, values)
    blocks = np.split(
        np.vstack([keys.view(np.int64), values]), route.cuts(keys, step), axis=1
    )
    for block in blocks:
        # Sorted keys are close together, so delta-encode their upper 32 bits.
        block[0, 1:] -= block[0, :-1] >> 32 << 32
    return pa.table(
        {
            "sender": np.full(route.fan_out, node, np.int32),
            "receiver": route.receivers(node, step),
            "block": _compress_blocks(blocks),
        }
    )


def _unpack_requests(
    tally: KeyAggregation, questions: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated keys and values of all blocks, and the split points between blocks."""
    blocks = _decompress_blocks(questions["block"], 1 + len(tally.reducers))
    for block in blocks:
        block[0, 1:] += np.cumsum(block[0, :-1] >> 32 << 32)
    split_points = np.cumsum([block.shape[1] for block in blocks[:-1]], dtype=np.int64)
    combined = np.hstack(blocks)
    return combined[0].view(np.uint64), combined[1:], split_points


def _build_responses(
    tally: KeyAggregation, questions: pa.Table, answers: pa.Table | None = None
) -> pa.Table:
    """Respond to each sender with the deltas from its values to the totals, which are mostly zero."""
    keys, values, split_points = _unpack_requests(tally, questions)
    totals, summary = _compute_global_totals(tally, keys, values, answers)
    return pa.table(
        {
            "sender": questions["receiver"],
            "receiver": questions["sender"],
            "block": _compress_blocks(np.split(totals - values, split_points, axis=1)),
            "summary": pa.array([summary] * len(questions), pa.list_(pa.int64())),
        }
    )


def _finalize_chunk(
    tally: KeyAggregation, pieces: pa.Table, answers: pa.Table
) -> pa.Table:
    request = _build_request(tally, pieces)
    return request.finish(
        *_compute_global_totals(tally, request.keys, request.values, answers)
    )


def _compute_global_totals(
    tally: KeyAggregation,
    keys: np.ndarray,
    values: np.ndarray,
    answers: pa.Table | None,
) -> tuple[np.ndarray, list[int]]:
    """Return the keys' corpus-wide totals and the summary. `answers` is None in the last step."""
    distinct_keys, totals, inverse = _reduce(tally, keys, values)
    if answers is None:
        return totals[:, inverse], tally.summarise(distinct_keys, totals)
    totals += np.hstack(
        _decompress_blocks(answers.sort_by("sender")["block"], len(totals))
    )
    return totals[:, inverse], [*map(sum, zip(*answers["summary"].to_pylist()))]


def _build_request(tally: KeyAggregation, pieces: pa.Table) -> ChunkRequest:
    buffers = map(zstandard.decompress, pieces["block"].to_pylist())
    docs = pa.Table.from_batches(
        [pa.ipc.read_record_batch(buffer, _TEXT_SCHEMA) for buffer in buffers]
    )
    docs = docs.sort_by([(name, "ascending") for name in _TEXT_SCHEMA.names])
    return tally.ask(_get_receiver_id(pieces), docs)


def _get_receiver_id(group: pa.Table) -> int:
    return group["receiver"][0].as_py()


def _reduce(tally: KeyAggregation, keys: np.ndarray, values: np.ndarray):
    """Reduce by key. Return the sorted distinct keys, their aggregates and the inverse indices."""
    order, starts, inverse = sort_and_group_keys(keys)
    totals = np.empty((len(values), len(starts)), np.int64)
    for reducer, value_row, total_row in zip(tally.reducers, values, totals):
        reducer.reduceat(value_row[order], starts, out=total_row)
    return keys[order[starts]], totals, inverse


def _compress_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Byte-shuffle each row and compress each of its byte planes as a separate zstd block."""
    # Short matches among small integers are coincidental and cost more to encode than literals.
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7, hash_log=6)
    compressor = zstandard.ZstdCompressor(compression_params=params)
    compressed = []
    for block in blocks:
        rows, n_keys = block.shape
        value_bytes = (
            np.ascontiguousarray(block).view(np.uint8).reshape(rows, n_keys, 8)
        )
        stream = compressor.compressobj(size=block.nbytes)
        parts = []
        for plane in value_bytes.transpose(0, 2, 1).reshape(rows * 8, n_keys):
            parts.append(stream.compress(plane.tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        compressed.append(b"".join(parts) + stream.flush())
    return compressed


def _decompress_blocks(compressed: pa.ChunkedArray, rows: int) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    blocks = []
    for data in compressed.to_pylist():
        planes = np.frombuffer(decompressor.decompress(data), np.uint8)
        value_bytes = planes.reshape(rows, 8, len(planes) // (8 * rows)).transpose(
            0, 2, 1
        )
        blocks.append(value_bytes.copy().view(np.int64)[:, :, 0])
    return blocks
