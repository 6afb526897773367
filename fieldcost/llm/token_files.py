"""Read and write a corpus as flat files of token ids that a trainer can memory-map.

The folder contains parts in ascending `doc_id` order. All numbers are little-endian.

* `part-N.tokens`: the concatenated token ids of the part's documents, as uint16 or uint32.
* `part-N.offsets`: each document's start offset in that file, followed by the last one's end
  offset, measured in tokens, as uint64.
* `part-N.doc_ids`: the document ids, as int64. Documents with a null id sort first and have no
  entry.
* `manifest`: a Parquet table listing each part with its token id width and its `base`, the number
  of tokens in all preceding parts. It is written last, so its presence marks the folder complete.

Tasks read and write the files directly, so the folder must be accessible to Arrow on every
executor. Retries are idempotent: a task writes the same bytes and renames the files into place.
"""

import os
from collections.abc import Iterator
from copy import copy
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, left, lit, xxhash64

from fieldcost.llm.arrays import run_start_mask, slice_by_bytes
from fieldcost.llm.corpus import (
    select_id_and_text,
    limit_arrow_batches,
    count_text_bytes,
    salt_duplicate_ids,
)
from fieldcost.llm.memory import returned_memory
from fieldcost.llm.tokenizing import Encoder
from fieldcost.sources.file_tasks import SharedFolder
from fieldcost.sources.folders import HadoopFolder

Batches = Iterator[pa.RecordBatch]

_ENCODE_BATCH_BYTES = 4 << 20
# Range partitioning samples the sort keys, so they must stay small regardless of text length.
_SPLIT_KEY_CHARS = 32
_READ_BATCH_IDS = 1 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    part_bytes: int = 64 << 20,
) -> None:
    """Encode each full text with a `tokenizers` file, append `end_id`, and write the token files.

    Each part covers about `part_bytes` of text. A null or empty text is encoded as just `end_id`.
    No rows are dropped. Rows with a duplicate or null id are ordered by their first 32 characters
    and then by hash, and can span multiple parts even if they are identical. A text is never split
    across parts, and must fit in memory along with its token ids. Empty input produces an empty
    manifest. Raises `FileExistsError` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    target = HadoopFolder(spark, folder)
    if target.holds("manifest"):
        raise FileExistsError(f"{target.path} already holds token files")
    location = target.path
    encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    id_bytes = np.result_type(
        np.uint16, encoder.id_type, np.min_scalar_type(end_id)
    ).itemsize

    def write_partition(batches: Batches) -> Batches:
        # Use a copy so that the encoder and its cache are freed before memory is released.
        with returned_memory():
            yield from _write_part(location, copy(encoder), end_id, id_bytes, batches)

    limit_arrow_batches(spark)
    total_bytes = count_text_bytes(docs)
    n_partitions = max(
        -(-total_bytes // part_bytes), spark.sparkContext.defaultParallelism
    )
    sort_keys = ["doc_id", left("text", lit(_SPLIT_KEY_CHARS)), xxhash64("text")]
    partitioned_docs = salt_duplicate_ids(
        select_id_and_text(docs), total_bytes // n_partitions
    ).repartitionByRange(n_partitions, *sort_keys, "copy")
    parts = partitioned_docs.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, "part long, id_bytes long, n_documents long, n_tokens long"
    )
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base_offset = coalesce(F.sum("n_tokens").over(preceding_window), lit(0))
    parts.withColumn("base", base_offset).write.parquet(f"{target.path}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, corpus-wide `start` offset, `n_tokens` and `ids`.

    `ids` is a binary column of little-endian uint32 values, regardless of the stored width.
    """
    location = HadoopFolder(spark, folder).path
    parts = spark.read.parquet(f"{location}/manifest")
    return parts.repartition(max(parts.count(), 1)).mapInArrow(
        partial(_read_parts, location),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_part(
    location: str, encoder: Encoder, end_id: int, id_bytes: int, batches: Batches
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    folder = SharedFolder(location)
    part_id = TaskContext.get().partitionId()
    n_documents = n_tokens = 0
    with (
        folder.create(_part_file_name(part_id, "tokens")) as tokens_file,
        folder.create(_part_file_name(part_id, "offsets")) as offsets_file,
        folder.create(_part_file_name(part_id, "doc_ids")) as doc_ids_file,
    ):
        offsets_file.write(bytes(8))
        for batch in chain([first_batch], batches):
            doc_ids_file.write(
                batch["doc_id"].drop_null().to_numpy().astype("<i8").tobytes()
            )
            n_documents += len(batch)
            for row_slice in slice_by_bytes(batch["text"], _ENCODE_BATCH_BYTES):
                ids, lengths = encoder.encode(batch["text"][row_slice])
                terminated_ids = np.insert(
                    ids.astype(f"<u{id_bytes}"), np.cumsum(lengths), end_id
                )
                tokens_file.write(terminated_ids.tobytes())
                offsets_file.write(
                    (n_tokens + np.cumsum(lengths + 1)).astype("<u8").tobytes()
                )
                n_tokens += len(terminated_ids)
    manifest_row = {
        "part": part_id,
        "id_bytes": id_bytes,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([manifest_row])


def _read_parts(location: str, manifest: Batches) -> Batches:
    folder = SharedFolder(location)
    for batch in manifest:
        for part in batch.to_pylist():
            yield from _read_part(folder, part["part"], part["id_bytes"], part["base"])


def _read_part(
    folder: SharedFolder, part_id: int, id_bytes: int, base_offset: int
) -> Batches:
    with (
        folder.mapped(_part_file_name(part_id, "tokens")) as tokens_file,
        folder.mapped(_part_file_name(part_id, "offsets")) as offsets_file,
        folder.mapped(_part_file_name(part_id, "doc_ids")) as doc_ids_file,
    ):
        offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
        non_null_ids = pa.array(np.frombuffer(doc_ids_file.read_buffer(), "<i8"))
        doc_ids = pa.concat_arrays(
            [pa.nulls(len(offsets) - 1 - len(non_null_ids), pa.int64()), non_null_ids]
        )
        batch_starts = np.flatnonzero(
            run_start_mask(offsets[:-1] // _READ_BATCH_IDS)
        ).tolist()
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(doc_ids)]):
            batch_offsets = offsets[start : stop + 1] - offsets[start]
            token_ids = np.frombuffer(
                tokens_file.read_buffer(int(batch_offsets[-1]) * id_bytes),
                f"<u{id_bytes}",
            )
            buffers = map(
                pa.py_buffer,
                [(4 * batch_offsets).astype(np.int32), token_ids.astype("<u4")],
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": base_offset + offsets[start:stop],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), stop - start, [None, *buffers]
                    ),
                }
            )


def _part_file_name(part_id: int, extension: str) -> str:
    return f"part-{part_id:07d}.{extension}"
