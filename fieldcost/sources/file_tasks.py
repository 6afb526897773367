"""File operations that run on executors: listing, reading blocks, writing and moving.

Spark's built-in file source is unsuitable here. It skips empty files and names that start with '_'
or '.', cannot split a CSV file that has quoted line breaks, and chooses its own output names.
"""

import os
import posixpath
import re
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from copy import copy
from io import BufferedReader
from itertools import count, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

from fieldcost.sources.csv_blocks import count_records, parse_block, quote_states

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_RECORDS_PER_BATCH = 10_000
_IO_CHUNK_BYTES = 1 << 20
# Errors reported per file. Any other error fails the task so that Spark retries it.
_ERROR_MESSAGES = {
    EOFError: "unclosed quote",
    OverflowError: "a record is longer than 2 GiB",
    UnicodeDecodeError: "not UTF-8",
    FileNotFoundError: "gone before it could be read",
    PermissionError: "no permission to read",
}
# These errors can clear without any change to the file's size or modification time.
TRANSIENT_ERRORS = (
    _ERROR_MESSAGES[FileNotFoundError],
    _ERROR_MESSAGES[PermissionError],
)

FILE_NAME_SCHEMA = pa.schema({"file_name": pa.string()})
LISTING_SCHEMA = pa.schema(
    {"file_name": pa.string(), "size": pa.int64(), "modified_ns": pa.int64()}
)
QUOTE_STATE_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "block": pa.int64(),
        "opens": pa.bool_(),
        "stays_open": pa.bool_(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "block": pa.int64(),
        "number": pa.int64(),
        "cells": pa.list_(pa.string()),
        "records": pa.int64(),
        "widest": pa.int64(),
        "problem": pa.string(),
    }
)
WRITE_RESULT_SCHEMA = pa.schema({"file_name": pa.string(), "size": pa.int64()})
MOVE_RESULT_SCHEMA = pa.schema({"file_name": pa.string(), "problem": pa.string()})


class SharedFolder:
    """A folder accessible to all executors: a mounted path or a URI that Arrow supports."""

    def __init__(self, location: str):
        if location.startswith("file:") or "://" not in location:
            self._files = fs.LocalFileSystem()
            self._root = os.path.abspath(re.sub(r"^file:(//)?", "", location))
        else:
            self._files, root = fs.FileSystem.from_uri(
                re.sub(r"^s3a:", "s3:", location)
            )
            self._root = root.rstrip("/")

    def subfolder(self, name: str) -> "SharedFolder":
        """Return the named subfolder, which does not have to exist yet."""
        child = copy(self)
        child._root = f"{self._root}/{name}"
        return child

    def names(self) -> Iterator[str]:
        """Iterate over entry names, non-recursively. Only mounted folders are listed lazily.

        Names that are not valid Unicode are skipped, since this module cannot open them.
        """
        if not isinstance(self._files, fs.LocalFileSystem):
            return (
                info.base_name
                for info in self._files.get_file_info(fs.FileSelector(self._root))
            )
        return (
            entry.name
            for entry in os.scandir(self._root)
            if not re.search(r"[\ud800-\udfff]", entry.name)
        )

    def info(self, name: str) -> fs.FileInfo:
        """Return the type, size and modification time of the named entry."""
        return self._files.get_file_info(f"{self._root}/{name}")

    def holds(self, name: str) -> bool:
        """Check whether a file with this name exists."""
        return self.info(name).is_file

    def still_holds(self, file: dict) -> bool:
        """Check whether a listed file still exists with the same size and modification time."""
        info = self.info(file["file_name"])
        return (info.size, info.mtime_ns) == (file["size"], file["modified_ns"])

    def open(self, name: str) -> BufferedReader:
        """Open a file for random-access reading."""
        file = self._files.open_input_file(f"{self._root}/{name}")
        return BufferedReader(file, min(file.size() + 1, _IO_CHUNK_BYTES))

    def mapped(self, name: str) -> pa.NativeFile:
        """Memory-map a file. Remote files cannot be mapped, so they are opened normally."""
        if isinstance(self._files, fs.LocalFileSystem):
            return pa.memory_map(f"{self._root}/{name}")
        return self._files.open_input_file(f"{self._root}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically by writing to a temporary path and then renaming it."""
        parent = posixpath.dirname(f"{self._root}/{name}")
        self._files.create_dir(parent)
        temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
        try:
            with self._files.open_output_stream(temp_path) as stream:
                yield stream
            self._files.move(temp_path, f"{self._root}/{name}")
        except BaseException:
            if self._files.get_file_info(temp_path).is_file:
                self._files.delete_file(temp_path)
            raise

    def move(
        self, name: str, target: "SharedFolder", new_name: str | None = None
    ) -> None:
        """Move a file to a folder on the same file system, optionally renaming it."""
        self._files.create_dir(target._root)
        self._files.move(f"{self._root}/{name}", f"{target._root}/{new_name or name}")


def list_file_names(_: Batches, location: str) -> Batches:
    """List the `file_name` of each entry in the folder, in batches of bounded size."""
    return rows_to_batches(
        ({"file_name": name} for name in SharedFolder(location).names()),
        FILE_NAME_SCHEMA,
    )


def describe_files(names: Batches, location: str) -> Batches:
    """Return the size and modification time of each named entry that is a file."""
    folder = SharedFolder(location)
    entries = ((row, folder.info(row["file_name"])) for row in batches_to_rows(names))
    files = (
        row | {"size": info.size, "modified_ns": info.mtime_ns}
        for row, info in entries
        if info.is_file
    )
    return rows_to_batches(files, LISTING_SCHEMA)


def filter_unchanged_files(files: Batches, location: str) -> Batches:
    """Yield the files that have not been removed or modified since they were listed."""
    folder = SharedFolder(location)
    for batch in files:
        yield pa.RecordBatch.from_pylist(
            [*filter(folder.still_holds, batch.to_pylist())], LISTING_SCHEMA
        )


def find_quote_states(blocks: Batches, location: str) -> Batches:
    """Yield whether each block ends inside quotes, for both possible starting states."""
    folder = SharedFolder(location)
    for block in batches_to_rows(blocks):
        try:
            with folder.open(block["file_name"]) as stream:
                opens, stays_open = quote_states(stream, block["start"], block["end"])
        except tuple(_ERROR_MESSAGES):
            # The error is reported later, when the block's records are read.
            opens, stays_open = False, True
        states = {"opens": opens, "stays_open": stays_open}
        yield pa.RecordBatch.from_pylist([block | states], QUOTE_STATE_SCHEMA)


def read_records(blocks: Batches, location: str, summary_only: bool = False) -> Batches:
    """Yield the records that start in each block, numbered from 0, or a single error row.

    Each row includes its block's record count (`records`) and maximum cell count (`widest`). With
    `summary_only`, each block is fully parsed but only its first row is returned to Spark. Small
    blocks share a batch, since transferring a batch costs more than parsing a small file.
    """
    folder = SharedFolder(location)
    summaries, buffered, buffered_bytes = [], [], 0
    for block in batches_to_rows(blocks):
        summary, records = _read_block(folder, block)
        block_bytes = records.get_total_buffer_size()
        if buffered and (
            buffered_bytes + block_bytes > _IO_CHUNK_BYTES
            or len(buffered) == _RECORDS_PER_BATCH
        ):
            yield from _to_record_batches(summaries, buffered)
            summaries, buffered, buffered_bytes = [], [], 0
        summaries.append(summary)
        buffered.append(records[:1] if summary_only else records)
        buffered_bytes += block_bytes
    if buffered:
        yield from _to_record_batches(summaries, buffered)


def write_files(batches: Batches, locations: Sequence[str]) -> Batches:
    """Write consecutive `text` rows with the same `file_name` to that file in every folder."""
    folders = [SharedFolder(location) for location in locations]
    results = []
    for name, texts in group_texts_by_file(batches):
        size = 0
        with ExitStack() as stack:
            streams = [stack.enter_context(folder.create(name)) for folder in folders]
            for text in texts:
                size += text.size
                for stream in streams:
                    stream.write(text)
        results.append({"file_name": name, "size": size})
    yield pa.RecordBatch.from_pylist(results, WRITE_RESULT_SCHEMA)


def archive_files(files: Batches, location: str, archive: str) -> Batches:
    """Move each file to the archive subfolder named by `shelf`, and yield any failures.

    Files removed or modified since they were listed are skipped. Archived files are never
    overwritten: on a name collision, the file goes to `<shelf>_2`, `<shelf>_3` and so on.
    """
    folder = SharedFolder(location)
    archive_root = SharedFolder(archive)
    failures = []
    for file in batches_to_rows(files):
        name = file["file_name"]
        try:
            if folder.still_holds(file):
                folder.move(
                    name,
                    _find_available_archive_folder(archive_root, file["shelf"], name),
                )
        except OSError as error:
            failures.append({"file_name": name, "problem": str(error)})
    yield pa.RecordBatch.from_pylist(failures, MOVE_RESULT_SCHEMA)


def batches_to_rows(batches: Batches) -> Iterator[dict]:
    """Flatten record batches into an iterator of row dicts."""
    return (row for batch in batches for row in batch.to_pylist())


def rows_to_batches(rows: Iterator[dict], schema: pa.Schema) -> Batches:
    """Group rows into record batches of bounded size. Missing columns are set to null."""
    while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def group_texts_by_file(batches: Batches) -> Iterator[tuple[str, Iterable[pa.Buffer]]]:
    """Group consecutive `text` rows by `file_name`. Groups must be consumed in order."""
    for name, chunks in groupby(_iter_file_chunks(batches), key=lambda chunk: chunk[0]):
        yield name, (text for _, text in chunks)


def _read_block(folder: SharedFolder, block: dict) -> tuple[dict, pa.ListArray]:
    """Parse a block and return its summary fields and the cells of each record."""
    problem = None
    try:
        with folder.open(block["file_name"]) as stream:
            records = parse_block(
                stream, block["start"], block["end"], block.get("in_quotes")
            )
    except tuple(_ERROR_MESSAGES) as error:
        records, problem = (
            pa.array([[]], pa.list_(pa.string())),
            _ERROR_MESSAGES[type(error)],
        )
    summary = {
        "file_name": block["file_name"],
        "block": block["block"],
        "records": len(records),
        "widest": pc.max(records.value_lengths()).as_py() or 0,
        "problem": problem,
    }
    return summary, records


def _to_record_batches(
    summaries: list[dict], blocks: list[pa.ListArray]
) -> list[pa.RecordBatch]:
    """Build batches of numbered records, repeating each block's summary on all its rows."""
    counts = [len(records) for records in blocks]
    summary_table = pa.Table.from_pylist(summaries, RECORD_SCHEMA).take(
        np.repeat(range(len(counts)), counts)
    )
    columns = dict(zip(summary_table.column_names, summary_table.columns))
    columns.update(
        number=np.concatenate([*map(np.arange, counts)]), cells=pa.concat_arrays(blocks)
    )
    return pa.table(columns, RECORD_SCHEMA).to_batches(_RECORDS_PER_BATCH)


def _find_available_archive_folder(
    archive: SharedFolder, base_name: str, file_name: str
) -> SharedFolder:
    candidates = (
        archive.subfolder(base_name if n == 1 else f"{base_name}_{n}") for n in count(1)
    )
    return next(folder for folder in candidates if not folder.holds(file_name))


def _iter_file_chunks(batches: Batches) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the file name and concatenated text of each run of same-file rows within a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_name"])
        texts = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["text"])
        for name, text in zip(runs.values, pc.binary_join(texts, "")):
            yield name.as_py(), text.as_buffer()
