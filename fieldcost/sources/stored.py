"""Incrementally updated Parquet tables whose atomic commits make interrupted loads safe."""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    format_string,
    lit,
    pmod,
    regexp_extract,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from fieldcost.functions.columns import ColumnOrName
from fieldcost.functions.times import month_label
from fieldcost.scale.joins import semi_join, last_per_key
from fieldcost.session import open_files_per_task
from fieldcost.sources.folders import HadoopFolder

UNDATED_PARTITION = "undated"
_PARTITION_COLUMN = "stored_month"
_VALID_YEAR_RANGE = (1990, 2099)
# A batch is compacted with newer batches only once they reach this fraction of its row count.
_COMPACTION_THRESHOLD = 0.5
# A task that writes without a shuffle keeps one file open per month, for up to a two-year backlog.
_MAX_OPEN_PARTITIONS = 24
# Each open file buffers a row group, plus a page and a dictionary per column. At these sizes,
# all the row groups together use less than the default 128 MB of a single file.
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size": 32 << 10,
    "parquet.dictionary.page.size": 32 << 10,
}


def partition_by_month(timestamp: ColumnOrName) -> Column:
    """Partition by the calendar month of a date or timestamp.

    Out-of-range years go to the undated partition so that typos do not each create a partition.
    """
    return partition_by_label(
        when(year(timestamp).between(*_VALID_YEAR_RANGE), month_label(timestamp))
    )


def partition_by_label(month: ColumnOrName) -> Column:
    """Partition by a 'YYYY-MM' label."""
    return coalesce(month, lit(UNDATED_PARTITION))


def partition_by_hash(key: ColumnOrName, num_partitions: int) -> Column:
    """Hash-partition by a key with no date component. Bucket labels are used instead of months."""
    return format_string("hash-%d", pmod(xxhash64(key), lit(num_partitions)))


class StagedBatch(NamedTuple):
    """The `rows` of one batch, read back from storage, and the `months` they were written to."""

    rows: DataFrame
    months: list[str]


class VersionedTable:
    """A single-writer table at `path`, partitioned by the `month` expression.

    Each update writes to a new folder, then commits a numbered manifest that lists the folders of
    every month. Updates are therefore atomic for readers, which overwriting in place cannot
    guarantee. Data is never deleted: see `unused_folders`.

    Updates are shuffled by month to keep the file count low. With `append_in_place`, appends skip
    the shuffle and write one file per task and month. This suits wide rows whose batches mostly
    fall within one or two months.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        month: Column | None = None,
        append_in_place: bool = False,
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._month = lit(UNDATED_PARTITION) if month is None else month
        self._is_partitioned = month is not None
        self._append_in_place = append_in_place
        self._versions = HadoopFolder(spark, f"{self._path}/versions")

    def version(self) -> int:
        """Return the current version, which is the number of committed updates."""
        # Version numbers are contiguous, so an exponential search finds the latest in a few probes.
        latest, stride = 0, 1
        while stride:
            if self._versions.holds(_version_file_name(latest + stride)):
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        return latest

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given months."""
        manifest = self._listing(self.version())
        if "schema" not in manifest:
            raise FileNotFoundError(f"nothing has been stored at {self._path}")
        selected_folders = [
            folder
            for month, folders in manifest["months"].items()
            if months is None or month in months
            for folder in folders
        ]
        return self._read_folders(
            selected_folders, StructType.fromJson(manifest["schema"])
        )

    def note(self) -> dict:
        """Return the metadata committed by writers, with the latest value for each key."""
        return self._listing(self.version()).get("note") or {}

    def replace(
        self,
        df: DataFrame,
        months: Collection[str] | None = None,
        note: dict | None = None,
    ) -> None:
        """Overwrite the table with `df`, or overwrite only `months` with their rows from `df`."""
        if months is not None:
            df = df.filter(self._month.isin(list(months)))
        self._update(
            df, lambda month, _: months is not None and month not in months, note
        )

    def replace_if_changed(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, unless it already contains exactly those rows."""
        existing = self.read() if self.version() else None
        if (
            existing is None
            or not df.exceptAll(existing).union(existing.exceptAll(df)).isEmpty()
        ):
            self.replace(df)

    def append(self, df: DataFrame, note: dict | None = None) -> StagedBatch:
        """Append the rows and return the written batch."""
        new_folders = self._update(
            df, lambda month, folder: True, note, self._append_in_place
        )
        return StagedBatch(
            self._read_folders(new_folders.values(), df.schema), list(new_folders)
        )

    def rewrite(
        self,
        folders: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        note: dict,
    ) -> None:
        """Rewrite the given `folders` as one folder per month, applying `transform` to the rows."""
        df = self._read_folders(folders, self.read([]).schema)
        self._update(transform(df), lambda _, folder: folder not in folders, note)

    def count_rows(self, folders: Collection[str]) -> dict[str, int]:
        """Return the row count of each of the given `folders`, without reading any data columns."""
        by_file = self._read_folders(folders, self.read([]).schema).groupBy(
            "_metadata.file_path"
        )
        folder = regexp_extract("file_path", r"(data/[^/]+/[^/]+)/[^/]+$", 1)
        return dict(by_file.count().groupBy(folder).sum("count").collect())

    def months_of(self, df: DataFrame) -> list[str]:
        """Return the month partitions that the rows would be written to."""
        return df.agg(collect_set(self._month)).first()[0]

    def folders(self) -> dict[str, list[str]]:
        """Return each month's data folders, relative to the table path."""
        return self._listing(self.version())["months"]

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, which can be expired while the table is idle."""
        referenced = {
            folder for folders in self.folders().values() for folder in folders
        }
        existing = {
            f"data/{update_id}/{name}"
            for update_id in self._names_in("data")
            for name in self._names_in(f"data/{update_id}")
        }
        return sorted(f"{self._path}/{folder}" for folder in existing - referenced)

    def _update(
        self,
        df: DataFrame,
        should_keep: Callable[[str, str], bool],
        note: dict | None,
        in_place: bool = False,
    ) -> dict[str, str]:
        """Commit `df` plus the folders passing `should_keep`. Return each month's new folder."""
        version = self.version()
        update_dir = f"data/{uuid.uuid4().hex}"
        self._write(
            df.withColumn(_PARTITION_COLUMN, self._month),
            f"{self._path}/{update_dir}",
            in_place,
        )

        previous_manifest = self._listing(version)
        folders_by_month = {}
        for month, folders in previous_manifest["months"].items():
            if retained := [folder for folder in folders if should_keep(month, folder)]:
                folders_by_month[month] = retained
        note = (previous_manifest.get("note") or {}) | (note or {})
        new_folders = {
            name.partition("=")[2]: f"{update_dir}/{name}"
            for name in self._names_in(update_dir)
        }
        for month, folder in new_folders.items():
            folders_by_month.setdefault(month, []).append(folder)
        manifest = {
            "schema": df.schema.jsonValue(),
            "months": folders_by_month,
            "note": note,
        }
        self._versions.add_text(_version_file_name(version + 1), json.dumps(manifest))
        return new_folders

    def _write(self, df: DataFrame, path: str, in_place: bool) -> None:
        if in_place:
            with open_files_per_task(df.sparkSession, _MAX_OPEN_PARTITIONS):
                df.write.options(**_SMALL_BUFFER_OPTIONS).partitionBy(
                    _PARTITION_COLUMN
                ).parquet(path)
            return
        if self._is_partitioned:
            # Rebalance so that tasks do not each write a small file for every month.
            df = df.hint("rebalance", _PARTITION_COLUMN)
        df.write.partitionBy(_PARTITION_COLUMN).parquet(path)

    def _read_folders(self, folders: Collection[str], schema: StructType) -> DataFrame:
        paths = [f"{self._path}/{folder}" for folder in folders]
        return self._spark.read.schema(schema).parquet(*paths)

    def _listing(self, version: int) -> dict:
        if version == 0:
            return {"months": {}}
        return json.loads(self._versions.read_text(_version_file_name(version)))

    def _names_in(self, folder: str) -> list[str]:
        return HadoopFolder(self._spark, f"{self._path}/{folder}").subfolders()


class MergeOnReadTable:
    """A table whose contents are `reduce` applied to all rows ever merged into it.

    Rewriting a month for every late-arriving row would cost far more than the load itself, so
    batches are only appended, and months with multiple batches are reduced on read. Once a month
    has more than `most_loads` batches, its small ones are compacted together. A large batch is
    skipped until the newer ones total half its row count, which limits write amplification.

    `reduce` must operate on each month independently and be insensitive to duplicate rows and
    batch order. This makes merges idempotent.
    """

    def __init__(
        self,
        stored: VersionedTable,
        reduce: Callable[[DataFrame], DataFrame],
        most_loads: int = 16,
    ):
        self.stored = stored
        self._reduce = reduce
        self._most_loads = most_loads

    def merge(self, reduced: DataFrame, note: dict | None = None) -> StagedBatch:
        """Append an already reduced batch, compacting any months that exceed the batch limit."""
        batch = self.stored.append(reduced, note)
        if to_compact := [
            folders
            for folders in self.stored.folders().values()
            if len(folders) > self._most_loads
        ]:
            self._thin_out(to_compact)
        return batch

    def compact(self) -> None:
        """Reduce and rewrite every month that has multiple batches."""
        if uncompacted_months := [
            month
            for month, folders in self.stored.folders().items()
            if len(folders) > 1
        ]:
            self.stored.replace(
                self._reduce(self.stored.read(uncompacted_months)), uncompacted_months
            )

    def read(
        self, months: Collection[str] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by `months` and `keys`.

        `reduce` must group by the columns of `keys`.
        """

        def read_months(selected_months: set[str]) -> DataFrame:
            df = self.stored.read(
                selected_months
                if months is None
                else selected_months.intersection(months)
            )
            return df if keys is None else semi_join(df, keys)

        folders_by_month = self.stored.folders()
        uncompacted_months = {
            month for month, folders in folders_by_month.items() if len(folders) > 1
        }
        compacted = read_months(folders_by_month.keys() - uncompacted_months)
        return (
            compacted.unionByName(self._reduce(read_months(uncompacted_months)))
            if uncompacted_months
            else compacted
        )

    def _thin_out(self, month_folders: list[list[str]]) -> None:
        """Compact each month's newest batches, saving the others' row counts to avoid recounts."""
        row_counts = Counter(self.stored.note().get("rows"))
        to_compact = set()
        if uncounted := [
            folder
            for folders in month_folders
            for folder in folders
            if folder not in row_counts
        ]:
            row_counts.update(self.stored.count_rows(uncounted))
        for oldest, *newer in month_folders:
            while (
                len(newer) > 1
                and sum(row_counts[x] for x in newer)
                < _COMPACTION_THRESHOLD * row_counts[oldest]
            ):
                oldest, *newer = newer
            to_compact.update([oldest, *newer])
        retained_counts = {
            folder: num_rows
            for folder, num_rows in row_counts.items()
            if folder not in to_compact
        }
        self.stored.rewrite(to_compact, self._reduce, {"rows": retained_counts})


class UpsertTable:
    """A merge-on-read table keeping the latest row per `key`. The key must determine the month."""

    def __init__(self, stored: VersionedTable, key: Sequence[str]):
        self._key = key
        self._table = MergeOnReadTable(stored, self._latest)

    def upsert(
        self,
        df: DataFrame,
        scope: DataFrame | None = None,
        months: Collection[str] | None = None,
    ) -> None:
        """Insert or update rows, and delete any other stored rows that match `scope`.

        If the scope lies entirely within certain `months`, pass them to read only those partitions.
        Unchanged rows within the scope are not rewritten, so months without changes get no new
        batch and need no compaction.
        """
        version = self._table.stored.version()

        def to_change_records(records: DataFrame, is_present: bool) -> DataFrame:
            return records.withColumns(
                {"_version": lit(version), "_present": lit(is_present)}
            )

        changes = to_change_records(df, True)
        if scope is not None and version > 0:
            changes = self._latest(
                changes.unionByName(to_change_records(self.read(scope, months), False))
                .repartition(*self._key)
                .groupBy(*df.columns, "_version")
                .agg(F.max("_present").alias("_present"), count("*").alias("_sides"))
                .filter(col("_sides") == 1)
                .drop("_sides")
            )
        self._table.merge(changes)

    def read(
        self, scope: DataFrame | None = None, months: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by `scope`, which has some key columns."""
        return (
            self._table.read(months, scope)
            .filter("_present")
            .drop("_version", "_present")
        )

    def is_new(self) -> bool:
        """Check whether the table has no commits yet."""
        return self._table.stored.version() == 0

    def _latest(self, changes: DataFrame) -> DataFrame:
        return last_per_key(changes, self._key, ["_version", "_present"])


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"
