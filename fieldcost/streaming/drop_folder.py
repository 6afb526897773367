"""A streaming source for files that arrive in a drop folder."""

from contextlib import ExitStack
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from fieldcost.scale.joins import anti_join
from fieldcost.scale.staging import scratch_scope, stage
from fieldcost.sources.csv_exports import is_csv
from fieldcost.sources.files import LISTING, file_entries


class DropFolderQueue:
    """Records new files in listings under `queue_dir`, which Spark's file source then streams.

    Streaming the drop folder directly would emit each path only once and skip empty and hidden
    files. Every file must be accounted for, including a corrected one that reuses an old name.

    Spark lists and tracks every listing in a stream, so each UTC day gets its own stream and
    checkpoint, and those of earlier days are never read again. A new day or a new queue instance
    re-enqueues all pending files, so the consumer must skip those it has already processed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, queue_dir: str, files_per_batch: int
    ):
        self._spark = spark
        self._folder = folder
        self._queue = queue_dir
        self._files_per_batch = files_per_batch
        self._day = _today()
        self._last_look: DataFrame | None = None
        self._its_scratch = ExitStack()

    def note_new_files(self) -> bool:
        """Enqueue new files and modified exports since the last poll. Return True if any exist."""
        if (today := _today()) != self._day:
            self._day, self._last_look = today, None
        with scratch_scope() as scratch:
            current_files = file_entries(self._spark, self._folder)
            new_files = (
                current_files
                if self._last_look is None
                else stage(_find_new_or_modified_files(current_files, self._last_look))
            )
            if file_count := new_files.count():
                listings = _assign_batches(
                    new_files, -(-file_count // self._files_per_batch)
                )
                listings.write.mode("append").parquet(self._of_the_day("listings"))
            self._its_scratch.close()
            self._last_look, self._its_scratch = current_files, scratch.pop_all()
        return file_count > 0

    def stream(self) -> DataFrame:
        """Stream the files queued on the day of the last poll, about `files_per_batch` at once."""
        reader = self._spark.readStream.schema(LISTING).option("maxFilesPerTrigger", 1)
        return reader.parquet(self._of_the_day("listings"))

    def checkpoint(self) -> str:
        """Return the checkpoint location for the consumer of `stream()`."""
        return self._of_the_day("checkpoint")

    def _of_the_day(self, subdir: str) -> str:
        return f"{self._queue}/{subdir}/day={self._day}"


def _today() -> date:
    return datetime.now(UTC).date()


def _find_new_or_modified_files(
    current_files: DataFrame, previous_files: DataFrame
) -> DataFrame:
    """Return new files and modified CSV exports. Other files, like logs, may change constantly."""
    seen_non_csv_files = previous_files.filter(~is_csv()).select("file_name")
    return anti_join(current_files.subtract(previous_files), seen_non_csv_files)


def _assign_batches(files: DataFrame, num_batches: int) -> DataFrame:
    """Range-partition a backlog by arrival time so each batch spans as few months as possible.

    Names that differ only in case share a batch, because their reports are numbered together.
    """
    if num_batches == 1:
        return files.coalesce(1)
    lowercase_name = lower("file_name")
    timestamped_files = files.withColumn(
        "since", F.min("modified_ns").over(Window.partitionBy(lowercase_name))
    )
    return timestamped_files.repartitionByRange(
        num_batches, "since", lowercase_name
    ).drop("since")
