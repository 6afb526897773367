"""Track the processing outcome of every file found in a drop folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    lower,
    make_dt_interval,
    when,
)

from fieldcost.functions.columns import null_to_false
from fieldcost.scale.joins import semi_join, last_per_key, lookup_join
from fieldcost.scale.staging import stage
from fieldcost.sources.file_tasks import TRANSIENT_ERRORS
from fieldcost.sources.files import modified_in_utc
from fieldcost.sources.stored import (
    MergeOnReadTable,
    VersionedTable,
    partition_by_month,
)

# A file redelivered with a different size or modification time is treated as a new file.
FILE_KEYS = ("file_name", "size", "modified_ns")
_ENTRY_SCHEMA = """
    file_name string, size bigint, modified_ns bigint, modified_at timestamp_ntz,
    outcome string, problem string, report_name string,
    rows_in bigint, rows_out bigint, mirror_rows bigint
"""
# Minimum and maximum UTC offsets across all time zones, in hours.
_UTC_OFFSET_RANGE = (-12, 14)


class Journal:
    """Processing log with one entry per file, stored under `state_dir`, partitioned by arrival month.

    The journal is append-only, so per-batch operations must avoid a full table scan.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self._blank = spark.createDataFrame([], _ENTRY_SCHEMA).limit(0)
        self._stored = VersionedTable(
            spark, f"{state_dir}/journal", partition_by_month("modified_at")
        )
        self._table = MergeOnReadTable(self._stored, lambda entries: entries.distinct())

    def record(self, entries: DataFrame) -> DataFrame:
        """Append the entries and return them as stored. Missing columns are filled with null."""
        aligned = self._blank.unionByName(entries, allowMissingColumns=True)
        return self._table.merge(aligned.select(*self._blank.columns)).rows

    def read(self) -> DataFrame:
        """Return each file's outcome, report name, row counts and problem."""
        return (
            _deduplicate_entries(self._table.read())
            if self._stored.version()
            else self._blank
        )

    def concerning(self, files: DataFrame) -> DataFrame:
        """Return the entries relevant to `files`, which is evaluated twice.

        This covers the files' own entries and those whose report names could collide: files with
        the same arrival time and the same name, ignoring case. Only the arrival months' partitions
        are read. Near a month boundary the adjacent partition is included, since a file may have
        been recorded while the inbox was running in a different time zone.
        """
        if not self._stored.version():
            return self._blank
        time_bounds = [
            modified_in_utc() + make_dt_interval(hours=lit(n))
            for n in _UTC_OFFSET_RANGE
        ]
        arrival_times = files.select(
            explode(array("modified_at", *time_bounds)).alias("modified_at")
        )
        entries = self._stored.read(self._stored.months_of(arrival_times))
        lowercase_name = lower("file_name").alias("folded_name")
        matching_entries = semi_join(
            entries.select("*", lowercase_name), files.select(lowercase_name)
        )
        return stage(_deduplicate_entries(matching_entries.select(*entries.columns)))

    def backlog(self, files: DataFrame) -> DataFrame:
        """Return the reason each listed file is still in the inbox.

        `state` is 'waiting' if this version of the file is unprocessed, 'failed' or 'ignored' with
        a `problem`, or 'unretired' if its report was published but the file could not be moved.
        """
        entries = self.concerning(files).select(*FILE_KEYS, "outcome", "problem")
        outcome = coalesce("outcome", lit("waiting"))
        state = (
            when(outcome == "published", "unretired").otherwise(outcome).alias("state")
        )
        joined = lookup_join(files, entries, FILE_KEYS)
        return joined.select("file_name", "size", "modified_at", state, "problem")


def is_final() -> Column:
    """Return whether an entry is final. Transient failures to open a file can be retried."""
    return ~null_to_false(col("problem").isin(*TRANSIENT_ERRORS))


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep one entry per file across retries, preferring a final entry."""
    flagged = entries.withColumn("is_final", is_final())
    return last_per_key(
        flagged, FILE_KEYS, ["is_final", "problem", "modified_at"]
    ).drop("is_final")
