"""Read many CSV files, each with its own header, splitting large files across tasks."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    collect_list,
    count_if,
    explode,
    find_in_set,
    floor,
    inline,
    isnull,
    last,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
)

from fieldcost.functions.columns import null_to_false, null_to_zero
from fieldcost.scale.joins import lookup_join
from fieldcost.scale.staging import stage
from fieldcost.session import tune_shuffle_partitions
from fieldcost.sources import file_tasks
from fieldcost.sources.files import in_tasks, located

BLOCK_BYTES = 16 << 20
# Cell values that the exports use to represent null.
NULL_VALUES = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

_BLOCK_KEY = ["file_name", "block"]
_BYTES_PER_TASK = 128 << 20
# Blocks can shrink down to this size when there would otherwise be too few to use all cores.
_SMALL_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class CsvScan:
    """Parsed CSV records, with per-file metadata in `files` as returned by `describe_csv_files`."""

    files: DataFrame
    _records: DataFrame

    def records(self, files: DataFrame, *columns: str) -> DataFrame:
        """Return the `record_no` and raw `cells` of each data record in the given readable files.

        `files` contains rows of `self.files`, optionally with extra columns. Those named in
        `columns` are copied to each record.
        """
        blocks = files.select("file_name", *columns, inline("blocks"))
        return (
            lookup_join(self._records, blocks, _BLOCK_KEY, "inner")
            .withColumn("record_no", col("records_before") + col("number"))
            .filter(col("record_no") > 0)
            .select("file_name", *columns, "record_no", "cells")
        )

    def cells(self) -> DataFrame:
        """Return one row per data record and header column of the readable files."""
        records = self.records(self.files.filter(isnull("problem")), "header")
        header_cell_pairs = posexplode(arrays_zip("header", "cells")).alias(
            "index", "pair"
        )
        return records.select("file_name", "record_no", header_cell_pairs).select(
            "file_name",
            "record_no",
            (col("index") + 1).alias("column_no"),
            col("pair.header").alias("header_name"),
            cell_value(col("pair.cells")).alias("cell"),
        )


def scan_csv_files(
    listing: DataFrame, folder: str, block_bytes: int = BLOCK_BYTES
) -> CsvScan:
    """Parse the *.csv files in a listing with `file_name` and `size` columns."""
    records = stage(_parse_blocks(listing, folder, block_bytes))
    return CsvScan(
        stage(_summarize_files(listing, records)),
        records.select(*_BLOCK_KEY, "number", "cells"),
    )


def describe_csv_files(listing: DataFrame, folder: str) -> DataFrame:
    """Add each file's `header` and data `records` count, or a `problem` if it is unreadable."""
    return _summarize_files(
        listing, _parse_blocks(listing, folder, BLOCK_BYTES, summary_only=True)
    )


def is_csv(column_name: str = "file_name") -> Column:
    """Check whether the file name in the given column ends in '.csv', ignoring case."""
    return col(column_name).rlike(r"(?i)\.csv\z")


def cell_value(cell: Column) -> Column:
    """Return the cell's text, or null if it is one of `NULL_VALUES`."""
    return when(find_in_set(cell, lit(",".join(NULL_VALUES))) == 0, cell)


def _parse_blocks(
    listing: DataFrame, folder: str, block_bytes: int, summary_only: bool = False
) -> DataFrame:
    files = listing.filter(is_csv() & (col("size") > 0))
    folder = located(listing, folder)
    total_bytes, max_file_bytes = files.agg(
        null_to_zero(F.sum("size")), null_to_zero(F.max("size"))
    ).first()
    tune_shuffle_partitions(listing.sparkSession, total_bytes)
    num_tasks = max(
        listing.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_TASK,
    )
    block_bytes = min(block_bytes, max(total_bytes // num_tasks, _SMALL_BLOCK_BYTES))

    def repartition_blocks(df: DataFrame) -> DataFrame:
        # Partition explicitly, or Spark would size the tasks by the tiny block metadata rows.
        partition_id = pmod(F.hash("file_name") + col("block"), lit(num_tasks))
        return df.repartitionById(num_tasks, partition_id.cast("int"))

    block_indices = sequence(lit(0), floor((col("size") - 1) / block_bytes))
    start = col("block") * block_bytes
    blocks = files.select(
        "file_name", "size", explode(block_indices).alias("block")
    ).withColumns({"start": start, "end": least(start + block_bytes, "size")})
    if max_file_bytes > block_bytes:
        non_final_blocks = repartition_blocks(blocks.filter(col("end") < col("size")))
        blocks = blocks.join(
            _resolve_quote_states(non_final_blocks, folder), _BLOCK_KEY, "left"
        )
    read_fn = partial(
        file_tasks.read_records, location=folder, summary_only=summary_only
    )
    return in_tasks(repartition_blocks(blocks), read_fn, file_tasks.RECORD_SCHEMA)


def _resolve_quote_states(blocks: DataFrame, folder: str) -> DataFrame:
    """Compute `in_quotes` for each block's successor: whether it starts inside a quoted cell.

    This depends on all preceding text, so each block is first scanned from both starting states
    to find whether it preserves the state, flips it, or resets it to a fixed value. The resolved
    state is the value at the last reset, flipped once for each flipping block since.
    """
    scan_fn = partial(file_tasks.find_quote_states, location=folder)
    opens = col("opens")
    stays_open = col("stays_open")
    flipped = col("flipped")
    running_window = Window.partitionBy("file_name").orderBy("block")
    base_state = last(
        when(opens == stays_open, opens != flipped), ignorenulls=True
    ).over(running_window)
    return (
        in_tasks(blocks, scan_fn, file_tasks.QUOTE_STATE_SCHEMA)
        .withColumn(
            "flipped", count_if(opens & ~stays_open).over(running_window) % 2 == 1
        )
        .select(
            "file_name",
            (col("block") + 1).alias("block"),
            (null_to_false(base_state) != flipped).alias("in_quotes"),
        )
    )


def _summarize_files(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate the first row of each block into a per-file summary."""
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = (
        records.filter(col("number") == 0)
        .withColumn(
            "records_before", null_to_zero(F.sum("records").over(preceding_window))
        )
        .groupBy("file_name")
        .agg(
            min_by("cells", "block").alias("header"),
            (F.sum("records") - 1).alias("records"),
            F.max("widest").alias("widest"),
            F.min("problem").alias("problem"),
            collect_list(struct("block", "records_before")).alias("blocks"),
        )
    )
    problem = (
        when(~is_csv(), "not a CSV file")
        .when(col("problem").isNotNull(), col("problem"))
        .when(isnull("header"), "no header")
        .when(
            col("widest") > array_size("header"), "a record is longer than the header"
        )
    )
    return (
        listing.join(summaries, "file_name", "left")
        .withColumn("problem", problem)
        .withColumns(
            {name: when(isnull("problem"), col(name)) for name in ("header", "records")}
        )
        .drop("widest")
    )
