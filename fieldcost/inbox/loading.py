"""Load CSV exports into the raw tables that feed histories, ledgers and analyses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from fieldcost.functions.columns import null_to_zero
from fieldcost.inbox.reports import (
    to_raw_lines,
    resolve_parts_layouts,
    resolve_visit_layouts,
)
from fieldcost.scale.groups import with_running_values
from fieldcost.scale.joins import anti_join, lookup_join
from fieldcost.scale.ordered import sum_before
from fieldcost.scale.staging import stage
from fieldcost.sources.csv_exports import CsvScan
from fieldcost.sources.folders import HadoopFolder
from fieldcost.sources.schemas import PART_HEADERS, VISIT_HEADERS
from fieldcost.sources.stored import (
    MergeOnReadTable,
    VersionedTable,
    partition_by_month,
)
from fieldcost.sources.tables import table_path

# A file redelivered with a different size or modification time is treated as a new export.
_FILE_KEYS = ("file_name", "modified_at", "size")


class ExportLoader:
    """Appends exports to the folders `visit_rows.parquet` and `part_lines.parquet` in `data_dir`.

    Each export is first given a range of `row_id`s in a register, and then those of its lines are
    added that the table does not hold yet. So a load can be repeated, or stopped at any point,
    without doubling or losing a line. Only one load may run at a time. It reads just its own months
    of the register, and looks into the tables only if it has been begun before.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        registry = VersionedTable(
            spark, f"{data_dir}/loaded_exports", partition_by_month("modified_at")
        )
        self._register = MergeOnReadTable(registry, lambda entries: entries.distinct())

    def load(self, scan: CsvScan, routed: DataFrame) -> DataFrame:
        """Load the accepted files and return them with their `batch_id` and `row_id` range.

        Visit exports missing the shift columns are skipped, because their empty values would
        overwrite known values in the history.
        """
        accepted = routed.filter((col("verdict") == "accepted") & (col("records") > 0))
        months = self._register.stored.months_of(accepted)
        prev_max_id = self._reserve_row_ids(
            accepted.select(*_FILE_KEYS, "kind", "records"), months
        )
        entries = self._register.read(months, accepted.select(*_FILE_KEYS))
        files = stage(lookup_join(accepted, entries, _FILE_KEYS))
        self._append_lines(
            scan, resolve_visit_layouts(files), VISIT_HEADERS, "visit_rows", prev_max_id
        )
        self._append_lines(
            scan, resolve_parts_layouts(files), PART_HEADERS, "part_lines", prev_max_id
        )
        return files.select(
            "file_name", "kind", "batch_id", "first_row_id", "last_row_id"
        )

    def _reserve_row_ids(self, files: DataFrame, months: list[str]) -> int:
        """Register new files and return the highest row ID reserved before this call."""
        prev_max_id = self._last_row_id()
        if prev_max_id:
            files = anti_join(
                files, self._register.stored.read(months).select(*_FILE_KEYS)
            )
        with_offsets = with_running_values(
            files,
            ["kind"],
            ["modified_at", "file_name"],
            before=sum_before("records", prev_max_id),
        )
        first_row_id = col("before") + 1
        entries = with_offsets.select(
            *_FILE_KEYS,
            # File names can be reused, but each export must still be costed as a separate batch.
            concat_ws("@", "file_name", first_row_id).alias("batch_id"),
            first_row_id.alias("first_row_id"),
            (col("before") + col("records")).alias("last_row_id"),
        )
        self._register.merge(
            entries, {"last_row_id": max(_get_max_row_id(entries), prev_max_id)}
        )
        return prev_max_id

    def _last_row_id(self) -> int:
        registry = self._register.stored
        recorded_id = registry.note().get("last_row_id") if registry.version() else 0
        return _get_max_row_id(registry.read()) if recorded_id is None else recorded_id

    def _append_lines(
        self,
        scan: CsvScan,
        layouts: DataFrame,
        headers: Mapping[str, str],
        table: str,
        prev_max_id: int,
    ) -> None:
        records = scan.records(
            layouts, "modified_at", "places", "batch_id", "first_row_id"
        )
        row_id = col("first_row_id") + col("record_no") - 1
        id_overrides = {"record_no": row_id, "file_name": col("batch_id")}
        lines = to_raw_lines(records.withColumns(id_overrides), headers)
        path = table_path(self._data_dir, table)
        if HadoopFolder(self._spark, path).exists():
            min_row_id = layouts.agg(F.min("first_row_id")).first()[0]
            if min_row_id is None:
                return
            if min_row_id <= prev_max_id:
                # IDs increase across loads, so Parquet min/max statistics prune all older rows.
                existing_ids = self._spark.read.schema("row_id bigint").parquet(path)
                lines = lines.join(
                    existing_ids.filter(col("row_id") >= min_row_id),
                    "row_id",
                    "left_anti",
                )
        lines.write.mode("append").parquet(path)


def _get_max_row_id(entries: DataFrame) -> int:
    return entries.agg(null_to_zero(F.max("last_row_id"))).first()[0]
