"""Ingest CSV exports from a drop folder and publish their reports."""

import time
from dataclasses import dataclass
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, isnull, when

from fieldcost.inbox.journal import FILE_KEYS, Journal, is_final
from fieldcost.inbox.loading import ExportLoader
from fieldcost.inbox.publishing import build_report_lines
from fieldcost.inbox.routing import (
    get_failed_files,
    count_reportable_records,
    route_files,
    with_unique_report_names,
)
from fieldcost.notices import log_row_warnings
from fieldcost.scale.joins import semi_join, lookup_join
from fieldcost.scale.staging import stage
from fieldcost.settings import DEFAULT_POLICY, PayPolicy
from fieldcost.sources.csv_exports import scan_csv_files
from fieldcost.sources.csv_reports import PART_LINES, publish
from fieldcost.sources.files import (
    archive_files,
    file_entries,
    unchanged_files,
    with_modified_at,
)
from fieldcost.sources.folders import HadoopFolder
from fieldcost.streaming.batches import for_each_batch
from fieldcost.streaming.drop_folder import DropFolderQueue


@dataclass(frozen=True)
class InboxIngest:
    """Publishes a report for each export in `inbox` to `destination` and `mirror`.

    Each batch of files is published, then recorded in a journal under `state_dir`, and only then
    moved to `archive` (default `<inbox>-retired`). Report names and contents depend only on the
    file, so every step is idempotent across restarts. Failed and ignored files stay in the inbox,
    and a file that could not be opened is retried whenever it is queued again. A batch looks up
    only its own months and names in the journal, so its cost does not grow with the inbox's
    history.

    A file's modification time in `time_zone` is used as "today" for its report. If copying has
    lost those times, `arrivals` overrides `modified_at` for each `file_name`.

    If exports are uploaded in place, set `settle_seconds` above the longest pause in an upload.
    A file is read only after its size and modification time have been stable for that long. The
    wait uses Spark's own clock, so uploader clock skew does not matter. All files found in one
    poll share a single wait.

    If `load_into` is set, the exports' lines are also appended to the raw tables in that folder.
    """

    spark: SparkSession
    inbox: str
    destination: str
    mirror: str
    state_dir: str
    roster: DataFrame
    rate_changes: DataFrame
    policy: PayPolicy = DEFAULT_POLICY
    archive: str | None = None
    time_zone: str = "UTC"
    arrivals: DataFrame | None = None
    files_per_batch: int = 100_000
    part_lines: int = PART_LINES
    load_into: str | None = None
    settle_seconds: float = 0

    def __post_init__(self) -> None:
        if self.settle_seconds < 0:
            raise ValueError("the time for files to settle cannot be negative")
        inbox_path, *output_paths = (
            HadoopFolder(self.spark, path).path
            for path in (self.inbox, self.destination, self.mirror)
        )
        if inbox_path in output_paths:
            raise ValueError(
                "reports published to the inbox would be taken for new exports"
            )

    def drain(self) -> DataFrame:
        """Process files until none are pending, then return the journal."""
        self._work_off(self._queue())
        return self.journal()

    def watch(self, poll_interval_seconds: float = 60) -> NoReturn:
        """Poll the inbox indefinitely, sleeping whenever there are no new files."""
        queue = self._queue()
        while True:
            self._work_off(queue)
            time.sleep(poll_interval_seconds)

    def journal(self) -> DataFrame:
        """Return the outcome, report, row counts and any error for every file seen so far."""
        return Journal(self.spark, self.state_dir).read()

    def backlog(self) -> DataFrame:
        """Return the files still in the inbox and why each remains. See `Journal.backlog`."""
        current_files = self._with_arrival_time(file_entries(self.spark, self.inbox))
        return Journal(self.spark, self.state_dir).backlog(current_files)

    def _queue(self) -> DropFolderQueue:
        queue_dir = f"{self.state_dir}/queue"
        return DropFolderQueue(self.spark, self.inbox, queue_dir, self.files_per_batch)

    def _work_off(self, queue: DropFolderQueue) -> None:
        while queue.note_new_files():
            if self.settle_seconds:
                time.sleep(self.settle_seconds)
            for_each_batch(queue.stream(), self._process, queue.checkpoint())

    def _process(self, queued_files: DataFrame) -> None:
        """Publish queued files with no final journal outcome, then archive the published files.

        A file that changes between being queued and being fully read is skipped, because its new
        version will be queued again.
        """
        journal = Journal(self.spark, self.state_dir)
        listing = stage(
            self._with_arrival_time(unchanged_files(queued_files, self.inbox))
        )
        prior_entries = journal.concerning(listing)
        file_outcomes = lookup_join(
            listing,
            prior_entries.filter(is_final()).select(*FILE_KEYS, "outcome"),
            FILE_KEYS,
        )
        is_new = isnull("outcome")
        is_published = col("outcome") == "published"
        new_count, unarchived_count = file_outcomes.agg(
            count_if(is_new), count_if(is_published)
        ).first()
        if new_count:
            entries = journal.record(
                self._publish(
                    file_outcomes.filter(is_new).drop("outcome"), prior_entries
                )
            )
            file_outcomes = file_outcomes.unionByName(
                entries.select(*file_outcomes.columns)
            )
        if new_count or unarchived_count:
            archive_dir = (
                self.archive or f"{HadoopFolder(self.spark, self.inbox).path}-retired"
            )
            archive_failures = archive_files(
                file_outcomes.filter(is_published), self.inbox, archive_dir
            )
            log_row_warnings(archive_failures, "published but could not be retired")

    def _publish(self, pending_files: DataFrame, prior_entries: DataFrame) -> DataFrame:
        """Write reports under names not in `prior_entries`, and return the new journal entries."""
        scan = scan_csv_files(pending_files, self.inbox)
        stable_files = stage(
            unchanged_files(pending_files.select(*FILE_KEYS), self.inbox).select(
                "file_name"
            )
        )
        routed_files = stage(
            with_unique_report_names(
                route_files(semi_join(scan.files, stable_files)), prior_entries
            )
        )
        log_row_warnings(get_failed_files(routed_files), "left in the inbox")
        if self.load_into:
            ExportLoader(self.spark, self.load_into).load(scan, routed_files)

        is_published = col("report_name").isNotNull()
        outcome = when(is_published, "published").when(
            col("verdict") == "ignored", "ignored"
        )
        entries = routed_files.withColumns(
            {
                "outcome": outcome.otherwise("failed"),
                "rows_in": when(is_published, col("records")),
            }
        )
        if not routed_files.filter(is_published).isEmpty():
            reports, lines = build_report_lines(
                scan, routed_files, self.roster, self.rate_changes, self.policy
            )
            output_dirs = [self.destination, self.mirror]
            row_count = count_reportable_records(routed_files)
            published_counts = publish(
                reports, lines, output_dirs, self.part_lines, row_count
            ).select(
                "report_name",
                col("records")[0].alias("rows_out"),
                col("records")[1].alias("mirror_rows"),
            )
            entries = lookup_join(entries, published_counts, ["report_name"])
        return entries

    def _with_arrival_time(self, listing: DataFrame) -> DataFrame:
        timestamped_files = with_modified_at(listing, self.time_zone)
        if self.arrivals is None:
            return timestamped_files
        recorded_arrivals = self.arrivals.select(
            "file_name", col("modified_at").alias("recorded_at")
        )
        return timestamped_files.join(recorded_arrivals, "file_name", "left").select(
            *FILE_KEYS, coalesce("recorded_at", "modified_at").alias("modified_at")
        )
