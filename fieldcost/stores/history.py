"""Stored visit and part histories. Loads are idempotent and may arrive in any order."""

from pyspark.sql import DataFrame, SparkSession

from fieldcost.functions.times import week_start
from fieldcost.operators.history import (
    latest_updates,
    mark_current_lists,
    build_part_updates,
    drop_cancelled_visits,
    build_visit_updates,
)
from fieldcost.operators.parts import PART_LINE_COLUMNS
from fieldcost.sources.stored import (
    StagedBatch,
    MergeOnReadTable,
    VersionedTable,
    partition_by_month,
)


class VisitHistory:
    """The latest line per visit. Cancellations are kept as tombstones to override older lines."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeOnReadTable(
            VersionedTable(spark, path, partition_by_month("time_on_site")),
            latest_updates,
        )

    def load(self, lines: DataFrame) -> StagedBatch:
        """Merge raw visit lines into the history."""
        return self.table.merge(latest_updates(build_visit_updates(lines)))

    def read(self) -> DataFrame:
        """Return the current visits, excluding cancelled ones."""
        return drop_cancelled_visits(self.table.read())

    def updates(self) -> DataFrame:
        """Return the unmerged stored rows. The timesheet and ledgers merge them on their own."""
        return self.table.stored.read()


class PartHistory:
    """All received part lines, flagged as current or superseded by a newer parts list.

    Superseded lines are retained because a file can span several loads: a later load may make
    that file the latest again, which also makes its earlier lines current.
    """

    def __init__(self, spark: SparkSession, path: str):
        # Partition by the month of the week's start date so that no week spans two partitions.
        versioned_table = VersionedTable(
            spark, path, partition_by_month(week_start("visit_start"))
        )
        self.table = MergeOnReadTable(
            versioned_table,
            lambda lines: mark_current_lists(lines.drop("is_current").distinct()),
        )

    def load(self, lines: DataFrame) -> StagedBatch:
        """Merge raw part lines into the history."""
        return self.table.merge(mark_current_lists(build_part_updates(lines)))

    def read(self, months: list[str] | None = None) -> DataFrame:
        """Return the current part lines, optionally only for weeks that start in `months`."""
        return self.table.read(months).filter("is_current").select(*PART_LINE_COLUMNS)
