"""Tables maintained incrementally from streams of export lines that may arrive out of order.

Each table finds the rows affected by a micro-batch, recomputes only those from its stored data,
and replaces them. Results are therefore independent of batch boundaries, and replaying a batch
after a restart is idempotent.
"""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    size,
    struct,
    to_date,
    when,
)

from fieldcost.analytics.parts import weekly_usage
from fieldcost.functions.text import matches_label, strip, strip_to_null
from fieldcost.functions.times import parse_time, week_start
from fieldcost.operators.cleaning import UNUSED_COLUMNS, clean_visits
from fieldcost.operators.history import drop_cancelled_visits
from fieldcost.operators.ledgers import timesheet
from fieldcost.operators.parts import clean_part_lines
from fieldcost.operators.visit_report import build_visit_report
from fieldcost.scale.joins import semi_join, lookup_join
from fieldcost.scale.staging import stage
from fieldcost.settings import DEFAULT_POLICY, PayPolicy
from fieldcost.sources.stored import (
    UpsertTable,
    MergeOnReadTable,
    VersionedTable,
    partition_by_hash,
    partition_by_month,
)
from fieldcost.stores.history import PartHistory, VisitHistory
from fieldcost.streaming.batches import for_each_batch, planned_adaptively

TIMESHEET_COLUMNS = """
    engineer business_date visits shift_start last_off_site shift_end
    on_site_hours shift_hours pay_month
""".split()
_BOARD_PARTITIONS = 32


class LiveTable(ABC):
    """Base class for a streaming result stored under `path` with its checkpoint and state."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def follow(self, *streams: DataFrame, interval: str | None = None) -> None:
        """Process all available data and stop, or run indefinitely every `interval`.

        No watermark is set, because exports that arrive weeks late must still be included.
        """
        for_each_batch(
            self.events(*streams), self.apply, f"{self._path}/checkpoint", interval
        )

    def events(self, lines: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to `apply`."""
        return lines.drop(*UNUSED_COLUMNS)

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Update the stored tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def _table(
        self, name: str, dated_by: str | None = None, append_in_place: bool = False
    ) -> VersionedTable:
        partitioning = partition_by_month(dated_by) if dated_by else None
        return VersionedTable(
            self._spark, f"{self._path}/{name}", partitioning, append_in_place
        )


class LiveVisitReports(LiveTable):
    """A visit report per export, rebuilt whenever more of that export's lines arrive.

    Lines and reports are partitioned by arrival month. A batch rarely spans many months, so both
    are written without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        roster: DataFrame,
        rate_changes: DataFrame,
        policy: PayPolicy = DEFAULT_POLICY,
    ):
        super().__init__(spark, path)
        make_table_by_arrival = partial(
            self._table, dated_by="received_at", append_in_place=True
        )
        self._lines = MergeOnReadTable(
            make_table_by_arrival("lines"), lambda lines: lines.distinct()
        )
        self._months = MergeOnReadTable(
            self._table("months"), lambda entries: entries.distinct()
        )
        self._reports = UpsertTable(make_table_by_arrival("reports"), ["row_id"])
        self._terms = (roster, rate_changes, policy)

    def apply(self, batch: DataFrame) -> None:
        loaded_lines = self._lines.merge(batch).rows
        export_months = loaded_lines.select(
            "batch_id", partition_by_month("received_at").alias("filed")
        )
        export_ids = self._months.merge(export_months.distinct()).rows.select(
            "batch_id"
        )
        lines = self._lines.read(
            _get_indexed_months(self._months.read(keys=export_ids)), export_ids
        )
        self._reports.upsert(
            build_visit_report(lines, *self._terms, carry=["received_at"])
        )

    def read(self) -> DataFrame:
        return self._reports.read().drop("received_at")


class LiveTimesheet(LiveTable):
    """Company-wide shifts. Each batch recomputes only the weeks around its visits.

    A visit can affect its engineer's previous and next visits, however far apart they are. An
    index locates them: it records every week in which each engineer has started travel to a visit,
    whether any of those visits is still active, and which history month partition holds them.
    """

    _ENTRY = ("engineer", "filed", "week")

    def __init__(
        self, spark: SparkSession, path: str, policy: PayPolicy = DEFAULT_POLICY
    ):
        super().__init__(spark, path)
        self._history = VisitHistory(spark, f"{path}/history")
        self._weeks = UpsertTable(self._table("weeks"), self._ENTRY)
        self._shifts = UpsertTable(
            self._table("shifts", "week"), ["engineer", "week", "business_date"]
        )
        self._policy = policy

    def apply(self, batch: DataFrame) -> None:
        weeks = stage(self._weeks_around(self._index(*self._history.load(batch))))
        updates = self._history.table.stored.read(_get_indexed_months(weeks))
        shifts = timesheet(semi_join(updates, weeks.select("engineer")), self._policy)
        shifts = shifts.select(
            *TIMESHEET_COLUMNS, week_start("business_date").alias("week")
        )
        # Overnight work from Sunday into Monday belongs to the previous week.
        same_or_previous_week = explode(array("week", date_sub("week", 7))).alias(
            "week"
        )
        upsert_scope = weeks.filter("may_change").select(
            "engineer", same_or_previous_week
        )
        months = _get_indexed_months(
            upsert_scope.withColumn("filed", partition_by_month("week"))
        )
        self._shifts.upsert(semi_join(shifts, upsert_scope), upsert_scope, months)

    def read(self) -> DataFrame:
        return self._shifts.read().drop("week")

    def _index(self, loaded_visits: DataFrame, months: list[str]) -> DataFrame:
        """Refresh the index for the (engineer, month) keys in a load, and return those keys."""
        partition_month = partition_by_month("time_on_site").alias("filed")
        affected_keys = stage(
            loaded_visits.select("engineer", partition_month).distinct()
        )
        visits = drop_cancelled_visits(
            self._history.table.read(months, affected_keys.select("engineer"))
        )
        entries = visits.select(
            "engineer",
            partition_month,
            week_start("job_travel").alias("week"),
            lit(True).alias("stands"),
        )
        if not self._weeks.is_new():
            prior_entries = self._weeks.read(affected_keys).withColumn(
                "stands", lit(False)
            )
            entries = entries.unionByName(prior_entries)
        self._weeks.upsert(
            entries.groupBy(*self._ENTRY).agg(F.max("stands").alias("stands"))
        )
        return affected_keys

    def _weeks_around(self, affected_keys: DataFrame) -> DataFrame:
        """Return the `may_change` weeks, plus two worked weeks on each side to complete shifts."""
        entries = self._weeks.read(affected_keys.select("engineer"))
        flagged_entries = lookup_join(
            entries,
            affected_keys.withColumn("touched", lit(True)),
            affected_keys.columns,
        )
        engineer_window = Window.partitionBy("engineer")
        active_weeks = collect_set(when(col("stands"), col("week")))
        ranked_entries = flagged_entries.withColumn(
            "place", size(active_weeks.over(engineer_window.orderBy("week")))
        )

        def is_near_affected_week(max_worked_weeks: int) -> Column:
            range_window = engineer_window.orderBy("place").rangeBetween(
                -max_worked_weeks, max_worked_weeks
            )
            return count("touched").over(range_window) > 0

        return ranked_entries.withColumns(
            {"may_change": is_near_affected_week(1), "near": is_near_affected_week(3)}
        ).filter("near")


class LiveCustomerActivity(LiveTable):
    """Distinct visit and recall counts per customer over sliding windows of `days` days."""

    _VISIT = ("day", "time_on_site", "customer_name", "job_number", "engineer")

    def __init__(self, spark: SparkSession, path: str, days: int = 7):
        super().__init__(spark, path)
        self._visits = MergeOnReadTable(
            self._table("visits", "day"), self._distinct_visits
        )
        self._daily = UpsertTable(self._table("daily", "day"), ["day", "customer_name"])
        self._days = days

    def events(self, lines: DataFrame) -> DataFrame:
        return (
            clean_visits(lines)
            .withColumns(
                {name: strip_to_null(name) for name in ("customer_name", "job_number")}
            )
            .dropna(subset=["customer_name", "time_on_site"])
            .withColumn("day", to_date("time_on_site"))
            .select(
                *self._VISIT, matches_label("job_type", "RECALL").alias("is_recall")
            )
        )

    def apply(self, batch: DataFrame) -> None:
        visits, months = self._visits.merge(self._distinct_visits(batch))
        self._daily.upsert(
            self._visits.read(months, visits.select("day", "customer_name"))
            .groupBy("day", "customer_name")
            .agg(count("*").alias("visits"), count_if("is_recall").alias("recalls"))
        )

    def read(self) -> DataFrame:
        period_starts = sequence(date_sub("day", self._days - 1), "day")
        return (
            self._daily.read()
            .withColumn("period_start", explode(period_starts))
            .groupBy("customer_name", "period_start")
            .agg(F.sum("visits").alias("visits"), F.sum("recalls").alias("recalls"))
        )

    def _distinct_visits(self, visit_events: DataFrame) -> DataFrame:
        return visit_events.groupBy(*self._VISIT).agg(
            bool_or("is_recall").alias("is_recall")
        )


class LiveJobBoard(LiveTable):
    """The latest status and engineer per job, including cancelled and future-dated lines.

    The streaming aggregation keeps one state row per job and emits the jobs each batch updates.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        versioned_table = VersionedTable(
            spark, f"{path}/board", partition_by_hash("job_number", _BOARD_PARTITIONS)
        )
        self._board = UpsertTable(versioned_table, ["job_number"])

    def events(self, lines: DataFrame) -> DataFrame:
        latest_line = F.max(
            struct(
                "received_at",
                parse_time("time_on_site").alias("time_on_site"),
                "row_id",
                *[strip_to_null(name).alias(name) for name in ("status", "engineer")],
            )
        )
        return (
            lines.withColumn("job_number", strip("job_number"))
            .filter(col("job_number") != "")
            .groupBy("job_number")
            .agg(
                *[
                    latest_line[name].alias(name)
                    for name in ("row_id", "status", "engineer")
                ],
                F.min("received_at").alias("first_seen"),
                latest_line["received_at"].alias("last_seen"),
                count("*").alias("total_lines"),
            )
        )

    def apply(self, batch: DataFrame) -> None:
        with planned_adaptively(batch):
            self._board.upsert(batch)

    def read(self) -> DataFrame:
        return self._board.read()


class LivePartUsage(LiveTable):
    """Weekly units and spend per part, excluding lines superseded by newer parts lists."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._history = PartHistory(spark, f"{path}/history")
        self._usage = self._table("usage", "week_start")

    def apply(self, batch: DataFrame) -> None:
        months = self._history.load(batch).months
        self._usage.replace(weekly_usage(self._history.read(months)), months)

    def read(self) -> DataFrame:
        return self._usage.read()


class LiveUnmatchedParts(LiveTable):
    """Part lines with no visit for the same job and engineer received within 24 hours either way.

    A line is listed immediately and retracted when a matching visit arrives. Only the first and
    last visit arrival per job, engineer and date are stored: if any visit on a date is within
    24 hours of a line, then one of those two is as well.
    """

    _PAIR = ("job_id", "engineer")
    _LINE = ("row_id", "batch_id", "received_at", *_PAIR, "part_number", "quantity")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._arrivals = MergeOnReadTable(
            self._table("arrivals", "received_at"), self._first_and_last
        )
        self._unmatched = self._table("unmatched", "received_at")

    def events(self, part_lines: DataFrame, visit_lines: DataFrame) -> DataFrame:
        """Union the part and visit streams. Visit events have a null `row_id`."""
        parts = (
            clean_part_lines(part_lines)
            .withColumn("job_id", strip("job_id"))
            .select(*self._LINE)
        )
        visits = clean_visits(visit_lines).select(
            strip_to_null("job_number").alias("job_id"), "engineer", "received_at"
        )
        return parts.unionByName(visits.dropna(), allowMissingColumns=True)

    def apply(self, batch: DataFrame) -> None:
        batch = stage(batch)
        visits = batch.filter(isnull("row_id")).select(*self._PAIR, "received_at")
        self._arrivals.merge(self._first_and_last(visits))

        affected_dates = batch.select(explode(self._days_around()).alias("received_at"))
        months = self._unmatched.months_of(affected_dates)
        pending_parts = batch.dropna(subset="row_id")
        if self._unmatched.version():
            pending_parts = pending_parts.unionByName(
                self._unmatched.read(months)
            ).distinct()
        arrivals = self._arrivals.read(months).select(
            *self._PAIR,
            col("received_at").alias("visit_at"),
            explode(self._days_around()).alias("day"),
        )
        within_24_hours = expr("abs(received_at - visit_at) <= INTERVAL 24 HOURS")
        parts_with_day = pending_parts.withColumn("day", to_date("received_at"))
        unmatched_parts = lookup_join(
            parts_with_day, arrivals, [*self._PAIR, "day"], "left_anti", within_24_hours
        )
        self._unmatched.replace(unmatched_parts.select(*self._LINE), months)

    def read(self) -> DataFrame:
        return self._unmatched.read()

    def _first_and_last(self, arrivals: DataFrame) -> DataFrame:
        time_bounds = array_distinct(array(F.min("received_at"), F.max("received_at")))
        return (
            arrivals.groupBy(*self._PAIR, to_date("received_at"))
            .agg(time_bounds.alias("ends"))
            .select(*self._PAIR, explode("ends").alias("received_at"))
        )

    @staticmethod
    def _days_around() -> Column:
        day = to_date("received_at")
        return array(date_sub(day, 1), day, date_add(day, 1))


def _get_indexed_months(index_entries: DataFrame) -> list[str]:
    """Return the distinct month partitions referenced by the index entries."""
    return index_entries.agg(collect_set("filed")).first()[0]
