"""Merge overlapping, late-arriving and corrected exports into a single current history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    equal_null,
    max_by,
    struct,
    upper,
    when,
)

from fieldcost.functions.text import empty_to_null, strip_to_null
from fieldcost.functions.times import HOUR, seconds_between
from fieldcost.operators.cleaning import (
    VISIT_AMOUNT_COLUMNS,
    VISIT_TEXT_COLUMNS,
    VISIT_TIME_COLUMNS,
    is_cancelled,
    is_future,
    parse_visits,
)
from fieldcost.operators.parts import (
    PART_LINE_COLUMNS,
    PART_TEXT_COLUMNS,
    clean_part_lines,
)
from fieldcost.scale.groups import GroupOperations, with_group_totals, within_groups
from fieldcost.scale.joins import first_per_key, last_per_key
from fieldcost.scale.ordered import next_row, row_position, previous_row

# Visits and parts lists have no source ID, so they use natural keys. Both keys are null-safe.
VISIT_KEY = ("time_on_site", "job_number", "engineer")
PARTS_LIST_KEY = ("visit_start", "job_id", "engineer")

WORK_TYPE_COLUMNS = ("job_type", "job_category")

TRACKED_COLUMNS = (
    "status",
    "job_travel",
    "time_off_site",
    "home_time",
    "material_cost",
    "material_sell",
    "total_sell",
)
# Longer visits are assumed to be missed clock-outs.
MAX_PLAUSIBLE_SECONDS = 16 * HOUR

_ARRIVAL_ORDER = ("received_at", "row_id")


def normalize_visits(lines: DataFrame) -> DataFrame:
    """Parse all raw lines, trim text, convert blanks to null and uppercase the work type columns."""
    text_columns = {
        name: strip_to_null(name) for name in VISIT_TEXT_COLUMNS if name != "engineer"
    }
    text_columns.update({name: upper(text_columns[name]) for name in WORK_TYPE_COLUMNS})
    return parse_visits(lines).withColumns(text_columns)


def build_visit_updates(lines: DataFrame) -> DataFrame:
    """Normalize raw lines into visit updates, keeping cancellations and dropping future bookings."""
    updates = normalize_visits(lines).filter(~is_future())
    return updates.select(
        "row_id",
        "received_at",
        *VISIT_TEXT_COLUMNS,
        *VISIT_TIME_COLUMNS,
        *VISIT_AMOUNT_COLUMNS,
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each visit.

    Cancellations are kept as tombstones, so a later merge of an older line cannot undo them.
    """
    return last_per_key(updates, VISIT_KEY, _ARRIVAL_ORDER)


def drop_cancelled_visits(latest: DataFrame) -> DataFrame:
    """Drop visits whose latest update is a cancellation."""
    return latest.filter(~is_cancelled())


def build_visit_history(lines: DataFrame, *columns: str) -> DataFrame:
    """Build the current state of each visit from all raw lines in a single pass.

    Pass the `columns` needed besides the visit key and `row_id` to prune the rest from the scan.
    """
    updates = build_visit_updates(lines)
    return drop_cancelled_visits(
        latest_updates(select_update_columns(updates, columns) if columns else updates)
    )


def select_update_columns(updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns plus those required to merge the updates."""
    return updates.select(
        *dict.fromkeys([*_ARRIVAL_ORDER, *VISIT_KEY, "status", *columns])
    )


def timed_visits(history: DataFrame) -> DataFrame:
    """Keep visits with a positive duration and add `on_site_seconds`."""
    return history.filter(col("time_off_site") > col("time_on_site")).withColumn(
        "on_site_seconds", seconds_between("time_on_site", "time_off_site")
    )


def filter_plausible_visits(history: DataFrame) -> DataFrame:
    """Keep visits with a positive duration of at most `MAX_PLAUSIBLE_SECONDS`."""
    return timed_visits(history).filter(col("on_site_seconds") <= MAX_PLAUSIBLE_SECONDS)


def get_first_visits(history: DataFrame, key: str = "job_number") -> DataFrame:
    """Return the earliest visit per `key` (by default, per job), ignoring null keys and arrival times."""
    return first_per_key(
        history.dropna(subset=[key, "time_on_site"]), [key], ["time_on_site", "row_id"]
    )


def build_visit_versions(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each visit, with validity ranges based on `received_at`.

    The first line and every line that changes a tracked column each start a new version.
    """
    updates = build_visit_updates(lines).select(
        *_ARRIVAL_ORDER, *VISIT_KEY, *TRACKED_COLUMNS
    )
    return within_groups(updates, VISIT_KEY, _assign_version_numbers).select(
        "row_id",
        "job_number",
        "engineer",
        "time_on_site",
        col("version_no").cast("int"),
        col("received_at").alias("valid_from"),
        col("then.received_at").alias("valid_to"),
        "changed",
        *TRACKED_COLUMNS,
    )


def _assign_version_numbers(updates: DataFrame, visits: GroupOperations) -> DataFrame:
    with_previous = visits.scan(
        updates, _ARRIVAL_ORDER, was=previous_row(*TRACKED_COLUMNS)
    )
    is_first = col("was").isNull()
    changed_columns = [
        when(~equal_null(name, f"was.{name}"), name) for name in TRACKED_COLUMNS
    ]
    changes = (
        with_previous.withColumn(
            "changed", when(is_first, "").otherwise(concat_ws(",", *changed_columns))
        )
        .filter(is_first | (col("changed") != ""))
        .drop("was")
    )
    return visits.scan(
        changes, _ARRIVAL_ORDER, version_no=row_position(), then=next_row("received_at")
    )


def build_part_updates(lines: DataFrame) -> DataFrame:
    """Clean raw part lines, trim `job_id` and convert empty strings to null."""
    text_columns = {
        "job_id": strip_to_null("job_id"),
        **{name: empty_to_null(name) for name in PART_TEXT_COLUMNS},
    }
    return (
        clean_part_lines(lines)
        .withColumns(text_columns)
        .select(*PART_LINE_COLUMNS, "received_at")
    )


def mark_current_lists(updates: DataFrame) -> DataFrame:
    """Add `is_current`: whether the line comes from the latest batch containing its parts list."""
    latest_batch_id = max_by("batch_id", struct(*_ARRIVAL_ORDER))
    return (
        with_group_totals(updates, PARTS_LIST_KEY, newest_file=latest_batch_id)
        .withColumn("is_current", col("batch_id") == col("newest_file"))
        .drop("newest_file")
    )


def build_part_history(lines: DataFrame) -> DataFrame:
    """Build the current part lines from all raw lines. A newer list fully replaces an older one."""
    return (
        mark_current_lists(build_part_updates(lines))
        .filter("is_current")
        .select(*PART_LINE_COLUMNS)
    )
