"""Interval joins and overlap calculations that avoid a cross product within each key.

A period is a half-open interval [`start`, `end`), where `end` is later than `start`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    when,
)

from fieldcost.functions.times import DAY, HOUR, epoch_seconds, seconds_between
from fieldcost.scale.groups import GroupOperations
from fieldcost.scale.ordered import min_before, next_row, sum_before
from fieldcost.scale.pairs import tiled_join

# Time is bucketed into cells of four sizes, so that short periods do not overload one cell and a
# mistyped year does not span thousands. Maps a length threshold to the cell size used for periods
# that exceed it, both in seconds.
_CELL_SIZE_BY_LENGTH_THRESHOLD = {
    0: 60,
    300: 2 * HOUR,
    21 * DAY: 21 * DAY,
    5000 * DAY: 5000 * DAY,
}


def find_overlapping_pairs(
    periods: DataFrame, keys: Sequence[str], unique: str
) -> DataFrame:
    """Return each pair of overlapping periods with equal keys once. Null keys never match.

    The result contains the keys, `outer` and `inner` structs with each period's remaining columns,
    `overlap_end` and `overlap_seconds`. `outer` is the first period by start, then by `unique`.

    Two periods overlap if and only if one starts during the other. A start falls in exactly one
    cell of each size, so each pair is found once and only nearby periods are compared. Skewed
    cells are split across tasks. `periods` is read several times.
    """
    cell_size = lit(None)
    for threshold, size in _CELL_SIZE_BY_LENGTH_THRESHOLD.items():
        cell_size = when(seconds_between("start", "end") > threshold, size).otherwise(
            cell_size
        )
    sizes_in_use = lit(periods.agg(collect_set(cell_size)).first()[0]).cast(
        "array<int>"
    )
    covered_cells = sequence(
        _cell_index(epoch_seconds("start"), cell_size),
        _cell_index(epoch_seconds("end") - 1, cell_size),
    )
    period = struct(*[name for name in periods.columns if name not in keys])
    indexed_df = periods.select(
        *keys,
        cell_size.alias("_size"),
        explode(covered_cells).alias("_cell"),
        period.alias("outer"),
    )
    probe_df = periods.withColumn("_size", explode(sizes_in_use)).select(
        *keys,
        "_size",
        _cell_index(epoch_seconds("start"), col("_size")).alias("_cell"),
        period.alias("inner"),
    )
    outer_sort_key, inner_sort_key = (
        struct(f"{side}.start", f"{side}.{unique}") for side in ("outer", "inner")
    )
    overlap_end = least("outer.end", "inner.end")
    return (
        tiled_join(indexed_df, probe_df, [*keys, "_size", "_cell"])
        .filter(
            (col("inner.start") < col("outer.end")) & (outer_sort_key < inner_sort_key)
        )
        .select(
            *keys,
            "outer",
            "inner",
            overlap_end.alias("overlap_end"),
            seconds_between("inner.start", overlap_end).alias("overlap_seconds"),
        )
    )


def with_longest_open_interval(
    periods: DataFrame, groups: GroupOperations, unique: str, label: str
) -> DataFrame:
    """Add `open`, the `label` of the latest-ending earlier period in the group that is still open.

    It is null if all earlier periods have ended by this period's start. Used as graph edges, these
    references give the same connected components as all overlapping pairs, with at most one edge
    per period. Periods with the same start are ordered by `unique`.
    """
    end_sort_key = struct(
        (-epoch_seconds("end")).alias("minus_end"), col(label).alias("label")
    )
    scanned_df = groups.scan(periods, ["start", unique], open=min_before(end_sort_key))
    is_open = -col("open.minus_end") > epoch_seconds("start")
    return scanned_df.withColumn("open", when(is_open, col("open.label")))


def stretches(
    periods: DataFrame, groups: GroupOperations, per: Sequence[str] = ()
) -> DataFrame:
    """Split each group's periods into non-overlapping segments at every start and end.

    Periods with different `per` values are split separately. The input must contain only the group
    keys, the `per` columns, `start` and `end`. Each segment also has `depth`, the number of periods
    covering it, and `new`, the number that begin at its start. There are at most two segments per
    period.
    """
    keys = [name for name in periods.columns if name not in ("start", "end")]
    counts = count_if("opens").alias("new"), count_if(~col("opens")).alias("ended")
    endpoint_counts = explode_endpoints(periods).groupBy(*keys, "at").agg(*counts)
    depth_delta = col("new") - col("ended")
    return (
        groups.scan(
            endpoint_counts,
            [*per, "at"],
            open_before=sum_before(depth_delta),
            next=next_row("at"),
        )
        .select(
            *keys,
            col("at").alias("start"),
            col("next.at").alias("end"),
            (col("open_before") + depth_delta).alias("depth"),
            "new",
        )
        .filter(col("depth") > 0)
    )


def explode_endpoints(periods: DataFrame) -> DataFrame:
    """Explode each period into a start row (`opens` is true) and an end row, with the time in `at`."""
    is_start = explode(lit([True, False]))
    endpoint_time = when(col("opens"), col("start")).otherwise(col("end"))
    return periods.withColumn("opens", is_start).withColumn("at", endpoint_time)


def _cell_index(seconds: Column, cell_size: Column) -> Column:
    return floor(seconds / cell_size)
