"""Estimate task counts and detect skewed (hot) groups that are too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit, pmod, xxhash64

from fieldcost.functions.columns import ColumnOrName

# Session config keys. Groups with fewer than HOT_GROUP_ROWS_CONF rows are never split. Inputs of
# at most SMALL_INPUT_BYTES_CONF bytes on disk skip skew detection. ROWS_PER_TASK_CONF is the
# approximate maximum number of rows per sort task.
HOT_GROUP_ROWS_CONF = "spark.fieldcost.hotGroupRows"
SMALL_INPUT_BYTES_CONF = "spark.fieldcost.smallInputBytes"
ROWS_PER_TASK_CONF = "spark.fieldcost.rowsPerTask"
_DEFAULTS = {
    HOT_GROUP_ROWS_CONF: 50_000,
    SMALL_INPUT_BYTES_CONF: 8 << 20,
    ROWS_PER_TASK_CONF: 100_000,
}

_SAMPLES_PER_HOT_GROUP = 50
# An autoscaling cluster may have very few cores when a job is planned.
_MIN_CORES = 8
_MAX_TASKS = 8192
# Target task size, as a multiple of HOT_GROUP_ROWS_CONF.
_FULL_TASK_FACTOR = 20
# Groups above this multiple of HOT_GROUP_ROWS_CONF are split regardless of table size or task count.
_ALWAYS_HOT_FACTOR = 100
# Splitting is expensive, so a group may stay unsplit up to about this multiple of ROWS_PER_TASK_CONF.
_OVERFULL_TASK_FACTOR = 5
_MAX_HOT_GROUPS = 100_000


@dataclass(frozen=True)
class HotGroups:
    """The key `hashes` of the hot groups, their estimated total `rows`, and the `tasks` to use.

    Each hot group has more rows than `fair_share`, the per-task row budget for the whole table.
    """

    hashes: tuple[int, ...]
    rows: int
    tasks: int
    fair_share: int

    @property
    def rows_per_task(self) -> int:
        """The number of hot rows per task when they are distributed evenly."""
        return self.rows // self.tasks + 1


@dataclass(frozen=True)
class GroupSizes:
    """The `hot` groups, if any, and `ordinary_rows`, the estimated row count of all other groups."""

    hot: HotGroups | None
    ordinary_rows: int


def find_hot_groups(
    df: DataFrame, by: Sequence[str], unique: ColumnOrName
) -> HotGroups | None:
    """Return the groups that exceed the per-task row budget, or None if there are none."""
    return estimate_group_sizes(df, by, unique).hot


def estimate_group_sizes(
    df: DataFrame, by: Sequence[str], unique: ColumnOrName
) -> GroupSizes:
    """Find the groups that exceed the per-task row budget, and estimate the remaining row count.

    Small inputs are reported as 0 rows. By default, the budget is at most 500,000 rows, or five
    million for the largest tables. Sizes are estimated by hash sampling on `unique`, a column that
    is unique within each group. The estimate affects only partitioning, never results.
    """
    if is_small_input(df):
        return GroupSizes(None, 0)
    spark = df.sparkSession
    cores = max(spark.sparkContext.defaultParallelism, _MIN_CORES)
    max_tasks = min(
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores), _MAX_TASKS
    )
    min_hot_rows = _get_int_conf(df, HOT_GROUP_ROWS_CONF)
    stride = max(1, min_hot_rows // _SAMPLES_PER_HOT_GROUP)

    # Exclude the group keys so that the sample filter can run before they are trimmed or parsed.
    # Include the file name (`batch_id`), since record numbers restart at 1 in each CSV file.
    id_columns = [unique, "batch_id"] if "batch_id" in by else [unique]
    sample_df = df.filter(hash_sample_filter(stride, *id_columns)).select(
        group_hash(by).alias("hash")
    )
    sample_counts = dict(
        sample_df.rollup("hash").count().orderBy(desc("count")).take(_MAX_HOT_GROUPS)
    )
    total_rows = stride * sample_counts.pop(None, 0)
    # Spark coalesces small partitions, so a mid-sized table gets fewer tasks than configured.
    num_tasks = min(
        max_tasks, max(cores, total_rows // (_FULL_TASK_FACTOR * min_hot_rows))
    )
    min_tasks = -(
        -total_rows // (_OVERFULL_TASK_FACTOR * _get_int_conf(df, ROWS_PER_TASK_CONF))
    )
    num_tasks = max(num_tasks, min(min_tasks, _MAX_TASKS))
    row_budget = min(
        max(total_rows // num_tasks, min_hot_rows), _ALWAYS_HOT_FACTOR * min_hot_rows
    )
    hot_counts = {
        key: count
        for key, count in sample_counts.items()
        if stride * count > row_budget
    }
    if not hot_counts:
        return GroupSizes(None, total_rows)
    hot_rows = stride * sum(hot_counts.values())
    hot_tasks = min(num_tasks, 2 * hot_rows // min_hot_rows)
    return GroupSizes(
        HotGroups(tuple(hot_counts), hot_rows, hot_tasks, row_budget),
        total_rows - hot_rows,
    )


def estimate_sort_tasks(df: DataFrame, row_count: int) -> int | None:
    """Return the number of tasks needed to sort `row_count` rows, or None if Spark's default suffices.

    Spark caps a sort's tasks at the number of shuffle partitions, and coalesces those by compressed
    size, down to one per core. Rows take many times that size when decompressed for sorting.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    required_tasks = -(-row_count // _get_int_conf(df, ROWS_PER_TASK_CONF))
    guaranteed_tasks = min(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(required_tasks, cores) if required_tasks > guaranteed_tasks else None


def group_hash(by: Sequence[str]) -> Column:
    """Return the key hash that identifies a group in `HotGroups`."""
    return xxhash64(*by)


def hash_sample_filter(stride: int, *id_columns: ColumnOrName) -> Column:
    """Return a deterministic predicate that selects about one in every `stride` rows.

    Unlike `DataFrame.sample`, this filter is pushed down below expensive projections.
    """
    return pmod(xxhash64(lit(stride), *id_columns), lit(stride)) == 0


def is_small_input(df: DataFrame) -> bool:
    """Return whether the source tables of `df` are small enough in total to fit easily in one task."""
    return source_bytes(df) <= _get_int_conf(df, SMALL_INPUT_BYTES_CONF)


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the source tables of `df`. Unknown sizes count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        sources.apply(i).computeStats().sizeInBytes() for i in range(sources.size())
    )
    return sum(int(str(size)) for size in sizes)


def _get_int_conf(df: DataFrame, key: str) -> int:
    return int(df.sparkSession.conf.get(key, str(_DEFAULTS[key])))
