"""Find the candidate with the largest overlap for each period, without a pairwise join.

When thousands of periods and candidates share a key and overlap in time, a join is quadratic.
This algorithm takes O(n log n) for n rows with the same key, regardless of how they overlap:

1. A sweep line counts the candidates started and ended so far. A period's overlap count is the
   number that start before its end, minus the number that have ended by its start.
2. Rows are sorted by start and split into blocks of size 1, 2, 4 and so on, with adjacent blocks
   paired as siblings. Any period and candidate fall into sibling blocks at exactly one level.
3. A block's candidates all start before its sibling's periods, or all after. Running minimums
   ordered by end then find the best candidate ending before each period, and the best ending after.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    sequence,
    struct,
    when,
)

from fieldcost.functions.times import epoch_seconds
from fieldcost.scale.groups import GroupOperations, within_groups
from fieldcost.scale.intervals import explode_endpoints
from fieldcost.scale.ordered import min_before, sum_before
from fieldcost.scale.staging import stage, stage_if_large


def find_best_overlaps(
    periods: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row for each period that overlaps at least one candidate with the same keys.

    Both inputs must have the key columns, a unique `id`, and `start` and `end` in whole seconds.
    Rows with a null in these columns, or with `end <= start`, never match. The result contains
    the period's `id`, the number of overlapping `candidates`, and the `best_id` and
    `overlap_seconds` of the candidate with the largest overlap. Ties are broken by lowest id.
    """
    intervals = _to_epoch_intervals(periods, keys, False).unionByName(
        _to_epoch_intervals(candidates, keys, True)
    )
    endpoints = stage(
        within_groups(
            explode_endpoints(stage_if_large(intervals)),
            keys,
            _sweep_endpoints,
            unique="id",
        )
    )
    counts = endpoints.filter(~col("is_candidate")).select("id", "candidates")
    block_matches = within_groups(
        _in_blocks(endpoints), ["key_no", "level", "block"], _find_best_in_block, "id"
    )
    best_match = F.min("offer")
    return (
        block_matches.unionByName(counts, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            best_match["id"].alias("best_id"),
            (-best_match["rank"]).alias("overlap_seconds"),
            F.sum("candidates").alias("candidates"),
        )
        .filter(col("candidates") > 0)
    )


def _to_epoch_intervals(
    rows: DataFrame, keys: Sequence[str], is_candidate: bool
) -> DataFrame:
    epoch_columns = [epoch_seconds(name).alias(name) for name in ("start", "end")]
    valid_df = rows.dropna(subset=list(keys)).filter(col("end") > col("start"))
    return valid_df.select(
        *keys, "id", *epoch_columns, lit(is_candidate).alias("is_candidate")
    )


def _sweep_endpoints(edges: DataFrame, groups: GroupOperations) -> DataFrame:
    """Add a zero-based `place` to each start, and a partial overlap count to each period endpoint.

    Keys with no periods or no candidates are dropped. The rest get a surrogate key, `key_no`.
    """
    is_candidate = col("is_candidate")
    is_start = col("opens")
    with_totals = groups.totals(
        edges,
        [],
        key_no=F.min(when(is_candidate, col("id"))),
        has_periods=bool_or(~is_candidate),
        places=count_if(is_start),
    )
    # Ends sort before starts at the same timestamp, so adjacent intervals do not overlap.
    with_counts = groups.scan(
        with_totals.filter(col("has_periods") & isnotnull("key_no")),
        ["at", "opens", "is_candidate", "id"],
        place=sum_before(is_start.cast("int")),
        begun=sum_before((is_candidate & is_start).cast("int")),
        ended=sum_before((is_candidate & ~is_start).cast("int")),
    )
    partial_count = (
        when(is_start, -col("ended")).otherwise(col("begun")).alias("candidates")
    )
    return with_counts.filter(is_start | ~is_candidate).select(
        "key_no",
        "is_candidate",
        "id",
        "start",
        "end",
        "opens",
        "place",
        "places",
        partial_count,
    )


def _in_blocks(endpoints: DataFrame) -> DataFrame:
    """At each `level`, assign candidates to their own `block` and periods to the sibling block."""
    levels = sequence(lit(0), length(F.bin(col("places") - 1)) - 1)
    own_block = expr("shiftright(place, level)")
    block = when(col("is_candidate"), own_block).otherwise(own_block.bitwiseXOR(1))
    return (
        endpoints.filter("opens")
        .withColumn("level", explode(levels))
        .select(
            "key_no",
            "level",
            block.alias("block"),
            "is_candidate",
            "id",
            "start",
            "end",
        )
    )


def _find_best_in_block(rows: DataFrame, blocks: GroupOperations) -> DataFrame:
    """Return each period's best match in the block as `offer`: negated overlap and candidate `id`."""
    is_candidate = col("is_candidate")
    end = col("end")
    # Candidates in the even (earlier) sibling start before the periods, so their start is irrelevant.
    start = when(col("block") % 2 == 1, col("start")).otherwise(0)

    def rank_candidate(rank: Column) -> Column:
        return when(is_candidate, struct(rank.alias("rank"), "id", "start", "end"))

    def score_match(name: str) -> Column:
        rank = greatest("start", f"{name}.start") - least("end", f"{name}.end")
        return when(
            isnotnull(name) & (rank < 0), struct(rank.alias("rank"), f"{name}.id")
        )

    rows = blocks.scan(
        rows,
        [end, ~is_candidate, "id"],
        shorter=min_before(rank_candidate(start - end)),
    )
    rows = blocks.scan(
        rows, [-end, ~is_candidate, "id"], longer=min_before(rank_candidate(start))
    )
    best_match = least(score_match("shorter"), score_match("longer"))
    return rows.filter(~is_candidate).select("id", best_match.alias("offer")).dropna()
