"""Test the scaling primitives against brute-force results and check their physical plans."""

import itertools
import random
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id, when
from fieldcost.analytics.workforce import find_crew_pairs
from fieldcost.functions.times import DAY
from fieldcost.operators.ledgers import timesheet
from fieldcost.operators.visit_report import build_visit_report
from fieldcost.plans import shifts
from fieldcost.plans.inputs import Inputs
from fieldcost.scale.best_overlap import find_best_overlaps
from fieldcost.scale.components import connected_components
from fieldcost.scale.groups import with_running_values, within_groups
from fieldcost.scale.intervals import find_overlapping_pairs, stretches
from fieldcost.scale.joins import lookup_join
from fieldcost.scale.ordered import (
    last_non_null_before,
    min_before,
    next_row,
    row_position,
    previous_row,
    sum_before,
)
from fieldcost.scale.skew import (
    HOT_GROUP_ROWS_CONF,
    SMALL_INPUT_BYTES_CONF,
    find_hot_groups,
)
from fieldcost.scale.staging import CHECKPOINT_DIR_CONF, scratch_scope, stage
from fieldcost.session import tune_shuffle_partitions
from tests.builders import assert_same_rows, run_reference_sql


def get_explain_output(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def make_session(spark, settings: dict):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def make_skewed_df(spark, num_rows: int):
    key = when(col("id") % 3 > 0, col("id") % 1000)
    return spark.range(num_rows, numPartitions=8).select(
        col("id").alias("row_id"), key.alias("key")
    )


@pytest.mark.parametrize("route", ["spark", "splitting_spark"])
def test_running_values_and_totals_match_brute_force(request, route):
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 15 + [str(number) for number in range(40)]
    rows = [
        (rng.choice(keys), rng.randrange(5), n, rng.choice([None] * 30 + [1, 5, -2]))
        for n in range(900)
    ]
    df = request.getfixturevalue(route).createDataFrame(
        rows, "key string, at int, row_id long, value long"
    )
    assert (find_hot_groups(df, ["key"], "row_id") is None) == (route == "spark")

    def add_window_columns(group_df, groups):
        return groups.scan(
            groups.totals(group_df, ["at"], ties=count("*")),
            ["at", "row_id"],
            number=row_position(),
            before=previous_row("row_id"),
            after=next_row("row_id"),
            total=sum_before("value"),
            known=last_non_null_before("value"),
            least=min_before("value"),
        )

    expected = []
    for key in set(keys):
        _, times, ids, values = zip(*sorted(row for row in rows if row[0] == key))
        for n, (prev_id, next_id) in enumerate(zip([None, *ids], [*ids[1:], None])):
            prior_values = [None, *filter(None, values[:n])]
            running = (
                sum(prior_values[1:]),
                prior_values[-1],
                min(prior_values[1:], default=None),
            )
            expected.append(
                (ids[n], times.count(times[n]), n + 1, prev_id, next_id, *running)
            )
    result_df = within_groups(df, ["key"], add_window_columns).select(
        "row_id",
        "ties",
        "number",
        "before.row_id",
        "after.row_id",
        "total",
        "known",
        "least",
    )
    assert sorted(result_df.collect()) == sorted(expected)


@pytest.mark.parametrize(
    "sort_key",
    [
        "row_id",
        "sha1(string(row_id))",
        "timestampadd(SECOND, -row_id, TIMESTAMP_NTZ '2025-04-01')",
    ],
)
def test_hot_group_is_split_across_partitions(spark, sort_key):
    session = make_session(
        spark,
        {
            SMALL_INPUT_BYTES_CONF: 0,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    )
    numbered_df = with_running_values(
        make_skewed_df(session, 600_000),
        ["key"],
        [expr(sort_key), "row_id"],
        number=row_position(),
    )
    partition_stats = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("number"))
        .collect()
    )
    assert max(row_number for _, _, row_number in partition_stats) == 200_000
    assert max(row_count for _, row_count, _ in partition_stats) < 40_000


def test_large_groups_are_hot_even_when_each_is_a_small_fraction_of_input(spark):
    session = make_session(spark, {SMALL_INPUT_BYTES_CONF: 0, HOT_GROUP_ROWS_CONF: 2})
    df = session.range(100 * 201).select(
        col("id").alias("row_id"), expr("id % 100 AS key")
    )
    assert len(find_hot_groups(df, ["key"], "row_id").hashes) == 100


def test_lookup_join_on_group_totals_allows_aqe_skew_handling(spark, capsys):
    session = make_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        },
    )
    df = make_skewed_df(session, 150_000)
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 150_000
    assert "skew=true" in get_explain_output(joined_df, capsys)


def count_visit_shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning") - plan.count(
        "Exchange hashpartitioning(worker"
    )


def test_visit_report_shuffles_visits_once_and_avoids_python_udfs(
    spark, samples, capsys
):
    inputs = Inputs(spark, str(samples / "sf0.001"))
    report_df = build_visit_report(
        inputs.visit_lines, inputs.roster, inputs.rate_changes
    )
    plan = get_explain_output(report_df, capsys)
    assert plan.count("FileScan parquet [row_id") == count_visit_shuffles(plan) == 1
    for forbidden_node in ("Python", "SinglePartition", "NestedLoop", "Cartesian"):
        assert forbidden_node not in plan


def test_company_timesheet_uses_a_single_shuffle(spark, samples, capsys):
    updates_df = Inputs(spark, str(samples / "sf0.001")).updates
    assert count_visit_shuffles(get_explain_output(timesheet(updates_df), capsys)) == 1


def test_costing_matches_reference_when_roster_is_too_large_to_broadcast(
    spark, odd_dir, capsys
):
    session = make_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    profit_df = shifts.shift_profit(session, odd_dir)
    assert_same_rows(profit_df.toArrow(), run_reference_sql("shift_profit", odd_dir))
    assert "Broadcast" not in get_explain_output(profit_df, capsys)


def test_timesheet_prunes_unused_columns(spark, samples, capsys):
    plan = get_explain_output(
        shifts.shift_rollup(spark, str(samples / "sf0.001")), capsys
    )
    for unused_column in ("job_ref_2", "total_sell", "site_name", "job_number"):
        assert unused_column not in plan


def test_shuffle_partitions_scale_with_input_unless_set_by_user(spark):
    conf_key = "spark.sql.shuffle.partitions"
    session = make_session(spark, {conf_key: 5})
    tune_shuffle_partitions(session, 1 << 40)
    assert session.conf.get(conf_key) == "5"
    session.conf.unset(conf_key)
    for input_bytes in (1 << 39, 1 << 40, 1):
        tune_shuffle_partitions(session, input_bytes)
    assert session.conf.get(conf_key) == "16384"


def test_staged_files_stay_in_checkpoint_dir_until_scope_exits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", {CHECKPOINT_DIR_CONF: str(tmp_path)}.get)

    def write_staged_file() -> Path:
        return Path(stage(spark.range(3)).inputFiles()[0].removeprefix("file:"))

    unscoped_file = write_staged_file()
    with scratch_scope():
        scoped_file = write_staged_file()
        assert scoped_file.exists()
    assert unscoped_file.is_relative_to(tmp_path)
    assert (unscoped_file.exists(), scoped_file.exists()) == (True, False)


@pytest.fixture(scope="module")
def periods():
    rng = random.Random(2)
    starts = [
        datetime(1969, 12, 1) + timedelta(hours=rng.randrange(2000)) for _ in range(300)
    ]
    durations = [
        0.01,
        1,
        2,
        4,
        30,
        511,
        512,
        513,
        131_072,
        131_073,
        24 * 365 * 50,
        24 * 365 * 8000,
    ]
    return [
        (rng.choice("ab"), n, start, start + timedelta(hours=rng.choice(durations)))
        for n, start in enumerate(starts)
    ]


def brute_force_overlaps(pairs) -> list:
    overlaps = (
        (a, b, (min(a[3], b[3]) - max(a[2], b[2])).total_seconds())
        for a, b in pairs
        if a[0] == b[0]
    )
    return sorted((a[1], b[1], seconds) for a, b, seconds in overlaps if seconds > 0)


PERIOD_SCHEMA = "key string, id long, start timestamp_ntz, end timestamp_ntz"


@pytest.mark.parametrize("longest_days", [10, 100, 10**7])
def test_overlaps_within_one_table(spark, periods, longest_days):
    periods = [
        period for period in periods if (period[3] - period[2]).days < longest_days
    ]
    sorted_periods = sorted(periods, key=lambda period: (period[2], period[1]))
    result_df = find_overlapping_pairs(
        spark.createDataFrame(periods, PERIOD_SCHEMA), ["key"], "id"
    )
    assert sorted(
        result_df.select("outer.id", "inner.id", "overlap_seconds").collect()
    ) == (brute_force_overlaps(itertools.combinations(sorted_periods, 2)))


def test_overlaps_at_bin_size_boundaries(spark):
    rng = random.Random(3)
    durations = [
        limit + offset
        for limit in (1, 60, 300, 21 * DAY, 5000 * DAY)
        for offset in (0, 1)
    ]
    starts = [
        datetime(1970, 1, 1) + timedelta(seconds=rng.randint(-600, 600))
        for _ in range(200)
    ]
    periods = [
        ("a", n, start, start + timedelta(seconds=rng.choice(durations)))
        for n, start in enumerate(sorted(starts))
    ]
    result_df = find_overlapping_pairs(
        spark.createDataFrame(periods, PERIOD_SCHEMA), ["key"], "id"
    )
    assert sorted(
        result_df.select("outer.id", "inner.id", "overlap_seconds").collect()
    ) == (brute_force_overlaps(itertools.combinations(periods, 2)))


@pytest.mark.parametrize("route", ["spark", "splitting_spark"])
def test_best_overlaps_between_two_tables(request, route, periods):
    left, right = periods[:200], periods[100:]
    candidates = defaultdict(list)
    for left_id, right_id, seconds in brute_force_overlaps(
        itertools.product(left, right)
    ):
        candidates[left_id].append((-seconds, right_id))
    expected = [
        (n, min(matches)[1], -min(matches)[0], len(matches))
        for n, matches in candidates.items()
    ]

    _, _, start, end = periods[0]
    invalid_rows = [(None, -1, start, end), ("a", -2, end, start), ("a", -3, None, end)]
    unmatched_by_side = [
        [("only left", -4, start, end)],
        [("only right", -4, start, end)],
    ]
    dfs = [
        request.getfixturevalue(route).createDataFrame(
            rows + invalid_rows + unmatched, PERIOD_SCHEMA
        )
        for rows, unmatched in zip((left, right), unmatched_by_side)
    ]
    assert sorted(find_best_overlaps(*dfs, ["key"]).collect()) == expected


@pytest.mark.parametrize("route", ["spark", "splitting_spark"])
def test_stretches_counts_active_periods_per_segment(request, route, periods):
    expected = []
    for key in "ab":
        spans = [
            (start, end) for period_key, _, start, end in periods if period_key == key
        ]
        for start, end in itertools.pairwise(sorted(set(itertools.chain(*spans)))):
            if starts := [
                span_start
                for span_start, span_end in spans
                if span_start <= start < span_end
            ]:
                expected.append((key, start, end, len(starts), starts.count(start)))
    df = request.getfixturevalue(route).createDataFrame(periods, PERIOD_SCHEMA)
    assert (
        sorted(within_groups(df.drop("id"), ["key"], stretches, "end").collect())
        == expected
    )


HOT_KEY_ROW_COUNT = 60_000


def make_overlapping_visits(spark, engineer_expr):
    """Build day-long visits to one site that start a second apart, so they all overlap."""
    return spark.range(HOT_KEY_ROW_COUNT).selectExpr(
        "id AS row_id",
        "'J1' AS job_number",
        "'Depot' AS site_name",
        f"{engineer_expr} AS engineer",
        "TIMESTAMP_NTZ '2025-06-02' + make_dt_interval(0, 0, 0, id) AS time_on_site",
        "TIMESTAMP_NTZ '2025-06-03' + make_dt_interval(0, 0, 0, id) AS time_off_site",
    )


def test_crew_pairs_avoids_join_explosion_on_hot_key(spark):
    """A pairwise join of these visits would produce 900 million rows."""
    [pair] = find_crew_pairs(
        make_overlapping_visits(spark, "if(id % 2 = 0, 'Ann', 'Bob')")
    ).collect()
    expected_seconds = sum(
        (HOT_KEY_ROW_COUNT - gap) * (DAY - gap)
        for gap in range(1, HOT_KEY_ROW_COUNT, 2)
    )
    assert (pair.meetings, pair.shared_seconds) == (
        (HOT_KEY_ROW_COUNT // 2) ** 2,
        expected_seconds,
    )


@pytest.mark.parametrize("links_per_batch", [1, 50, 10_000])
def test_connected_components_of_chain_star_and_ring_graphs(spark, links_per_batch):
    session = make_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch}
    )
    chain = range(150)
    star = range(1000, 1500)
    ring = [2000, 2001, 2002]
    edges = [
        *itertools.pairwise(chain),
        *[(1200, leaf) for leaf in star],
        *itertools.pairwise(ring * 2),
        (9999, 9999),
    ]
    components_df = connected_components(session.createDataFrame(edges, ["a", "b"]))
    nodes_by_component = defaultdict(list)
    for node, component in sorted(components_df.collect()):
        nodes_by_component[component].append(node)
    assert list(nodes_by_component.values()) == [list(chain), list(star), ring]
