"""Test prefix sums and the shard assignments derived from them."""

import random
import zlib
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from fieldcost.llm import jobs
from fieldcost.llm.prefix_sums import with_prefix_sums
from fieldcost.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_table,
    assign_ids,
    random_text,
    write_tables,
)


@pytest.fixture(scope="module")
def unmerged_spark(spark):
    """Return a session with AQE coalescing disabled, so sums must carry across partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_prefix_sums_carry_across_range_partitions_within_group(unmerged_spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, None, None, "a", "b"]), n, rng.randrange(9))
        for n in range(500)
    ]
    df = unmerged_spark.createDataFrame(
        rows[::-1], "team string, turn long, amount long"
    )
    actual = with_prefix_sums(
        df, ["turn"], {"before": col("amount")}, ["team"]
    ).collect()
    expected = [
        (*row, sum(x[2] for x in rows[: row[1]] if x[0] == row[0])) for row in rows
    ]
    assert sorted(actual, key=lambda row: row.turn) == expected


def test_distinct_texts_are_sharded_in_id_order_at_nearest_boundaries(unmerged_spark):
    rows = [
        (n, letter * size)
        for n, (letter, size) in enumerate(zip("abcde", [2, 12, 32, 2, 12]))
    ]
    shards_df = assign_shards(documents(unmerged_spark, rows), 4).select(
        "doc_id", "shard", "slot"
    )
    assert sorted(shards_df.collect()) == [
        (0, 0, 0),
        (1, 0, 1),
        (2, 2, 0),
        (3, 3, 0),
        (4, 3, 1),
    ]


@pytest.mark.parametrize(
    "odd_texts", [EDGE_CASE_TEXTS[:-1], EDGE_CASE_TEXTS], ids=["short", "one very long"]
)
def test_job_matches_sequential_sharding_with_many_duplicate_texts(
    unmerged_spark, tmp_path, odd_texts
):
    texts = [
        *odd_texts,
        *[random_text(n % 550, n % 50) if n % 3 else "hot " * 30 for n in range(900)],
    ]
    rows = [*assign_ids(texts), (None, "no id"), (5, "twice"), (5, "twice")]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in sorted_rows]
    total = sum(len(text) + 8 for _, text in encoded_rows)
    expected = []
    sizes = Counter()
    slots = Counter()
    for doc_id, text in encoded_rows:
        size = len(text) + 8
        shard = int((sizes.total() + Fraction(size, 2)) * 24 / total)
        expected.append(
            (doc_id, size, zlib.crc32(text), "bytes", shard, slots[shard], None)
        )
        sizes[shard], slots[shard] = sizes[shard] + size, slots[shard] + 1

    data_dir = write_tables(tmp_path, documents=make_documents_table(rows))
    assert Counter(jobs.balanced_shards(unmerged_spark, data_dir).collect()) == Counter(
        expected
    )
    max_doc_size = max(size for _, size, *_ in expected)
    assert all(abs(sizes[shard] - total / 24) <= max_doc_size for shard in range(24))


def test_heavily_duplicated_row_is_spread_across_shards(unmerged_spark):
    rows = [(None, "again")] * 40 + [(n, f"no {n:02d}") for n in range(40)]
    shards_df = assign_shards(documents(unmerged_spark, rows), 8).select(
        "shard", "slot"
    )
    assert sorted(shards_df.collect()) == [
        (shard, slot) for shard in range(8) for slot in range(10)
    ]


def test_duplicate_rows_are_each_written_once_and_fill_all_shards(spark, tmp_path):
    rows = [(1, "again", source) for source in "abcdefgh"] + [(2, "other", "i")]
    write_shards(documents(spark, rows), str(tmp_path / "out"), 3)
    written = pq.read_table(tmp_path / "out").to_pylist()
    assert sorted(x["document"]["source"] for x in written) == list("abcdefghi")
    assert sorted((x["shard"], x["slot"]) for x in written) == [
        divmod(n, 3) for n in range(9)
    ]


def test_written_shards_preserve_columns_and_slot_order(spark, tmp_path):
    rows = [(n, f"text {n:02d}") for n in range(30)]
    write_shards(documents(spark, rows[::-1]), str(tmp_path / "out"), 3)
    for shard in range(3):
        written = pq.read_table(tmp_path / f"out/shard={shard}")["document"].to_pylist()
        assert [(x["doc_id"], x["text"]) for x in written] == rows[
            10 * shard : 10 * shard + 10
        ]
        assert {x["shard"] for x in written} == {"shard"}


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 24).collect() == []
