"""Test source mixing against targets from an iterative reference allocation."""

import math
from collections import Counter
from itertools import cycle

import pytest
import xxhash

from fieldcost.llm import jobs
from fieldcost.llm.mixing import mix_sources, plan_mix
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_filtered_rows,
    random_text,
    split_on_whitespace,
)

SOURCES = ["hot"] * 6 + ["", "Z", "a", "b", "b", "é", "￿", "😀", None]
ROWS = [
    *[(n, random_text(n, n * n % 97), SOURCES[n % len(SOURCES)]) for n in range(600)],
    *[(1000 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)],
    *[
        (2000, None, "wordless"),
        (None, "no id", "a"),
        (7, "twice", "b"),
        (7, "twice", "b"),
    ],
]


def compute_capped_shares(sizes: dict, weights: dict, total: float) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            s: (total - sum(capped.values())) * w / sum(uncapped.values())
            for s, w in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(documents(spark, ROWS), [5, 2, 1], scale=1.5).collect()


def test_each_source_is_within_one_document_of_target(plan):
    expected = [
        (doc_id, source, len(split_on_whitespace(text)))
        for doc_id, text, source in ROWS
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == Counter(
        expected
    )
    names = sorted({row[1] for row in expected}, key=lambda name: (name is None, name))
    sizes = {
        name: sum(size for _, source, size in expected if source == name)
        for name in names
    }
    targets = compute_capped_shares(
        sizes, dict(zip(names, cycle([5, 2, 1]))), 1.5 * sum(sizes.values())
    )
    for name, target in targets.items():
        source_rows, rate = [row for row in plan if row.source == name], target / (
            sizes[name] or 1
        )
        assert all(
            row[4:6] == pytest.approx((sizes[name], target)) for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)


def seeded_hash(
    value: bytes | None, seed: int = xxhash.xxh64_intdigest(bytes(4), 42)
) -> int:
    """Reproduce Spark's `xxhash64(0, value)`, which skips null inputs."""
    hashed = seed if value is None else xxhash.xxh64_intdigest(value, seed)
    return (hashed + 2**63) % 2**64 - 2**63


def test_job_matches_sequential_systematic_sampling(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    data_dir = corpora.write_tables(
        tmp_path, documents=corpora.make_documents_table(ROWS)
    )
    actual = jobs.source_mix(session, data_dir).collect()

    def sort_key(row) -> tuple:
        id_bytes = None if row.doc_id is None else row.doc_id.to_bytes(8, "little")
        return row.size, seeded_hash(id_bytes)

    running_totals, expected = {}, Counter()
    for row in sorted(actual, key=sort_key):
        offset = (
            seeded_hash(None if row.source is None else row.source.encode()) % 10**9
        )
        start = running_totals.get(row.source, offset)
        running_totals[row.source] = start + round(
            row.target / (row.source_size or 1) * 10**9
        )
        copies = running_totals[row.source] // 10**9 - start // 10**9
        expected[row.doc_id, copies, copies * row.size] += 1
    assert Counter((row.doc_id, row.copies, row.taken) for row in actual) == expected


def test_near_integer_offset_does_not_add_extra_copy(spark):
    rows = [(n, "a b c", "src8022655" if n < 10 else "zzz") for n in range(110)]
    plan_df = plan_mix(documents(spark, rows), [5, 2, 1], scale=1.5).filter(
        "doc_id < 10"
    )
    assert [row.copies for row in plan_df.collect()] == [2] * 10


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    mixed = collect_filtered_rows(
        mix_sources(documents(session, ROWS[::-1], 1), [5, 2, 1], scale=1.5), 3
    )
    assert mixed.keys() <= set(ROWS)
    planned = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row[0] for row in mixed.elements()) == planned


def test_named_weights_exclude_unlisted_sources_and_respect_max_copies(spark):
    rows = [(n, "a b", source) for n, source in enumerate(["web", "books", None] * 10)]
    plan_df = plan_mix(
        documents(spark, rows), {"books": 0.3, None: 0.1}, scale=9, max_copies=3
    )
    assert {(row.source, row.target, row.copies) for row in plan_df.collect()} == {
        ("web", 0, 0),
        ("books", 60, 3),
        (None, 60, 3),
    }


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError):
        plan_mix(documents(spark, []), [1, -1])
