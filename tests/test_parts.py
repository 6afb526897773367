"""Tests for the parts report and parts analyses on edge-case inputs."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id
from fieldcost.operators.parts import build_parts_report, clean_part_lines
from tests.builders import collect_column, make_dataframe, write_tables

PART_COLUMNS = (
    "job_id",
    "visit_start_date",
    "part_number",
    "quantity",
    "unit_cost",
    "unit_sell",
)
LINES = [
    dict(
        zip(
            PART_COLUMNS, ("J1", "04/06/2025 09:00", " V-1 ", "2.9", "£1,200.50", "POA")
        )
    ),
    dict(zip(PART_COLUMNS, (None, "03/06/2025 09:00", "V-2", "0", "(5.00)", "7.499"))),
    dict(zip(PART_COLUMNS, (" J3", "31/02/2025 09:00", "V-3", "many", "-3", None))),
]


def test_job_filter_trims_and_renumbers(spark):
    report_df = build_parts_report(
        make_dataframe(spark, "part_lines", LINES), require_job=True
    )
    assert sorted(report_df.select("line_no", "job_id").collect()) == [
        (1, "J1"),
        (2, "J1"),
        (3, "J3"),
    ]


def test_truncates_quantities_and_defaults_invalid_values_to_one(spark):
    valid_cases = {
        "2.9": 2,
        "+4": 4,
        " 7 ": 7,
        "1.5e2": 150,
        "2." + "9" * 30: 2,
        "2.99999999999999999999e0": 2,
        "0.0029999999999999999999999e4": 29,
        "0012399999999999999999999999E-22": 1239,
        "5.e3": 5000,
        str(2**63 - 1): 2**63 - 1,
    }
    out_of_range = [
        "0",
        "-3",
        ".9",
        "0." + "9" * 30,
        str(2**63),
        "1e999999999",
        "1e-999999999",
    ]
    invalid_cases = [None, "", "1,000", "2m", "2d", "inf", *out_of_range]
    lines_df = make_dataframe(
        spark,
        "part_lines",
        [{"quantity": text} for text in [*valid_cases, *invalid_cases]],
    )
    assert collect_column(clean_part_lines(lines_df), "quantity") == [
        *valid_cases.values(),
        *[1] * len(invalid_cases),
    ]


def test_large_quantities_are_numbered_without_gaps(spark):
    lines_df = make_dataframe(
        spark, "part_lines", [{"quantity": text} for text in ("10000", "250001", "3")]
    )
    stats_df = build_parts_report(lines_df).agg(
        F.count("*"), count_distinct("line_no"), F.max("line_no"), F.max("unit_no")
    )
    assert stats_df.first() == (260_004, 260_004, 260_004, 250_001)


def test_huge_quantity_is_distributed_across_partitions(spark):
    units_df = build_parts_report(
        make_dataframe(spark, "part_lines", [{"quantity": "2e7"}])
    )
    partition_sizes = [
        count for _, count in units_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000_000
    assert max(partition_sizes) < 6_000_000


def make_basket_lines(baskets):
    return [
        {"job_id": str(job_id), "part_number": part_number}
        for job_id, part_numbers in enumerate(baskets)
        for part_number in part_numbers
    ]
