"""Tests that pair generation spreads skewed keys (a busy site, long parts lists) across tasks."""

from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from fieldcost.plans.workforce import crew_networks, crew_pairs, overlapping_visits
from fieldcost.scale.pairs import PAIRS_PER_TILE_CONF
from tests.builders import write_tables
from tests.worked import make_june_visit

NAMES = [f"n{number:03d}" for number in range(120)]
SKEWED_TABLES = {
    "visit_rows": [make_june_visit(name, 3, site_name="Mill") for name in NAMES]
}


@pytest.fixture(scope="module")
def tiling_spark(spark):
    session = spark.newSession()
    session.conf.set(PAIRS_PER_TILE_CONF, 100)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


def test_crew_networks_materializes_no_more_rows_than_visits(tiling_spark, tmp_path):
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(tiling_spark.read.parquet(path).count())

    with patch.object(DataFrameWriter, "parquet", write_and_count):
        actual = crew_networks(
            tiling_spark, write_tables(tmp_path, **SKEWED_TABLES)
        ).collect()
    assert sorted(actual) == [(name, NAMES[0], 120, 119) for name in NAMES]
    assert max(row_counts) <= len(NAMES)
