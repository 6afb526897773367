"""Test the built-in jobs against their reference SQL and check their physical plans."""

import re
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from fieldcost.llm import jobs, sql
from fieldcost.llm.corpus import read_table
from fieldcost.llm.licenses import scan_licenses
from fieldcost.llm.secrets import scan_secrets
from tests.llm.corpora import make_documents_table, run_reference_sql, write_tables


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_duplicates, sql.NEAR_DUPLICATES_SQL),
        (jobs.benchmark_overlap, sql.BENCHMARK_OVERLAP_SQL),
        (jobs.nearest_vectors, sql.NEAREST_VECTORS_SQL),
        (jobs.vector_clusters, sql.VECTOR_CLUSTERS_SQL),
    ],
    ids=["near duplicates", "benchmark overlap", "nearest vectors", "vector clusters"],
)
def test_job_matches_reference_sql(spark, samples, job, statement):
    actual = job(spark, str(samples / "sf0.01")).collect()
    assert Counter(map(tuple, actual)) == run_reference_sql(
        statement, samples / "sf0.01"
    )


@pytest.mark.parametrize(
    "job",
    [jobs.benchmark_overlap, jobs.license_labels, jobs.secret_spans, jobs.source_mix],
)
def test_job_plan_has_no_python_udfs_or_cross_joins(spark, samples, job):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        plans.append(get_executed_plan(job(spark, str(samples / "sf0.001"))))
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize("job", [jobs.benchmark_overlap, jobs.source_mix])
def test_job_returns_no_rows_without_documents(spark, samples, tmp_path, job):
    (tmp_path / "benchmark.parquet").symlink_to(samples / "sf0.001/benchmark.parquet")
    assert (
        job(spark, write_tables(tmp_path, documents=make_documents_table([]))).collect()
        == []
    )


@pytest.mark.parametrize("scan", [scan_licenses, scan_secrets])
def test_scan_prunes_columns_and_avoids_shuffle(spark, samples, scan):
    plan = get_executed_plan(
        scan(read_table(spark, str(samples / "sf0.001"), "documents"))
    )
    assert "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_reading_large_table_increases_shuffle_partitions(spark, samples):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    with patch("fieldcost.llm.corpus.source_bytes", return_value=1 << 40):
        read_table(session, str(samples / "sf0.001"), "documents")
    assert int(session.conf.get("spark.sql.shuffle.partitions")) > 10_000
