"""Tests that warnings list every flagged row, at a cost that scales with those rows, not the table."""

from fieldcost.notices import log_row_warnings


def test_collects_sparse_rows_from_many_partitions_in_few_spark_jobs(spark, caplog):
    sc = spark.sparkContext
    flagged_df = (
        spark.range(6000, numPartitions=60)
        .filter("id % 100 = 0")
        .selectExpr("id", "'odd'")
    )
    sc.setLocalProperty("spark.jobGroup.id", "warnings")
    try:
        log_row_warnings(flagged_df, "rare")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert all(f" {row_id}: odd" in caplog.text for row_id in range(0, 6000, 100))
    assert 1 <= len(sc.statusTracker().getJobIdsForGroup("warnings")) <= 3
