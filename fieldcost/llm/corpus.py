"""Helpers for reading, sizing and filtering a document corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from fieldcost.llm.expressions import text_or_empty
from fieldcost.scale.skew import source_bytes
from fieldcost.scale.staging import stage
from fieldcost.session import tune_shuffle_partitions
from fieldcost.sources.tables import table_path

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 3 << 20
_MAX_BROADCAST_ROWS = 2_000_000
_MAX_BROADCAST_BYTES = 32 << 20
_ROW_GROUP_BYTES = 128 << 20
# Fixed per-row overhead: even an empty text costs memory and time.
_ROW_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `data_dir` and tune the shuffle partition count to its size."""
    df = spark.read.parquet(table_path(data_dir, table))
    tune_shuffle_partitions(spark, source_bytes(df))
    return df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning a single small file to avoid one-task stages."""
    docs = read_table(spark, data_dir, "documents")
    if source_bytes(docs) <= _ROW_GROUP_BYTES and len(docs.inputFiles()) == 1:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` cast to long and `text` with nulls replaced by the empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, used to partition work since file compression varies."""
    return docs.agg(F.sum(octet_length(text_or_empty()) + _ROW_BYTES)).first()[0] or 0


def salt_duplicate_ids(df: DataFrame, max_bytes: int = 0) -> DataFrame:
    """Add a salt column, `copy`, to spread rows with a duplicate or null `doc_id` across tasks.

    The salt is 0 unless a group of such rows has more than `max_bytes` of `text` in total. In that
    case every row gets a unique salt, and the result is staged so retried tasks see the same value.
    """
    total_bytes = F.sum(octet_length(text_or_empty()) + _ROW_BYTES)
    skew_df = df.groupBy("doc_id").agg(
        ((count("*") > 1) & (total_bytes > max_bytes)).alias("crowded")
    )
    if not skew_df.agg(bool_or("crowded")).first()[0]:
        return df.withColumn("copy", lit(0))
    return stage(df.withColumn("copy", monotonically_increasing_id()))


def get_task_count(spark: SparkSession) -> int:
    """Return the partition count for a small, compute-heavy shuffle that must not be coalesced."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the user has set a limit.

    Spark's default suits narrow rows. Each batch is held both in Python and in JVM off-heap memory.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def stage_for_join(df: DataFrame) -> DataFrame:
    """Stage one side of a join. It is broadcast if small enough, and shuffle-joined otherwise."""
    staged_df = stage(df)
    return broadcast(staged_df) if can_broadcast(staged_df) else staged_df


def can_broadcast(staged_df: DataFrame) -> bool:
    """Return whether a staged table is within the broadcast row and byte limits."""
    return (
        source_bytes(staged_df) <= _MAX_BROADCAST_BYTES
        and staged_df.count() <= _MAX_BROADCAST_ROWS
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded_df` on `doc_id` and `text_hash`, keeping all columns."""
    excluded_keys = stage_for_join(excluded_df.select("doc_id", "text_hash"))
    same_id = docs["doc_id"].eqNullSafe(excluded_keys["doc_id"])
    same_text = xxhash64(text_or_empty()) == excluded_keys["text_hash"]
    return docs.join(excluded_keys, same_id & same_text, "left_anti")
