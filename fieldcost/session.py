"""SparkSession creation and recommended performance settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings affect performance only. Results are the same in any session, regardless of time
# zone or ANSI mode.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_SIZED_PARTITIONS_CONF = "spark.fieldcost.sizedPartitions"
# This much Parquet expands to a few hundred megabytes when decompressed for sorting.
_INPUT_BYTES_PER_PARTITION = 64 << 20
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("fieldcost")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the shuffle partition count to the input size and cores, unless the user has set it.

    Adaptive query execution coalesces small partitions but does not split large ones for a window.
    The table and CSV readers call this function, and it never decreases the count.
    """
    required_partitions = max(
        input_bytes // _INPUT_BYTES_PER_PARTITION, spark.sparkContext.defaultParallelism
    )
    is_user_configured = spark.conf.get(
        _SHUFFLE_PARTITIONS_CONF, None
    ) != spark.conf.get(_SIZED_PARTITIONS_CONF, None)
    if not is_user_configured and required_partitions > int(
        spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_CONF, required_partitions)
        spark.conf.set(_SIZED_PARTITIONS_CONF, required_partitions)


@contextmanager
def open_files_per_task(spark: SparkSession, most: int) -> Iterator[None]:
    """Temporarily let each task write to up to `most` partitions concurrently, without sorting.

    A task that exceeds the limit sorts its remaining rows. A user-configured limit takes precedence.
    """
    if spark.conf.get(_MAX_FILE_WRITERS_CONF, None) is not None:
        yield
        return
    spark.conf.set(_MAX_FILE_WRITERS_CONF, most)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_FILE_WRITERS_CONF)
