"""Split a corpus into contiguous shards of roughly equal size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from fieldcost.llm.corpus import select_id_and_text, salt_duplicate_ids
from fieldcost.llm.expressions import text_or_empty
from fieldcost.llm.prefix_sums import with_prefix_sums
from fieldcost.scale.joins import lookup_join
from fieldcost.scale.staging import stage

_SORT_KEYS = ["doc_id", "text_hash", "copy"]


def assign_shards(docs: DataFrame, num_shards: int, overhead: int = 8) -> DataFrame:
    """Assign documents, in id order, to contiguous shards balanced by byte size.

    A document's size is its UTF-8 length plus `overhead` bytes, and it is assigned to the shard
    containing its midpoint. Shards are therefore id ranges, and each differs from the mean shard
    size by at most the size of the largest document. Duplicate texts get no special treatment.

    Returns one row per input row: `doc_id`, `text_hash`, `size`, `text_crc32`, `shard` and `slot`
    (0-based position within the shard). Null text is treated as empty, and null ids sort first.
    Rows that share an id, including exact duplicates, each get a slot, ordered by `text_hash`. Very
    long texts or too few documents can leave shards empty. Other columns are ignored.
    """
    keyed_docs = select_id_and_text(docs).withColumn(
        "copy", monotonically_increasing_id()
    )
    return _assign_shards_and_slots(keyed_docs, num_shards, overhead).drop("copy")


def write_shards(
    docs: DataFrame, path: str, num_shards: int, overhead: int = 8
) -> None:
    """Write a new Parquet table partitioned by `shard`, with each partition's files in slot order.

    Each row has its `slot` from `assign_shards` and a `document` struct containing all the columns
    of `docs`.
    """
    packed_docs = docs.select(col("doc_id").cast("long"), text_or_empty(), struct("*"))
    keyed_docs = salt_duplicate_ids(packed_docs.toDF("doc_id", "text", "document"))
    assignments = _assign_shards_and_slots(keyed_docs, num_shards, overhead).select(
        *_SORT_KEYS, "shard", "slot"
    )
    assigned = lookup_join(
        keyed_docs.withColumn("text_hash", xxhash64("text")), assignments, _SORT_KEYS
    )
    partitioned = assigned.select("document", "shard", "slot").repartitionByRange(
        "shard", "slot"
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _assign_shards_and_slots(
    keyed_docs: DataFrame, num_shards: int, overhead: int
) -> DataFrame:
    if num_shards < 1 or overhead < 1:
        raise ValueError("the number of shards and the overhead must be positive")
    doc_sizes = stage(
        keyed_docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            "copy",
            (octet_length("text").cast("long") + overhead).alias("size"),
            crc32(col("text").cast("binary")).alias("text_crc32"),
        )
    )
    total_bytes = doc_sizes.agg(F.sum("size")).first()[0] or 1
    values_to_sum = {"bytes_before": col("size"), "rows_before": lit(1)}
    doubled_midpoint = (2 * col("bytes_before") + col("size")).cast("decimal(20, 0)")
    shard = call_function(
        "div", doubled_midpoint * num_shards, lit(2 * total_bytes)
    ).cast("int")
    sharded = stage(
        with_prefix_sums(doc_sizes, _SORT_KEYS, values_to_sum).withColumn(
            "shard", shard
        )
    )
    shard_offsets = sharded.groupBy("shard").agg(
        F.min("rows_before").alias("first_row")
    )
    slot = (col("rows_before") - col("first_row")).alias("slot")
    return lookup_join(sharded, stage(shard_offsets), ["shard"]).select(
        *doc_sizes.columns, "shard", slot
    )
