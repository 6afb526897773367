"""Mix sources to target weights with systematic sampling, using built-in Spark functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    rint,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fieldcost.llm.corpus import stage_for_join, get_task_count
from fieldcost.llm.expressions import indices, text_or_empty, word_count
from fieldcost.llm.prefix_sums import with_prefix_sums
from fieldcost.scale.joins import lookup_join
from fieldcost.scale.staging import stage

Weights = Mapping[str | None, float] | Sequence[float]

# Decimal sums are order-independent, so results are reproducible under any partitioning.
_DECIMAL_TYPE = "decimal(20, 9)"
# Expected copies are fixed-point (billionths), so rounding never pushes a sum across a boundary.
_COPY_SCALE = 10**9
_COPIES_PER_CHUNK = 10_000
_DOCUMENT_KEYS = ["doc_id", "text_hash", "source"]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the `copies` of each document for a mix of `scale` times the corpus word count.

    `weights` is either a mapping by `source`, where unlisted sources get zero, or a list assigned
    round-robin to the sources in code point order, nulls last. Each source's `target` is capped at
    `max_copies` times its size, and the excess is redistributed to the other sources by weight.

    A document's expected copy count is its source's target / size. These are summed cumulatively
    within each source from one random offset, and a document is sampled once for each integer its
    interval crosses. Documents are sorted by length, so a source deviates from its target by less
    than the length of its longest document.

    Returns one row per input row: `doc_id`, `text_hash`, `source`, `size` (word count),
    `source_size`, `target` and `copies`. A null source is treated as a separate source, and null
    text has zero words. Sources with no words are not sampled. Duplicate rows count separately,
    long text is never truncated, other columns are ignored, and empty input returns no rows.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not weight_values or min(*weight_values, scale, max_copies) < 0:
        raise ValueError(
            "weights must be given, and no weight, scale or limit may be negative"
        )
    doc_sizes = stage(
        docs.select(*_document_key_columns(), word_count(text_or_empty()).alias("size"))
    )
    sources = stage(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = stage(
        _compute_source_targets(_with_weights(sources, weights), scale, max_copies)
    )

    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0))
    expected_copies = rint(sampling_rate * _COPY_SCALE).cast("decimal(20, 0)")
    hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), "doc_id"))
    with_targets = lookup_join(hashed, targets, ["source"])
    sort_keys = ["size", "draw", "doc_id", "text_hash"]
    cumulative = with_prefix_sums(
        with_targets, sort_keys, {"before": expected_copies}, within=["source"]
    )
    start = col("before") + pmod(xxhash64(lit(seed), "source"), lit(_COPY_SCALE))
    start_floor, end_floor = (
        call_function("div", x, lit(_COPY_SCALE))
        for x in (start, start + expected_copies)
    )
    copies = (end_floor - start_floor).cast("int")
    return cumulative.select(
        *doc_sizes.columns, "source_size", "target", copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of `docs`, with all its columns, by its copy count from `plan_mix`.

    Rows with the same id, text and source are represented by an arbitrary one of them. Copies keep
    their `doc_id`, so sorting the mix by id makes them adjacent: shuffle before training.
    """
    plan = plan_mix(docs, weights, scale, max_copies, seed)
    # A struct join key is null-safe: it matches even when its fields are null.
    copy_counts = stage(
        plan.groupBy(struct(*_DOCUMENT_KEYS).alias("key"))
        .agg(F.sum("copies").alias("copies"), (count("*") > 1).alias("is_repeated"))
        .filter(col("copies") > 0)
    )
    keyed_docs = docs.select(
        struct(*_document_key_columns()).alias("key"), struct("*").alias("row")
    )
    sampled = keyed_docs.join(
        stage_for_join(copy_counts.filter("NOT is_repeated")), "key"
    ).select("row", "copies")
    if not (duplicate_keys := copy_counts.filter("is_repeated")).isEmpty():
        deduplicated = keyed_docs.join(
            stage_for_join(duplicate_keys), "key"
        ).dropDuplicates(["key"])
        sampled = sampled.union(_split_copies_into_chunks(deduplicated))
    return sampled.select("row", explode(indices(col("copies")))).select("row.*")


def _split_copies_into_chunks(sampled: DataFrame) -> DataFrame:
    """Split each row's `copies` into chunks and repartition them to avoid write skew."""
    chunk_starts = sequence(lit(0), col("copies") - 1, lit(_COPIES_PER_CHUNK))
    chunks = sampled.withColumn("first", explode(chunk_starts))
    copies = least(col("copies") - col("first"), lit(_COPIES_PER_CHUNK))
    return chunks.repartition(
        get_task_count(sampled.sparkSession), "key", "first"
    ).select("row", copies)


def _document_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
        col("source").cast("string").alias("source"),
    ]


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(x))
            for name, x in weights.items()
        ]
        weight = coalesce(*weight_cases, lit(0))
    else:
        sources = sources.withColumn("unnamed", col("source").isNull())
        sources = with_prefix_sums(sources, ["unnamed", "source"], {"rank": lit(1)})
        weight = lit([float(x) for x in weights])[col("rank") % len(weights)]
    return stage(
        sources.select(
            "source", "source_size", weight.cast(_DECIMAL_TYPE).alias("weight")
        )
    )


def _compute_source_targets(
    sources: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Compute targets by water-filling: each source gets min(cap, weight * shared level).

    Sources reach their caps in order of size / weight. Assuming that only a given prefix of them is
    capped yields a lower bound on the level, which is exact for the correct prefix, so the level is
    the maximum over all prefixes.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    cap = col("source_size") * max_copies
    weight = col("weight")
    weighted_sources = sources.filter(weight > 0).withColumn(
        "room", cap / weight.cast("double")
    )
    cumulative = with_prefix_sums(
        weighted_sources, ["room", "source"], {"capped": cap, "spent": weight}
    )
    remaining_words = lit(float(scale * (total_words or 0))) - col("capped")
    level = cumulative.agg(
        F.max(remaining_words / (lit(total_weight or 0) - col("spent")))
    ).first()[0]
    target = least(cap.cast("double"), weight.cast("double") * (level or 0.0))
    return sources.select("source", "source_size", target.alias("target"))
