"""An exact Jaccard self-join on word shingles, and near-duplicate removal built on it.

1. Each document is assigned blocking keys (`hubs`), such that similar documents share at least one
   (see `ShingleSetProfiler`). Most documents have none. Identical shingle sets are deduplicated.
2. Sets are bucketed by blocking key and size band. Where a set can only be the larger of a pair,
   as in the band below its own, it is probe-only (`guest`); otherwise it is on the build side
   (`hosts`). Probe-only sets are not compared with each other.
3. Large buckets are split into blocks. Each pair of blocks is a tile, processed by one task.
4. Tiles first go through a bitmap filter, whose bit counts give an upper bound on each overlap.
   Only the remaining candidates have their texts fetched and their sorted shingles intersected.
5. A tile returns one row per linked set rather than one per pair, and those rows are merged into
   connected components.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fieldcost.llm import jaccard_tiles
from fieldcost.llm.corpus import (
    select_id_and_text,
    stage_for_join,
    get_task_count,
    count_text_bytes,
    exclude_documents,
)
from fieldcost.llm.expressions import text_or_empty
from fieldcost.llm.shingles import ShingleSetProfiler
from fieldcost.llm.tallies import apply_key_aggregation
from fieldcost.scale.components import connected_components
from fieldcost.scale.joins import lookup_join
from fieldcost.scale.staging import stage

_BAND_KEYS = ["hub", "band"]
_BUCKET_MEMBER_COLUMNS = [*_BAND_KEYS, "set_key", "guest"]
_RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id"]
_SHINGLES_PER_BLOCK = 1 << 18
# Key bits added to the bit length of the corpus size, so only about 1 in 1,000 shingles collides.
_SPARE_KEY_BITS = 8


def jaccard_join(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, sets_per_block: int = 256
) -> DataFrame:
    """Link documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Returns one row per row of `docs`: `doc_id`, `n_shingles`, `component_id` (the minimum id in its
    connected component, including its own) and `n_links` (the number of other rows linked to it).

    Words are split on ASCII whitespace, and ASCII case is ignored. A text with fewer than `width`
    words is a single shingle. A text that is null or has no words is never linked. Duplicate rows
    are linked like any other copies. A row with a null id is linked as usual, but its id is never
    chosen to label a component. A text is never split, and needs about 50 times its size in Python
    worker memory. Empty input returns no rows, and other columns are ignored.

    Counting links requires comparing all distinct near-duplicates in a group, across many tasks.
    Use `find_near_duplicate_groups` to avoid that cost if only the groups are needed.
    """
    plan = _JaccardJoinPlan(docs, threshold, width, sets_per_block)
    links = plan.links(plan.seats(), count_links=True)
    link_counts = links.groupBy(col("a").alias("set_key")).agg(
        F.sum("n_links").alias("others")
    )
    n_links = col("copies") - 1 + coalesce("others", lit(0))
    sets = (
        plan.components(links)
        .join(link_counts, "set_key", "left")
        .withColumn("n_links", n_links)
    )
    return (
        plan.documents(sets).fillna({"n_links": 0}).select(*_RESULT_COLUMNS, "n_links")
    )


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, sets_per_block: int = 256
) -> DataFrame:
    """Compute `jaccard_join` without `n_links`, in linear time on a group of near-duplicates."""
    plan = _JaccardJoinPlan(docs, threshold, width, sets_per_block)
    return plan.documents(plan.groups()).select(*_RESULT_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, sets_per_block: int = 256
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each `jaccard_join` component.

    All columns are preserved. Duplicate rows are reduced to one. Texts without words are never
    linked, so all of them are kept.
    """
    plan = _JaccardJoinPlan(docs, threshold, width, sets_per_block)
    linked_docs = plan.documents(plan.groups()).dropna(subset="component")
    row_counts = stage(linked_docs.groupBy("component", "doc_id", "text_hash").count())
    row_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    canonical_keys = row_counts.groupBy("component").agg(F.min(row_key).alias("keeper"))
    with_canonical = lookup_join(row_counts, canonical_keys, ["component"])
    is_canonical = row_key == col("keeper")
    is_duplicated = col("count") > 1
    retained_docs = exclude_documents(
        docs, with_canonical.filter(~is_canonical | is_duplicated)
    )
    if row_counts.filter(is_duplicated).isEmpty():
        return retained_docs
    return retained_docs.union(
        _select_distinct_rows(docs, with_canonical.filter(is_canonical & is_duplicated))
    )


class _JaccardJoinPlan:
    """The stages of the join, built on a corpus's shingle profiles and distinct candidate sets."""

    def __init__(
        self, docs: DataFrame, threshold: float, width: int, sets_per_block: int
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )
        self._docs = select_id_and_text(docs)
        self._width = width
        self._sets_per_block = sets_per_block
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        total_bytes = count_text_bytes(docs)
        profiler = ShingleSetProfiler(
            width, self._threshold, min(total_bytes.bit_length() + _SPARE_KEY_BITS, 64)
        )
        self._profiles = stage(apply_key_aggregation(self._docs, profiler, total_bytes))
        self._sets = stage(
            self._profiles.filter(col("set_key").isNotNull())
            .groupBy("set_key", "n_shingles")
            .agg(
                count("*").alias("copies"),
                F.min("doc_id").alias("least_id"),
                F.min(struct("doc_id", "text_hash")).alias("sample"),
                any_value("bitmap").alias("bitmap"),
                any_value("hubs").alias("hubs"),
            )
        )

    def seats(self) -> DataFrame:
        """Return one row per set and bucket, for each of the set's blocking keys.

        A set is assigned to its own size band and to the bands of smaller sets it could match. It
        is pruned from a bucket if it has too few remaining shingles to match even the smallest
        build-side set.
        """
        size, numerator, denominator = (
            col("n_shingles"),
            *self._threshold.as_integer_ratio(),
        )

        def could_match(other_size: Column) -> Column:
            return (
                col("rest") * (numerator + denominator)
                >= (size + other_size) * numerator
            )

        bands = sequence(
            _size_band(ceil(size * numerator / denominator)), _size_band(size)
        )
        members = (
            self._sets.select("set_key", size, inline("hubs"))
            .withColumn("band", explode(bands))
            .withColumn("guest", (col("band") < _size_band(size)) | ~could_match(size))
        )
        smallest = F.min(struct(size, "set_key")).alias("smallest")
        build_stats = (
            members.filter("NOT guest")
            .groupBy(*_BAND_KEYS)
            .agg(smallest, count("*").alias("hosts"))
        )
        eligible = lookup_join(
            members,
            build_stats,
            _BAND_KEYS,
            "inner",
            could_match(col("smallest.n_shingles")),
        )
        is_smallest = col("set_key") == col("smallest.set_key")
        return stage(
            eligible.select(
                *_BUCKET_MEMBER_COLUMNS, "hosts", is_smallest.alias("is_smallest")
            )
        )

    @property
    def _block_capacity(self) -> Column:
        sets_within_budget = lit(_SHINGLES_PER_BLOCK) / F.pow(lit(2), "band")
        return least(greatest(sets_within_budget, lit(1)), lit(self._sets_per_block))

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Hash-partition each bucket into blocks, probe-only last. Drop buckets with no pairs."""
        members = members.select(*_BUCKET_MEMBER_COLUMNS)
        capacity = self._block_capacity
        build_count = count_if(~col("guest"))
        probe_count = count_if("guest")
        buckets = members.groupBy(*_BAND_KEYS).agg(
            ceil(build_count / capacity).alias("host_blocks"),
            ceil(probe_count / capacity).alias("guest_blocks"),
            ((build_count > 0) & (build_count + probe_count > 1)).alias("has_pair"),
        )
        key_hash = xxhash64("set_key")
        block = when(col("guest"), col("host_blocks") + pmod(key_hash, "guest_blocks"))
        return lookup_join(
            members, buckets.filter("has_pair").drop("has_pair"), _BAND_KEYS, "inner"
        ).withColumn("block", block.otherwise(pmod(key_hash, "host_blocks")))

    def links(self, members: DataFrame, count_links: bool) -> DataFrame:
        """Filter bucket members by bitmap, then verify the candidates against their texts."""
        signatures = self._sets.select("set_key", "n_shingles", "bitmap")
        screen = partial(jaccard_tiles.screen, self._threshold)
        screen_input = self._in_blocks(members).join(signatures, "set_key")
        candidates = stage(
            _apply_per_tile(
                screen_input, screen, jaccard_tiles.BUCKET_MEMBER_SCHEMA
            ).distinct()
        )

        membership = struct(
            *_BAND_KEYS, "guest", "block", "host_blocks", "guest_blocks"
        )
        candidate_sets = stage_for_join(
            self._in_blocks(candidates)
            .groupBy("set_key")
            .agg(collect_list(membership).alias("seats"))
            .join(
                self._sets.select(*signatures.columns, "copies", "sample.*"), "set_key"
            )
        )
        texts = self._docs.withColumn("text_hash", xxhash64("text"))
        verify_input = (
            lookup_join(texts, candidate_sets, ["doc_id", "text_hash"], "inner")
            .dropDuplicates(["set_key"])
            .select(*signatures.columns, "copies", "seats", "text", inline("seats"))
        )
        verify = partial(
            jaccard_tiles.verify, self._threshold, self._width, count_links
        )
        return stage(_apply_per_tile(verify_input, verify, jaccard_tiles.LINK_SCHEMA))

    def components(self, links: DataFrame) -> DataFrame:
        """Return each set's `least_id`, `copies` and connected `component` under `links`."""
        components = connected_components(links.select("a", "b")).withColumnRenamed(
            "node", "set_key"
        )
        labelled = lookup_join(
            self._sets.select("set_key", "least_id", "copies"), components, ["set_key"]
        )
        return stage(labelled.withColumn("component", coalesce("component", "set_key")))

    def groups(self) -> DataFrame:
        """Compute the `components` of the full similarity graph without finding every link.

        A large bucket is first compared with a single block of its build-side sets, which includes
        the smallest. Sets that this puts in the bucket's largest component need not be compared
        with each other, so a second pass compares only the remaining sets with the whole bucket.
        """
        members = self.seats()
        num_blocks = ceil(col("hosts") / self._block_capacity)
        is_deferred = (pmod(F.hash("set_key"), num_blocks) > 0) & ~col("is_smallest")
        links = self.links(
            members.withColumn("guest", col("guest") | is_deferred), count_links=False
        )
        components = self.components(links)
        large_buckets = members.filter(num_blocks > 1)
        if large_buckets.isEmpty():
            return components
        labelled = large_buckets.join(components, "set_key")
        component_sizes = labelled.groupBy(*_BAND_KEYS, "component").count()
        largest = component_sizes.groupBy(*_BAND_KEYS).agg(
            F.max(struct("count", "component")).alias("largest")
        )
        in_largest = col("component") == col("largest.component")
        second_pass = stage(
            lookup_join(labelled, largest, _BAND_KEYS)
            .withColumn("guest", in_largest)
            .select(*_BUCKET_MEMBER_COLUMNS)
        )
        if second_pass.filter("NOT guest").isEmpty():
            return components
        extra_links = self.links(second_pass, count_links=False).select("a", "b")
        return self.components(
            extra_links.union(components.select("set_key", "component"))
        )

    def documents(self, sets: DataFrame) -> DataFrame:
        """Return each document's profile and `component_id`, plus its set's columns, if any."""
        component_ids = sets.groupBy("component").agg(
            F.min("least_id").alias("component_id")
        )
        has_set = col("set_key").isNotNull()
        labelled_sets = lookup_join(sets, component_ids, ["component"])
        candidate_docs = lookup_join(
            self._profiles.filter(has_set), labelled_sets, ["set_key"]
        )
        singleton_docs = self._profiles.filter(~has_set).withColumn(
            "component_id", col("doc_id")
        )
        return candidate_docs.unionByName(singleton_docs, allowMissingColumns=True)


def _size_band(size: Column) -> Column:
    """Return the size band, which is the bit length of `size`."""
    return length(F.bin(size))


def _apply_per_tile(
    members: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Replicate each set to every tile that includes its block, and apply `compare` per tile."""
    num_paired_blocks = col("host_blocks") + when(col("guest"), 0).otherwise(
        col("guest_blocks")
    )
    tile_keys = [*_BAND_KEYS, "low_block", "high_block"]
    return (
        members.withColumn("other", explode(sequence(lit(0), num_paired_blocks - 1)))
        .withColumn("low_block", least("block", "other"))
        .withColumn("high_block", greatest("block", "other"))
        .drop("other", "host_blocks", "guest_blocks")
        .repartition(get_task_count(members.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(lambda tile: compare(tile), schema)
    )


def _select_distinct_rows(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    join_keys = ["doc_id", "text_hash"]
    keyed_rows = docs.select("doc_id", xxhash64(text_or_empty()), struct("*")).toDF(
        *join_keys, "row"
    )
    matched_rows = lookup_join(
        keyed_rows, keys_df.select(*join_keys), join_keys, "left_semi"
    )
    return matched_rows.dropDuplicates(join_keys).select("row.*")
