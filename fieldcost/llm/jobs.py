"""Jobs that run the corpus operators on a data directory, each returning a per-row summary."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from fieldcost.llm.clustering import cluster_vectors
from fieldcost.llm.corpus import read_documents, read_table
from fieldcost.llm.decontamination import find_contamination
from fieldcost.llm.jaccard import find_near_duplicate_groups
from fieldcost.llm.language_model import score_documents
from fieldcost.llm.license_notices import FAMILY_NAMES
from fieldcost.llm.licenses import scan_licenses
from fieldcost.llm.mixing import plan_mix
from fieldcost.llm.pivot_search import find_top_inner_products
from fieldcost.llm.secrets import SECRET_PATTERNS, scan_secrets
from fieldcost.llm.sharding import assign_shards
from fieldcost.llm.token_files import (
    read_token_files,
    resolve_tokenizer_path,
    write_token_files,
)
from fieldcost.llm.toxicity import score_toxicity, train_classifier
from fieldcost.scale.staging import create_scratch_folder

MIX_CONFIG = {"weights": (5, 2, 1), "scale": 1.5, "max_copies": 2}
VOCABULARY_FILE = "byte_bpe_50k.json"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near-duplicates, labelled by its minimum id."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a digest of the matched item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_sort_and_join(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on 80% of `labels` and holding out the rest."""
    docs = read_documents(spark, data_dir)
    model = train_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, query_stride: int = 100
) -> DataFrame:
    """Find the top 10 inner products for each embedding whose id is a multiple of the stride."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_top_inner_products(vectors, col("vec_id") % query_stride == 0)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign embeddings to 16 clusters, with centroid digests and per-cluster and total inertia.

    An inertia that overflows a long is null.
    """
    clustering = cluster_vectors(
        read_table(spark, data_dir, "embeddings"), 16, 64, rounds=3
    )
    inertias = clustering.inertias()
    serialized_centroids = (
        ",".join(map(str, centroid)) for centroid in clustering.centroids
    )
    digests = [
        lit(hashlib.sha256(text.encode()).hexdigest()) for text in serialized_centroids
    ]

    def to_long_or_null(total: int | None) -> Column:
        return lit(total if total is not None and total < 2**63 else None).cast("long")

    def lookup_by_cluster(values: list[Column], element_type: str) -> Column:
        return array(values).cast(f"array<{element_type}>")[col("cluster")]

    return clustering.assignments.withColumns(
        {
            "cluster_inertia": lookup_by_cluster(
                [*map(to_long_or_null, inertias)], "long"
            ),
            "inertia": to_long_or_null(None if None in inertias else sum(inertias)),
            "centroid_sha256": lookup_by_cluster(digests, "string"),
        }
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, top match score and licence family mentions."""

    def format_labels(matches_col: str) -> Column:
        return _sort_and_join(array_distinct(f"{matches_col}.label"))

    scanned = scan_licenses(read_documents(spark, data_dir))
    mentions = F.filter("matches", lambda match: match.notice < len(FAMILY_NAMES))
    return scanned.withColumn("mentions", mentions).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").cast("long").alias("first_word"),
        array_max("mentions.start").cast("long").alias("last_word"),
        format_labels("mentions").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    return score_documents(read_table(spark, data_dir, "documents"))


def export_tokens(docs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write token files, then read them back to return each document's offset and checksum.

    Without `out_dir`, the files go to shared scratch space and last as long as the application.
    """
    output_path = out_dir or create_scratch_folder(docs.sparkSession, "tokens")
    write_token_files(docs, output_path, resolve_tokenizer_path(VOCABULARY_FILE))
    tokens_df = read_token_files(docs.sparkSession, output_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and return each document's offset in them."""
    return export_tokens(read_table(spark, data_dir, "documents"), out_dir)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches."""

    def filter_spans(kinds: Sequence[str]) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[size(filter_spans([kind])).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_spans(kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot. Sharding is by bytes, so `grown_shard` is null."""
    return assign_shards(read_table(spark, data_dir, "documents"), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, with its source's target."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = plan_mix(read_table(spark, data_dir, "documents"), **MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def _sort_and_join(strings: Column) -> Column:
    return array_join(sort_array(strings), ",")
