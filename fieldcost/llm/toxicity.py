"""Train a toxicity classifier on labelled documents and use it to score a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, xxhash64

from fieldcost.llm.corpus import select_id_and_text, stage_for_join, limit_arrow_batches
from fieldcost.llm.expressions import text_or_empty
from fieldcost.llm.memory import returned_memory
from fieldcost.llm.subwords import SubwordClassifier, fit
from fieldcost.notices import logger
from fieldcost.scale.staging import stage


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 3000,
    bytes_per_label: int = 16 << 20,
    seed: int = 0,
) -> SubwordClassifier:
    """Train a classifier on the documents listed in `labels` (`doc_id`, `toxic`).

    Training uses a stratified random sample of whole texts, capped by both `texts_per_label` and
    `bytes_per_label`. The model is therefore independent of class imbalance, and only the sample
    is collected to the driver. Null ids and labels are ignored. Any non-zero label marks a
    document as toxic, even if another row conflicts with it. Duplicate rows count once.

    Training requires examples of both classes. If either is missing, a warning is logged and the
    returned classifier scores every text as one third, so that none is dropped.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") != 0).alias("toxic")
    )
    texts = select_id_and_text(docs).withColumn(
        "draw", xxhash64(lit(seed), "doc_id", "text")
    )
    text_sizes = texts.select("doc_id", "draw", octet_length("text").alias("bytes"))
    labelled = text_sizes.filter(col("bytes") <= bytes_per_label).join(
        doc_labels, "doc_id"
    )
    eligible = stage(labelled.distinct())
    toxic, non_toxic = (
        eligible.filter(col("toxic") == label).orderBy("draw").limit(texts_per_label)
        for label in (True, False)
    )
    within_budget = (
        F.sum("bytes").over(Window.partitionBy("toxic").orderBy("draw"))
        <= bytes_per_label
    )
    sampled_ids = (
        toxic.union(non_toxic).withColumn("fits", within_budget).filter("fits")
    )
    sample = texts.join(stage_for_join(sampled_ids), ["doc_id", "draw"]).dropDuplicates(
        ["draw"]
    )
    # The classes were sampled at different rates, so a second hash is needed to interleave them.
    with_sort_key = sample.select(xxhash64("draw").alias("turn"), "text", "toxic")
    table = with_sort_key.toArrow().sort_by("turn")
    if len(table["toxic"].unique()) < 2:
        logger.warning(
            "no text will count as toxic, as there are not examples of both labels"
        )
        table = table[:0]
    return fit(table["text"], table["toxic"].to_numpy().astype(np.int64), seed=seed)


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return `doc_id` and a toxicity `score` from 0 to 1 for the full text of each row.

    Null and empty texts all get the same score, determined by the model's bias. Duplicate rows are
    each scored, and empty input returns no rows. Long texts are averaged without truncation and
    need up to about 50 times their size in Python worker memory. No shuffle is required.
    """
    return docs.select("doc_id", _score(docs, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: SubwordClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, keeping all columns."""
    return docs.filter(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: SubwordClassifier) -> Column:
    limit_arrow_batches(docs.sparkSession)
    # Safe to broadcast: the model's size is fixed by its bucket count and dimensions.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        with returned_memory():
            return pa.array(
                SubwordClassifier(**broadcast_model.value).probabilities(texts)
            )

    return toxicity(text_or_empty())
