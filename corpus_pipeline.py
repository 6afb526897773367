"""Pipeline that converts raw documents into token files for training.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR

Every stage takes the session, the documents output by the previous stage, and the data directory.
Each result is written to Parquet before the next stage reads it, so losing an executor never
recomputes an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fieldcost.llm import jobs
from fieldcost.llm.corpus import read_documents, read_table
from fieldcost.llm.decontamination import drop_contaminated
from fieldcost.llm.jaccard import drop_near_duplicates
from fieldcost.llm.mixing import mix_sources
from fieldcost.llm.toxicity import drop_toxic, train_classifier
from fieldcost.scale.staging import create_scratch_folder, scratch_scope
from fieldcost.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents flagged as toxic by a classifier trained on the `labels` table.

    Nothing is dropped unless both classes have labelled documents. Each row is classified on its
    full text only, with null treated as empty, so duplicate rows are kept or dropped together.
    Other columns pass through, including nulls, and empty input gives empty output.
    """
    return drop_toxic(docs, train_classifier(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Full texts are compared. Rows whose text is null or has no words are all kept; other duplicate
    rows are reduced to one. Null ids sort last. Other columns pass through, and empty input gives
    empty output.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a `benchmark` item, or all of a shorter item.

    Full texts are searched. Null and empty texts are kept, and duplicate rows are kept or dropped
    together. Other columns pass through, including nulls, and empty input gives empty output.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, keeping its id, so that sources meet their targets.

    Documents are never truncated. A null source is treated as a separate source, a null text has
    zero words, and duplicate rows count individually. Other columns pass through, and empty input
    gives empty output.
    """
    return mix_sources(docs, **jobs.MIX_CONFIG)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the token ids of each row's full text, ordered by document id, and return the index.

    Two copies of a document are therefore adjacent, and null ids sort first. A null or empty text
    yields only the end token id. Other columns are ignored, and empty input gives an empty index.
    """
    return jobs.export_tokens(docs, out_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the index of the token files.

    Files are written to `out_dir`, or by default to scratch space that lasts as long as the
    application.
    """
    docs = read_documents(spark, sf_dir)
    scratch_dir = create_scratch_folder(spark, "corpus")
    for stage_name, stage_fn in STAGES:
        options = (
            {"out_dir": out_dir or f"{scratch_dir}/tokens"}
            if stage_fn is write_tokens
            else {}
        )
        with scratch_scope():
            stage_fn(spark, docs, sf_dir, **options).write.parquet(
                f"{scratch_dir}/{stage_name}"
            )
        docs = spark.read.parquet(f"{scratch_dir}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into token files."
    )
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="a new folder for the token files")
    arguments = parser.parse_args()
    print(
        run(build_session(), arguments.data_dir, arguments.out_dir).count(),
        "documents written",
    )
