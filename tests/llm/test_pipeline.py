"""Test the pipeline stages on a synthetic corpus that contains rows for each filter to remove."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    collect_filtered_rows,
    random_text,
    write_tables,
)

BENCHMARK_TEXT = random_text(999, 25)
CLEAN_ROWS = [
    *[(n, random_text(n, 80), ("books", "web", None)[n % 3]) for n in range(150)],
    *[
        (200 + n, text, "web")
        for n, text in enumerate(EDGE_CASE_TEXTS)
        if text != "ONE"
    ],
    (None, random_text(998, 80), "web"),
]
# 'grumblewort' is a made-up insult.
TOXIC_ROWS = [
    (n, f"grumblewort {random_text(n, 40)} grumblewort", "web") for n in range(300, 340)
]
DUPLICATE_ROWS = [
    (400, random_text(1, 80), "books"),
    (401, random_text(2, 80) + " edited", "web"),
    CLEAN_ROWS[3],
]
CONTAMINATED_ROWS = [(500, f"{random_text(500, 60)} {BENCHMARK_TEXT}", "books")]


def write_input_tables(directory, rows) -> str:
    labels = [{"doc_id": row[0], "toxic": int(row in TOXIC_ROWS)} for row in rows[::2]]
    return write_tables(
        directory,
        documents=make_documents_table(rows),
        labels=pa.Table.from_pylist(
            labels, pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
        ),
        benchmark=pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
    )


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("corpus")
    data_dir = write_input_tables(
        base_dir, CLEAN_ROWS + TOXIC_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {}
    for name, run_stage in corpus_pipeline.STAGES:
        run_stage(spark, docs, data_dir).write.parquet(str(base_dir / name))
        docs = stage_outputs[name] = spark.read.parquet(str(base_dir / name))
    return stage_outputs


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        ("toxicity", CLEAN_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS),
        ("near_duplicates", CLEAN_ROWS + CONTAMINATED_ROWS),
        ("decontamination", CLEAN_ROWS),
    ],
)
def test_filter_stage_removes_only_targeted_rows(results, stage, expected):
    assert collect_filtered_rows(results[stage], 3) == Counter(expected)


def test_token_output_contains_every_mixed_row(results):
    mixed = collect_filtered_rows(results["mixing"], 3)
    assert mixed.keys() <= set(CLEAN_ROWS)
    assert max(mixed.values()) == 2
    written = results["token_output"].orderBy("start").collect()
    assert Counter(row.doc_id for row in written) == Counter(
        row[0] for row in mixed.elements()
    )
    assert [row.start for row in written[1:]] == [
        row.start + row.n_tokens for row in written[:-1]
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    index_df = corpus_pipeline.run(
        spark, write_input_tables(tmp_path, []), str(tmp_path / "tokens")
    )
    assert index_df.collect() == []
    assert (tmp_path / "tokens/manifest").is_dir()
