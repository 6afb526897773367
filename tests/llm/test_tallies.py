"""Test multi-step, bounded-size key aggregation over a corpus against in-memory counts."""

from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from fieldcost.llm import tallies
from fieldcost.llm.arrays import split_words
from fieldcost.llm.corpus import select_id_and_text, count_text_bytes
from fieldcost.llm.tallies import (
    ChunkRequest,
    Route,
    KeyAggregation,
    apply_key_aggregation,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_ids,
    random_text,
    split_on_whitespace,
)


def compute_word_totals(spark, rows, chunks: int) -> list:
    """Return one row per word occurrence with its `chunk`, `total` count and `vocabulary` size."""
    docs = select_id_and_text(documents(spark, rows))
    corpus_bytes = count_text_bytes(docs)

    class WordTotals(KeyAggregation):
        chunk_bytes = -(-corpus_bytes // chunks)
        result_schema = "chunk long, word binary, total long, vocabulary long"

        def ask(self, chunk: int, docs: pa.Table) -> ChunkRequest:
            words = split_words(docs["text"])
            ones = np.ones(len(words.ids), np.int64)
            tokens = words.vocabulary.take(words.ids)

            def build_result(totals: np.ndarray, summary: list[int]) -> pa.Table:
                columns = [
                    chunk * ones,
                    tokens.cast(pa.binary()),
                    totals[0],
                    summary[0] * ones,
                ]
                return pa.table(columns, names=["chunk", "word", "total", "vocabulary"])

            return ChunkRequest(words.hashes()[words.ids], ones[None], build_result)

        def summarise(self, keys: np.ndarray, totals: np.ndarray) -> list[int]:
            return [len(keys)]

    return apply_key_aggregation(docs, WordTotals(), corpus_bytes).collect()


@pytest.mark.parametrize("texts", [300, 0], ids=["full", "mostly empty chunks"])
def test_three_step_aggregation_matches_global_counts(spark, texts):
    rows = assign_ids(
        [*EDGE_CASE_TEXTS[:-1], *[random_text(n, n % 90, 700) for n in range(texts)]]
    )
    counts = Counter(word for _, text in rows for word in split_on_whitespace(text))
    with patch.object(tallies, "FAN_OUT", 3):
        actual = compute_word_totals(spark, rows, chunks=20)
    assert Counter(bytes(row.word) for row in actual) == counts
    assert all(row[2:] == (counts[bytes(row.word)], len(counts)) for row in actual)


def test_heavily_duplicated_row_does_not_skew_chunks(spark):
    rows = [(7, "once again")] * 2000 + [(n, f"text {n:05d}") for n in range(2000)]
    words_per_chunk = Counter(
        row.chunk for row in compute_word_totals(spark, rows, chunks=16)
    )
    assert max(words_per_chunk.values()) < 1.3 * 8000 / 16


@pytest.mark.parametrize("corpus_bytes", [10**power for power in range(7, 16)])
def test_chunk_size_and_fan_out_stay_bounded_as_corpus_grows(corpus_bytes):
    route = Route.between(-(-corpus_bytes // KeyAggregation.chunk_bytes))
    assert (
        KeyAggregation.chunk_bytes / 2
        < corpus_bytes / route.nodes
        <= KeyAggregation.chunk_bytes
    )
    assert route.fan_out <= tallies.FAN_OUT
    assert route.steps <= 3
