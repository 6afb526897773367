"""Test the backoff automaton against the smoothing formula applied to in-memory n-gram counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fieldcost.llm import jobs
from fieldcost.llm.backoff import BackoffAutomaton, NGrams
from fieldcost.llm.language_model import score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_ids,
    random_text,
    split_on_whitespace,
)

END_TOKEN = b""
TEXTS = [
    *EDGE_CASE_TEXTS * 4,
    *[random_text(n, 3 * n, 30) for n in range(80)],
    random_text(1, 20_000, 300),
]
ROWS = [*assign_ids(TEXTS), (None, "w1 w2"), (7, "w3 w1"), (7, "w3 w1")]


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def events(text: str | None, order: int):
    tokens = [END_TOKEN, *split_on_whitespace(text), END_TOKEN]
    return [tuple(tokens[max(i + 1 - order, 0) : i + 1]) for i in range(1, len(tokens))]


def compute_reference_scores(rows, order: int) -> dict:
    train_events = [
        x
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for x in events(text, order)
    ]
    counts = Counter(
        event[start:] for event in train_events for start in range(len(event))
    )
    context_counts = Counter(ngram[:-1] for ngram in counts.elements())
    add_one_total = len(train_events) + len({event[-1] for event in train_events}) + 1

    def compute_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / add_one_total
        backoff_mass = 2 * max(context_counts[ngram[:-1]], 1) ** 0.9
        return (counts[ngram] + backoff_mass * compute_probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + backoff_mass
        )

    def compute_metrics(doc_id: int | None, ngrams: list[tuple]) -> tuple:
        num_in_vocab = sum(counts[ngram[-1:]] > 0 for ngram in ngrams)
        base_score, score = (
            sum(math.log10(compute_probability(g[-n:])) for g in ngrams)
            for n in (1, order)
        )
        return (
            is_held_out(doc_id),
            len(ngrams),
            num_in_vocab,
            len(train_events),
            base_score,
            score,
        )

    return {
        doc_id: compute_metrics(doc_id, events(text, order)) for doc_id, text in rows
    }


@pytest.mark.parametrize(
    ("rows", "order"),
    [
        *[(ROWS, n) for n in (1, 2, 3, 5)],
        ([x for x in ROWS if is_held_out(x[0])], 3),
        ([], 3),
    ],
    ids=["1", "2", "3", "5", "nothing to train on", "empty"],
)
def test_scores_match_smoothing_formula(spark, rows, order):
    actual = score_documents(documents(spark, rows), order).collect()
    expected = compute_reference_scores(rows, order)
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        assert row[1:7] == pytest.approx(expected[row.doc_id], rel=1e-11)


def test_next_token_probabilities_sum_to_one():
    train_texts = ["a b a b c", "b a a"]
    next_tokens = ["a", "b", "c", "unknown", ""]
    texts = pa.array(train_texts + [f"a b {token}" for token in next_tokens])
    ngrams = NGrams(texts, 3, counted=np.arange(len(texts)) < len(train_texts))
    log_probs = BackoffAutomaton(
        ngrams, ngrams.count, 10 + 4 + 1, lambda count: 0.5 * count
    ).traverse()
    third_token_indices = (np.cumsum(ngrams.lengths) - ngrams.lengths)[
        len(train_texts) :
    ] + 2
    assert (10 ** log_probs[third_token_indices]).sum() == pytest.approx(1)


def test_model_beats_unigram_baseline_on_held_out_text_and_reuses_shuffle(
    spark, samples
):
    scores_df = jobs.language_model_scores(spark, str(samples / "sf0.01"))
    held_out = [row for row in scores_df.collect() if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    assert "ReusedExchange" in scores_df._jdf.queryExecution().executedPlan().toString()
