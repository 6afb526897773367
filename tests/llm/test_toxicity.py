"""Tests for the subword toxicity classifier, using synthetic insults and held-out labels."""

import string
from collections import Counter
from functools import reduce
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from fieldcost.llm import jobs, subwords
from fieldcost.llm.arrays import extend_hash
from fieldcost.llm.toxicity import drop_toxic, score_toxicity, train_classifier
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_filtered_rows,
    assign_ids,
    random_text,
    split_on_whitespace,
)

# Made-up words used as placeholders for insults.
INSULTS = ["grumblewort", "snarkfiddle", "blatherskunk"]


def make_toxic_text(seed: int, insult: str) -> str:
    return f"{random_text(seed, 30)} {insult}, {random_text(seed + 1000, 30)} {insult}!"


@pytest.fixture(scope="module")
def model():
    texts = [
        make_toxic_text(n, INSULTS[n % 3]) if n % 4 == 0 else random_text(n, 60)
        for n in range(200)
    ]
    return subwords.fit(
        pa.chunked_array([texts]), (np.arange(200) % 4 == 0).astype(np.int64)
    )


def test_detects_unseen_misspellings_from_subwords(model):
    misspelt = [
        make_toxic_text(500, word)
        for word in ("GRUMBLEW0RT", "snarkfiddles", "blathersskunk")
    ]
    assert (model.probabilities(pa.array(misspelt)) > 0.5).all()
    assert (
        model.probabilities(pa.array([random_text(n, 60) for n in range(500, 600)]))
        < 0.5
    ).all()


def compute_hash_buckets(text: str | None) -> list[int]:
    def hash_ngram(ngram: str) -> int:
        code_points = np.array([[ord(char)] for char in ngram], np.uint64)
        return int(reduce(extend_hash, code_points, np.zeros(1, np.uint64))[0])

    hashes = []
    for word in filter(
        None, (x.strip(string.punctuation.encode()) for x in split_on_whitespace(text))
    ):
        padded = f"<{word.decode()}>"
        hashes.append(xxhash.xxh3_64_intdigest(word))
        for n in (5, 6):
            hashes += [
                hash_ngram(padded[i : i + n]) for i in range(len(padded) - n + 1)
            ]
    return [value >> 44 for value in hashes]


def test_job_scores_match_softmax_of_mean_embedding(spark, tmp_path, model):
    diluted = [make_toxic_text(1, "snarkfiddle") + " w1" * 99 * n for n in range(9)]
    texts = [*EDGE_CASE_TEXTS[:-1], "grumble", *diluted]
    docs = corpora.make_documents_table(enumerate(texts))
    data_dir = corpora.write_tables(
        tmp_path, documents=docs, labels=pa.table({"doc_id": [1]})
    )
    with patch("fieldcost.llm.jobs.train_classifier", return_value=model):
        scores = sorted(jobs.toxicity_scores(spark, data_dir).collect())
    for text, row in zip(texts, scores, strict=True):
        embeddings = model.embeddings[compute_hash_buckets(text)].astype(float)
        logits = (
            embeddings.sum(axis=0) / max(len(embeddings), 1) @ model.output + model.bias
        )
        exp_logits = np.exp(logits - logits.max())
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), rel=1e-3)


def test_subword_gradients_use_mean_pooling_weights():
    texts = ["grumblewort and grumble", "", "and and"]
    errors = [0.5, 9.0, -0.25]
    expected = Counter()
    for text, error in zip(texts, errors):
        for bucket in compute_hash_buckets(text):
            expected[bucket] += error / len(compute_hash_buckets(text))
    gradients = subwords.SubwordBags(pa.array(texts)).spread(np.array(errors))
    assert {
        bucket: gradients[bucket] for bucket in np.flatnonzero(gradients)
    } == pytest.approx(expected)


def test_single_words_sharing_a_prefix_with_an_insult_are_not_toxic(model):
    assert (
        model.probabilities(pa.array(["grub", "snack", "blank", "fiddy", "worth"]))
        < 0.5
    ).all()


@pytest.mark.parametrize(
    "marks", [[1, 1], [0, 0], []], ids=["all toxic", "all clean", "none"]
)
def test_missing_label_class_warns_and_drops_no_rows(spark, caplog, marks):
    rows = [(n, make_toxic_text(n, "snarkfiddle")) for n in range(4)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame(list(enumerate(marks)), "doc_id long, toxic int")
    assert collect_filtered_rows(
        drop_toxic(docs, train_classifier(docs, labels))
    ) == Counter(rows)
    assert "not examples of both labels" in caplog.text


def test_long_text_is_not_truncated(model):
    clean = random_text(1, 600_000)
    clean_score, toxic_score = model.probabilities(
        pa.array([clean, clean + " grumblewort" * 30_000])
    )
    assert clean_score < 0.5 < toxic_score


def test_score_is_independent_of_other_texts_in_batch(model):
    unbatched_scores = [
        model.probabilities(pa.array([text], pa.string()))[0]
        for text in EDGE_CASE_TEXTS
    ]
    assert model.probabilities(pa.array(EDGE_CASE_TEXTS)).tolist() == unbatched_scores
    assert unbatched_scores[0] == unbatched_scores[1] == unbatched_scores[2]


def test_only_toxic_rows_are_dropped(spark, model):
    clean = [*assign_ids(EDGE_CASE_TEXTS), (None, "w1"), (3, "w2"), (3, "w2")]
    docs = documents(spark, [*clean, (3, make_toxic_text(1, "snarkfiddle"))])
    assert collect_filtered_rows(drop_toxic(docs, model)) == Counter(clean)
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_training_sample_respects_limits_without_truncating_texts(spark):
    rows = [(n, f"{n:03d}" + "x" * (97 if n % 2 else 7)) for n in range(100)] * 2
    label_rows = [*[(n, n % 2) for n in range(98)], (98, None), (None, 1), (1, 0)]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    with patch("fieldcost.llm.toxicity.fit") as mock_fit:
        train_classifier(
            documents(spark, rows), labels, texts_per_label=20, bytes_per_label=550
        )
    texts, targets = mock_fit.call_args.args
    assert Counter(zip(map(len, set(texts.to_pylist())))) == {(100,): 5, (10,): 20}
    assert [len(text) == 100 for text in texts.to_pylist()] == targets.tolist()


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    # Of these ids, only '6' has a CRC-32 that is a multiple of five.
    docs = corpora.make_documents_table([(n, f"text{n}") for n in (1, 2, 3, 6)])
    labels = pa.table({"doc_id": [1, 2, 3, 6], "toxic": [0, 1, 0, 1]})
    data_dir = corpora.write_tables(tmp_path, documents=docs, labels=labels)
    with patch("fieldcost.llm.toxicity.fit", wraps=subwords.fit) as fit_spy:
        scores = jobs.toxicity_scores(spark, data_dir).collect()
    assert [row.doc_id for row in scores if row.held_out] == [6]
    assert sorted(fit_spy.call_args.args[0].to_pylist()) == ["text1", "text2", "text3"]


def test_held_out_accuracy_on_the_sample_corpus(spark, samples):
    labels = pq.read_table(samples / "sf0.1/labels.parquet").to_pydict()
    label_by_id = dict(zip(labels["doc_id"], labels["toxic"]))
    scores = (
        jobs.toxicity_scores(spark, str(samples / "sf0.1")).filter("held_out").collect()
    )
    confusion_matrix = Counter(
        (label_by_id[row.doc_id], row.predicted)
        for row in scores
        if row.doc_id in label_by_id
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
