"""Document scoring with an n-gram language model trained on the corpus itself.

The model is never pruned, and never materialized on a single node. Each chunk of documents fetches
the corpus-wide counts of its own n-grams, builds the part of the backoff automaton reachable from
its texts, and scores the texts with it.
"""

import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldcost.llm.arrays import segment_sums
from fieldcost.llm.backoff import BackoffAutomaton, NGrams
from fieldcost.llm.corpus import select_id_and_text, count_text_bytes
from fieldcost.llm.tallies import ChunkRequest, KeyAggregation, apply_key_aggregation

# The lowest bit of a key is set for unigrams only. The other 63 bits come from the n-gram's hash.
_WORD_FLAG = np.uint64(1)


def score_documents(
    docs: DataFrame,
    order: int = 3,
    folds: int = 7,
    held_out_fold: int | None = 2,
    smoothing: float = 2.0,
) -> DataFrame:
    """Score every document with a model trained on all documents outside the held-out fold.

    A document's fold is the CRC-32 of its id as a string, modulo `folds`. Text is split on ASCII
    whitespace, ignoring ASCII case, and an end token is appended. A context seen c times gets
    `smoothing` * c ** 0.9 pseudo-counts from the next shorter context. This approximates the
    Witten-Bell count of distinct following tokens, which would need another pass.

    Returns one row per row of `docs`: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens`, `base_score` (log10 probability under an add-one unigram model),
    `score` (log10 probability under the n-gram model) and `perplexity`. A null or empty text has
    only the end token. Rows with a null id are used for training, and duplicate rows count once per
    occurrence. A text is never split, and needs about 50 times its size in Python worker memory.
    Empty input returns no rows.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("the order and the smoothing must be positive")
    scorer = _DocumentScorer(order, folds, held_out_fold, smoothing)
    return apply_key_aggregation(
        select_id_and_text(docs), scorer, count_text_bytes(docs)
    )


@dataclass(frozen=True)
class _DocumentScorer(KeyAggregation):
    order: int
    folds: int
    held_out_fold: int | None
    smoothing: float

    # Larger chunks deduplicate more n-grams locally, so fewer keys are shuffled.
    chunk_bytes = 6 << 20
    result_schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
        " base_score double, score double, perplexity double"
    )

    def ask(self, chunk: int, docs: pa.Table) -> ChunkRequest:
        held_out = np.array(
            [self._is_held_out(doc_id) for doc_id in docs["doc_id"].to_pylist()]
        )
        ngrams = NGrams(docs["text"], self.order, counted=~held_out)
        keys = ngrams.hash
        unigram_slice = ngrams.by_length[0]
        keys[unigram_slice] |= _WORD_FLAG
        keys[unigram_slice.stop :] &= ~_WORD_FLAG
        score_chunk = partial(self._score, docs["doc_id"], held_out, ngrams)
        return ChunkRequest(keys, ngrams.count[None], score_chunk)

    def summarise(self, keys: np.ndarray, totals: np.ndarray) -> list[int]:
        """Return the total and distinct counts of training tokens."""
        word_counts = totals[0, keys & _WORD_FLAG > 0]
        return [int(word_counts.sum()), int(np.count_nonzero(word_counts))]

    def _is_held_out(self, doc_id: int | None) -> bool:
        return (
            doc_id is not None
            and zlib.crc32(b"%d" % doc_id) % self.folds == self.held_out_fold
        )

    def _score(
        self, doc_ids, held_out, ngrams: NGrams, totals: np.ndarray, summary
    ) -> pa.Table:
        (counts,), (train_tokens, vocab_size) = totals, summary
        add_one_total = train_tokens + vocab_size + 1
        model = BackoffAutomaton(
            ngrams, counts, add_one_total, lambda count: self.smoothing * count**0.9
        )
        scores = segment_sums(model.traverse(), ngrams.lengths)
        word_counts = counts[ngrams.by_length[0]][ngrams.tape]
        add_one_log_probs = np.log10((word_counts + 1) / add_one_total)
        return pa.table(
            {
                "doc_id": doc_ids,
                "held_out": held_out,
                "n_tokens": ngrams.lengths,
                "n_known": segment_sums(word_counts > 0, ngrams.lengths, np.int64),
                "train_tokens": np.full(len(doc_ids), train_tokens, np.int64),
                "base_score": segment_sums(add_one_log_probs, ngrams.lengths),
                "score": scores,
                "perplexity": 10 ** (-scores / ngrams.lengths),
            }
        )
