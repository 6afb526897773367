"""A fastText-style binary classifier: a softmax over the mean embedding of a text's subwords.

See Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text classification" (2017).
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldcost.llm import arrays

# Shorter n-grams occur in too many harmless words and would dominate a short text's prediction.
_NGRAM_LENGTHS = (5, 6)
_BUCKET_BITS = 20
_SCORING_BATCH_BYTES = 2 << 20
_BATCH_SIZE = 32
_MIN_STEPS = 300
_EMBEDDING_LEARNING_RATE = 5.0
# Seeds the AdaGrad accumulators, so that much smaller gradients are not scaled up to full steps.
_MIN_GRADIENT = 2e-3
# Smoothing pseudo-count added to every subword, split by the overall label distribution.
_PRIOR_COUNT = 4
# A subword is trained only if its log odds ratio is more than this many standard errors from zero.
_STD_ERROR_MULTIPLIER = 2


class SubwordBags:
    """Bag-of-subwords features for a batch of texts: whole words and character 5- and 6-grams.

    Words are wrapped in boundary markers, and subwords are hashed into buckets. Buckets are stored
    once per distinct word, so frequent words are cheap.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        words = arrays.split_words(texts, trim=string.punctuation)
        marked_words = (
            "<" + "><".join(words.vocabulary.to_numpy(zero_copy_only=False)) + ">"
        )
        lengths = pc.utf8_length(words.vocabulary).to_numpy() + 2
        n_chars = int(lengths.sum())
        code_points = np.frombuffer(marked_words.encode("utf-32-le"), "<u4")[:n_chars]
        remaining = np.repeat(np.cumsum(lengths), lengths) - np.arange(n_chars)

        # One row per character, and one column per type of subword that can start there.
        bucket_table = np.full((n_chars, 1 + len(_NGRAM_LENGTHS)), -1, np.int32)
        bucket_table[arrays.segment_offsets(lengths), 0] = _hash_to_bucket(
            words.hashes()
        )
        hashes = np.zeros(n_chars, np.uint64)
        for length in range(1, max(_NGRAM_LENGTHS) + 1):
            hashes = arrays.extend_hash(hashes, np.roll(code_points, 1 - length))
            if length in _NGRAM_LENGTHS:
                column = 1 + _NGRAM_LENGTHS.index(length)
                bucket_table[:, column] = np.where(
                    remaining >= length, _hash_to_bucket(hashes), -1
                )
        self._buckets = bucket_table[bucket_table >= 0]
        self._per_word = 1 + sum(np.maximum(lengths - n + 1, 0) for n in _NGRAM_LENGTHS)
        self._word_ids = words.ids
        self._per_text = words.lengths
        subword_counts = arrays.segment_sums(self._per_word[words.ids], words.lengths)
        self._sizes = np.maximum(subword_counts, 1)

    def average(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of `values` over each text's buckets, or 0 for a text without words."""
        word_sums = arrays.segment_sums(values[self._buckets], self._per_word)
        return (
            arrays.segment_sums(word_sums[self._word_ids], self._per_text) / self._sizes
        )

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Distribute each text's value evenly over its subwords and sum by bucket."""
        word_sums = np.bincount(
            self._word_ids, np.repeat(text_values / self._sizes, self._per_text)
        )
        return np.bincount(self._buckets, np.repeat(word_sums, self._per_word))

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, bucket) pairs."""
        text_idx, word_ids = _distinct_pairs(
            arrays.segment_ids(self._per_text), self._word_ids
        )
        positions = arrays.concat_ranges(
            arrays.segment_offsets(self._per_word)[word_ids], self._per_word[word_ids]
        )
        return _distinct_pairs(
            np.repeat(text_idx, self._per_word[word_ids]), self._buckets[positions]
        )

    def renumber(self) -> np.ndarray:
        """Remap the buckets in use to consecutive ids from 0 and return their original ids."""
        bucket_ids, local_ids = np.unique(self._buckets, return_inverse=True)
        self._buckets = local_ids.astype(np.min_scalar_type(len(bucket_ids)))
        return bucket_ids


@dataclass
class SubwordClassifier:
    """One embedding per subword bucket, plus the softmax layer's `output` weights and `bias`."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return P(label 1) for each full text. A text without words is scored by the bias only."""
        bucket_logits = self.embeddings @ self.direction
        slices = arrays.slice_by_bytes(texts, _SCORING_BATCH_BYTES)
        return np.concatenate(
            [
                [],
                *(
                    self.softmax(SubwordBags(texts[row_slice]), bucket_logits)
                    for row_slice in slices
                ),
            ]
        )

    @property
    def direction(self) -> np.ndarray:
        """The weight vector that maps an embedding to the logit of label 1 minus that of label 0."""
        return self.output[:, 1] - self.output[:, 0]

    def softmax(self, bags: SubwordBags, bucket_logits: np.ndarray) -> np.ndarray:
        """Return P(label 1). Both layers are linear, so embeddings are projected, then averaged."""
        margin = bags.average(bucket_logits) + self.bias[1] - self.bias[0]
        return np.exp(-np.logaddexp(0, -margin))


def fit(
    texts: pa.ChunkedArray,
    labels: np.ndarray,
    dimensions: int = 4,
    epochs: int = 4,
    seed: int = 0,
) -> SubwordClassifier:
    """Jointly train the embeddings and softmax with AdaGrad on mini-batches of consecutive texts.

    Most subwords are uninformative and would let the model overfit, so each one's learning rate is
    scaled by the strength of its association with the label. Small datasets are trained for more
    than `epochs` passes. With no training data, every text scores 1/3.
    """
    rng = np.random.default_rng(seed)
    model = SubwordClassifier(
        np.zeros((1 << _BUCKET_BITS, dimensions), np.float32),
        rng.normal(size=(dimensions, 2)).astype(np.float32),
        np.log(np.bincount(labels, minlength=2) + [2, 1]),
    )
    batches = []
    for start in range(0, len(labels), _BATCH_SIZE):
        bags = SubwordBags(texts[start : start + _BATCH_SIZE])
        batches.append((bags, bags.renumber(), labels[start : start + _BATCH_SIZE]))
    if not batches:
        return model

    learning_rates = _EMBEDDING_LEARNING_RATE * _log_odds_strength(batches) ** 2
    embedding_grad_sq = np.full(len(learning_rates), _MIN_GRADIENT**2)
    output_grad_sq = bias_grad_sq = _MIN_GRADIENT**2
    class_signs = np.array([-0.5, 0.5])
    for _ in range(max(epochs, -(-_MIN_STEPS // len(batches)))):
        for batch_idx in rng.permutation(len(batches)):
            bags, bucket_ids, batch_labels = batches[batch_idx]
            vectors = model.embeddings[bucket_ids]
            direction = model.direction
            errors = model.softmax(bags, vectors @ direction) - batch_labels
            bucket_grads = bags.spread(errors)
            output_grad = bucket_grads @ vectors
            embedding_grad_sq[bucket_ids] += bucket_grads**2
            output_grad_sq += output_grad @ output_grad
            bias_grad_sq += errors.sum() ** 2
            steps = (
                learning_rates[bucket_ids]
                * bucket_grads
                / np.sqrt(embedding_grad_sq[bucket_ids])
            )
            unit_direction = direction / np.linalg.norm(direction)
            model.embeddings[bucket_ids] = vectors - np.outer(steps, unit_direction)
            model.output -= np.outer(output_grad / np.sqrt(output_grad_sq), class_signs)
            model.bias -= errors.sum() / np.sqrt(bias_grad_sq) * class_signs
    return model


def _log_odds_strength(batches: list) -> np.ndarray:
    """Return each bucket's absolute label log odds ratio minus its error margin, floored at 0."""
    doc_freq = np.zeros((1 << _BUCKET_BITS, 2), np.float32)
    for bags, bucket_ids, batch_labels in batches:
        text_idx, local_ids = bags.distinct()
        label_counts = np.bincount(
            2 * local_ids + batch_labels[text_idx], minlength=2 * len(bucket_ids)
        )
        doc_freq[bucket_ids] += label_counts.reshape(-1, 2)
    label_totals = doc_freq.sum(axis=0, dtype=float) + 1
    doc_freq += _PRIOR_COUNT * label_totals / label_totals.sum()
    log_odds = np.log(
        doc_freq[:, 1] / doc_freq[:, 0] * label_totals[0] / label_totals[1]
    )
    return np.maximum(
        np.abs(log_odds) - _STD_ERROR_MULTIPLIER * np.sqrt((1 / doc_freq).sum(axis=1)),
        0,
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second)
    pairs = pairs[arrays.run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32)
