"""Weighted backoff automaton for the subset of an n-gram model reachable from a batch of texts.

See Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language
models" (2003).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from fieldcost.llm.arrays import extend_hash, sort_and_group_keys, split_words

ROOT_STATE = 0
# A newline is never a word, so its code point can serve as the end-of-text token's hash.
_END_TOKEN_HASH = np.uint64(ord("\n"))
_LANE_SIZE = 64


class NGrams:
    """Distinct n-grams in a batch of texts, with IDs ordered by length, context and last token.

    The texts are concatenated into one token array, `tape`. Each is followed by the `end` token,
    which is also a text's initial context. ID 0 is the empty n-gram. Every other n-gram has a
    `context` (all but its last `token`), a `suffix` (all but its first token) and a `hash`.
    """

    def __init__(self, texts: pa.ChunkedArray, order: int, counted: np.ndarray):
        words = split_words(texts)
        self.end = len(words.vocabulary)
        self.lengths = words.lengths + 1
        self.tape = np.insert(words.ids, np.cumsum(words.lengths), self.end)
        token_hashes = np.append(words.hashes(), _END_TOKEN_HASH)
        is_counted = np.repeat(counted, self.lengths)

        self.context, self.token, self.suffix, self.count = np.zeros((4, 1), np.int32)
        self.hash = np.zeros(1, np.uint64)
        self.by_length = []
        # IDs of the (n-1)-grams ending at each position (suffix) and just before it (context).
        suffix_ids = context_ids = np.full(len(self.tape), ROOT_STATE, np.int32)
        for length in range(1, order + 1):
            positions = np.flatnonzero(context_ids >= 0)
            codes = self.code(context_ids[positions], self.tape[positions])
            sort_order, starts, ranks = sort_and_group_keys(codes.view(np.uint64))
            first_pos = positions[sort_order[starts]]
            context = context_ids[first_pos]
            token = self.tape[first_pos]
            suffix = suffix_ids[first_pos]
            count = np.bincount(
                ranks[is_counted[positions]], minlength=len(starts)
            ).astype(np.int32)

            first_id = len(self.hash)
            self.by_length.append(slice(first_id, first_id + len(starts)))
            self.hash = np.append(
                self.hash, extend_hash(self.hash[context], token_hashes[token])
            )
            self.context = np.append(self.context, context)
            self.token = np.append(self.token, token)
            self.suffix, self.count = np.append(self.suffix, suffix), np.append(
                self.count, count
            )
            suffix_ids = np.full(len(self.tape), -1, np.int32)
            suffix_ids[positions] = first_id + ranks
            context_ids = np.roll(
                np.where((self.tape == self.end) & (length > 1), -1, suffix_ids), 1
            )

    def code(self, context: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Encode a context and token as a single integer key that sorts in n-gram ID order."""
        return context.astype(np.int64) * (self.end + 1) + token


class BackoffAutomaton:
    """Automaton with one state per context and one arc per n-gram seen in training.

    An arc has weight log10 p(w | h), where p(w | h) = (c(h w) + a p(w | h')) / (c(h) + a), h' is h
    without its first token, and a is `prior(c(h))`. For any other token, state h has a failure arc
    to h' with weight log10 (a / (c(h) + a)). The root has an arc for every token, with the add-one
    probability (c + 1) / `add_one_total`, so backoff always terminates.
    """

    def __init__(
        self,
        ngrams: NGrams,
        counts: np.ndarray,
        add_one_total: int,
        prior: Callable[[np.ndarray], np.ndarray],
    ):
        self._grams = ngrams
        num_states = ngrams.by_length[-1].start
        prior_strength = prior(np.maximum(counts[:num_states], 1))
        self._failure_weight = np.log10(
            prior_strength / (counts[:num_states] + prior_strength)
        )

        probs = (counts + 1) / add_one_total
        target = np.zeros(len(counts), np.int32)
        for length, id_slice in enumerate(ngrams.by_length, 1):
            context = ngrams.context[id_slice]
            suffix = ngrams.suffix[id_slice]
            ngram_ids = np.arange(id_slice.start, id_slice.stop, dtype=np.int32)
            is_state = (counts[id_slice] > 0) & (ngram_ids < num_states)
            if length > 1:
                alpha = prior_strength[context]
                probs[id_slice] = (counts[id_slice] + alpha * probs[suffix]) / (
                    counts[context] + alpha
                )
                is_state &= ngrams.token[id_slice] != ngrams.end
            target[id_slice] = np.where(is_state, ngram_ids, target[suffix])

        arcs = np.flatnonzero((counts > 0) | (ngrams.context == ROOT_STATE))[1:]
        self._codes = ngrams.code(ngrams.context[arcs], ngrams.token[arcs])
        self._weight = np.log10(probs[arcs])
        self._target = target[arcs]

    def traverse(self) -> np.ndarray:
        """Run the automaton over the token array and return each token's accumulated weight.

        A state depends only on the last few tokens, so the array is split into lanes that advance
        in lockstep after warming up on those tokens. The step count is independent of text length.
        """
        tokens = self._grams.tape
        warmup = len(self._grams.by_length) - 1
        lane_starts = np.arange(0, len(tokens), _LANE_SIZE)
        states = np.full(len(lane_starts), ROOT_STATE)
        weights = np.zeros((len(lane_starts), warmup + _LANE_SIZE))
        for step in range(warmup + _LANE_SIZE):
            weights[:, step] = self._advance(
                states, tokens.take(lane_starts + step - warmup, mode="wrap")
            )
        return weights[:, warmup:].ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place by one token, backing off as needed, and return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            # The binary search for arcs is much faster when the lookup keys are sorted.
            lookup_keys = self._grams.code(states[pending], tokens[pending])
            order, *_ = sort_and_group_keys(lookup_keys.view(np.uint64))
            pending = pending[order]
            lookup_keys = lookup_keys[order]
            state = states[pending]
            arc = np.minimum(
                np.searchsorted(self._codes, lookup_keys), len(self._codes) - 1
            )
            has_arc = self._codes[arc] == lookup_keys
            weights[pending] += np.where(
                has_arc, self._weight[arc], self._failure_weight[state]
            )
            states[pending] = np.where(
                has_arc, self._target[arc], self._grams.suffix[state]
            )
            pending = pending[~has_arc]
        return weights
