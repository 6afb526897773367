"""Licence notice detection with a positional inverted index, using built-in Spark functions.

Each notice is indexed by the words of its first key phrase that have the highest inverse document
frequency (IDF) across the notices, along with their offsets. Each occurrence of an indexed word in
a document votes for the start position it implies. Positions that get a vote from all of a notice's
indexed words are then verified. The first key phrase is mandatory, so the index causes no false
negatives. No shuffle is required.
"""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exists,
    flatten,
    forall,
    from_json,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fieldcost.llm.corpus import select_id_and_text
from fieldcost.llm.expressions import (
    PLAIN_WORD_PATTERN,
    indices,
    element_or_null,
    bind_once,
    plain_words,
)
from fieldcost.llm.license_notices import NOTICES, Notice

_INDEXED_WORDS = 2
_POSTINGS_SCHEMA = "map<string, array<struct<notice: int, offset: int>>>"
_TEMPLATES_SCHEMA = """array<struct<
    label: string, votes: int, words: array<string>, weights: array<double>,
    phrases: array<struct<offset: int, slack: int, words: array<string>>>>>"""


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    min_score: float = 0.5,
    slack: int = 3,
) -> DataFrame:
    """Find all occurrences of the given licence notices in each document.

    Text is split on non-alphanumeric ASCII characters, and ASCII case is ignored. A notice's first
    key phrase anchors the match; its other words and phrases may be up to `slack` words from their
    expected positions. All key phrases are required. The score is the IDF-weighted fraction of the
    notice's words that are found, and must be at least `min_score`.

    Returns one row per input row, including duplicates: `doc_id`, `n_words`, and `matches` with
    `start` (0-based word offset), `notice` (index into `notices`), `label` and `score`, in that
    order. Null text has zero words, long text is never truncated, and empty input returns no rows.
    """
    postings, templates = _index(notices, slack)

    def scan(words: Column) -> Column:
        hit_positions = F.filter(
            indices(size(words)), lambda pos: words[pos].isin(*postings)
        )
        votes = transform(
            hit_positions,
            lambda pos: _postings_to_votes(
                _nested_literal(postings, _POSTINGS_SCHEMA)[words[pos]], pos
            ),
        )
        templates_col = _nested_literal(templates, _TEMPLATES_SCHEMA)
        candidates = bind_once(
            sort_array(flatten(votes)),
            lambda sorted_votes: _intersect_postings(sorted_votes, templates_col),
        )
        verified = F.filter(
            candidates,
            lambda c: _has_key_phrases(words, c.start, templates_col[c.notice]),
        )
        scored = transform(
            verified, lambda c: _score_match(words, c, templates_col[c.notice], slack)
        )
        matches = sort_array(F.filter(scored, lambda match: match.score >= min_score))
        return struct(
            size(words).cast("long").alias("n_words"), matches.alias("matches")
        )

    scanned = transform(array(plain_words(col("text"))), scan)
    return select_id_and_text(docs).select("doc_id", inline(scanned))


def _index(notices: Sequence[Notice], slack: int) -> tuple[dict, list]:
    """Build the postings lists for the indexed words and a verification template per notice."""
    doc_freq = Counter(
        word for notice in notices for word in set(_tokenize(notice.text))
    )
    idf = {word: math.log(1 + len(notices) / count) for word, count in doc_freq.items()}
    postings, templates = defaultdict(list), []
    for notice_idx, notice in enumerate(notices):
        words = _tokenize(notice.text)
        phrases = [
            {
                "words": _tokenize(phrase),
                "offset": _find_phrase_offset(phrase, words),
                "slack": slack if i else 0,
            }
            for i, phrase in enumerate(notice.key_phrases or [notice.text])
        ]
        anchor_words = enumerate(phrases[0]["words"], phrases[0]["offset"])
        rarest = sorted(anchor_words, key=lambda x: (idf[x[1]], len(x[1])))[
            -_INDEXED_WORDS:
        ]
        for offset, word in rarest:
            postings[word].append({"notice": notice_idx, "offset": offset})
        text_fields = {
            "words": words,
            "weights": [idf[word] for word in words],
            "phrases": phrases,
        }
        templates.append({"label": notice.label, "votes": len(rarest), **text_fields})
    return postings, templates


def _tokenize(text: str) -> list[str]:
    return re.findall(PLAIN_WORD_PATTERN, text.encode().lower().decode())


def _find_phrase_offset(phrase: str, words: list[str]) -> int:
    phrase_words = _tokenize(phrase)
    for offset in range(len(words)):
        if phrase_words and words[offset : offset + len(phrase_words)] == phrase_words:
            return offset
    raise ValueError(f"the key phrase {phrase!r} is not part of its notice")


def _nested_literal(value: dict | list, schema: str) -> Column:
    """Build a nested literal from JSON, which Spark parses once at planning time."""
    return from_json(lit(json.dumps(value)), schema)


def _postings_to_votes(postings: Column, position: Column) -> Column:
    return transform(
        postings,
        lambda p: struct(
            (position - p.offset).alias("start"), p.notice.alias("notice")
        ),
    )


def _intersect_postings(votes: Column, templates: Column) -> Column:
    """Filter sorted votes to the start positions that all of a notice's indexed words agree on."""
    return F.filter(
        votes,
        lambda vote, i: element_or_null(votes, i + templates[vote.notice].votes - 1)
        == vote,
    )


def _has_key_phrases(words: Column, start: Column, template: Column) -> Column:
    def has_phrase(phrase: Column) -> Column:
        expected_pos = start + phrase.offset
        length = size(phrase.words)
        return exists(
            sequence(expected_pos - phrase.slack, expected_pos + phrase.slack),
            lambda pos: when(pos >= 0, F.slice(words, pos + 1, length) == phrase.words),
        )

    return forall(template.phrases, has_phrase)


def _score_match(
    words: Column, candidate: Column, template: Column, slack: int
) -> Column:
    def matched_weight(word: Column, offset: Column) -> Column:
        expected_pos = candidate.start + offset
        is_found = exists(
            sequence(expected_pos - slack, expected_pos + slack),
            lambda pos: element_or_null(words, pos) == word,
        )
        return when(is_found, template.weights[offset]).otherwise(0.0)

    def sum_weights(weights: Column) -> Column:
        return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)

    score = sum_weights(transform(template.words, matched_weight)) / sum_weights(
        template.weights
    )
    return struct(
        greatest(candidate.start, lit(0)).alias("start"),
        candidate.notice.alias("notice"),
        template.label.alias("label"),
        score.alias("score"),
    )
