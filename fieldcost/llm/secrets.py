"""Secret detection by regex pattern and Shannon entropy, using built-in Spark functions."""

import math
import string
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    col,
    concat,
    explode,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from fieldcost.llm.corpus import select_id_and_text
from fieldcost.llm.expressions import bind_once, cumulative_sum


class SecretPattern(NamedTuple):
    """Flags a `pattern` match as `kind` if its capture `group` has at least `length` characters."""

    kind: str
    pattern: str
    group: int = 0
    length: int = 0


class CharacterClass(NamedTuple):
    """Flags a string over `alphabet` if any window's entropy is at least `bits` per character."""

    kind: str
    alphabet: str
    bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Narrowest alphabet first. About 95% of random 20-character strings meet their class's threshold.
CHARACTER_CLASSES = (
    CharacterClass("random_hex", string.hexdigits, 3.0),
    CharacterClass("random_base36", string.ascii_uppercase + string.digits, 3.5),
    CharacterClass(
        "random_base64", string.ascii_letters + string.digits + "+/_-", 3.75
    ),
)

# Common high-entropy false positives: numbers, UUIDs, multi-word identifiers or paths,
# placeholders, and sequential letters or digits.
ALLOWLIST_PATTERNS = (
    r"^[0-9]+$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}(?![a-z0-9])|[vV]?[0-9]++(?![A-Za-z])|[/_+-])++$",
    r"(?i)example|sample|placeholder|changeme|dummy|xxxxx",
    r"(?i)abcdefgh(ijklmnopqrstuvwxyz)?|01234567(89)?",
)
_WINDOWS_PER_CHUNK = 1024


def scan_secrets(
    docs: DataFrame,
    forms: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
    window: int = 20,
) -> DataFrame:
    """Find strings that match one of the patterns in `forms` or have high entropy.

    Entropy candidates are runs of at least `window` characters from the last character class.
    Matches of the `allowed` patterns are removed from these candidates, but never from `forms`
    matches. Each remaining segment's maximum sliding-window Shannon entropy is compared with the
    threshold of the first class that contains all its characters. One high-entropy segment flags
    the whole candidate, so neither padding nor an allowlisted word can mask a key.

    Returns one row per input row, including duplicates: `doc_id` and `spans` of `kind`, `start`,
    exclusive `end` (both in code points) and `entropy` (null for pattern matches). Spans are sorted
    by start, then by rule order. Null text has no spans, and empty input returns no rows.
    Candidates of any length are evaluated in full, in linear time. No shuffle is required.
    """
    text = col("text")
    span_arrays = [
        _find_pattern_spans(text, rule, rank) for rank, rule in enumerate(forms)
    ]
    span_arrays.append(
        _find_high_entropy_spans(text, classes, allowed, window, first_rank=len(forms))
    )
    kinds = lit([rule.kind for rule in (*forms, *classes)])
    spans = transform(
        sort_array(concat(*span_arrays)),
        lambda span: struct(
            kinds[span.rank].alias("kind"),
            *[span[x].alias(x) for x in ("start", "end", "entropy")],
        ),
    )
    return select_id_and_text(docs).select(
        "doc_id", explode(array(spans)).alias("spans")
    )


def max_window_entropy(text: Column, window: int) -> Column:
    """Compute the maximum Shannon entropy, in bits per character, over all sliding windows.

    `text` must have at least `window` characters. The window advances one character at a time,
    maintaining the sum of c log2 c over its character counts. Each step increments one count and
    decrements another, and both are derived from the characters that remain in the window. The
    string is processed in overlapping chunks to limit memory use. Each chunk is left-padded with a
    window of spaces, and windows that overlap the padding are ignored.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    # A character's contribution to the sum, indexed by how many retained characters differ from it.
    increments = lit([curr - prev for prev, curr in pairwise(terms)][::-1])

    def compute_delta(step: Column) -> Column:
        def get_increment(pos: int) -> Column:
            return increments[
                F.length(replace(step.substr(2, window - 1), step.substr(pos, 1)))
            ]

        return get_increment(window + 1) - get_increment(1)

    def min_window_sum(deltas: Column) -> Column:
        first_sum = aggregate(
            F.slice(deltas, 1, window), lit(terms[-1]), lambda acc, x: acc + x
        )
        reversed_deltas = reverse(F.slice(deltas, window + 1, size(deltas)))
        return first_sum + aggregate(
            reversed_deltas, zero, lambda acc, x: least(acc + x, zero)
        )

    def scan_chunk(chunk: Column) -> Column:
        steps = _split_overlapping_chunks(
            concat(lit(" " * window), chunk), window + 1, 1
        )
        return bind_once(transform(steps, compute_delta), min_window_sum)

    zero = lit(0.0)
    chunks = _split_overlapping_chunks(text, window, _WINDOWS_PER_CHUNK)
    return math.log2(window) - array_min(transform(chunks, scan_chunk)) / window


def _split_overlapping_chunks(text: Column, window: int, num_windows: int) -> Column:
    """Split text into overlapping chunks of `num_windows` windows; the last may have fewer."""
    pattern = f"(?s)(?=(.{{{window},{window + num_windows - 1}}})).{{1,{num_windows}}}"
    return regexp_extract_all(text, lit(pattern), 1)


def _find_pattern_spans(text: Column, rule: SecretPattern, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(regexp_extract(match.text, rule.pattern, rule.group))
            >= rule.length
        )

    matches = F.filter(_find_regex_matches(text, rule.pattern), meets_min_length)
    return transform(matches, lambda match: _build_span(match, lit(rank), lit(None)))


def _find_high_entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allowed: Sequence[str],
    window: int,
    first_rank: int,
) -> Column:
    thresholds = lit([c.bits for c in classes])
    allowlist_regex = "|".join(f"(?:{pattern})" for pattern in allowed) or "(?!)"

    def should_score(segment: Column) -> Column:
        return (F.length(segment) >= window) & ~segment.rlike(allowlist_regex)

    def score_segment(segment: Column) -> Column:
        class_matches = [
            segment.rlike(f"^{_to_regex_class(c.alphabet)}++$") for c in classes
        ]
        class_idx = array_position(array(*class_matches), True).cast("int") - 1
        entropy = F.round(max_window_entropy(segment, window), 6)
        return struct(entropy.alias("entropy"), class_idx.alias("kind"))

    def score_candidate(candidate: Column) -> Column:
        scored = transform(
            F.filter(split(candidate.text, allowlist_regex), should_score),
            score_segment,
        )
        top_segment = array_max(
            F.filter(scored, lambda x: x.entropy >= thresholds[x.kind])
        )
        return bind_once(
            top_segment,
            lambda x: _build_span(candidate, x.kind + first_rank, x.entropy),
        )

    char_regex = _to_regex_class(classes[-1].alphabet)
    spans = transform(
        _find_regex_matches(text, f"(?<!{char_regex}){char_regex}{{{window},}}"),
        score_candidate,
    )
    return F.filter(spans, lambda span: span.entropy.isNotNull())


def _to_regex_class(alphabet: str) -> str:
    return "[" + "".join(c if c.isalnum() else f"\\{c}" for c in alphabet) + "]"


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """Return each match's `text` and `end` offset, the cumulative length of gaps and matches."""

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = cumulative_sum(
            zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        with_offsets = zip_with(
            matches, ends, lambda a, b: struct(a.alias("text"), b.alias("end"))
        )
        return when(size(matches) > 0, with_offsets).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def _build_span(match: Column, rank: Column, entropy: Column) -> Column:
    return struct(
        (match.end - F.length(match.text)).alias("start"),
        rank.alias("rank"),
        match.end.alias("end"),
        entropy.cast("double").alias("entropy"),
    )
