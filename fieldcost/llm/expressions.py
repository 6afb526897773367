"""Column expressions for text and array processing."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
    zip_with,
)

# Matches a word delimited by non-alphanumeric ASCII characters. The delimiters are listed
# individually because Java's regex engine matches them much faster than ranges.
PLAIN_WORD_PATTERN = (
    "[^" + "".join(rf"\x{n:02x}" for n in range(128) if not chr(n).isalnum()) + "]+"
)


def text_or_empty(name: str = "text") -> Column:
    """Cast the named column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def plain_words(text: Column) -> Column:
    """Tokenize text into ASCII-lowercased words, dropping ASCII punctuation."""
    return regexp_extract_all(ascii_lower(text), lit(PLAIN_WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the tokens separated by ASCII whitespace."""
    return regexp_count(text, lit(r"\S+")).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    An expression referenced inside a higher-order function's lambda is re-evaluated for every
    element, which would make processing a text quadratic in its length.
    """
    return transform(F.array(value), lambda bound: func(bound))[0]


def indices(count: Column) -> Column:
    """Return the integers from 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def element_or_null(array: Column, index: Column) -> Column:
    """Return the element at a zero-based index, or null if the index is out of bounds.

    `get` does the same, but the optimizer treats its result as non-nullable if the elements are.
    """
    return when((index >= 0) & (index < size(array)), array[index])


def cumulative_sum(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array, computed in O(log n) passes."""

    def add_shifted(totals: Column, pass_index: Column) -> Column:
        offset = call_function("shiftleft", lit(1), pass_index)
        shifted = concat(
            array_repeat(lit(0), offset), F.slice(totals, 1, size(totals) - offset)
        )
        return zip_with(totals, shifted, lambda x, y: x + y)

    def scan(values: Column) -> Column:
        num_passes = ceil(log2(size(values))).cast("int")
        return aggregate(indices(num_passes), values, add_shifted)

    return bind_once(numbers, scan)
