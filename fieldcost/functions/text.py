"""Column expressions for trimming, comparing and hashing exported text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    nullif,
    octet_length,
    upper,
    xxhash64,
)

from fieldcost.functions.columns import ColumnOrName

# The characters with Unicode's White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def strip_to_null(text: ColumnOrName) -> Column:
    """Strip whitespace and return null if the result is empty."""
    return empty_to_null(strip(text))


def label(text: ColumnOrName) -> Column:
    """Normalize a free-text type, status or trade for comparison by stripping and uppercasing."""
    return upper(strip(text))


def matches_label(text: ColumnOrName, expected: str) -> Column:
    """Check whether the normalized text equals the uppercase label `expected`. Never null."""
    return label(text).eqNullSafe(expected)


def fingerprint(column_names: Sequence[str]) -> tuple[Column, Column]:
    """Return a 128-bit hash of the given string columns, as two longs.

    Spark's hash functions skip nulls, so each value's length is hashed too. This distinguishes
    null from an empty string, and rows that hold the same value in different columns.
    """
    lengths = [coalesce(octet_length(name), lit(-1)) for name in column_names]
    return xxhash64(*column_names, *lengths), xxhash64(
        *lengths, *reversed(column_names)
    )
