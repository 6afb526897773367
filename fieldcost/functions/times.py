"""Wall-clock time expressions, independent of the session time zone and daylight saving time."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_replace,
    rint,
    substring_index,
    to_date,
    trunc,
    weekday,
)

from fieldcost.functions.columns import ColumnOrName, as_column

HOUR = 3600
DAY = 24 * HOUR

# Matches day/month/year with an optional hour:mm[:ss], ignoring surrounding whitespace. The last
# alternative is a catch-all for any other text.
_DAY_FIRST_PATTERN = (
    r"(?s)\A\p{IsWhite_Space}*+(?:"
    r"(\d\d?)/(\d\d?)/((?!0000)\d{4})( \d\d?:\d\d(?::\d\d)?)?\p{IsWhite_Space}*+"
    r"|.*)\z"
)


def parse_time(text: ColumnOrName) -> Column:
    """Parse day-first text such as '6/10/2025 7:30'; null for other formats or invalid times."""
    year_first = regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1$4")
    return nullif(year_first, lit("--")).try_cast("timestamp_ntz")


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a Python date or datetime to a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole seconds from `start` to `end`; negative if reversed, null if either is null."""
    return (as_column(end) - as_column(start)).cast("long")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return wall-clock seconds since 1970-01-01."""
    return seconds_between(timestamp_ntz_literal(date(1970, 1, 1)), timestamp)


def hours_to_seconds(hours: float) -> int:
    """Convert hours to the nearest whole number of seconds."""
    return round(hours * HOUR)


def rounded_hours(seconds: Column) -> Column:
    """Convert whole seconds to hours, rounded half-even to two decimal places."""
    return rint(seconds / 36) / 100 + 0.0


def sum_hours(hours: ColumnOrName) -> Column:
    """Aggregate: sum hours as whole seconds, so the result does not depend on row order."""
    return F.sum(rint(as_column(hours) * HOUR)) / HOUR


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday; false if it is null."""
    return coalesce(weekday(timestamp) >= 5, lit(False))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return trunc(to_date(timestamp), "week")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format the calendar month as 'YYYY-MM'."""
    return substring_index(to_date(timestamp).cast("string"), "-", 2)
