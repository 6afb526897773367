"""Warnings about rows that need someone's attention."""

import logging
from itertools import islice

from pyspark.sql import DataFrame

_ROWS_PER_MESSAGE = 50

logger = logging.getLogger("fieldcost")


def log_row_warnings(rows: DataFrame, subject: str) -> None:
    """Log warnings that between them name every one of the rows, fetched a partition at a time."""
    # Each partition is fetched by a job of its own, and most would be empty.
    listed = (
        ": ".join(map(str, row)) for row in rows.hint("rebalance").toLocalIterator()
    )
    while some := list(islice(listed, _ROWS_PER_MESSAGE)):
        logger.warning("%s: %s", subject, "; ".join(some))
