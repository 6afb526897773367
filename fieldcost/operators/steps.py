"""Row-level conditions that skip costing steps for exports missing the required columns."""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import lit


def _always_true() -> Column:
    return lit(True)


@dataclass(frozen=True)
class StepConditions:
    """Predicates that determine whether each optional step applies to a row.

    These are column expressions rather than boolean flags, so exports with different schemas can
    be costed together in one job. By default every step applies.
    """

    ppm_fallback: Column = field(default_factory=_always_true)
    labour: Column = field(default_factory=_always_true)
    sharing: Column = field(default_factory=_always_true)
    shifts: Column = field(default_factory=_always_true)
