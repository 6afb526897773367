"""The company's pay, overhead and bonus settings."""

import json
import math
from dataclasses import dataclass, fields
from pathlib import Path
from typing import Self


@dataclass(frozen=True)
class PayPolicy:
    """All constants used in cost calculations. Monetary amounts are in GBP.

    Per-worker pay is not configured here: rosters and rates come from the `workers` and
    `rate_changes` tables.
    """

    # A longer gap between visits counts as an off-duty rest period.
    rest_hours: float = 8
    # Work that starts before this hour without a preceding rest is assigned to the previous day.
    night_ends_hour: int = 7

    basic_day_hours: float = 9
    long_day_hours: float = 10
    overtime_after_hours: float = 9
    weekday_overtime_factor: float = 1.5
    weekend_minimum_hours: float = 5
    on_site_minimum_hours: float = 7

    subcontractor_first_hour: float = 90
    subcontractor_quarter_hour: float = 15

    # Pension applies to the basic wage; the employer factor adds insurance to pay and pension.
    pension_rate: float = 0.03
    employer_factor: float = 1.1435

    # Charged once per shift.
    standard_overhead: float = 471.03
    special_overhead: float = 600

    # Applied to shifts without a positive margin.
    loss_bonus: int = -20
    # Pairs of (minimum combined margin in percent, bonus).
    bonus_tiers: tuple[tuple[float, int], ...] = ((25, 20), (35, 50), (50, 100))

    def __post_init__(self) -> None:
        for name in (field.name for field in fields(self) if field.type is float):
            if not 0 <= getattr(self, name) < math.inf:
                raise ValueError(f"{name} must be a finite number of at least 0")
        if self.night_ends_hour not in range(24):
            raise ValueError("night_ends_hour must be a whole hour from 0 to 23")

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a policy from a JSON object that overrides the default settings."""
        overrides = json.loads(Path(path).read_text(encoding="utf-8"))
        if "bonus_tiers" in overrides:
            overrides["bonus_tiers"] = tuple(map(tuple, overrides["bonus_tiers"]))
        return cls(**overrides)


DEFAULT_POLICY = PayPolicy()
