"""Regulatory limits, score weights and the reporting calendar."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class Policy:
    """Thresholds for validation and management flags, and weights for the quality score."""

    max_duration_min: float = 1440.0
    loss_limit_pct: float = 18.0
    saidi_limit_hours: float = 1.2
    quality_floor_pct: float = 92.0
    scada_weight: float = 0.30
    oms_weight: float = 0.30
    meter_weight: float = 0.25
    billing_weight: float = 0.15


def month_to_index(month: str) -> int:
    """Convert a ``yyyy-MM`` month to a sequential index: months since January of year 0."""
    first_day = datetime.strptime(month, "%Y-%m")
    return first_day.year * 12 + first_day.month - 1


def index_to_month(index: int) -> str:
    """Convert a month index to ``yyyy-MM``. Inverse of :func:`month_to_index`."""
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar months in ``yyyy-MM`` format."""

    first: str
    last: str

    def __post_init__(self) -> None:
        if month_to_index(self.first) > month_to_index(self.last):
            raise ValueError(
                f"period ends ({self.last}) before it starts ({self.first})"
            )

    @property
    def months(self) -> list[str]:
        return [
            index_to_month(n)
            for n in range(month_to_index(self.first), month_to_index(self.last) + 1)
        ]


DEFAULT_POLICY = Policy()
REPORTING_PERIOD = Period("2024-01", "2025-12")

# Month-end close occurs at the start of this day of the following month.
CLOSING_DAY = 6

# Train/test splits: models are trained on earlier data and evaluated on the rest.
TRAINING_CUTOFF = datetime(2025, 7, 1)
FORECAST_PERIOD = Period("2025-10", "2025-12")
