"""Small synthetic inputs for each query's boundary conditions, with hand-calculated results."""

from __future__ import annotations

import math
from datetime import date
from typing import NamedTuple

from gridtally import Period
from gridtally.schemas import (
    BILLING,
    CUSTOMERS,
    ENERGY,
    EVENTS,
    FEEDERS,
    METER,
    RATES,
    REPORTS,
    TARGETS,
    UPLOADS,
)
from tests.records import (
    DEFAULT_RECEIVED_AT,
    Records,
    at,
    billing,
    energy,
    make_event,
    make_feeder,
    meter,
    report,
)


class QueryCase(NamedTuple):
    """A query's input ``records`` and expected ``rows``, with an optional SQL filter ``where``."""

    records: Records
    rows: list[tuple]
    where: str = "true"


LATER_RECEIVED_AT = at("2025-03-02")
JAN = "2025-01"
ALPHA = ("2025-01", "Alpha", "Urban")
ONE_FEEDER = {FEEDERS: [make_feeder()]}
TWO_FEEDERS = {
    FEEDERS: [make_feeder("f1", customers=600), make_feeder("f2", customers=400)]
}


def make_trip_event(
    event_id: str, feeder_id: str, start: str, end: str, **overrides
) -> dict:
    return make_event(event_id, feeder_id, str(at(start)), str(at(end)), **overrides)


def make_monthly_losses(
    feeder_id: str, start_month: str, *loss_pcts: float | None, **overrides
) -> list[dict]:
    """Build consecutive monthly energy records from non-technical loss %. None skips a month."""
    monthly_losses = zip(Period(start_month, "2030-12").months, loss_pcts)
    return [
        energy(month, feeder_id, (100, 100 - pct, 0), **overrides)
        for month, pct in monthly_losses
        if pct is not None
    ]


def make_rate(company: str, tariff=None, collection_rate=None, loss_rate=None) -> dict:
    return dict(zip(RATES.columns, (company, tariff, collection_rate, loss_rate)))


def make_target(
    company: str, year: str, *values: float, received_at=DEFAULT_RECEIVED_AT
) -> dict:
    return dict(zip(TARGETS.columns, (company, year, *values, received_at)))


# Daily SAIDI is 0.1 hours on eight days and 0.8 on one, so ln(SAIDI) has a mean of
# ln(0.1) + ln(8) / 9 and a sample standard deviation of ln(8) / 3.
STORM_RECORDS = ONE_FEEDER | {
    REPORTS: [
        *(report(day=f"2025-01-0{day}") for day in range(1, 9)),
        report(day="2025-01-09", customers="800"),
        report(day="2025-01-10", customers="0"),
    ]
}
STORM_THRESHOLD = 0.1 * 8 ** (1 / 9 + 2.5 / 3)

YEAR_END_RECORDS = ONE_FEEDER | {
    REPORTS: [
        report(day="2024-01-31"),
        report(day="2024-12-31", customers="200"),
        report(),
    ],
    ENERGY: [energy("2024-12", figures=(300, 240, 0)), energy(JAN)],
    BILLING: [billing()],
}
