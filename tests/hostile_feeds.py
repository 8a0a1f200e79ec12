"""Synthetic feeds in which almost every row is an edge case. The corrupt values are deliberate.

Values are sampled from short lists so that ties, duplicates, overlaps and chains are common.
Timestamps cluster around month ends, year ends, monthly closes and daylight saving transitions.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from datetime import timedelta

from gridtally import schemas
from gridtally.config import Period
from tests.records import (
    Records,
    at,
    billing,
    make_customer,
    energy,
    make_event,
    make_feeder,
    meter,
    report,
)

COMPANIES = ["Kesh'tavar Plains", 'Émile, "North"', "NA", " ", "𝔸\nb"]

_BASE_TIMESTAMPS = [
    at("2024-03-10 01:00"),
    at("2024-11-03 00:30"),
    at("2024-12-31 22:00"),
    at("2025-02-01 22:00"),
    at("2025-01-31 22:30"),
    at("2025-06-30 22:00"),
    at("2025-09-30 23:00"),
    at("2025-12-31 22:00"),
]
_BAD_TIMES = [
    None,
    "",
    "2025",
    "2025-02-30",
    "2025-01-05 24:00:00",
    "5/1/2025",
    "2025-01-05\n",
]
_BAD_NUMBERS = [
    None,
    "",
    "NaN",
    "1d",
    "12,5",
    "٤٥",
    "1e999",
    "-3",
    "0",
    "1441",
    "0x10",
    "12.5",
]
_BAD_MEASURES = [None, math.nan, math.inf, -math.inf, 0.0, -4.0]
_MONTHS = [
    *Period("2024-09", "2025-10").months,
    "2025/01",
    "2025-13",
    "",
    "2022-12",
    "abcd-01",
]


def generate_adversarial_feeds(seed: int) -> Records:
    rng = random.Random(seed)

    def maybe_replace(value, alternatives, probability=0.12):
        return rng.choice(alternatives) if rng.random() < probability else value

    feeders = [
        make_feeder(
            feeder_id,
            COMPANIES[index % len(COMPANIES)],
            maybe_replace(
                schemas.REGION_TYPES[index % len(COMPANIES) % 3],
                ["rural", "Mixed"],
                0.25,
            ),
            maybe_replace(rng.randrange(64, 2048), [0, -1], 0.2),
            line_length_km=maybe_replace(rng.uniform(2, 90), _BAD_MEASURES),
            transformer_count=maybe_replace(rng.randrange(1, 90), [None, 0]),
            technical_loss_factor=maybe_replace(rng.uniform(0.03, 0.1), _BAD_MEASURES),
        )
        for index, feeder_id in enumerate(["", *(f"f{n}" for n in range(17))])
    ]

    def sample_company_field(feeder: dict) -> dict:
        return {
            "company_name": maybe_replace(
                feeder["company_name"], [None, "", *COMPANIES]
            )
        }

    def sample_feeder_fields() -> dict:
        feeder = maybe_replace(rng.choice(feeders), [feeders[1]], 0.35)
        return sample_company_field(feeder) | {
            "feeder_id": maybe_replace(feeder["feeder_id"], [None, "F1", "ghost"])
        }

    def generate_versions(
        make_record: Callable[[], dict], base_received_at
    ) -> list[dict]:
        """Generate one to three versions of a record, each possibly duplicated."""
        delays = rng.sample([0, 1, 5, 6, 7, 8, 14, 40], rng.choice([1, 1, 1, 2, 3]))
        original, rows = make_record(), []
        for days in delays:
            version = rng.choice([original, make_record()])
            rows += [
                version | {"received_at": base_received_at + timedelta(days)}
            ] * maybe_replace(1, [2, 3])
        return rows

    def sample_timestamp_string(timestamp) -> str | None:
        variants = [f" {timestamp} ", timestamp.isoformat(), str(timestamp.date())]
        return maybe_replace(maybe_replace(str(timestamp), variants), _BAD_TIMES, 0.08)

    def sample_duration_string() -> str | None:
        return maybe_replace(
            rng.choice(["10", "20", " 30 ", "4e1", "+60.", ".5", "1440"]), _BAD_NUMBERS
        )

    def generate_event(index: int) -> dict:
        start = _BASE_TIMESTAMPS[index % len(_BASE_TIMESTAMPS)] + timedelta(
            minutes=rng.randrange(0, 300, 10)
        )
        duration = timedelta(
            minutes=maybe_replace(rng.choice([10, 20, 30]), [-10, 0, 1440, 1450], 0.1)
        )
        return make_event(
            f"s{index}",
            start=sample_timestamp_string(start),
            end=sample_timestamp_string(start + duration),
            minutes=sample_duration_string(),
            cause=rng.choice(
                ["Planned maintenance", " STORM ", 'storm: a,"b"\r\nc', ": x", None]
            ),
            breaker_status=rng.choice(["OPEN", "CLOSED", None]),
            voltage_before_kv=maybe_replace(11.0, _BAD_MEASURES),
            voltage_after_kv=maybe_replace(rng.uniform(0, 11), _BAD_MEASURES),
            **sample_feeder_fields(),
        )

    def generate_report(index: int) -> dict:
        linked_event_id = f"s{index + len(_BASE_TIMESTAMPS) * rng.randrange(3)}"
        return report(
            f"o{index}",
            day=sample_timestamp_string(
                _BASE_TIMESTAMPS[index % len(_BASE_TIMESTAMPS)]
                + timedelta(hours=rng.choice([0, 3]))
            ),
            customers=maybe_replace(
                rng.choice(["16", "64.0", "5.12e2", "4096"]), _BAD_NUMBERS
            ),
            minutes=sample_duration_string(),
            link=maybe_replace(linked_event_id, [None, "", "s1", "nowhere"], 0.4),
            planned_flag=rng.choice([0, 0, 1, 2, None]),
            complaints_count=rng.choice([0, 3, None]),
            **sample_feeder_fields(),
        )

    def generate_feed(make_record: Callable[[int], dict], num_ids: int) -> list[dict]:
        arrival_times = [at(str(timestamp.date())) for timestamp in _BASE_TIMESTAMPS]
        versions = (
            generate_versions(
                lambda: make_record(n), arrival_times[n % len(arrival_times)]
            )
            for n in range(num_ids)
        )
        return [row for rows in versions for row in rows]

    def generate_monthly_feed(
        make_record: Callable[..., dict], make_measures: Callable[[str], list]
    ) -> list[dict]:
        def maybe_corrupt(measure):
            return maybe_replace(
                measure,
                _BAD_MEASURES if isinstance(measure, float) else [None, 0, -2],
                0.04,
            )

        return [
            row
            for feeder in [*feeders, make_feeder("ghost")]
            for month in _MONTHS
            if rng.random() < 0.93
            for row in generate_versions(
                lambda: make_record(
                    month,
                    feeder["feeder_id"],
                    map(maybe_corrupt, make_measures(month)),
                    **sample_company_field(feeder),
                ),
                maybe_replace(at("2025-06-01"), [at("2025-09-30")], 0.05),
            )
        ]

    def generate_energy_measures(month: str) -> list[float]:
        energy_sold = maybe_replace(
            rng.uniform(800, 860) - 80 * (month >= "2025-05"),
            [0.0, 100.0, 1300.0],
            0.03,
        )
        return [1000.0, energy_sold, rng.choice([60.0, 60.0, 60.0, 170.0])]

    return {
        schemas.FEEDERS: feeders,
        schemas.CUSTOMERS: [
            make_customer(
                f"c{index}",
                maybe_replace(
                    rng.choice(feeders)["feeder_id"], ["ghost", "f0", "f0"], 0.6
                ),
                company_name=rng.choice(COMPANIES),
                customer_type=rng.choice(["Shop", " shop ", "Civic", "", None]),
                meter_type=rng.choice(["Dial", "Networked", None]),
                active=rng.choice([1, 1, 0, None]),
            )
            for index in range(400)
        ],
        schemas.EVENTS: generate_feed(generate_event, 500),
        schemas.REPORTS: generate_feed(generate_report, 400),
        schemas.ENERGY: generate_monthly_feed(energy, generate_energy_measures),
        schemas.BILLING: generate_monthly_feed(
            billing,
            lambda _: [8.0, rng.randrange(40, 72) / 8, 100, rng.choice([1, 2, 150])],
        ),
        schemas.METER: generate_monthly_feed(
            meter, lambda _: [100, rng.choice([90, 100, 105]), 5, 1]
        ),
        schemas.RATES: [
            dict(zip(schemas.RATES.columns, row))
            for row in [
                (COMPANIES[0], 1.25, 0.5, 0.9),
                (COMPANIES[1], math.nan, None, math.inf),
                (COMPANIES[2], 1.5, 1.2, None),
                (COMPANIES[3], 1.0, math.nan, 0.125),
            ]
        ],
        schemas.TARGETS: [
            row
            for company in [*COMPANIES[1:], "nobody"]
            for year in ("2024", "2025", "2026")
            for row in generate_versions(
                lambda: {"company_name": company, "year": year}
                | {
                    name: maybe_replace(20.0, _BAD_MEASURES, 0.1)
                    for name in schemas.TARGET_TERMS
                },
                at("2024-01-01"),
            )
        ],
    }
