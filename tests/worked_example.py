"""Synthetic data for three companies over two months, small enough to verify by hand.

It covers all four management flags, the 1440-minute boundary, zero SAIFI, an event with a null
start time, a month without outages, a missing billing row and a tied rank.
"""

from __future__ import annotations

from gridtally import schemas
from gridtally.schemas import Table
from tests.records import (
    billing,
    make_customer,
    energy,
    make_event,
    make_feeder,
    meter,
    report,
)

COMPANY_BY_FEEDER = {"f1": "Alpha", "f2": "Alpha", "f3": "Beta", "f4": "Gamma"}

_SUBMISSIONS = [
    ("2025-01", "f1", (600, 540, 36), (6, 5.75, 600, 6), (600, 600)),
    ("2025-01", "f2", (400, 360, 24), (4, 3.75, 400, 4), (400, 380)),
    ("2025-02", "f1", (600, 480, 36), (6, 5.5, 600, 6), (600, 600)),
    ("2025-02", "f2", (400, 320, 24), (4, 3.5, 400, 4), (400, 400)),
    ("2025-01", "f3", (2000, 1600, 160), (20, 19, 2000, 40), (2000, 1800)),
    ("2025-02", "f3", (2000, 1750, 160), (20, 18, 2000, 40), (2000, 1900)),
    ("2025-01", "f4", (500, 375, 50), (5, 4, 500, 25), (500, 400)),
    ("2025-02", "f4", (500, 400, 50), None, (500, 450)),
]


def make_worked_example() -> dict[Table, list[dict]]:
    """Return a fresh copy of the example data that tests can safely mutate."""
    records = {
        schemas.CUSTOMERS: [make_customer("c1", "f1"), make_customer("c2", "f3")],
        schemas.EVENTS: [
            make_event("s1", "f1", "2025-01-05 10:00:00", "2025-01-05 11:00:00", "60"),
            make_event("s2", "f2", "2025-02-03 08:00:00", "2025-02-03 10:00:00", "120"),
            make_event(
                "s3", "f3", "2025-01-10 00:00:00", "2025-01-11 00:00:00", "1440"
            ),
            make_event("s4", "f3", "2025-02-10 09:00:00", "2025-02-10 09:30:00", "30"),
            make_event("s5", "f4", "2025-01-20 12:00:00", "2025-01-20 13:30:00", "90"),
            make_event("s6", "f4", "2025-01-21 12:00:00", None, "-15"),
            make_event("s7", "f4", None, "2025-01-22 10:00:00", "20"),
        ],
        schemas.REPORTS: [
            report(
                "o1",
                "f1",
                "2025-01-05",
                "300",
                "60",
                "s1",
                planned_flag=0,
                complaints_count=3,
            ),
            report(
                "o2",
                "f2",
                "2025-01-18",
                "200",
                "30",
                None,
                planned_flag=1,
                complaints_count=1,
            ),
            report(
                "o3",
                "f2",
                "2025-02-03",
                "400",
                "120",
                "s2",
                planned_flag=0,
                complaints_count=8,
            ),
            report(
                "o4",
                "f3",
                "2025-01-10",
                "200",
                "1440",
                "s3",
                planned_flag=0,
                complaints_count=5,
            ),
            report(
                "o5",
                "f3",
                "2025-02-10",
                "0",
                "30",
                "s4",
                planned_flag=0,
                complaints_count=0,
            ),
            report(
                "o6",
                "f4",
                "2025-01-20",
                "500",
                "90",
                "s5",
                planned_flag=0,
                complaints_count=9,
            ),
            report(
                "o7",
                "f4",
                "2025-01-21",
                "100",
                "-5",
                "s6",
                planned_flag=0,
                complaints_count=2,
            ),
        ],
        schemas.ENERGY: [energy(*row[:2], row[2]) for row in _SUBMISSIONS],
        schemas.BILLING: [billing(*row[:2], row[3]) for row in _SUBMISSIONS if row[3]],
        schemas.METER: [meter(*row[:2], row[4]) for row in _SUBMISSIONS],
    }
    records_with_company = {
        table: [
            record | {"company_name": COMPANY_BY_FEEDER[record["feeder_id"]]}
            for record in rows
        ]
        for table, rows in records.items()
    }
    feeders = [
        make_feeder("f1", "Alpha", "Urban", 600),
        make_feeder("f2", "Alpha", "Urban", 400),
        make_feeder("f3", "Beta", "Mixed", 2000),
        make_feeder("f4", "Gamma", "Rural", 500),
    ]
    return records_with_company | {schemas.FEEDERS: feeders}
