"""Check CSV upload ingestion against Python's csv module. The files defined here are synthetic."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from gridtally import schemas
from gridtally.functions.parsing import MISSING_TOKENS
from gridtally.jobs.uploads import EnergyTable, ReportTable, UploadedEvents
from gridtally.plans import loads
from gridtally.plans.statements import statement
from gridtally.schemas import delivered_name
from gridtally.sources.uploads import TEMPLATES, audit_templates, parse_uploaded_records
from tests.comparison import assert_same_rows, open_database
from tests.records import (
    DEFAULT_RECEIVED_AT,
    at,
    energy,
    create_table_df,
    report,
    collect_tuples,
    make_upload,
    write_data_folder,
)

EDGE_CASE_FILES = [
    None,
    "",
    "\n\r\n",
    "\ufeff",
    "cause",
    '\ufeff" Cause ",COMPANY_NAME,company,,x,x\r\n\r\n"a,""b""\r\n\nc",first,second\r\n',
    '\ncause,feeder_id\n""\n,\n \n5" cable,"NA"\n"""",lone\rreturn\na,b,\n"last"',
    'cause,feeder_id\n"' + 'long, ""note""\n' * 20_000 + '",f1\n' + "x," * 5_000,
]
ENERGY_HEADER = "month,company,feeder_id,energy_injected_mwh,energy_billed_mwh,estimated_technical_loss_mwh\n"


def read_with_python(file: dict) -> tuple[list[str], list[list[str]]]:
    csv.field_size_limit(10**7)
    buffer = io.StringIO(
        (file["content"] or "").removeprefix("\ufeff").replace("lone\r", "lone\0"), "\n"
    )
    records = [
        [field.replace("\0", "\r") for field in row]
        for row in csv.reader(buffer)
        if row
    ]
    header = (
        [delivered_name(name.strip().lower()) for name in records[0]] if records else []
    )
    return header, records[1:]


def map_records_to_template(file: dict) -> list[tuple]:
    """Return each record's number, its template column values and a too-many-fields flag."""
    header, records = read_with_python(file)
    rows = []
    for record_number, record in enumerate(records, 1):
        value_by_column = dict(reversed(list(zip(header, record))))
        values = (
            value_by_column.get(delivered_name(name))
            for name in TEMPLATES[file["feed"]]
        )
        cleaned = [None if value in MISSING_TOKENS else value for value in values]
        rows.append((record_number, *cleaned, len(record) > len(header)))
    return rows


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def delivered(folder) -> list[dict]:
    return pq.read_table(f"{folder}/feed_files.parquet").to_pylist()


@pytest.fixture(scope="module")
def files(delivered) -> list[dict]:
    edge_cases = [
        make_upload(-n, "scada", content)
        for n, content in enumerate(EDGE_CASE_FILES, 1)
    ]
    return [*delivered, *edge_cases, make_upload(0, "weather", "wind,company\n3")]


def test_template_audit_matches_python_csv_reader(spark, files):
    expected = []
    for file in files:
        header, records = read_with_python(file)
        template_columns = set(map(delivered_name, TEMPLATES.get(file["feed"], [])))
        expected.append(
            (
                file["file_id"],
                file["feed"],
                ",".join(sorted(template_columns - set(header))),
                ",".join(sorted(set(header) - template_columns)),
                len(records),
                sum(len(record) < len(header) for record in records),
                sum(len(record) > len(header) for record in records),
            )
        )
    assert_same_rows(
        collect_tuples(audit_templates(create_table_df(spark, schemas.UPLOADS, files))),
        expected,
    )


@pytest.mark.parametrize("feed", TEMPLATES)
def test_parsed_records_match_python_csv_reader(spark, files, feed):
    expected = [
        (file["file_id"], *row)
        for file in files
        if file["feed"] == feed
        for row in map_records_to_template(file)
    ]
    parsed_df = parse_uploaded_records(
        create_table_df(spark, schemas.UPLOADS, files), feed
    )
    actual_df = parsed_df.selectExpr(
        "file_id", "record_number", *TEMPLATES[feed], "problem IS NOT NULL"
    )
    assert_same_rows(collect_tuples(actual_df), expected)


def test_event_ingest_casts_types_quarantines_and_is_idempotent(spark, location):
    content = "Duration_Min,event_start,scada_event_id\n1e2, 2025-01-05 ,s1\n1d,2025\n5,,s3,extra\n"
    first = make_upload(1, "scada", content)
    second = make_upload(2, "scada", "scada_event_id\ns4")
    for uploads in ([first], [first, second, make_upload(3, "oms", content)]):
        table = UploadedEvents(spark, location)
        table.ingest(create_table_df(spark, schemas.UPLOADS, uploads))

    assert_same_rows(
        collect_tuples(
            table.read(), "file_id", "scada_event_id", "event_start", "duration_min"
        ),
        [
            (1, "s1", at("2025-01-05"), 100.0),
            (1, None, None, None),
            (2, "s4", None, None),
        ],
    )
    assert collect_tuples(table.quarantined()) == [
        (1, 3, DEFAULT_RECEIVED_AT, "5,,s3,extra", "too_many_fields")
    ]


def test_reports_are_validated_and_appended_idempotently(spark, location):
    content = (
        "complaints_count,reported_duration_min,customers_interrupted,outage_date\n"
        "2.0,30,10,2025-01-09\n2.0,30,10,2025-01-09\n1.5,30,-4,NULL\n1,30,10,2025-01-09,extra\n"
    )
    for _ in range(2):
        table = ReportTable(spark, location)
        table.start_from(create_table_df(spark, schemas.REPORTS, [report()]))
        table.ingest(
            create_table_df(spark, schemas.UPLOADS, [make_upload(1, "oms", content)])
        )

    expected = [
        ("2025-01", "valid", 1, 2, 120, 4),
        (None, "invalid_customer_count", 0, 1, -4, 0),
    ]
    assert_same_rows(collect_tuples(table.summary()), expected)
    assert table.quarantined().count() == 1


def test_energy_upsert_applies_only_strictly_newer_complete_records(spark, location):
    def make_energy_upload(file_id, received_at, *records):
        lines = "".join(f"2025-01,Beta,{record}\n" for record in records)
        return make_upload(file_id, "energy", ENERGY_HEADER + lines, received_at)

    later_received_at = at("2025-04-01")
    uploads = [
        make_energy_upload(9, DEFAULT_RECEIVED_AT, "tie,9,1,1", "best,9,1,1"),
        make_energy_upload(
            1,
            later_received_at,
            "best,1,1,1",
            "gap,1,NA,1",
            "long,1,1,1,1",
            "new,1,1,1",
        ),
        make_energy_upload(2, later_received_at, "best,2,1,1", "best,3,1,1"),
    ]
    existing_records = [
        energy(feeder_id=feeder_id) for feeder_id in ("tie", "best", "gap", "long")
    ]
    for _ in range(2):
        table = EnergyTable(spark, location)
        table.start_from(create_table_df(spark, schemas.ENERGY, existing_records))
        table.ingest(create_table_df(spark, schemas.UPLOADS, uploads))

    assert_same_rows(
        collect_tuples(
            table.read(),
            "feeder_id",
            "company_name",
            "energy_injected_mwh",
            "action",
            "file_id",
        ),
        [
            ("best", "Beta", 3.0, "updated", 2),
            ("new", "Beta", 1.0, "inserted", 1),
            *(
                (feeder_id, "Alpha", 100.0, "kept", None)
                for feeder_id in ("tie", "gap", "long")
            ),
        ],
    )
    quarantined_rows = collect_tuples(table.quarantined(), "record_number", "problem")
    assert_same_rows(
        quarantined_rows, [(2, "incomplete_record"), (3, "too_many_fields")]
    )


def iter_well_formed_records(files: list[dict], feed: str) -> Iterator[dict]:
    """Yield the feed's records with their file's columns, skipping any with too many fields."""
    for file in files:
        for record_number, *values, has_extra_fields in (
            map_records_to_template(file) if file["feed"] == feed else ()
        ):
            if not has_extra_fields:
                yield file | dict(zip(TEMPLATES[feed], values), number=record_number)


def parse_number_or_none(text: str | None) -> float | None:
    is_number = text and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    )
    return float(text) if is_number else None


def test_scada_uploads_are_cast_consistently_with_feed(
    spark, folder, delivered, tmp_path
):
    records = [
        record
        | {
            name: parse_number_or_none(record[name])
            for name in record
            if name.endswith("_kv")
        }
        for record in iter_well_formed_records(delivered, "scada")
    ]
    database = open_database(write_data_folder(tmp_path, {schemas.EVENTS: records}))
    expected = database.sql(statement("scada_events_validated")).select(
        *TEMPLATES["scada"]
    )

    ingested_df = loads.csv_scada_ingest(spark, folder)
    assert_same_rows(collect_tuples(ingested_df.drop("file_id")), expected.fetchall())
    expected_lineage = [
        (record["file_id"], record["scada_event_id"]) for record in records
    ]
    assert_same_rows(
        collect_tuples(ingested_df, "file_id", "scada_event_id"), expected_lineage
    )


def test_oms_uploads_are_appended_to_feed(spark, folder, delivered, tmp_path):
    feed_records = pq.read_table(f"{folder}/oms_reports.parquet").to_pylist()
    records = [record | {"source_system": "feed"} for record in feed_records]
    for record in iter_well_formed_records(delivered, "oms"):
        complaints = parse_number_or_none(record["complaints_count"])
        complaints_count = (
            int(complaints)
            if complaints is not None and complaints.is_integer()
            else None
        )
        records.append(
            record
            | {
                "source_system": "file",
                "planned_flag": None,
                "complaints_count": complaints_count,
            }
        )
    expected = open_database(
        write_data_folder(tmp_path, {schemas.REPORTS: records})
    ).sql(
        f"""
        SELECT
            month, validation_flag,
            count(*) FILTER (source_system = 'feed'), count(*) FILTER (source_system = 'file'),
            coalesce(sum(customers_interrupted), 0), coalesce(sum(complaints_count), 0)
        FROM ({statement("oms_reports_validated")}) GROUP BY ALL
    """
    )
    assert_same_rows(
        collect_tuples(loads.csv_oms_append(spark, folder)), expected.fetchall()
    )


def test_energy_uploads_are_upserted_into_feed(spark, folder, delivered):
    feed_rows = open_database(folder).sql(statement("latest_energy")).fetchall()
    feed_by_key = {row[:2]: (*row, "kept", None) for row in feed_rows}
    expected = dict(feed_by_key)
    precedence = itemgetter("received_at", "file_id", "number")
    for record in sorted(iter_well_formed_records(delivered, "energy"), key=precedence):
        key = (record["month"], record["feeder_id"])
        received_at = record["received_at"]
        measures = [
            parse_number_or_none(record[name]) for name in schemas.ENERGY_MEASURES
        ]
        row = (*key, record["company_name"], *measures, received_at)
        if None not in row and (
            key not in feed_by_key or received_at > feed_by_key[key][-3]
        ):
            expected[key] = (
                *row,
                "updated" if key in feed_by_key else "inserted",
                record["file_id"],
            )
    assert_same_rows(
        collect_tuples(loads.csv_energy_restatement(spark, folder)), expected.values()
    )
