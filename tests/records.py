"""Builders for small test inputs. Records are synthetic and valid by default."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridtally import Feeds, schemas
from gridtally.schemas import Columns, Table
from tests.comparison import ALL_INPUTS

Records = Mapping[Table, list[dict]]

DEFAULT_RECEIVED_AT = datetime(2025, 3, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_feeder(
    feeder_id="f1", company="Alpha", region="Urban", customers=1000, **more
) -> dict:
    return {
        "feeder_id": feeder_id,
        "company_name": company,
        "region_type": region,
        "voltage_level": "MV",
        "connected_customers": customers,
    } | more


def make_customer(customer_id, feeder_id="f1", **more) -> dict:
    return _make_feeder_record(feeder_id, customer_id=customer_id, active=1) | more


def make_event(
    event_id="s1",
    feeder_id="f1",
    start="2025-01-05 10:00:00",
    end="2025-01-05 11:00:00",
    minutes="60",
    **more,
) -> dict:
    time_fields = {"event_start": start, "event_end": end, "duration_min": minutes}
    return _make_feeder_record(feeder_id, scada_event_id=event_id, **time_fields) | more


def report(
    report_id="o1",
    feeder_id="f1",
    day="2025-01-05",
    customers="100",
    minutes="60",
    link=None,
    **more,
) -> dict:
    outage_fields = {
        "outage_date": day,
        "customers_interrupted": customers,
        "reported_duration_min": minutes,
    }
    id_fields = {"oms_report_id": report_id, "linked_scada_event_id": link}
    return _make_feeder_record(feeder_id, **id_fields, **outage_fields) | more


def energy(month="2025-01", feeder_id="f1", figures=(100.0, 90.0, 6.0), **more) -> dict:
    return (
        _make_feeder_record(
            feeder_id, month=month, **dict(zip(schemas.ENERGY_MEASURES, figures))
        )
        | more
    )


def billing(
    month="2025-01", feeder_id="f1", figures=(10.0, 9.0, 100, 1), **more
) -> dict:
    return (
        _make_feeder_record(
            feeder_id, month=month, **dict(zip(schemas.BILLING_MEASURES, figures))
        )
        | more
    )


def meter(month="2025-01", feeder_id="f1", figures=(100, 95, 5, 1), **more) -> dict:
    return (
        _make_feeder_record(
            feeder_id, month=month, **dict(zip(schemas.METER_MEASURES, figures))
        )
        | more
    )


def make_upload(file_id, feed, content, received_at=DEFAULT_RECEIVED_AT) -> dict:
    return {
        "file_id": file_id,
        "feed": feed,
        "file_name": f"{feed}.csv",
        "content": content,
        "received_at": received_at,
    }


def _make_feeder_record(feeder_id, **values) -> dict:
    return {
        "feeder_id": feeder_id,
        "company_name": "Alpha",
        "received_at": DEFAULT_RECEIVED_AT,
    } | values


def make_arrow_table(columns: Columns, records: Iterable[dict]) -> pa.Table:
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(list(records), arrow_schema)


def create_table_df(
    spark: SparkSession, table: Table, records: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table.columns, records), schemas.to_ddl(table.columns)
    )


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema of the form ``"name type, name type"``."""
    columns = schemas.columns(schema_ddl)
    arrow_table = make_arrow_table(columns, (dict(zip(columns, row)) for row in rows))
    return spark.createDataFrame(arrow_table, schema_ddl)


def create_feeds(spark: SparkSession, records: Records) -> Feeds:
    """Create feeds from the given records, leaving all other tables empty."""
    return Feeds(
        spark, lambda table: create_table_df(spark, table, records.get(table, []))
    )


def write_data_folder(data_dir: Path, records: Records) -> str:
    """Write each input table as Parquet in the layout the queries expect and return the directory."""
    for table in ALL_INPUTS:
        arrow_table = make_arrow_table(table.columns, records.get(table, []))
        pq.write_table(
            arrow_table.rename_columns(list(table.delivered_columns)),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def write_feed_file(data_dir: Path, table: Table, records: list[dict]) -> Path:
    """Atomically add a Parquet file to the feed's landing directory and return its path."""
    landing_dir = data_dir / f"{table.name}.parquet"
    landing_dir.mkdir(exist_ok=True)
    target_path = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
    arrow_table = make_arrow_table(table.columns, records).rename_columns(
        list(table.delivered_columns)
    )
    temp_path = landing_dir / ".unfinished"
    pq.write_table(arrow_table, temp_path)
    return temp_path.rename(target_path)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
