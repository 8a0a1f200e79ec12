"""Tests for file I/O and atomic publishing. All data, including malformed input, is synthetic."""

from __future__ import annotations

import dataclasses
import json
import math
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, spark_partition_id

from gridtally import schemas
from gridtally.operators.validation import validate_events
from gridtally.sources import (
    csv_files,
    json_records,
    parquet_tables,
    stored_table,
    workspace,
)
from gridtally.sources.arrivals import split_by_arrival_time
from gridtally.sources.commits import (
    CommitLog,
    get_current_release,
    new_release,
    list_stale_folders,
)
from gridtally.sources.folded_table import MergeOnReadTable
from gridtally.sources.stored_table import BatchId, StoredTable, month_partition
from tests.comparison import assert_same_rows
from tests.records import at, make_event, create_table_df, create_df, collect_tuples

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "NA",
        "#first",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "ends\r",
        "\ufeffmark",
        "nul\0",
        "Élan 𝔸",
    ),
]
READINGS_SCHEMA = "month string, meter string, value bigint"


def test_csv_round_trip_is_lossless(spark, location):
    voltages = [0.1 + 0.2, 1e-300, 1.2345678901234567e19, None]
    records = [
        make_event(text, cause=text, voltage_after_kv=voltages[n % 4])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    source_df = validate_events(create_table_df(spark, schemas.EVENTS, records))
    path = f"{location}/events.csv"
    csv_files.write_csv(source_df, path)
    loaded_df = csv_files.read_csv(
        spark, schemas.VALIDATED_EVENTS, path, csv_files.LOSSLESS_DIALECT
    )
    assert sorted(map(repr, collect_tuples(loaded_df))) == sorted(
        map(repr, collect_tuples(source_df))
    )
    assert any(
        ",2025-01-05 10:00:00," in part.read_text()
        for part in Path(path).glob("part-*")
    )


@pytest.mark.parametrize("line_breaks", [True, False, None])
@pytest.mark.parametrize("first_name", [" Company ", '" Company "'])
def test_csv_columns_resolve_by_normalized_name(
    spark, tmp_path, line_breaks, first_name
):
    header = f"\ufeff{first_name},Note.1,ACTIVE,customer_id"
    path = tmp_path / "customers.csv"
    path.write_bytes(f'{header}\r\n"Al,pha",x,1.0,c1\r\nN/A,x,yes,c2\r\n'.encode())
    dialect = csv_files.CsvDialect(line_breaks=line_breaks)
    missing_cols = ("feeder_id", "customer_type", "meter_type")
    with pytest.raises(csv_files.MalformedFeedError, match=", ".join(missing_cols)):
        csv_files.read_csv(spark, schemas.CUSTOMERS, str(path), dialect)
    assert collect_tuples(
        csv_files.read_csv(spark, schemas.CUSTOMERS, str(path), dialect, missing_cols)
    ) == [
        ("c1", None, "Al,pha", None, None, 1),
        ("c2", None, None, None, None, None),
    ]


def read_customers(spark, path: Path, dialect=csv_files.SPREADSHEET_DIALECT):
    return csv_files.read_csv(
        spark, schemas.CUSTOMERS, str(path), dialect, schemas.CUSTOMERS.names
    )


def test_csv_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("customer_id,feeder_id\nc1,f1\n")
    (tmp_path / "b.csv").write_text("feeder_id,customer_id\nf2,c2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_customers(spark, tmp_path).collect()


@pytest.mark.parametrize("line_breaks", [True, False])
def test_csv_pads_missing_fields_and_rejects_extra_fields(spark, tmp_path, line_breaks):
    path = tmp_path / "a.csv"
    dialect = csv_files.CsvDialect(line_breaks=line_breaks)
    valid_csv = 'customer_id,feeder_id,active\n"c,,""1"",",f1\nc2,f2,1\n'
    path.write_text(valid_csv)
    df = read_customers(spark, path, dialect)
    assert collect_tuples(df, "customer_id", "active") == [('c,,"1",', None), ("c2", 1)]
    for malformed_csv in ("c3,f3,1,", 'c3,"f,3",1,0,0\nc4,f4,1'):
        path.write_text(valid_csv + malformed_csv)
        with pytest.raises(
            csv_files.MalformedFeedError
        ), csv_files.naming_malformed_feeds():
            read_customers(spark, path, dialect).filter("customer_id = 'c2'").count()


@pytest.mark.parametrize(
    ("last", "splits"), [('"a,""b"""', True), ('5" pipe,"a\nb",6"', False)]
)
def test_csv_is_splittable_unless_multiline(spark, tmp_path, configure, last, splits):
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    path = tmp_path / "a.csv"
    path.write_text(
        "\n".join(["customer_id,feeder_id,note", *map(str, range(20_000)), last])
    )
    df = read_customers(spark, path)
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_001 and (len(partition_sizes) > 4) == splits


def test_json_records_are_strict_json_with_every_key(spark, location):
    schema = "name string, value double"
    rows = [(text, 0.1 + 0.2) for text in EDGE_CASE_TEXTS] + [("gap", None)]
    path = f"{location}/records"
    json_records.write_json_records(
        create_df(spark, schema, [*rows, ("gap", math.nan)]), path
    )
    rows.append(("gap", None))

    lines = b"".join(
        part.read_bytes() for part in Path(path).glob("part-*")
    ).splitlines()
    assert_same_rows([(r["name"], r["value"]) for r in map(json.loads, lines)], rows)
    loaded_df = json_records.read_json_records(spark, schemas.columns(schema), path)
    assert sorted(map(repr, collect_tuples(loaded_df))) == sorted(
        repr((*row, 2)) for row in rows
    )


@pytest.mark.parametrize(("rebalance", "files"), [(False, 2), (True, 1)])
def test_events_are_partitioned_by_month_and_sorted_by_company(
    spark, location, rebalance, files
):
    records = [
        make_event(
            f"s{n}", start=f"2025-0{n % 3}-05", company_name=f"company {n * 7 % 10}"
        )
        for n in range(60)
    ]
    table = dataclasses.replace(schemas.VALIDATED_EVENTS, rebalance=rebalance)
    events_df = validate_events(
        create_table_df(spark, schemas.EVENTS, records).repartition(2)
    )
    parquet_tables.publish_table(events_df, table, location)

    january_files = Path(get_current_release(spark, location), "month=2025-01").glob(
        "*.parquet"
    )
    companies_by_file = [
        pq.ParquetFile(file).read()["company_name"].to_pylist()
        for file in january_files
    ]
    assert len(companies_by_file) == files and sum(map(len, companies_by_file)) == 20
    assert all(companies == sorted(companies) for companies in companies_by_file)
    published_df = parquet_tables.read_published_table(spark, table, location)
    assert published_df.filter("month IS NULL").count() == 20


def test_failed_release_keeps_previous_release_current(spark, location):
    with pytest.raises(FileNotFoundError):
        get_current_release(spark, location)
    with new_release(spark, location) as first_release:
        pass
    with pytest.raises(ZeroDivisionError), new_release(spark, location):
        raise ZeroDivisionError
    assert get_current_release(spark, location) == first_release


def test_only_superseded_releases_are_stale(spark, location):
    releases = []
    for _ in range(3):
        with new_release(spark, location) as release:
            Path(release).mkdir()
            assert list_stale_folders(spark, location) == releases[:-1]
            releases.append(release)


def test_commit_log_reads_latest_commit_and_rejects_stale_writer(spark, location):
    stale_log = CommitLog(spark, location)
    for version in range(1, 12):
        CommitLog(spark, location).commit({"number": version})
        assert CommitLog(spark, location).latest == {"number": version}
    with pytest.raises(FileExistsError):
        stale_log.commit({"number": 0})


def make_readings_table(spark, location) -> StoredTable:
    return StoredTable(
        spark, location, schemas.columns(READINGS_SCHEMA), month_partition()
    )


def test_append_resolves_columns_by_name_and_is_idempotent(spark, location):
    df = create_df(
        spark,
        "value string, extra string, month string",
        [("7", "x", ""), ("8", "x", None)],
    )
    for _ in range(2):
        make_readings_table(spark, location).append(df, BatchId("meters", 0))
    assert_same_rows(
        collect_tuples(make_readings_table(spark, location).read()),
        [("", None, 7), (None, None, 8)],
    )


def test_many_small_appends_are_compacted(spark, location, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS_PER_PARTITION", 3)
    table = make_readings_table(spark, location)
    readings = [("2025-01", "a", value) for value in range(4)]
    for batch_number, reading in enumerate(readings):
        table.append(
            create_df(spark, READINGS_SCHEMA, [reading]),
            BatchId("meters", batch_number),
        )

    assert len(table.read().inputFiles()) == 2 and table.progress == {"meters": 3}
    assert_same_rows(collect_tuples(table.rows_before_last({"2025-01"})), readings[:-1])
    assert collect_tuples(table.last_rows()) == readings[-1:]


def test_unpartitioned_table_compacts_and_deletes_only_its_own_folders(
    spark, location, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS_PER_PARTITION", 3)
    monkeypatch.setattr(stored_table, "GRACE_COMMITS", 1)
    readings = [("2025-01", "a", value) for value in range(11)]
    for run_readings in (readings[:1], readings[1:], readings):
        table = StoredTable(spark, location, schemas.columns(READINGS_SCHEMA))
        for reading in run_readings:
            table.append(
                create_df(spark, READINGS_SCHEMA, [reading]),
                BatchId(f"delivery {reading[2]}"),
            )

    assert_same_rows(collect_tuples(table.read()), readings)
    log = CommitLog(spark, location)
    assert len(log.folders) == 3 and not log.latest["progress"]
    assert [Path(path).name[:7] for path in list_stale_folders(spark, location)] == [
        "v000001"
    ]


def test_merge_on_read_table_compacts_automatically(spark, location):
    def sum_readings(df):
        return df.groupBy("month", "meter").agg(F.sum("value").alias("value"))

    table = MergeOnReadTable(
        spark,
        location,
        schemas.columns(READINGS_SCHEMA),
        ["meter"],
        sum_readings,
        month_partition(),
    )
    for i in range(17):
        table.add(create_df(spark, READINGS_SCHEMA, [("2025-01", "ab"[i % 2], 1)]))
    assert_same_rows(
        collect_tuples(table.read()), [("2025-01", "a", 9), ("2025-01", "b", 8)]
    )
    assert len(table.read().inputFiles()) == 2


def test_upsert_rewrites_only_affected_partitions(spark, location):
    table = make_readings_table(spark, location)
    existing_rows = [("2025-01", "a", 1), ("2025-02", "a", 2), ("2025-02", "b", 3)]
    table.append(create_df(spark, READINGS_SCHEMA, existing_rows))
    january_files = table.read({"2025-01"}).inputFiles()

    updates = [("2025-02", "b", 30), ("2025/03", "a", 4)]
    table.upsert(create_df(spark, READINGS_SCHEMA, updates), ["month", "meter"])
    assert_same_rows(collect_tuples(table.read()), existing_rows[:2] + updates)
    assert table.read({"2025-01"}).inputFiles() == january_files
    assert [Path(path).name for path in list_stale_folders(spark, location)] == [
        "part=2025-02"
    ]


def test_failed_write_leaves_data_and_progress_unchanged(spark, location):
    df = create_df(spark, READINGS_SCHEMA, [("2025-01", "a", 1)])
    make_readings_table(spark, location).append(df)
    failing_df = df.repartition(2).withColumn("value", raise_error("meter"))
    with pytest.raises(PySparkException):
        make_readings_table(spark, location).overwrite(failing_df, BatchId("meters"))

    reopened_table = make_readings_table(spark, location)
    assert collect_tuples(reopened_table.read()) == collect_tuples(df)
    assert not reopened_table.has_applied(BatchId("meters"))


def test_arrival_batches_contain_each_row_exactly_once(spark):
    timestamps = [at(f"2025-01-{day:02d}") for day in (1, 2, 4, 4, 7, 10)]
    batches = split_by_arrival_time(
        create_df(spark, "received_at timestamp_ntz", zip(timestamps))
    )
    assert [[row[0].day for row in collect_tuples(batch)] for batch in batches] == [
        [1, 2],
        [4, 4],
        [7, 10],
    ]


def test_work_folder_is_created_under_checkpoint_dir(spark):
    assert workspace.create_work_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_cleanup_preserves_sibling_folders(spark):
    sibling_dir = workspace.create_work_folder(spark, "x")
    with workspace.scratch_folder(spark, "x") as scratch_dir:
        assert workspace.materialize(spark.range(3), "rows", scratch_dir).count() == 3
    assert Path(sibling_dir).exists() and not Path(scratch_dir).exists()


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
