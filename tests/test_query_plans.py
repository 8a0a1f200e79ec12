"""Tests for the physical plan properties that keep queries fast on large and skewed data."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat

from gridtally import Feeds, cli, schemas
from gridtally.operators.joins import lookup_join
from gridtally.operators.reports import filter_by_values
from gridtally.plans import marts, outages, preparation, reporting
from gridtally.plans.catalog import all_queries
from gridtally.plans.inputs import kpi_tables
from gridtally.sources.uploads import parse_uploaded_records


@pytest.fixture
def folder(data_root, configure) -> str:
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "500",
        }
    )
    return f"{data_root}/sf0.001"


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    counts_df = skewed_df.groupBy("key").count()

    def get_final_plan(joined_df: DataFrame) -> str:
        grouped_df = joined_df.groupBy("key").agg(
            F.max(concat("payload", "count")).alias("last")
        )
        result_df = grouped_df.agg(F.max("last"))
        result_df.collect()
        return get_query_plan(result_df)

    assert "skew=true" in get_final_plan(lookup_join(skewed_df, counts_df, "key"))
    assert "skew=true" not in get_final_plan(skewed_df.join(counts_df, "key", "left"))


def test_mart_runs_in_jvm_and_prunes_unused_columns(spark, folder):
    plan = get_query_plan(marts.kpi_monthly_unsplit(spark, folder))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
    columns_read = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    assert "duration_min" in columns_read
    assert not re.search("cause|received_at|scada_event_id|oms_report_id", columns_read)


@pytest.mark.parametrize(
    "query",
    [reporting.league_table, reporting.kpi_lineage, outages.scada_oms_reconciliation],
)
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_each_feed_is_scanned_once(spark, folder, configure, query, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    result_df = query(spark, folder)
    result_df.collect()
    final_plan = get_query_plan(result_df).partition("== Initial Plan ==")[0]
    assert max(final_plan.count(f"{feed.name}.parquet") for feed in schemas.FEEDS) == 1


def test_validation_flag_filter_does_not_duplicate_parsing(spark, folder):
    plan = get_query_plan(
        kpi_tables(spark, folder).events.filter("validation_flag = 'valid'")
    )
    assert plan.count("RLIKE") == 3


def test_uploaded_records_filter_does_not_duplicate_field_extraction(spark, folder):
    records_df = parse_uploaded_records(
        Feeds.from_parquet(spark, folder).uploads, "energy"
    )
    filtered_df = records_df.filter(
        "problem IS NULL AND month IS NOT NULL AND feeder_id <> ''"
    )
    assert get_query_plan(filtered_df).count("regexp_extract_all") == get_query_plan(
        records_df
    ).count("regexp_extract_all")
    assert "Exchange" not in get_query_plan(filtered_df)


def test_monthly_feeds_share_one_shuffle_and_push_down_filters(spark, folder):
    plan = get_query_plan(
        filter_by_values(kpi_tables(spark, folder).commercial_fact, month="2025-01")
    )
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*feeder_id", plan)) == 1
    assert plan.count("EqualTo(month,2025-01)") == 3


@pytest.mark.parametrize(
    "query", [outages.worst_feeders, preparation.customer_sample_by_quota]
)
def test_top_n_limit_is_applied_before_shuffle(spark, folder, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_query_plan(query(spark, folder))
    )


def test_peak_concurrent_outages_avoids_hash_aggregation_by_run_or_moment(
    spark, folder
):
    plan = get_query_plan(outages.peak_concurrent_outages(spark, folder))
    assert not re.search(r"HashAggregate\(keys=\[[^]]*\b(run|moment)#", plan)


def test_cli_lists_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)
