"""Aggregate feeder records by company, region and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, row_number

from gridtally.functions import alias_columns
from gridtally.functions.indicators import customer_minutes
from gridtally.functions.numeric import total
from gridtally.operators.joins import lookup_join, union_all
from gridtally.operators.validation import IS_VALID, filter_valid
from gridtally.operators.versions import SUBMITTED_MEASURES, nullify_non_finite
from gridtally.schemas import COMMERCIAL_FACT, COMPANY_REGION, FACT_GRAIN, OUTAGE_FACT

FEEDER_COMPANY_KEY = ("feeder_id", "company_name")

# Ineligible reports can hold any value in these columns, including ones that overflow a sum.
_REPORTED_COUNTS = ("customers_interrupted", "planned_flag", "complaints_count")


def company_dimension(feeders: DataFrame) -> DataFrame:
    """Return the register's distinct company-region pairs, numbered from 1 in name order.

    The unpartitioned window holds only one row per company and region, regardless of feeder count.
    """
    company_id = row_number().over(Window.orderBy(*COMPANY_REGION)).cast("bigint")
    companies = feeders.select(*COMPANY_REGION).distinct()
    return companies.select(company_id.alias("company_id"), *COMPANY_REGION)


def customer_base(
    feeders: DataFrame, group_cols: Sequence[str] = COMPANY_REGION
) -> DataFrame:
    """Count all customers and feeders, with or without outages, as reliability denominators."""
    return feeders.groupBy(*group_cols).agg(
        total("connected_customers").alias("total_customers"),
        count("*").alias("feeder_count"),
    )


def join_registered_feeders(
    records: DataFrame, feeders: DataFrame, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Join records to the register on feeder and company, adding the region and ``attributes``."""
    register = feeders.filter("region_type IS NOT NULL").select(
        *FEEDER_COMPANY_KEY, "region_type", *attributes
    )
    return lookup_join(records, register, FEEDER_COMPANY_KEY, how)


def counted_reports(reports: DataFrame, feeders: DataFrame) -> DataFrame:
    """Return the validated reports used for reliability, with region and ``customer_minutes``.

    A report is eligible if it is valid and its feeder and company match the register. Planned,
    unlinked, duplicate and superseded reports are all included.
    """
    eligible_reports = join_registered_feeders(filter_valid(reports), feeders)
    return eligible_reports.withColumn("customer_minutes", customer_minutes())


def outage_totals(
    reports: DataFrame, group_cols: Sequence[str], count_expr: Column | None = None
) -> DataFrame:
    """Aggregate eligible reports by ``group_cols``.

    ``count_expr`` counts the outages and defaults to the row count.
    """
    return reports.groupBy(*group_cols).agg(
        *alias_columns(
            outage_events=count("*") if count_expr is None else count_expr,
            interrupted_customers=F.sum("customers_interrupted"),
            customer_minutes_interrupted=F.sum("customer_minutes"),
            planned_events=total("planned_flag"),
            complaints_count=total("complaints_count"),
        )
    )


def report_totals(
    reports: DataFrame, feeders: DataFrame, count_expr: Column | None = None
) -> DataFrame:
    """Aggregate all validated reports by month, company, region and validation flag.

    The region is null where feeder and company do not match the register.
    """
    with_region = join_registered_feeders(reports, feeders, how="left")
    is_eligible = f"{IS_VALID} AND region_type IS NOT NULL"
    with_measures = with_region.withColumns(
        {name: expr(f"if({is_eligible}, {name}, NULL)") for name in _REPORTED_COUNTS}
    ).withColumn("customer_minutes", customer_minutes())
    return outage_totals(with_measures, [*FACT_GRAIN, "validation_flag"], count_expr)


def outage_fact_from_totals(totals: DataFrame, feeders: DataFrame) -> DataFrame:
    """Join the eligible rows of :func:`report_totals` to each company's customer base."""
    with_base = filter_valid(totals).join(customer_base(feeders), list(COMPANY_REGION))
    return with_base.select(*OUTAGE_FACT.names)


def outage_fact(reports: DataFrame, feeders: DataFrame) -> DataFrame:
    """Compute monthly outage totals from validated reports, with each company's customer base."""
    return outage_fact_from_totals(report_totals(reports, feeders), feeders)


def commercial_fact(
    energy: DataFrame, billing: DataFrame, meter: DataFrame, feeders: DataFrame
) -> DataFrame:
    """Compute monthly energy, revenue and metering totals for feeders that have an energy row.

    The totals match a left join of energy with billing and meter rows, including the fan-out from
    duplicate keys. That join is never materialized: each feed is summed per key and weighted by
    the other feeds' row counts. This takes one shuffle, and duplicates cost the same as other rows.
    """
    feeds = {"energy": energy, "billing": billing, "meter": meter}
    key_cols = ("month", *FEEDER_COMPANY_KEY)
    unioned = union_all(
        df.select(
            *key_cols,
            *nullify_non_finite(SUBMITTED_MEASURES[feed]),
            lit(1).alias(f"{feed}_rows"),
        )
        for feed, df in feeds.items()
    )
    feeder_totals = (
        unioned.groupBy(*key_cols)
        .agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in unioned.columns
                if name not in key_cols
            )
        )
        .filter("energy_rows > 0 AND month IS NOT NULL")
    )

    def weighted_total(name: str, source_feed: str | None = None) -> Column:
        fanout = " * ".join(
            f"nvl({feed}_rows, 1)" for feed in feeds if feed != source_feed
        )
        return expr(f"nvl(sum({name} * ({fanout})), 0) AS {name}")

    return (
        join_registered_feeders(feeder_totals, feeders, "connected_customers")
        .groupBy(*FACT_GRAIN)
        .agg(
            *(
                weighted_total(name, feed)
                for feed in feeds
                for name in SUBMITTED_MEASURES[feed]
            ),
            weighted_total("connected_customers"),
        )
        .withColumnRenamed("connected_customers", "total_customers")
        .select(*COMMERCIAL_FACT.names)
    )
