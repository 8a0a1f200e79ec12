"""Break down the reliability indices by outage kind, cause, day, feeder and customer type.

These functions take validated reports and use the same counting rules as the monthly outage fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    expr,
    grouping,
    lit,
    log,
    row_number,
    stddev_samp,
    when,
    year,
    zeroifnull,
)

from gridtally.functions import alias_columns
from gridtally.functions.indicators import saidi, saifi
from gridtally.functions.labels import normalize_category, cause_label, first_match
from gridtally.functions.numeric import percent
from gridtally.operators.facts import counted_reports, customer_base, outage_totals
from gridtally.operators.joins import lookup_join, sparse_lookup_join
from gridtally.operators.ordering import (
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    WindowAggregate,
    with_window_aggregates,
)
from gridtally.operators.versions import get_latest_events
from gridtally.schemas import COMPANY_REGION, FACT_GRAIN

# The "2.5 beta" method of IEEE Std 1366.
MAJOR_EVENT_DEVIATIONS = 2.5


def planned_unplanned_split(reports: DataFrame, feeders: DataFrame) -> DataFrame:
    """Compute monthly SAIDI and SAIFI by outage kind: planned, unplanned or unstated."""
    planned_flag = col("planned_flag")
    outage_kind = first_match(
        {"planned": planned_flag == 1, "unplanned": planned_flag == 0}, "unstated"
    )
    grain = (*FACT_GRAIN, "outage_kind")
    return (
        outage_totals(
            counted_reports(reports, feeders).withColumn("outage_kind", outage_kind),
            grain,
        )
        .join(customer_base(feeders), list(COMPANY_REGION))
        .select(
            *grain,
            "outage_events",
            *alias_columns(
                saidi_hours_per_customer=saidi(),
                saifi_interruptions_per_customer=saifi(),
            ),
        )
    )


def cause_pareto(
    reports: DataFrame, events: DataFrame, feeders: DataFrame
) -> DataFrame:
    """Rank each company's telemetry-recorded causes by customer minutes interrupted, descending.

    Notes are stripped from causes before the shuffle. Cause labels are free text, so their
    cardinality per company is unbounded.
    """
    causes = get_latest_events(
        events.withColumn("cause", cause_label("cause")), "cause"
    )
    eligible_reports = counted_reports(reports, feeders).select(
        "company_name", "customer_minutes", col("linked_scada_event_id").alias("link")
    )
    totals = (
        sparse_lookup_join(eligible_reports, causes.toDF("link", "cause"), "link")
        .fillna({"cause": "unattributed"})
        .groupBy("company_name", "cause")
        .agg(
            *alias_columns(
                reports=count("*"), customer_minutes=F.sum("customer_minutes")
            )
        )
    )
    return with_window_aggregates(
        totals,
        ["company_name"],
        [desc("customer_minutes"), "cause"],
        position=WindowAggregate("sum", lit(1), CUMULATIVE_FRAME),
        so_far=WindowAggregate("sum", "customer_minutes", CUMULATIVE_FRAME),
        overall=WindowAggregate("sum", "customer_minutes", UNBOUNDED_FRAME),
    ).select(
        *totals.columns,
        "position",
        percent("so_far", "overall").alias("cumulative_pct"),
    )


def major_event_days(reports: DataFrame, feeders: DataFrame) -> DataFrame:
    """Compute each company's daily SAIDI and flag major event days using a log-normal threshold.

    Reports are aggregated first, so each company's window partition has one row per calendar day.
    """
    company_window = Window.partitionBy("company_name")
    log_saidi = log("daily_saidi")
    threshold = when(
        F.min("daily_saidi").over(company_window)
        < F.max("daily_saidi").over(company_window),
        exp(
            avg(log_saidi).over(company_window)
            + stddev_samp(log_saidi).over(company_window) * MAJOR_EVENT_DEVIATIONS
        ),
    )
    return (
        outage_totals(
            counted_reports(reports, feeders), ["company_name", "outage_date"]
        )
        .join(
            customer_base(feeders, ["company_name"]).filter("total_customers > 0"),
            "company_name",
        )
        .select("company_name", "outage_date", saidi().alias("daily_saidi"))
        .filter("daily_saidi > 0")
        .withColumn("threshold", threshold)
        .withColumn("is_major", expr("(daily_saidi > threshold) IS TRUE"))
    )


def without_major_events(daily_saidi: DataFrame) -> DataFrame:
    """Compute yearly SAIDI from :func:`major_event_days`, with and without major event days."""
    return daily_saidi.groupBy(
        "company_name", year("outage_date").cast("bigint").alias("year")
    ).agg(
        *alias_columns(
            major_event_days=count_if("is_major"),
            saidi_all_days=F.sum("daily_saidi"),
            saidi_ordinary_days=expr("sum(if(is_major, 0, daily_saidi))"),
        )
    )


def worst_feeders(reports: DataFrame, feeders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top feeders by customer minutes interrupted per company-year, with their share.

    Spark keeps only the top rows per company and year in each task before the shuffle. The company
    total is computed as a separate grouping set, so the reports are scanned once.
    """
    year_key = ["company_name", "year"]
    rank_window = Window.partitionBy(*year_key, "is_total").orderBy(
        desc("customer_minutes"), "feeder_id"
    )
    year_total = F.max(when(col("is_total"), col("customer_minutes")))
    return (
        counted_reports(reports, feeders)
        .withColumn("year", year("outage_date").cast("bigint"))
        .groupingSets([[*year_key, "feeder_id"], year_key], *year_key, "feeder_id")
        .agg(
            *alias_columns(
                is_total=grouping("feeder_id") == 1,
                outage_events=count("*"),
                customer_minutes=F.sum("customer_minutes"),
            )
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .withColumn(
            "share_pct",
            percent("customer_minutes", year_total.over(Window.partitionBy(*year_key))),
        )
        .filter("NOT is_total")
        .selectExpr(
            *year_key,
            "bigint(position) AS position",
            "feeder_id",
            "outage_events",
            "customer_minutes",
            "share_pct",
        )
    )


def reliability_by_customer_type(
    reports: DataFrame, customers: DataFrame, feeders: DataFrame
) -> DataFrame:
    """Estimate customer counts and SAIDI per company and segment from the customer sample.

    Each active sampled customer represents an equal share of its feeder's connected customers.
    A segment's SAIDI is the weighted mean of its feeders' SAIDI.
    """
    segment_exprs = {
        name: coalesce(normalize_category(name), lit("unknown"))
        for name in ("customer_type", "meter_type")
    }
    segment_counts = (
        customers.filter("active = 1")
        .groupBy("feeder_id", *alias_columns(**segment_exprs))
        .agg(count("*").alias("listed"))
    )
    feeder_outages = outage_totals(counted_reports(reports, feeders), ["feeder_id"])
    feeder_stats = (
        feeders.filter("connected_customers > 0")
        .join(
            segment_counts.groupBy("feeder_id").agg(
                F.sum("listed").alias("all_listed")
            ),
            "feeder_id",
        )
        .join(feeder_outages, "feeder_id", "left")
        .select(
            "feeder_id",
            "company_name",
            expr("connected_customers / all_listed AS weight"),
            zeroifnull(saidi(customers="connected_customers")).alias("hours"),
        )
    )
    return (
        lookup_join(segment_counts, feeder_stats, "feeder_id", "inner")
        .groupBy("company_name", *segment_exprs)
        .agg(
            expr("sum(listed) AS listed_customers"),
            expr("sum(listed * weight) AS estimated_customers"),
            expr(
                "sum(listed * weight * hours) / sum(listed * weight) AS saidi_hours_per_customer"
            ),
        )
    )
