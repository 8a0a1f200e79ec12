"""Reliability indices and alerts, updated incrementally as outage reports arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, struct, when, zeroifnull

from gridtally.config import DEFAULT_POLICY
from gridtally.functions import alias_columns
from gridtally.functions.clock import date_of
from gridtally.functions.indicators import reliability_indices, saidi
from gridtally.operators.facts import counted_reports, customer_base, outage_fact
from gridtally.operators.joins import lookup_join, union_all
from gridtally.operators.validation import validate_reports
from gridtally.schemas import (
    COMPANY_REGION,
    FACT_GRAIN,
    FEEDERS,
    OUTAGE_FACT,
    OUTAGE_MEASURES,
    RELIABILITY_INDICES,
    REPORTS,
    columns,
)
from gridtally.sources.stored_table import BatchId, StoredTable, month_partition
from gridtally.sources.workspace import materialize, scratch_folder
from gridtally.streaming.job import TableStreamJob

_GROUP_SCHEMA = dict.fromkeys(FACT_GRAIN, "string")
_DAILY_SCHEMA = _GROUP_SCHEMA | columns("day date, reports bigint, minutes double")
_ARRIVAL_SCHEMA = _DAILY_SCHEMA | columns("received_at timestamp_ntz")
_ALERT_SCHEMA = _GROUP_SCHEMA | columns(
    """breached_at timestamp_ntz, saidi_at_breach double, reports_at_breach bigint,
    saidi_final double"""
)
_BREACH_CONTEXT_COLUMNS = (
    "total_customers",
    "reports_before",
    "minutes_before",
    "minutes_after",
    "saidi_final",
)


class LiveReliability(TableStreamJob):
    """Maintains the monthly outage fact table with SAIDI, SAIFI and CAIDI.

    A late report updates the month it belongs to. The measures are additive, so each batch is
    aggregated independently and merged into the stored totals.
    """

    stream_inputs = (REPORTS,)
    static_inputs = (FEEDERS,)

    def __init__(self, spark: SparkSession, location: str, feeders: DataFrame) -> None:
        super().__init__(spark, location)
        self._feeders = feeders
        self._kpis = StoredTable(
            spark, f"{location}/kpis", {**OUTAGE_FACT.columns, **RELIABILITY_INDICES}
        )

    def read(self) -> DataFrame:
        return self._kpis.read()

    def _prepare(self, reports_df: DataFrame) -> DataFrame:
        return validate_reports(reports_df)

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self._kpis.merge(outage_fact(batch_df, self._feeders), self._add_up, batch_id)

    @staticmethod
    def _add_up(facts_df: DataFrame) -> DataFrame:
        return (
            facts_df.groupBy(*FACT_GRAIN)
            .agg(
                *(F.sum(name).alias(name) for name in OUTAGE_MEASURES),
                *(
                    F.max(name).alias(name)
                    for name in ("total_customers", "feeder_count")
                ),
            )
            .withColumns(reliability_indices())
        )


class SaidiAlerts(TableStreamJob):
    """Maintains one alert per company, region and month, marking when SAIDI exceeded the limit.

    Reports may be processed out of arrival order, which can move a breach earlier. Running daily
    totals identify the breach day. Totals per arrival time are read for that day only, and only if
    the batch contains a report received at or before the known breach, or no breach is known yet.
    """

    stream_inputs = (REPORTS,)
    static_inputs = (FEEDERS,)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        feeders: DataFrame,
        limit: float = DEFAULT_POLICY.saidi_limit_hours,
    ) -> None:
        super().__init__(spark, location)
        self._feeders = feeders
        self._limit = limit
        self._base = materialize(
            customer_base(feeders).filter("total_customers > 0"), "base"
        )
        self._arrivals = StoredTable(
            spark, f"{location}/arrivals", _ARRIVAL_SCHEMA, month_partition(), ["day"]
        )
        self._daily = StoredTable(
            spark, f"{location}/daily", _DAILY_SCHEMA, month_partition()
        )
        self._alerts = StoredTable(spark, f"{location}/alerts", _ALERT_SCHEMA)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _prepare(self, reports_df: DataFrame) -> DataFrame:
        return validate_reports(reports_df)

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self._arrivals.append(
            counted_reports(batch_df, self._feeders)
            .groupBy(*FACT_GRAIN, "received_at", date_of("received_at").alias("day"))
            .agg(*alias_columns(reports=count("*"), minutes=F.sum("customer_minutes"))),
            batch_id,
        )
        incoming_df = self._arrivals.last_rows()
        months = self._arrivals.last_partitions
        daily_groups = union_all([self._daily.read(months), incoming_df]).groupBy(
            *FACT_GRAIN, "day"
        )
        self._daily.replace(months, daily_groups.agg(*_totals()), batch_id)
        if self._alerts.has_applied(batch_id):
            return

        earliest_arrivals_df = incoming_df.groupBy(*FACT_GRAIN).agg(
            F.min("received_at").alias("earliest")
        )
        with scratch_folder(self._spark, "alerts") as scratch_path:
            breaches_df = materialize(
                _find_breach_days(self._daily.read(months), self._base, self._limit)
                .join(earliest_arrivals_df, list(FACT_GRAIN))
                .join(
                    self._alerts.read().drop("saidi_final"), list(FACT_GRAIN), "left"
                ),
                "breach-days",
                scratch_path,
            )
            is_breach_unchanged = expr("(breached_at < earliest) IS TRUE")
            to_recompute_df = breaches_df.filter(~is_breach_unchanged)
            breach_days = [
                row.day for row in to_recompute_df.select("day").distinct().collect()
            ]
            arrivals_df = self._arrivals.read(months).filter(
                col("day").isin(breach_days)
            )
            recomputed_df = _build_breach_alerts(
                arrivals_df, to_recompute_df, self._limit
            )
            self._alerts.upsert(
                union_all([breaches_df.filter(is_breach_unchanged), recomputed_df]),
                FACT_GRAIN,
                batch_id,
            )


def _totals() -> list[Column]:
    return alias_columns(reports=F.sum("reports"), minutes=F.sum("minutes"))


def _find_breach_days(
    daily_df: DataFrame, customer_base_df: DataFrame, limit: float
) -> DataFrame:
    """Return the day each group's running SAIDI crossed the limit, with totals before and after."""
    group_window = Window.partitionBy(*FACT_GRAIN)
    running_window = group_window.orderBy("day")
    prior_days_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    metrics = {
        "reports_before": zeroifnull(F.sum("reports").over(prior_days_window)),
        "minutes_before": zeroifnull(F.sum("minutes").over(prior_days_window)),
        "minutes_after": F.sum("minutes").over(running_window),
        "saidi_final": saidi(F.sum("minutes").over(group_window)),
    }
    return (
        daily_df.join(customer_base_df, list(COMPANY_REGION))
        .withColumns(metrics)
        .filter((saidi("minutes_after") > limit) & (saidi("minutes_before") <= limit))
        .select(*FACT_GRAIN, "day", *_BREACH_CONTEXT_COLUMNS)
    )


def _build_breach_alerts(
    arrivals_df: DataFrame, breach_days_df: DataFrame, limit: float
) -> DataFrame:
    """Build each group's alert from the arrivals on its breach day."""
    # Use the end-of-day total for the day's last arrival, so that floating-point differences in
    # summation order cannot leave a breach day without a breach timestamp.
    arrival_window = Window.partitionBy(*FACT_GRAIN).orderBy("received_at")
    running_minutes = when(
        lead("received_at").over(arrival_window).isNull(), col("minutes_after")
    ).otherwise(col("minutes_before") + F.sum("minutes").over(arrival_window))
    alert_columns = alias_columns(
        breached_at=col("received_at"),
        saidi_at_breach=saidi(running_minutes),
        reports_at_breach=col("reports_before") + F.sum("reports").over(arrival_window),
        saidi_final=col("saidi_final"),
    )
    return (
        lookup_join(arrivals_df, breach_days_df, [*FACT_GRAIN, "day"], "inner")
        .groupBy(*FACT_GRAIN, "received_at", *_BREACH_CONTEXT_COLUMNS)
        .agg(*_totals())
        .withColumn("alert", struct(*alert_columns))
        .filter(col("alert.saidi_at_breach") > limit)
        .groupBy(*FACT_GRAIN)
        .agg(F.min("alert").alias("alert"))
        .select(*FACT_GRAIN, "alert.*")
    )
