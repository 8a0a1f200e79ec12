"""Analyze monthly loss and payment patterns per feeder.

All functions expect the latest submissions, so each feeder's window partition has one row per
calendar month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    zeroifnull,
)

from gridtally.config import DEFAULT_POLICY, REPORTING_PERIOD, Period
from gridtally.functions import alias_columns
from gridtally.functions.clock import is_month, month_index, month_start
from gridtally.functions.indicators import collection_efficiency, total_loss
from gridtally.functions.numeric import finite_or_null, percent
from gridtally.operators.joins import lookup_join
from gridtally.operators.preparation import company_months
from gridtally.schemas import COMPANY_MONTH, ENERGY_MEASURES, REVENUE_MEASURES

UNEXPLAINED_MWH = (
    "energy_injected_mwh - energy_billed_mwh - estimated_technical_loss_mwh"
)

# Split scores within this tolerance are tied, so results do not depend on summation order.
_SCORE_TOLERANCE = 1e-9
_MONEY_DECIMALS = 6


def _feeder_window() -> WindowSpec:
    return Window.partitionBy("feeder_id").orderBy("month")


def _unbounded_feeder_window() -> WindowSpec:
    return _feeder_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def non_technical_losses(energy: DataFrame) -> DataFrame:
    """Compute ``non_technical_loss_pct`` per feeder-month.

    Only rows with all three energy measures and positive injected energy are included.
    """
    unexplained_mwh = expr(UNEXPLAINED_MWH)
    return energy.filter(
        unexplained_mwh.isNotNull() & (col("energy_injected_mwh") > 0)
    ).select(
        "feeder_id",
        "month",
        percent(unexplained_mwh, "energy_injected_mwh").alias("non_technical_loss_pct"),
    )


def high_loss_streaks(
    energy: DataFrame, limit: float = DEFAULT_POLICY.loss_limit_pct, min_months: int = 3
) -> DataFrame:
    """Find runs of consecutive months in which a feeder's total loss exceeds ``limit``."""
    streak_id = month_index(month_start("month")) - row_number().over(_feeder_window())
    return (
        energy.filter(
            is_month("month")
            & (col("energy_injected_mwh") > 0)
            & (total_loss() > limit)
        )
        .withColumn("streak", streak_id)
        .groupBy("feeder_id", "streak")
        .agg(
            *alias_columns(
                first_month=F.min("month"),
                last_month=F.max("month"),
                months=count("*"),
                peak_loss_pct=F.max(total_loss()),
                lost_energy_mwh=expr("sum(energy_injected_mwh - energy_billed_mwh)"),
            )
        )
        .filter(col("months") >= min_months)
        .drop("streak")
    )


def loss_step_changes(
    energy: DataFrame, min_increase: float = 5.0, min_months: int = 3
) -> DataFrame:
    """Detect step increases in non-technical loss of over ``min_increase`` percentage points.

    Each candidate split of a feeder's series is scored from cumulative sums as the increase in the
    mean, weighted as in a two-sample test. The earliest top-scoring split is the change point.
    """
    loss_col = "non_technical_loss_pct"
    preceding_window = _feeder_window().rowsBetween(Window.unboundedPreceding, -1)
    count_before = count(loss_col).over(preceding_window)
    sum_before = F.sum(loss_col).over(preceding_window)
    count_after = count(loss_col).over(_unbounded_feeder_window()) - count_before
    sum_after = F.sum(loss_col).over(_unbounded_feeder_window()) - sum_before
    split_stats = {
        "change_month": col("month"),
        "months_before": count_before,
        "months_after": count_after,
        "loss_before_pct": try_divide(sum_before, count_before),
        "loss_after_pct": try_divide(sum_after, count_after),
    }
    increase = expr("loss_after_pct - loss_before_pct")
    score = increase * expr(
        "sqrt(months_before * months_after / (months_before + months_after))"
    )
    return (
        non_technical_losses(energy.filter(is_month("month")))
        .withColumns(split_stats)
        .filter(least("months_before", "months_after") >= min_months)
        .withColumn("shortfall", F.max(score).over(_unbounded_feeder_window()) - score)
        .filter(col("shortfall") <= _SCORE_TOLERANCE)
        .groupBy("feeder_id")
        .agg(F.min(struct(*split_stats)).alias("cut"))
        .select("feeder_id", "cut.*")
        .filter(increase > min_increase)
    )


def collection_arrears(billing: DataFrame) -> DataFrame:
    """Compute each feeder's running unpaid balance and the amount outstanding per billing month.

    Payments are applied to the oldest bills first (FIFO). Null revenue is treated as 0.
    """
    billed = zeroifnull("revenue_billed_egp_m")
    collected = F.sum(zeroifnull("revenue_collected_egp_m"))
    cumulative_billed = F.sum(billed).over(_feeder_window())
    outstanding = cumulative_billed - collected.over(_unbounded_feeder_window())

    def round_money(amount: Column) -> Column:
        return F.round(amount, _MONEY_DECIMALS)

    return billing.filter(is_month("month")).select(
        "feeder_id",
        "month",
        round_money(cumulative_billed - collected.over(_feeder_window())).alias(
            "balance_egp_m"
        ),
        round_money(greatest(least(outstanding, billed), lit(0.0))).alias(
            "still_open_egp_m"
        ),
    )


def revenue_leakage(
    submissions: DataFrame,
    feeders: DataFrame,
    rates: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Compute revenue lost to unbilled energy and unpaid bills per company-month, in millions.

    Non-technical loss is priced at the company's tariff. ``atc_loss_pct`` is the aggregate
    technical and commercial loss: the share of injected energy for which no revenue was collected.
    Only feeder-months with all energy and revenue measures are included, so totals are comparable.
    Every company-month has a row, and ``feeder_count`` is the number of feeders included in it.
    """
    measures = [*ENERGY_MEASURES, *REVENUE_MEASURES]
    feeder_companies = feeders.select("feeder_id", "company_name")
    totals = (
        lookup_join(
            submissions.dropna(subset=measures), feeder_companies, "feeder_id", "inner"
        )
        .groupBy(*COMPANY_MONTH)
        .agg(
            count("*").alias("feeder_count"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    paid_energy_pct = (100 - total_loss()) * collection_efficiency() / 100
    all_company_months = company_months(feeders, period).join(
        totals, list(COMPANY_MONTH), "left"
    )
    return lookup_join(all_company_months, rates, "company_name").select(
        *COMPANY_MONTH,
        "feeders_expected",
        *alias_columns(
            feeder_count=zeroifnull("feeder_count"),
            unbilled_egp_m=expr(UNEXPLAINED_MWH)
            * finite_or_null("tariff_egp_kwh")
            / 1000,
            uncollected_egp_m=expr("revenue_billed_egp_m - revenue_collected_egp_m"),
            atc_loss_pct=100 - paid_energy_pct,
        ),
    )
