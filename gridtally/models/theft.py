"""Score feeders for likely energy theft to prioritise inspections.

There are no labelled cases to train on, so the score is an interpretable weighted index. Each
signal is standardised within the company, whose feeders share tariffs and billing practices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count_if,
    expr,
    lit,
    regr_slope,
    struct,
    when,
)

from gridtally.functions import alias_columns
from gridtally.functions.clock import is_month, month_index, month_start
from gridtally.functions.labels import normalize_category
from gridtally.functions.numeric import percent
from gridtally.operators.joins import lookup_join
from gridtally.operators.losses import UNEXPLAINED_MWH
from gridtally.operators.ordering import with_position
from gridtally.operators.validation import VALID, validate_submissions
from gridtally.sources.workspace import materialize

# Weight per signal. Unexplained loss is direct evidence of theft; the rest indicate opportunity.
SIGNAL_WEIGHTS = {
    "unexplained_loss_pct": 0.45,
    "loss_trend_pct_per_year": 0.20,
    "uncollected_revenue_pct": 0.12,
    "estimated_reads_pct": 0.10,
    "manual_corrections_pct": 0.05,
    "dial_meters_pct": 0.08,
}


def theft_signals(
    submissions: DataFrame, customers: DataFrame, feeders: DataFrame
) -> DataFrame:
    """Compute theft signals for each registered feeder, ignoring invalid submissions."""

    def percent_where(numerator: str, denominator: str, condition: Column) -> Column:
        return percent(
            F.sum(when(condition, expr(numerator))),
            F.sum(when(condition, col(denominator))),
        )

    energy_valid = col("energy_flag") == VALID
    meter_valid = col("meter_flag") == VALID
    billing_usable = col("billing_flag").isin(VALID, "collected_above_billed")
    monthly_loss = when(
        energy_valid, percent(expr(UNEXPLAINED_MWH), "energy_injected_mwh")
    )
    commercial_signals = (
        validate_submissions(submissions.filter(is_month("month")))
        .groupBy("feeder_id")
        .agg(
            *alias_columns(
                months_observed=count_if(energy_valid),
                unexplained_loss_pct=percent_where(
                    UNEXPLAINED_MWH, "energy_injected_mwh", energy_valid
                ),
                loss_trend_pct_per_year=regr_slope(
                    monthly_loss, month_index(month_start("month")) / 12
                ),
                uncollected_revenue_pct=percent_where(
                    "revenue_billed_egp_m - revenue_collected_egp_m",
                    "revenue_billed_egp_m",
                    billing_usable,
                ),
                estimated_reads_pct=percent_where(
                    "estimated_reads", "expected_meter_reads", meter_valid
                ),
                manual_corrections_pct=percent_where(
                    "manual_corrections", "expected_meter_reads", meter_valid
                ),
            )
        )
    )
    meter_signals = (
        customers.filter("active = 1")
        .groupBy("feeder_id")
        .agg(
            (avg((normalize_category("meter_type") == "dial").cast("int")) * 100).alias(
                "dial_meters_pct"
            )
        )
    )
    return (
        feeders.select("feeder_id", "company_name")
        .join(commercial_signals, "feeder_id", "left")
        .join(meter_signals, "feeder_id", "left")
        .fillna({"months_observed": 0})
    )


def suspicion_scores(signals: DataFrame, damping_scale: float = 3.0) -> DataFrame:
    """Add ``suspicion_score``, its top contributor ``main_signal`` and a 1-based ``inspection_order``.

    The score is a weighted sum of per-company z-scores, so 0 is a typical feeder. Missing signals
    get a z-score of 0. An asinh transform makes growth logarithmic beyond ``damping_scale`` standard
    deviations, so one outlier cannot dominate but a worse value always scores higher.
    """
    signals = materialize(signals, "theft-signals")
    company_stats = signals.groupBy("company_name").agg(
        *(
            expr(
                f"struct(avg({name}) AS mean, stddev_pop({name}) AS deviation) AS {name}_norm"
            )
            for name in SIGNAL_WEIGHTS
        )
    )

    def score_signal(name: str, weight: float) -> Column:
        z_score = expr(
            f"nvl(try_divide({name} - {name}_norm.mean, {name}_norm.deviation), 0)"
        )
        contribution = asinh(z_score / damping_scale) * damping_scale * weight
        return struct(*alias_columns(points=contribution, signal=lit(name)))

    scored = (
        lookup_join(signals, company_stats, "company_name")
        .withColumn(
            "evidence", array(*(score_signal(*item) for item in SIGNAL_WEIGHTS.items()))
        )
        .selectExpr(
            *signals.columns,
            "round(aggregate(evidence.points, 0D, (a, b) -> a + b), 9) AS suspicion_score",
            "array_max(filter(evidence, sign -> sign.points > 0)).signal AS main_signal",
        )
        .withColumn("highest_first", -col("suspicion_score"))
    )
    return with_position(
        scored, ["highest_first", "feeder_id"], "inspection_order"
    ).drop("highest_first")
