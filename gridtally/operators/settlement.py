"""Yearly regulatory incentive settlement for reliability and loss targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring, when

from gridtally.functions import alias_columns
from gridtally.functions.indicators import saidi, total_loss
from gridtally.functions.labels import first_match
from gridtally.functions.numeric import total
from gridtally.operators.facts import customer_base
from gridtally.operators.joins import union_all
from gridtally.operators.versions import nullify_non_finite, latest
from gridtally.schemas import TARGET_TERMS, TARGETS

_ONE_MILLION = 1_000_000


def incentive_settlement(
    outage_fact: DataFrame,
    commercial_fact: DataFrame,
    feeders: DataFrame,
    targets: DataFrame,
) -> DataFrame:
    """Compute each company's yearly reward or penalty against its latest targets.

    Returns one row per company and year present in either monthly fact table or in the targets.
    The outcome is ``unsettled`` if a measure, target or rate is missing. Amounts are not capped
    or rounded.
    """
    join_keys = list(TARGETS.key)
    measure_cols = (
        "customer_minutes_interrupted",
        "energy_injected_mwh",
        "energy_billed_mwh",
    )
    yearly_totals = (
        union_all([outage_fact, commercial_fact])
        .groupBy("company_name", substring("month", 1, 4).alias("year"))
        .agg(*(total(name).alias(name) for name in measure_cols))
    )
    latest_targets = latest(targets, join_keys).select(
        *join_keys, *nullify_non_finite(TARGET_TERMS)
    )

    customers = col("total_customers")
    injected_mwh = col("energy_injected_mwh")
    saidi_hours = when(customers > 0, saidi())
    loss_pct = when(injected_mwh > 0, total_loss())
    customer_hours_saved = (col("saidi_target_hours") - saidi_hours) * customers
    energy_saved_mwh = (col("loss_target_pct") - loss_pct) / 100 * injected_mwh
    saidi_incentive = (
        customer_hours_saved * col("saidi_rate_egp_customer_hour") / _ONE_MILLION
    )
    loss_incentive = energy_saved_mwh * col("loss_rate_egp_mwh") / _ONE_MILLION
    settlement = saidi_incentive + loss_incentive
    outcome_rules = {
        "reward": settlement > 0,
        "penalty": settlement < 0,
        "neutral": settlement == 0,
    }
    return (
        yearly_totals.join(latest_targets, join_keys, "full")
        .join(customer_base(feeders, ["company_name"]), "company_name", "left")
        .select(
            *join_keys,
            *alias_columns(
                saidi_hours_per_customer=saidi_hours,
                saidi_target_hours=col("saidi_target_hours"),
                total_loss_pct=loss_pct,
                loss_target_pct=col("loss_target_pct"),
                saidi_incentive_egp_m=saidi_incentive,
                loss_incentive_egp_m=loss_incentive,
                settlement_egp_m=settlement,
                outcome=first_match(outcome_rules, "unsettled"),
            ),
        )
    )
