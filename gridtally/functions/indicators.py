"""KPI formulas. Each returns null when an operand is null or a divisor is zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, try_divide, when, zeroifnull

from gridtally.config import DEFAULT_POLICY, Policy
from gridtally.functions import ColumnOrName, as_column
from gridtally.functions.labels import first_match
from gridtally.functions.numeric import percent

NO_ALERT = "OK"


def customer_minutes(
    customers: ColumnOrName = "customers_interrupted",
    minutes: ColumnOrName = "reported_duration_min",
) -> Column:
    """Customer minutes interrupted (CMI) for a single outage."""
    return as_column(customers) * as_column(minutes)


def saidi(
    minutes: ColumnOrName = "customer_minutes_interrupted",
    customers: ColumnOrName = "total_customers",
) -> Column:
    """System average interruption duration index: outage hours per customer."""
    return try_divide(minutes, customers) / 60


def saifi(
    interrupted: ColumnOrName = "interrupted_customers",
    customers: ColumnOrName = "total_customers",
) -> Column:
    """System average interruption frequency index: interruptions per customer."""
    return try_divide(interrupted, customers)


def caidi(saidi_hours: ColumnOrName, saifi_rate: ColumnOrName) -> Column:
    """Customer average interruption duration index, in minutes, from SAIDI and SAIFI."""
    return when(as_column(saifi_rate) > 0, try_divide(saidi_hours, saifi_rate) * 60)


def total_loss(
    injected: ColumnOrName = "energy_injected_mwh",
    billed: ColumnOrName = "energy_billed_mwh",
) -> Column:
    """Percent of injected energy that was not billed."""
    return percent(as_column(injected) - as_column(billed), injected)


def technical_loss(
    estimated_loss: ColumnOrName = "estimated_technical_loss_mwh",
    injected: ColumnOrName = "energy_injected_mwh",
) -> Column:
    """Percent of injected energy dissipated in the network."""
    return percent(estimated_loss, injected)


def non_technical_loss(total: ColumnOrName, technical: ColumnOrName) -> Column:
    """Total loss minus technical loss, in percentage points. May be negative."""
    return as_column(total) - as_column(technical)


def collection_efficiency(
    collected: ColumnOrName = "revenue_collected_egp_m",
    billed: ColumnOrName = "revenue_billed_egp_m",
) -> Column:
    """Percent of billed revenue that was collected. May exceed 100 when arrears are paid."""
    return percent(collected, billed)


def meter_completeness(
    actual: ColumnOrName = "actual_meter_reads",
    expected: ColumnOrName = "expected_meter_reads",
) -> Column:
    """Percent of expected meter reads that were taken."""
    return percent(actual, expected)


def billing_error_rate(
    errors: ColumnOrName = "billing_error_count",
    records: ColumnOrName = "billing_records_count",
) -> Column:
    """Percent of billing records with an error."""
    return percent(errors, records)


def quality_score(
    scada: ColumnOrName = "scada_validity_pct",
    oms: ColumnOrName = "oms_validity_pct",
    meter: ColumnOrName = "meter_read_completeness_pct",
    error_rate: ColumnOrName = "billing_error_rate_pct",
    policy: Policy = DEFAULT_POLICY,
) -> Column:
    """Weighted data quality score of the four sources. Never null: missing sources score 0."""
    return (
        zeroifnull(scada) * policy.scada_weight
        + zeroifnull(oms) * policy.oms_weight
        + zeroifnull(meter) * policy.meter_weight
        + greatest(100 - as_column(error_rate), lit(0.0)) * policy.billing_weight
    )


def management_flag(
    score: ColumnOrName = "data_quality_score_pct",
    saidi_hours: ColumnOrName = "saidi_hours_per_customer",
    loss: ColumnOrName = "total_loss_pct",
    policy: Policy = DEFAULT_POLICY,
) -> Column:
    """Highest-priority alert per row. Data quality ranks first, as the other KPIs depend on it."""
    alerts = {
        "Data quality risk": as_column(score) < policy.quality_floor_pct,
        "Reliability concern": as_column(saidi_hours) > policy.saidi_limit_hours,
        "High losses": as_column(loss) > policy.loss_limit_pct,
    }
    return first_match(alerts, NO_ALERT)


def reliability_indices(
    customers: ColumnOrName = "total_customers",
) -> dict[str, Column]:
    """SAIDI, SAIFI and CAIDI expressions over outage totals, keyed by output column name."""
    saidi_hours = saidi(customers=customers)
    saifi_rate = saifi(customers=customers)
    return {
        "saidi_hours_per_customer": saidi_hours,
        "saifi_interruptions_per_customer": saifi_rate,
        "caidi_minutes_per_interruption": caidi(saidi_hours, saifi_rate),
    }


def commercial_ratios() -> dict[str, Column]:
    """Loss, collection, completeness and error rate expressions over commercial totals."""
    total, technical = total_loss(), technical_loss()
    return {
        "total_loss_pct": total,
        "technical_loss_pct": technical,
        "non_technical_loss_pct": non_technical_loss(total, technical),
        "collection_efficiency_pct": collection_efficiency(),
        "meter_read_completeness_pct": meter_completeness(),
        "billing_error_rate_pct": billing_error_rate(),
    }
