"""Build the monthly company mart from inputs already aggregated by company and month."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridtally.config import DEFAULT_POLICY, Policy
from gridtally.functions import indicators
from gridtally.schemas import COMPANY_MONTH, COMPANY_REGION, FACT_GRAIN, KPI_MART


def monthly_indicators(
    outages: DataFrame, commercial: DataFrame, customer_base: DataFrame | None = None
) -> DataFrame:
    """Join the outage and commercial facts, adding reliability indices and commercial ratios.

    By default ``total_customers`` is part of the join key. A feeder that is missing or duplicated
    in the energy feed therefore splits its month into two partially null rows, which exposes the
    faulty submission. If the register's ``customer_base`` is given, the month stays in one row and
    the indices use it as their denominator.
    """
    if customer_base is None:
        facts = outages.join(commercial, [*FACT_GRAIN, "total_customers"], "full")
    else:
        facts = (
            outages.drop("total_customers", "feeder_count")
            .join(commercial.drop("total_customers"), list(FACT_GRAIN), "full")
            .join(customer_base, list(COMPANY_REGION), "left")
        )
    return facts.withColumns(
        indicators.reliability_indices() | indicators.commercial_ratios()
    )


def kpi_mart(
    monthly_kpis: DataFrame, validity: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add source validity, the data quality score and the management flag to the monthly KPIs."""
    validity_pcts = validity.select(
        *COMPANY_MONTH, "scada_validity_pct", "oms_validity_pct"
    )
    return (
        monthly_kpis.join(validity_pcts, list(COMPANY_MONTH), "left")
        .withColumn("data_quality_score_pct", indicators.quality_score(policy=policy))
        .withColumn("management_flag", indicators.management_flag(policy=policy))
        .select(*KPI_MART.names)
    )
