"""Reliability, loss, collection and data quality analytics for electricity distribution."""

from gridtally.config import Period, Policy
from gridtally.operators.kpi_tables import KpiTables
from gridtally.sources.feeds import Feeds

__all__ = ["Feeds", "KpiTables", "Period", "Policy"]
