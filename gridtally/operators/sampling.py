"""Deterministic sampling without replacement.

IDs are selected by a seeded hash. For a given seed, the selection is independent of row order,
partitioning, retries and duplicate deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from gridtally.functions.numeric import clamp
from gridtally.operators.versions import get_latest_events

DEFAULT_SEED = 7
AUDIT_FRACTION = 0.72

# Minimum and maximum sample size per feeder; the target is 1% of its customers.
QUOTA_RANGE = (80, 260)


def uniform_hash(key: str, seed: int) -> Column:
    """Hash ``key`` and ``seed`` to a deterministic value uniformly distributed in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(1 << 53)


def sample_fraction(
    df: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample approximately ``fraction`` of the distinct keys and return all their rows."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return df.filter(uniform_hash(key, seed) < fraction)


def sample_count(
    df: DataFrame, key: str, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``count`` rows from a table keyed by ``key``, or all rows if it has fewer."""
    return df.orderBy(uniform_hash(key, seed), key).limit(count)


def audit_sample(
    events: DataFrame, fraction: float = AUDIT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample event IDs and return the latest company and feeder for each.

    Sampling runs before deduplication, so only the sampled events are shuffled.
    """
    sampled_events = sample_fraction(events, "scada_event_id", fraction, seed)
    return get_latest_events(sampled_events, "company_name", "feeder_id")


def sample_quota(customer_count_col: str = "connected_customers") -> Column:
    """Return a feeder's sample size: 1% of its customers, clamped to ``QUOTA_RANGE``."""
    return clamp(expr(f"{customer_count_col} DIV 100"), *QUOTA_RANGE)


def customer_sample(
    customers: DataFrame, feeders: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each registered feeder's quota of customers, or all of them if it has fewer.

    Filtering on the maximum quota lets Spark keep at most that many customers per feeder in each
    task before the shuffle, regardless of feeder size.
    """
    customer_counts = customers.groupBy("feeder_id").agg(
        F.count("*").alias("listed_customers")
    )
    quotas = feeders.select("feeder_id", sample_quota().alias("quota")).join(
        customer_counts, "feeder_id"
    )
    hash_window = Window.partitionBy("feeder_id").orderBy(
        uniform_hash("customer_id", seed), "customer_id"
    )
    return (
        customers.select(
            "customer_id", "feeder_id", row_number().over(hash_window).alias("draw")
        )
        .filter(col("draw") <= max(QUOTA_RANGE))
        .join(quotas, "feeder_id")
        .filter("draw <= quota")
        .select("customer_id", "feeder_id", "quota", "listed_customers")
    )
