"""Split a feed's history into batches by arrival time, for backfills and replays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gridtally.functions.clock import timestamp_ntz_lit

REPLAY_BATCHES = 3


def _get_batch_boundaries(feed_df: DataFrame, num_batches: int) -> list[Column]:
    """Return the timestamps that split the ``received_at`` range into equal intervals."""
    min_ts, max_ts = feed_df.agg(F.min("received_at"), F.max("received_at")).first()
    if min_ts is None:
        min_ts = max_ts = datetime(1970, 1, 1)
    return [
        timestamp_ntz_lit(min_ts + (max_ts - min_ts) * i / num_batches)
        for i in range(1, num_batches)
    ]


def split_by_arrival_time(
    feed_df: DataFrame, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split a feed into consecutive arrival-time ranges. Each filter is pushed down to the scan."""
    received_at = col("received_at")
    batch_dfs, remaining_df = [], feed_df
    for boundary in _get_batch_boundaries(feed_df, num_batches):
        batch_dfs.append(remaining_df.filter(received_at < boundary))
        remaining_df = feed_df.filter((received_at >= boundary) | received_at.isNull())
    return [*batch_dfs, remaining_df]


def arrival_batch_index(
    feed_df: DataFrame, num_batches: int = REPLAY_BATCHES
) -> Column:
    """Return the zero-based index of each row's arrival-time batch."""
    boundary_flags = (
        (col("received_at") >= boundary).cast("int")
        for boundary in _get_batch_boundaries(feed_df, num_batches)
    )
    return sum(boundary_flags, lit(0))
