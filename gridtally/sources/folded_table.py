"""A keyed merge-on-read table whose upsert cost scales with the batch size, not the table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from gridtally.operators.joins import semi_join, anti_join
from gridtally.schemas import Columns
from gridtally.sources.binding import conform_to_schema
from gridtally.sources.stored_table import BatchId, StoredTable

_PENDING = "pending"

# Every N commits, compact if pending changes have reached this fraction of the table size. This
# amortizes each rewrite over a proportional volume of changes.
_COMPACTION_CHECK_INTERVAL = 16
_MAX_PENDING_RATIO = 0.2


class MergeOnReadTable:
    """A table that appends changes, merges them by key on read, and compacts periodically.

    ``fold`` merges all rows for a set of keys, both compacted and pending, into their final rows.
    It must be associative: merging incrementally must give the same result as merging in one pass.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: Columns,
        key: Sequence[str],
        fold: Callable[[DataFrame], DataFrame],
        partition: Column | None = None,
    ) -> None:
        self._table = StoredTable(spark, location, columns, partition)
        self._key = key
        self._fold = lambda df: conform_to_schema(fold(df), columns)

    def add(self, changes_df: DataFrame, batch_id: BatchId | None = None) -> None:
        if self.has_applied(batch_id):
            return
        table = self._table
        table.append(changes_df, batch_id, into=_PENDING)
        if table.version % _COMPACTION_CHECK_INTERVAL == 0:
            if table.size({_PENDING}) >= _MAX_PENDING_RATIO * table.size():
                self.settle()

    def has_applied(self, batch_id: BatchId | None) -> bool:
        return self._table.has_applied(batch_id)

    def read(self) -> DataFrame:
        """Return the table with all changes applied, merging only keys with pending changes."""
        base_df = self._table.read(self._table.partitions - {_PENDING})
        if _PENDING not in self._table.partitions:
            return base_df
        pending_df = self._table.read({_PENDING})
        merged_df = self._fold(
            pending_df.unionByName(semi_join(base_df, pending_df, *self._key))
        )
        return merged_df.unionByName(anti_join(base_df, pending_df, *self._key))

    def settle(self) -> None:
        """Compact pending changes into the table so that reads are a plain scan."""
        if _PENDING in self._table.partitions:
            self._table.overwrite(self._fold(self._table.read()))
