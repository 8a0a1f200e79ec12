"""A Parquet table with atomic, exactly-once appends and upserts."""

from __future__ import annotations

import hashlib
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from gridtally.functions import ColumnOrName, as_column
from gridtally.functions.clock import is_month
from gridtally.schemas import Columns, to_ddl
from gridtally.sources.binding import conform_to_schema
from gridtally.sources.commits import CommitLog
from gridtally.sources.filesystem import Folder, NewFolder
from gridtally.sources.parquet_tables import write_partitioned

_PARTITION_COLUMN = "part"
_SINGLE_PARTITION = "all"

# Every append adds a folder to a partition. Once a generation has this many folders, they are
# compacted into one folder of the next, which keeps write amplification low as the table grows.
MAX_FOLDERS_PER_PARTITION = 64

# Superseded folders are retained for this many commits so that in-flight reads can finish.
GRACE_COMMITS = 8


class BatchId(NamedTuple):
    """Identifies a batch so that replays can be detected.

    Batch numbers increase monotonically per source. Without a number, ``source`` alone is the ID.
    """

    source: str
    number: int | None = None


def month_partition(month: ColumnOrName = "month") -> Column:
    """Partition by a ``yyyy-MM`` string, with one fallback partition for null or invalid months."""
    return when(is_month(month), as_column(month)).otherwise("undated")


class StoredTable:
    """A partitioned table in which a write rewrites only the affected partitions.

    Each commit records the table's folders together with the batches applied so far, so data and
    progress are updated atomically. An instance sees a snapshot as of its creation, plus its own
    writes. It deletes only those superseded folders that it wrote itself.
    ``partition`` must yield low-cardinality, non-null values that are safe as folder names.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: Columns,
        partition: Column | None = None,
        order_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._location = location
        self._columns = columns
        self._partition = partition
        self._order_by = order_by
        self._log = CommitLog(spark, location)
        self._receipts = Folder(spark, f"{location}/_applied")
        self._own: dict[str, NewFolder] = {}
        self._superseded: deque[list[str]] = deque()

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._log.version

    @property
    def progress(self) -> dict[str, int]:
        """The last applied batch number for each source."""
        return self._log.latest.get("progress", {})

    def has_applied(self, batch_id: BatchId | None) -> bool:
        if batch_id is None:
            return False
        if batch_id.number is not None:
            return batch_id.number <= self.progress.get(batch_id.source, -1)
        batch_key = _idempotency_key(batch_id)
        return batch_key == self._log.latest.get("receipt") or self._receipts.contains(
            batch_key
        )

    @property
    def partitions(self) -> set[str]:
        return set(map(_parse_partition_value, self._log.folders))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return self._scan(_filter_by_partitions(self._log.folders, partitions))

    def size(self, partitions: Collection[str] | None = None) -> int:
        """Return the number of bytes that :meth:`read` would scan."""
        folders = _filter_by_partitions(self._log.folders, partitions)
        return sum(
            Folder(self._spark, f"{self._location}/{name}").size() for name in folders
        )

    def last_rows(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        return self._scan(self._added)

    @property
    def last_partitions(self) -> set[str]:
        """The partitions that the latest commit wrote to."""
        return set(map(_parse_partition_value, self._added))

    def rows_before_last(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, excluding rows written by the latest commit."""
        return self._scan(
            _filter_by_partitions(self._log.latest.get("earlier", []), partitions)
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        if self._partition is None:
            return {_SINGLE_PARTITION}
        return {
            str(row[0]) for row in rows.select(self._partition).distinct().collect()
        }

    def append(
        self, rows: DataFrame, batch_id: BatchId | None = None, into: str | None = None
    ) -> None:
        """Append rows by column name without a shuffle, optionally all ``into`` one partition."""
        if not self.has_applied(batch_id):
            self._compact()
            self._commit((), self._write(rows, into, rebalance=False), batch_id)

    def overwrite(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        """Replace the whole table."""
        self.replace(self.partitions, rows, batch_id)

    def replace(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        batch_id: BatchId | None = None,
    ) -> None:
        """Drop the given partitions and add ``rows`` in a single commit."""
        if not self.has_applied(batch_id):
            self._compact(sparing=partitions)
            self._commit(
                _filter_by_partitions(self._log.folders, partitions),
                self._write(rows),
                batch_id,
            )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: BatchId | None = None,
    ) -> None:
        """Merge changes into their partitions; ``merge_fn`` reduces all rows to one per key."""
        if not self.has_applied(batch_id):
            changes_df = conform_to_schema(changes_df, self._columns)
            partitions = self.partitions_of(changes_df) if self._log.latest else ()
            self.replace(
                partitions,
                merge_fn(self.read(partitions).unionByName(changes_df)),
                batch_id,
            )

    def upsert(
        self, rows: DataFrame, key: Sequence[str], batch_id: BatchId | None = None
    ) -> None:
        """Insert rows, replacing any with the same key. The key must determine the partition."""
        if not self.has_applied(batch_id):
            new_folders = self._write(rows)
            old_folders = _filter_by_partitions(
                self._log.folders, set(map(_parse_partition_value, new_folders))
            )
            if old_folders:
                unchanged_df = self._scan(old_folders).join(
                    self._scan(new_folders), list(key), "left_anti"
                )
                new_folders += self._write(unchanged_df)
            self._commit(old_folders, new_folders, batch_id)

    @property
    def _added(self) -> list[str]:
        return self._log.latest.get("added", [])

    @property
    def _generations(self) -> dict[str, int]:
        """The number of times the rows in each compacted folder have been rewritten."""
        return self._log.latest.get("generations", {})

    def _compact(self, sparing: Collection[str] = ()) -> None:
        compaction_groups = defaultdict(list)
        for folder in self._log.folders:
            compaction_groups[
                _parse_partition_value(folder), self._generations.get(folder, 0)
            ].append(folder)
        for (partition, generation), folders in compaction_groups.items():
            if len(folders) >= MAX_FOLDERS_PER_PARTITION and partition not in sparing:
                compacted_folders = self._write(
                    self._scan(folders).hint("rebalance"), partition
                )
                self._commit(folders, compacted_folders, generation=generation + 1)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in self._columns.items()
            )
            return self._spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        reader = self._spark.read.schema(to_ddl(self._columns))
        return reader.parquet(*(f"{self._location}/{folder}" for folder in folders))

    def _write(
        self, rows: DataFrame, into: str | None = None, rebalance: bool = True
    ) -> list[str]:
        """Stage rows without committing them and return the new folder for each partition."""
        name = self._log.new_folder_name()
        rows = conform_to_schema(rows, self._columns)
        with NewFolder(self._spark, f"{self._location}/{name}") as folder:
            if into or self._partition is None:
                rows = (
                    rows.sortWithinPartitions(*self._order_by)
                    if self._order_by
                    else rows
                )
                rows.write.parquet(
                    f"{folder.path}/{_PARTITION_COLUMN}={into or _SINGLE_PARTITION}"
                )
            else:
                output_df = rows.withColumn(_PARTITION_COLUMN, self._partition)
                write_partitioned(
                    output_df,
                    folder.path,
                    [_PARTITION_COLUMN],
                    self._order_by,
                    rebalance,
                )
        new_folders = [f"{name}/{entry}" for entry in folder.names()]
        self._own |= dict.fromkeys(new_folders, folder)
        if not new_folders:
            folder.remove()
        return new_folders

    def _commit(
        self,
        removed: Collection[str],
        added: list[str],
        batch_id: BatchId | None = None,
        generation: int = 0,
    ) -> None:
        """Commit the folder changes and clean up superseded folders past their grace period.

        A commit record holds only its own unnumbered batch's idempotency key, so the previous
        commit's key is first saved as a marker file.
        """
        previous_batch_key = self._log.latest.get("receipt")
        if previous_batch_key and not self._receipts.contains(previous_batch_key):
            self._receipts.write_new_text(previous_batch_key, "")

        removed = set(removed)
        generations = self._generations | dict.fromkeys(added, generation)
        record = {
            "earlier": [path for path in self._log.folders if path not in removed],
            "added": added,
            "generations": {
                path: gen
                for path, gen in generations.items()
                if gen and path not in removed
            },
            "progress": self.progress,
        }
        if batch_id and batch_id.number is None:
            record["receipt"] = _idempotency_key(batch_id)
        elif batch_id:
            record["progress"] = self.progress | {batch_id.source: batch_id.number}
        self._log.commit(record)

        self._superseded.append([path for path in removed if path in self._own])
        if len(self._superseded) > GRACE_COMMITS:
            for path in self._superseded.popleft():
                self._own.pop(path).remove_entry(path.partition("/")[2])


def _idempotency_key(batch_id: BatchId) -> str:
    return hashlib.sha256(batch_id.source.encode()).hexdigest()


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _filter_by_partitions(
    folders: Iterable[str], partitions: Collection[str] | None
) -> list[str]:
    return [
        path
        for path in folders
        if partitions is None or _parse_partition_value(path) in partitions
    ]
