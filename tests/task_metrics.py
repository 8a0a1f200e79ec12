"""Collect Spark task metrics for a block of code from the test session's event log."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    """I/O and shuffle totals, plus the shuffle records read per task, keyed by stage ID."""

    rows_read: int = 0
    rows_written: int = 0
    bytes_written: int = 0
    bytes_shuffled: int = 0
    fetched: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))

    @property
    def largest_fetch(self) -> int:
        return max(map(max, self.fetched.values()))


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield a ``WorkloadMetrics`` instance that is populated when the block exits."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    start_offset = log_path.stat().st_size
    workload = WorkloadMetrics()
    yield workload
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        task_events = [
            json.loads(line)
            for line in log_file
            if b"SparkListenerTaskEnd" in line[:40]
        ]
    for event in task_events:
        metrics = event["Task Metrics"]
        workload.rows_read += metrics["Input Metrics"]["Records Read"]
        workload.rows_written += metrics["Output Metrics"]["Records Written"]
        workload.bytes_written += metrics["Output Metrics"]["Bytes Written"]
        workload.bytes_shuffled += metrics["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ]
        workload.fetched[event["Stage ID"]].append(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
        )
