"""Limit partition sizes so that each task can sort or aggregate in memory.

Spark sizes partitions by compressed bytes and lets them grow with the table: up to 128 MB for file
scans and 64 MB for shuffles. Feed rows are over ten times larger in memory, so tasks of that size
spill to disk.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

TASK_BYTES = 16 << 20
BATCH_BYTES = 1 << 20

_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_BATCH_SETTINGS = ("spark.sql.execution.arrow.maxBytesPerBatch",)
_UNIT_BITS = {"": 0, "k": 10, "m": 20, "g": 30, "t": 40, "p": 50}

_Scope = tuple[SparkSession, tuple[str, ...]]

_lock = Lock()
_ref_counts: Counter[_Scope] = Counter()
_saved_settings: dict[_Scope, dict[str, str | None]] = {}


def limit_task_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap partition sizes for jobs run in this context, so larger tables produce more tasks.

    Lower limits already set on the session are preserved. Contexts may nest or overlap across
    threads; the original settings are restored when the last one exits.
    """
    return _override_size_settings(spark, _SIZE_SETTINGS, TASK_BYTES)


def limit_arrow_batch_size(
    spark: SparkSession, limit: int = BATCH_BYTES
) -> AbstractContextManager[None]:
    """Cap Arrow batches at about ``limit`` bytes of whole rows for jobs run in this context.

    By default, batches hold up to 64 MB. Both the JVM and the Python worker buffer them off-heap and
    retain much of that memory afterwards. Settings are restored as in :func:`limit_task_size`;
    when contexts overlap, the first one's limit applies.
    """
    return _override_size_settings(spark, _BATCH_SETTINGS, limit)


@contextmanager
def _override_size_settings(
    spark: SparkSession, names: tuple[str, ...], limit: int
) -> Iterator[None]:
    scope = (spark, names)
    with _lock:
        if not _ref_counts[scope]:
            _saved_settings[scope] = _cap_size_settings(spark, names, limit)
        _ref_counts[scope] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[scope] -= 1
            if not _ref_counts[scope]:
                del _ref_counts[scope]
                _restore_settings(spark, _saved_settings.pop(scope))


def _cap_size_settings(
    spark: SparkSession, names: tuple[str, ...], limit: int
) -> dict[str, str | None]:
    """Cap settings at ``limit`` and return the previous values of those changed (None if unset)."""
    sizes = {name: spark.conf.get(name, None) for name in names}
    oversized = {
        name: size for name, size in sizes.items() if not _is_within_limit(size, limit)
    }
    for name in oversized:
        spark.conf.set(name, limit)
    return oversized


def _is_within_limit(size: str | None, limit: int) -> bool:
    match = re.fullmatch(r"(\d+)([kmgtp]?)b?", (size or "").strip().lower())
    return match is not None and int(match[1]) << _UNIT_BITS[match[2]] <= limit


def _restore_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
