"""Spark session setup and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance, never results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with library defaults. ``spark-submit`` sets ``master`` if omitted."""
    builder = SparkSession.builder.appName("gridtally").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so jobs on small tables can use idle cores."""
    items = list(items)

    def make_thread_target() -> Callable[[Item], Result]:
        """Wrap the action to inherit the caller's job group and pool in pinned thread mode."""
        decorator = inheritable_thread_target(spark)
        return decorator(action) if callable(decorator) else action

    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [pool.submit(make_thread_target(), item) for item in items]
        return {item: future.result() for item, future in zip(items, futures)}
