"""Shared fixtures, including a local SparkSession and the test data directories."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from gridtally.session import start_session
from gridtally.sources.commits import CommitLog
from tests.hostile_feeds import generate_adversarial_feeds
from tests.records import write_data_folder

# On data this small, the optimising JIT compiler costs more time than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Tests read task metrics from the event log but do not need the query plans.
_VERBOSE_LISTENER_EVENTS = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a SparkSession in a time zone with daylight saving to expose time zone dependence."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.driver.memory": "6g",
            "spark.eventLog.compress": "false",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.excludedPatterns": ",".join(_VERBOSE_LISTENER_EVENTS),
            "spark.eventLog.includeTaskMetricsAccumulators": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def hostile_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of synthetic feeds in which almost every row is an edge case."""
    return write_data_folder(
        tmp_path_factory.mktemp("hostile"), generate_adversarial_feeds(seed=1)
    )


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them on teardown."""
    original_settings: dict[str, str | None] = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_at_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Return a function that injects a failure just before or after the n-th subsequent commit."""
    original_commit = CommitLog.commit

    def inject_failure(fail_at: int = 1, after: bool = False) -> None:
        attempts = itertools.count(1)

        def commit_or_fail(log: CommitLog, record: dict) -> None:
            should_fail = next(attempts) == fail_at
            if after or not should_fail:
                original_commit(log, record)
            if should_fail:
                raise InterruptedError("stopped at a commit")

        monkeypatch.setattr(CommitLog, "commit", commit_or_fail)

    return inject_failure
