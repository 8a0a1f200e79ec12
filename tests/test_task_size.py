"""Tests for limiting a session's task and Arrow batch sizes for the duration of a job."""

from __future__ import annotations

from contextlib import ExitStack

import pytest

from gridtally.task_size import (
    BATCH_BYTES,
    TASK_BYTES,
    limit_arrow_batch_size,
    limit_task_size,
)

SCAN_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SHUFFLE_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TASK_BYTES_VALUE = str(TASK_BYTES)


def sizes(spark) -> list[str | None]:
    return [spark.conf.get(key, None) for key in (SCAN_BYTES_KEY, SHUFFLE_BYTES_KEY)]


@pytest.mark.parametrize(
    ("own", "within"),
    [("1G", TASK_BYTES_VALUE), ("134217728b", TASK_BYTES_VALUE), ("16k", "16k")],
)
def test_task_limit_caps_only_large_sizes_and_restores_on_error(
    spark, configure, own, within
):
    configure({SCAN_BYTES_KEY: own})
    with pytest.raises(ZeroDivisionError), limit_task_size(spark):
        assert sizes(spark) == [within, TASK_BYTES_VALUE]
        raise ZeroDivisionError
    assert sizes(spark) == [own, None]


def test_task_limit_applies_until_last_overlapping_job_exits(spark):
    with ExitStack() as second_job_stack:
        with limit_task_size(spark):
            second_job_stack.enter_context(limit_task_size(spark))
        assert sizes(spark) == [TASK_BYTES_VALUE, TASK_BYTES_VALUE]
    assert sizes(spark) == [None, None]


@pytest.mark.parametrize(("own", "within"), [("32m", str(BATCH_BYTES)), ("16k", "16k")])
def test_arrow_batch_size_is_capped_and_restored_independently(
    spark, configure, own, within
):
    configure({ARROW_BATCH_BYTES_KEY: own})
    with limit_task_size(spark):
        with limit_arrow_batch_size(spark):
            assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == within
        assert [spark.conf.get(ARROW_BATCH_BYTES_KEY), *sizes(spark)] == [
            own,
            TASK_BYTES_VALUE,
            TASK_BYTES_VALUE,
        ]


def test_row_exceeding_arrow_batch_limit_is_not_truncated(spark):
    df = spark.range(4, numPartitions=1).selectExpr(
        f"repeat('x', int(id) * {BATCH_BYTES}) text"
    )
    with limit_arrow_batch_size(spark):
        output_rows = df.mapInArrow(lambda batches: batches, df.schema).collect()
    assert [len(row.text) for row in output_rows] == [n * BATCH_BYTES for n in range(4)]
