"""Helpers for running NumPy and Arrow code in Spark tasks and aggregating the results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    explode,
    floor,
    lit,
    spark_partition_id,
)

from gridtally.functions import ColumnOrName, as_column
from gridtally.llm.text import SHARD_BYTES, shards
from gridtally.operators.joins import get_unique_column_name

Batches = Iterator[pa.RecordBatch]

_CHUNK_CELLS = 1 << 14
_CHUNK_SCHEMA = "piece long, cells binary"
_FAN_IN = 512


def as_bytes(text: ColumnOrName = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(as_column(text).cast("string"), lit("")).cast("binary")


def map_text_shards(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: ColumnOrName = "text",
    shard_bytes: int = SHARD_BYTES,
) -> Column:
    """Apply ``func`` to shards of text bytes in an Arrow UDF. It must return one value per text."""

    @arrow_udf(return_type)
    def map_shards(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(shard) for shard in shards(texts, shard_bytes)])

    return map_shards(as_bytes(text))


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names.

    The struct goes through ``explode``, so it is evaluated once however its fields are used.
    """
    temp_col = get_unique_column_name(rows, "_record")
    exploded = rows.withColumn(temp_col, explode(array(struct_col)))
    field_names = exploded.schema[temp_col].dataType.names
    return exploded.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def sum_over_partitions(
    rows: DataFrame,
    aggregate_partition: Callable[[Batches], np.ndarray],
    size: int,
    dtype: type,
) -> np.ndarray:
    """Aggregate each partition to an array of ``size`` elements and return the element-wise sum.

    The arrays are chunked and reduced in a two-level tree aggregation, so no task sums more than a
    few hundred partial results per chunk at a time, and only the total is collected to the driver.
    """

    def to_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
        data = pa.array([chunk.tobytes() for chunk in chunks.values()], pa.binary())
        return pa.record_batch(
            {"piece": pa.array(list(chunks), pa.int64()), "cells": data}
        )

    def sum_chunks(batches: Batches) -> dict[int, np.ndarray]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, data in zip(batch["piece"].to_pylist(), batch["cells"]):
                sums[offset] = sums.get(offset, 0) + np.frombuffer(data.as_py(), dtype)
        return sums

    def aggregate_and_chunk(batches: Batches) -> Batches:
        values = aggregate_partition(batches).astype(dtype, copy=False).ravel()
        chunks = {i: values[i : i + _CHUNK_CELLS] for i in range(0, size, _CHUNK_CELLS)}
        yield to_batch(
            {offset: chunk for offset, chunk in chunks.items() if chunk.any()}
        )

    def reduce_partition(batches: Batches) -> Batches:
        yield to_batch(sum_chunks(batches))

    chunk_sums = (
        rows.mapInArrow(aggregate_and_chunk, _CHUNK_SCHEMA)
        .withColumn("branch", floor(spark_partition_id() / _FAN_IN))
        .repartition("piece", "branch")
        .mapInArrow(reduce_partition, _CHUNK_SCHEMA)
        .repartition("piece")
        .mapInArrow(reduce_partition, _CHUNK_SCHEMA)
    )
    total = np.zeros(size, dtype)
    for offset, chunk in sum_chunks(chunk_sums.toArrow().to_batches()).items():
        total[offset : offset + len(chunk)] = chunk
    return total
