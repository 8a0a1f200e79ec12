"""Read and write JSON Lines, the format used to deliver reports to dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, json_object_keys, size, struct, to_json

from gridtally.functions.numeric import finite_or_null
from gridtally.schemas import Columns, to_ddl


def to_json_records(rows: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object in the ``value`` column.

    Every key is always present. JSON has no NaN or infinity, so those are written as null.
    """
    fields = (
        finite_or_null(name).alias(name) if dtype == "double" else name
        for name, dtype in rows.dtypes
    )
    return rows.select(
        to_json(struct(*fields), {"ignoreNullFields": "false"}).alias("value")
    )


def from_json_records(json_df: DataFrame, schema: Columns) -> DataFrame:
    """Parse the JSON in the ``value`` column, failing on any record that violates the schema.

    Adds ``field_count``, the number of keys in the object, to distinguish missing keys from nulls.
    """
    return json_df.select(
        from_json("value", to_ddl(schema), {"mode": "FAILFAST"}).alias("record"),
        size(json_object_keys("value")).cast("bigint").alias("field_count"),
    ).select("record.*", "field_count")


def write_json_records(rows: DataFrame, path: str) -> None:
    to_json_records(rows).write.text(path)


def read_json_records(spark: SparkSession, schema: Columns, path: str) -> DataFrame:
    return from_json_records(spark.read.text(path), schema)
