"""Map source columns to a target schema by name, never by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from gridtally.functions.parsing import parse_as
from gridtally.schemas import Columns

BYTE_ORDER_MARK = "\ufeff"


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, removing any leading byte order mark."""
    return df.toDF(
        *(name.lstrip(BYTE_ORDER_MARK).strip().lower() for name in df.columns)
    )


def rename_company(df: DataFrame) -> DataFrame:
    """Rename the ``company`` column to ``company_name``, if present."""
    return df.withColumnRenamed("company", "company_name")


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select and cast columns in schema order. Strings are parsed and missing columns are null."""
    source_types = dict(df.dtypes)

    def conform_column(name: str, data_type: str) -> Column | str:
        if source_types.get(name) == data_type:
            return name
        if source_types.get(name) == "string":
            return parse_as(name, data_type).alias(name)
        return (
            (col(name) if name in source_types else lit(None))
            .cast(data_type)
            .alias(name)
        )

    if list(source_types.items()) == list(schema.items()):
        return df
    return df.select(
        *(conform_column(name, data_type) for name, data_type in schema.items())
    )
