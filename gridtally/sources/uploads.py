"""Parse uploaded CSV files, stored one per row, each with its own header.

Spark's CSV reader applies one header to all files and cannot read from a column. Files are
therefore split into records and fields with regular expressions, and column positions are resolved
from each file's header. Everything runs in the scan stage, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    create_map,
    get,
    lit,
    lower,
    ltrim,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    transform,
    try_element_at,
    when,
)

from gridtally.functions import evaluate_once, alias_columns
from gridtally.functions.parsing import null_if_missing
from gridtally.schemas import ENERGY, EVENTS, REPORTS, columns, delivered_name
from gridtally.sources.binding import BYTE_ORDER_MARK

# The reporting template (expected columns) for each feed.
TEMPLATES = {
    feed: [name for name in table.columns if name != "received_at"]
    for feed, table in {"scada": EVENTS, "oms": REPORTS, "energy": ENERGY}.items()
}

RECORD_LINEAGE_COLUMNS = columns(
    "file_id bigint, record_number bigint, received_at timestamp_ntz"
)
TOO_MANY_FIELDS = "too_many_fields"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def _split_records(content: Column) -> Column:
    text = ltrim(coalesce(content, lit("")), lit(BYTE_ORDER_MARK))
    return array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN)), "")


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, r'\A"|"\z', "")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _split_fields(record: Column) -> Column:
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _normalize_header_name(field: Column) -> Column:
    name = lower(btrim(field, lit(" \t\r\n")))
    return when(name == "company_name", "company").otherwise(name)


def _with_header(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``lines`` (its non-empty records) and the normalized ``header``."""
    names = transform(_split_fields(get("lines", 0)), _normalize_header_name)
    return (
        files_df.withColumn("lines", _split_records(col("content")))
        .withColumn("header", coalesce(names, array()))
        .drop("content")
    )


def _data_lines() -> Column:
    return F.slice("lines", 2, size("lines"))


def audit_templates(files_df: DataFrame) -> DataFrame:
    """Check each file's header against its template, and its field counts against the header."""
    template_map = create_map(
        *(
            lit(entry)
            for feed, names in TEMPLATES.items()
            for entry in (feed, [delivered_name(name) for name in names])
        )
    )
    expected_columns = coalesce(try_element_at(template_map, col("feed")), array())
    field_count_diffs = transform(
        _data_lines(), lambda record: size(_split_fields(record)) - size("header")
    )

    def format_names(names: Column) -> Column:
        return array_join(sort_array(names), ",")

    return (
        _with_header(files_df)
        .withColumn("surplus", field_count_diffs)
        .select(
            "file_id",
            "feed",
            *alias_columns(
                missing_columns=format_names(array_except(expected_columns, "header")),
                extra_columns=format_names(array_except("header", expected_columns)),
                record_count=size("surplus").cast("bigint"),
                short_records=size(F.filter("surplus", lambda diff: diff < 0)).cast(
                    "bigint"
                ),
                long_records=size(F.filter("surplus", lambda diff: diff > 0)).cast(
                    "bigint"
                ),
            ),
        )
    )


def parse_uploaded_records(files_df: DataFrame, feed: str) -> DataFrame:
    """Parse a feed's files into one row per record, with the template's columns as strings.

    Columns are matched by name, using the first of any duplicates. Absent columns, missing trailing
    fields and missing-value tokens become null. Each row also has lineage columns, the raw
    ``record``, and a ``problem`` if it has more fields than its header, as values may have shifted.
    """
    expected_columns = TEMPLATES[feed]
    positions = transform(
        lit([delivered_name(name) for name in expected_columns]),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    values = transform(
        "positions", lambda position: null_if_missing(get("fields", position))
    )
    record_number = (col("offset").cast("bigint") + 1).alias("record_number")
    field_count_error = when(size("fields") > col("width"), TOO_MANY_FIELDS)
    # Spark would parse in-memory files during query planning, which is unsafe when several threads
    # plan concurrently. A generator expression defers the work to the tasks.
    feed_files_df = files_df.filter(col("feed") == feed).selectExpr(
        "inline(array(struct(*)))"
    )
    return (
        _with_header(feed_files_df)
        .withColumns({"positions": positions, "width": size("header")})
        .select("*", posexplode(_data_lines()).alias("offset", "record"))
        .withColumn("fields", _split_fields(col("record")))
        .select(
            "*", record_number, evaluate_once(bound=values, problem=field_count_error)
        )
        .selectExpr(
            *RECORD_LINEAGE_COLUMNS,
            *(
                f"bound[{index}] AS {name}"
                for index, name in enumerate(expected_columns)
            ),
            "record",
            "problem",
        )
    )
