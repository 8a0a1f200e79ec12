"""Read and write CSV files with headers, the exchange format for companies and the regulator."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    left,
    lit,
    raise_error,
    struct,
    when,
)

from gridtally.functions.parsing import null_if_missing
from gridtally.schemas import FEEDERS, MART_TABLES, Table, delivered_name
from gridtally.sources.binding import (
    conform_to_schema,
    normalize_headers,
    rename_company,
)

MISSING_COLUMN = "missing_column"
OVERLONG_RECORD = "overlong_record"

# Exchange files use the mart table names, except for the feeder register.
_FILE_NAMES = MART_TABLES | {FEEDERS: "asset_feeder_master"}

# Spark reads a quoted empty field as null unless nullValue is set to another string.
# U+FFFF is reserved by Unicode for such internal use.
_SENTINEL_CHAR = "\uffff"

_FILE_TIME = "convert_timezone('UTC', _metadata.file_modification_time)"

# Holds the raw text of a record whose field count differs from the header's.
_CORRUPT_RECORD_COLUMN = "_misfit"

# A quoted field must have a closing quote. Possessive quantifiers keep matching linear.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Gzip files are not splittable across tasks, so limit the number of records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 250_000,
}


class MalformedFeedError(ValueError):
    """A CSV feed cannot be parsed reliably. ``table`` names the feed and ``fault`` the reason."""

    def __init__(self, table: str, fault: str, detail: str) -> None:
        super().__init__(f"{table}: {fault}: {detail}")
        self.table, self.fault = table, fault


@dataclass(frozen=True)
class CsvDialect:
    """Parsing options for a producer's CSV files.

    ``missing_tokens`` treats ``NA``, ``NULL`` and similar tokens as null in string columns too.
    ``line_breaks`` enables multiline quoted fields, in which case each file is read by a single
    task. By default this is auto-detected with a parallel scan of the lines.
    """

    missing_tokens: bool = True
    line_breaks: bool | None = None


SPREADSHEET_DIALECT = CsvDialect()
LOSSLESS_DIALECT = CsvDialect(missing_tokens=False)


def csv_path(folder: str, table: Table) -> str:
    """Return a table's path in an exchange folder: a single file or a folder of part files."""
    return f"{folder}/{_FILE_NAMES.get(table, table.name)}.csv"


def read_csv(
    spark: SparkSession,
    table: Table,
    path: str | Sequence[str],
    dialect: CsvDialect = SPREADSHEET_DIALECT,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Read CSV into a table's schema, matching columns by normalized header name.

    A missing column raises :class:`MalformedFeedError` unless it is in ``optional_columns``. A
    missing ``received_at`` column defaults to the file modification time in UTC. Unparseable values
    and missing trailing fields become null. Records with extra fields, or part files with
    mismatched headers, fail the job that reads them; see :func:`naming_malformed_feeds`.
    """
    multiline = dialect.line_breaks
    if multiline is None:
        line = col("value")
        unclosed_quotes_df = spark.read.text(path).filter(
            line.contains('"') & ~line.rlike(_RECORD_PATTERN)
        )
        multiline = unclosed_quotes_df.count() > 0
    options = {
        "header": True,
        "escape": '"',
        "multiLine": multiline,
        "enforceSchema": False,
        "nullValue": _SENTINEL_CHAR,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "columnPruning": False,
    }
    header_schema = spark.read.options(**options).csv(path).schema
    num_columns = len(header_schema)
    raw_df = (
        spark.read.options(**options)
        .schema(header_schema.add(_CORRUPT_RECORD_COLUMN, "string"))
        .csv(path)
    )
    raw_df = rename_company(normalize_headers(raw_df))

    missing_columns = [
        name for name in table.columns if name not in (*raw_df.columns, "received_at")
    ]
    if missing_required := [
        delivered_name(name) for name in missing_columns if name not in optional_columns
    ]:
        raise MalformedFeedError(
            table.name, MISSING_COLUMN, ", ".join(missing_required)
        )
    clean_column = null_if_missing if dialect.missing_tokens else col
    fields = [
        clean_column(name).alias(name)
        for name in table.columns
        if name in raw_df.columns
    ]
    if "received_at" in table.columns and "received_at" not in raw_df.columns:
        fields.append(expr(_FILE_TIME).alias("received_at"))
    return conform_to_schema(
        raw_df.select(_fail_on_extra_fields(fields, table, num_columns)), table.columns
    )


def _fail_on_extra_fields(
    fields: list[Column], table: Table, num_columns: int
) -> Column:
    """Select ``fields``, raising an error if a record has more than ``num_columns`` fields.

    Using a generator prevents predicate pushdown, so every record is checked.
    """
    has_extra_fields = col(_CORRUPT_RECORD_COLUMN).rlike(
        rf"\A(?:{_FIELD_PATTERN},){{{num_columns}}}"
    )
    message = concat(
        lit(f"{table.name}: {OVERLONG_RECORD}: "),
        left(_CORRUPT_RECORD_COLUMN, lit(200)),
    )
    return inline(
        when(has_extra_fields, raise_error(message)).otherwise(array(struct(*fields)))
    )


@contextmanager
def naming_malformed_feeds() -> Iterator[None]:
    """Re-raise Spark failures caused by extra CSV fields as :class:`MalformedFeedError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(rf"(\w+): {OVERLONG_RECORD}: (.*)", str(error)):
            raise MalformedFeedError(match[1], OVERLONG_RECORD, match[2]) from error
        raise


def write_csv(rows: DataFrame, path: str, compressed: bool = False) -> None:
    """Write a new folder of CSV part files that round-trip with ``LOSSLESS_DIALECT``.

    Nulls are written as empty fields, empty strings are quoted, and timestamps have second
    precision. ``compressed`` writes gzip files, which :func:`read_csv` reads transparently.
    """
    writer = rows.write.options(**_GZIP_OPTIONS) if compressed else rows.write
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
