"""Strict string parsing: malformed timestamps and numbers become null.

Spark's casts alone are too lenient for regulatory data. They parse ``2025`` as January 1,
``1d`` as 1, and ``NaN`` as a value that exceeds every threshold. Each parser therefore validates
the format with a regex first, then casts to validate the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring, trim, when

from gridtally.functions import ColumnOrName, as_column
from gridtally.functions.numeric import finite_or_null

# Missing-value tokens written by spreadsheets and statistics tools.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace empty strings and missing-value tokens with null."""
    text = as_column(text)
    return when(~text.isin(*MISSING_TOKENS), text)


def parse_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd``, with an optional space or ``T`` and ``HH:mm:ss``, as timestamp_ntz."""
    text = trim(text)
    return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date from a string accepted by :func:`parse_time`."""
    return parse_time(text).cast("date")


def extract_month_prefix(text: ColumnOrName) -> Column:
    """Extract the ``yyyy-MM`` prefix, assuming the string is a valid timestamp."""
    return substring(trim(text), 1, 7)


def parse_month(text: ColumnOrName) -> Column:
    """Parse the ``yyyy-MM`` month from a string accepted by :func:`parse_time`."""
    return when(parse_time(text).isNotNull(), extract_month_prefix(text))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite number from ASCII digits, with optional sign, decimal point and exponent."""
    text = trim(text)
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_count(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer. Accepts ``12``, ``12.0`` and ``1.2e1``, but not ``12.5``.

    Fractional and scientific notation are cast via decimal, because a double loses precision on
    large counts. The double is only a range check that guards the decimal arithmetic against
    extreme exponents.
    """
    text = trim(text)
    magnitude = F.abs(text.try_cast("double"))
    as_decimal = text.try_cast("decimal(38,18)")
    as_bigint = as_decimal.try_cast("bigint")
    fallback = when(magnitude == 0, 0).when(
        magnitude.between(1, 1e19), when(as_decimal == as_bigint, as_bigint)
    )
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")).when(
        text.rlike(_NUMBER_PATTERN), fallback
    )


_PARSERS = {
    "string": as_column,
    "double": parse_number,
    "bigint": parse_count,
    "date": parse_date,
    "timestamp_ntz": parse_time,
}


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string column as the given data type."""
    return _PARSERS[data_type](text)
