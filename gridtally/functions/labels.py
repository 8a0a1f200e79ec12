"""Rule-based labels, category normalization and serial ID formatting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    lower,
    nullif,
    substring_index,
    trim,
    when,
)

from gridtally.functions import ColumnOrName


def first_match(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first matching rule. Null conditions are treated as false."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def normalize_category(text: ColumnOrName) -> Column:
    """Trim and lowercase a manually entered category, returning null if the result is empty."""
    return null_if_empty(lower(trim(text)))


def cause_label(cause: ColumnOrName) -> Column:
    """Normalize a trip's cause, dropping any free-text note after the first colon."""
    return normalize_category(substring_index(cause, ":", 1))


def determined_cause(cause: ColumnOrName) -> Column:
    """Return the cause label, or null if telemetry reported it as undetermined."""
    return nullif(cause_label(cause), lit("undetermined"))


def format_serial_id(prefix: Column | str, number: ColumnOrName, width: int) -> Column:
    """Append a zero-padded number to a literal or column prefix. Numbers are never truncated."""
    return concat(lit(prefix), format_string(f"%0{width}d", number))
