"""Column expressions. All use built-in Spark functions and run in generated JVM code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(**expressions: Column) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select`` and ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]


def evaluate_once(**expressions: Column) -> Column:
    """Project expensive expressions, aliased by keyword, so each is evaluated once per row.

    Catalyst's predicate pushdown inlines a projected expression at every reference in the filter.
    A filter is not pushed below the generator that produces its column, so wrapping the values
    in a single-row generator prevents repeated evaluation.
    """
    return inline(array(struct(*alias_columns(**expressions))))
