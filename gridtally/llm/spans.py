"""Column expressions for spans: structs with a zero-based ``start`` and an exclusive ``end``."""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    encode,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"

# The decoder strips a leading BOM, so one is prepended to preserve any BOM in the text itself.
_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is used inside a loop."""
    return transform(array(value), func)[0]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of disjoint spans.

    With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    """

    def merge(bounds: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            has_gap = get(bounds["starts"], index) > get(bounds["ends"], index - 1)
            return coalesce(has_gap, lit(True))

        return zip_with(
            F.filter(bounds["starts"], lambda _, index: has_gap_before(index)),
            F.filter(bounds["ends"], lambda _, index: has_gap_before(index + 1)),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return _bind_once(struct(starts.alias("starts"), ends.alias("ends")), merge)


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one span."""
    zero = lit(0).cast("bigint")
    return aggregate(
        merge_spans(spans), zero, lambda acc, span: acc + span["end"] - span["start"]
    )


def encode_utf32(text: Column) -> Column:
    """Encode text as UTF-32 (four bytes per code point) for use with :func:`slice_utf32`.

    ``substring`` has to scan a UTF-8 string from the start, so using it to take many slices is
    quadratic in the text length.
    """
    return encode(text, "UTF-32")


def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
    """Return code points ``start`` to ``end`` of an :func:`encode_utf32` result as a string."""
    sliced = substring(
        encoded, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
    )
    return decode(concat(lit(_BYTE_ORDER_MARK), sliced), "UTF-32")


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Merge the spans and replace each resulting code point range with ``replacement``."""

    def extract_gaps(merged: Column) -> Column:
        starts = array_prepend(merged["end"], 0)
        ends = array_append(merged["start"], length(text))
        return _bind_once(
            encode_utf32(text),
            lambda encoded: zip_with(
                starts, ends, lambda start, end: slice_utf32(encoded, start, end)
            ),
        )

    replaced = array_join(_bind_once(merge_spans(spans), extract_gaps), replacement)
    return when(text.isNotNull() & (size(spans) > 0), replaced).otherwise(text)
