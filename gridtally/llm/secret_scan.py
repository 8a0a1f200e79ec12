"""Detect and redact credentials using only built-in Spark functions.

Three regexes match password assignments, access key ids and long hexadecimal strings. Keys in any
other format are detected by their randomness. Every long alphanumeric run goes through a suite of
randomness tests for its inferred encoding, and is reported unless the tests detect a pattern. The
tests have less power on short strings, so the false discovery rate is controlled separately for
each encoding and power-of-two length bucket.

A key may be embedded in a path or a name. A run that matches no encoding, or is patterned as a
whole, is therefore split on its separators, and its long segments are tested individually.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    expr,
    floor,
    isnotnull,
    length,
    lit,
    log2,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gridtally.functions import alias_columns
from gridtally.llm.randomness import infer_encoding, with_p_value, with_patterned_flag
from gridtally.llm.spans import replace_spans
from gridtally.operators.joins import lookup_join, get_unique_column_name
from gridtally.sources.workspace import materialize


class Detector(NamedTuple):
    """A detection rule: prefix regex ``lead``, secret regex ``value``, min length ``shortest``."""

    kind: str
    lead: str
    value: str
    shortest: int


RANDOM = "random"

_MIN_KEY_LENGTH = 20

# Key delimiters for base64, URL-safe base64 and all smaller alphabets, respectively.
_SEPARATORS = ("[_-]", "[+/]", "[+/_-]")

# Spans with the same start are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        6,
    ),
    Detector("access", "", r"AKIA[A-Z0-9]+", 20),
    Detector("hex", "", r"[0-9a-f]{24,}+", 24),
    Detector(RANDOM, "", rf"[\w+/-]{{{_MIN_KEY_LENGTH},}}+={{0,2}}", _MIN_KEY_LENGTH),
)

_SECRETS = "array<struct<kind: string, start: int, end: int>>"


def _document_key() -> Column:
    """Build a join key that distinguishes texts even when ids are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("content"))


def _find_matches(docs: DataFrame, with_leads: bool) -> DataFrame:
    """Return a row per match: ``_document``, ``detector`` (index), ``value``, ``start``, ``end``.

    Spark's regex functions do not return offsets, so these are computed as a running sum of match
    and gap lengths. Only those lengths and the matched values are shuffled.
    """

    def run_detector(detector: Detector) -> Column:
        pattern = f"{detector.lead}({detector.value})"

        def build_match_structs(matches: Column) -> Column:
            def to_struct(match: Column, gap: Column) -> Column:
                value = regexp_extract(match, pattern, 1)
                size = length(match if with_leads else value)
                step = length(gap) + length(match)
                return struct(*alias_columns(value=value, size=size, step=step))

            has_match = exists(
                matches, _is_key_like if detector.kind == RANDOM else isnotnull
            )
            match_structs = zip_with(matches, split("text", pattern), to_struct)
            return when(has_match, F.slice(match_structs, 1, F.size(matches)))

        return transform(
            array(regexp_extract_all("text", lit(pattern), 0)), build_match_structs
        )

    window = Window.partitionBy("_document", "detector").orderBy("position")
    return (
        docs.select(
            _document_key().alias("_document"),
            posexplode(concat(*map(run_detector, DETECTORS))).alias(
                "detector", "pieces"
            ),
        )
        .filter("pieces IS NOT NULL")
        .distinct()
        .select(
            "_document", "detector", posexplode("pieces").alias("position", "piece")
        )
        .withColumn("end", F.sum("piece.step").over(window).cast("int"))
        .withColumn("start", col("end") - col("piece.size"))
        .select("_document", "detector", "piece.value", "start", "end")
    )


def _is_key_like(value: Column) -> Column:
    """Check for at least two of digits, uppercase and lowercase, to exclude words and numbers."""
    has_digit, has_upper, has_lower = (
        value.rlike(regex) for regex in ("[0-9]", "[A-Z]", "[a-z]")
    )
    return (has_digit & (has_upper | has_lower)) | (has_upper & has_lower)


def _with_is_random(candidates: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Add ``is_random``: whether ``value`` matches an encoding and passes its randomness tests."""
    value = col("value")
    unpadded = candidates.withColumn("value", rtrim(value, lit("=")))
    strata = {
        "encoding": col("encoding.name"),
        "length_class": floor(log2(length(value))),
        "has_digits": value.rlike("[0-9]"),
    }
    tested = with_p_value(unpadded.withColumn("encoding", infer_encoding(value)))
    tested = materialize(tested.withColumns(strata), "secret-matches")
    return with_patterned_flag(tested, list(strata), false_discovery_rate).select(
        *candidates.columns, expr("encoding IS NOT NULL AND NOT patterned AS is_random")
    )


def _pieces(runs: DataFrame) -> DataFrame:
    """Split each run on separators and return the key-like segments with their offsets."""
    value, size = col("value"), length("value")
    splits = array(*(split(value, separator) for separator in _SEPARATORS))
    window = Window.partitionBy("_document", "run", "way").orderBy("position")
    run = struct("start", "end", size.alias("size")).alias("run")
    end_offset = F.sum(size + 1).over(window) - 1
    return (
        runs.select(
            "_document", "detector", run, posexplode(splits).alias("way", "pieces")
        )
        .filter(F.size("pieces") > 1)
        .filter(exists("pieces", lambda segment: length(segment) >= _MIN_KEY_LENGTH))
        .select("*", posexplode("pieces").alias("position", "value"))
        .withColumn("reached", end_offset.cast("int"))
        .filter((size >= _MIN_KEY_LENGTH) & _is_key_like(value))
        .selectExpr(
            "_document",
            "detector",
            "value",
            "run.start + reached - length(value) AS start",
            # The last segment's span includes the run's trailing padding.
            "if(reached = run.size, run.end, run.start + reached) AS end",
        )
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans within each document. All spans must come from one detector."""
    window = Window.partitionBy("_document").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("is_apart", coalesce(prev_max_end <= col("start"), lit(True)))
        .withColumn("first", F.max(when(col("is_apart"), col("start"))).over(window))
        .groupBy("_document", "detector", col("first").alias("start"))
        .agg(F.max("end").alias("end"))
    )


def _spans(docs: DataFrame, false_discovery_rate: float, with_leads: bool) -> DataFrame:
    """Return a ``_secrets`` array for each ``_document`` that contains at least one secret."""
    kinds = lit([detector.kind for detector in DETECTORS])
    min_lengths = lit([detector.shortest for detector in DETECTORS])
    is_candidate = kinds[col("detector")] == RANDOM
    value = col("value")
    matches = (
        _find_matches(docs, with_leads)
        .filter(length(value) >= min_lengths[col("detector")])
        .filter(~is_candidate | _is_key_like(value))
        .withColumn("value", when(is_candidate, value))
    )
    runs = _with_is_random(matches, false_discovery_rate)
    segments = _with_is_random(
        _pieces(runs.filter(is_candidate & ~col("is_random"))), false_discovery_rate
    )
    random_spans = _merge_overlapping_spans(
        runs.unionByName(segments).filter("is_random")
    )
    findings = (
        runs.filter(~is_candidate)
        .select(random_spans.columns)
        .unionByName(random_spans)
    )

    # A random string covered by a regex detector's match is reported once, as that detector's kind.
    window = Window.partitionBy("_document").orderBy("start", "detector")
    max_regex_end = F.max(when(~is_candidate, col("end")).otherwise(0)).over(window)
    spans = transform(
        sort_array(collect_list(struct("start", "detector", "end"))),
        lambda span: struct(kinds[span["detector"]], span["start"], span["end"]),
    )
    return (
        findings.withColumn("reach", max_regex_end)
        .filter(~is_candidate | (col("reach") < col("end")))
        .groupBy("_document")
        .agg(spans.cast(_SECRETS).alias("_secrets"))
    )


def _with_secret_spans(
    docs: DataFrame, name: str, false_discovery_rate: float, with_leads: bool = False
) -> DataFrame:
    """Add each text's secret spans as the column ``name``, which is null if there are none."""
    join_key = get_unique_column_name(docs, "_document")
    spans = materialize(_spans(docs, false_discovery_rate, with_leads), "secrets").toDF(
        join_key, name
    )
    return lookup_join(
        docs.withColumn(join_key, _document_key()), spans, join_key
    ).drop(join_key)


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, with_leads: bool = False
) -> DataFrame:
    """Add a ``secrets`` array with the ``kind``, ``start`` and ``end`` of each detected secret.

    Offsets are in code points. Spans are sorted by start, with ties in ``DETECTORS`` order. Matches
    are leftmost and do not overlap within a kind. ``false_discovery_rate`` bounds the expected
    fraction of strings rejected as patterned that are actually random.

    Texts are scanned in full regardless of length; null and empty texts get an empty array. All
    rows are preserved, including duplicates. Empty input gives empty output, and an existing
    ``secrets`` column is replaced.

    An assignment's span covers only its value, or starts at the keyword if ``with_leads`` is set.
    """
    scanned = _with_secret_spans(
        docs.drop("secrets"), "secrets", false_discovery_rate, with_leads
    )
    return scanned.withColumn("secrets", coalesce("secrets", array().cast(_SECRETS)))


def redact_secrets(
    docs: DataFrame, placeholder: str = "[SECRET]", false_discovery_rate: float = 0.01
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``. Nulls and other data are unchanged."""
    spans_col = get_unique_column_name(docs, "_secrets")
    redacted = replace_spans(col("text"), col(spans_col), placeholder)
    return (
        _with_secret_spans(docs, spans_col, false_discovery_rate)
        .withColumn("text", redacted)
        .drop(spans_col)
    )
