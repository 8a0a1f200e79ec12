"""Statistical randomness tests for strings, implemented as column expressions.

Each p-value is the probability that a string drawn uniformly at random from the same alphabet
would look at least as patterned.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    cbrt,
    ceil,
    coalesce,
    col,
    count_distinct,
    exp,
    expr,
    greatest,
    least,
    length,
    lit,
    log,
    log10,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

# Character classes of the encodings used for secret keys, smallest alphabet first.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "hex_upper": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base32_lower": ("234567", ascii_lowercase),
    "base36": (digits, ascii_uppercase),
    "base36_lower": (digits, ascii_lowercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": ("+/", digits, ascii_uppercase, ascii_lowercase),
    "base64_url": ("-_", digits, ascii_uppercase, ascii_lowercase),
}

_CLASS_RUN_PATTERN = "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"

# A symbol's position is encoded as this code point plus twice its offset from the alphabet centre.
_MIDDLE = 64

# Strings are processed in chunks to limit memory use when the value is an entire encoded file.
_CHUNK_PATTERN = "(?s).{1,4096}"

# p-values are rounded up to a log-scale grid with this many steps per decade, down to 1e-30.
_GRID_STEPS = 20
_MIN_P_VALUE = 1e-30


def infer_encoding(value: Column) -> Column:
    """Return the encoding with the smallest alphabet that covers the value, or null if none does.

    ``pairs`` and ``triples`` are the probabilities that two and three random characters share a
    class. ``places`` encodes the position of each ``alphabet`` symbol as a single character.
    """
    candidates = []
    for name, classes in ENCODINGS.items():
        alphabet = "".join(classes)
        class_probs = [len(chars) / len(alphabet) for chars in classes]
        position_codes = range(_MIDDLE - len(alphabet) + 1, _MIDDLE + len(alphabet), 2)
        encoding = struct(
            lit(name).alias("name"),
            lit(alphabet).alias("alphabet"),
            lit("".join(map(chr, position_codes))).alias("places"),
            lit(sum(prob**2 for prob in class_probs)).alias("pairs"),
            lit(sum(prob**3 for prob in class_probs)).alias("triples"),
        )
        candidates.append(when(~value.rlike(f"[^{re.escape(alphabet)}]"), encoding))
    return coalesce(*candidates)


def _normal_tail(z: Column) -> Column:
    """Approximate the standard normal survival function at ``z`` (Page, 1977)."""
    return 1 / (1 + exp(math.sqrt(8 / math.pi) * z * (1 + 0.044715 * z * z)))


def _uniformity_z(value: Column, alphabet: Column) -> Column:
    """Return Pearson's chi-squared statistic over the alphabet as a z-score.

    Keys are short relative to their alphabets, so the statistic's exact first three moments are
    matched to a scaled chi-squared distribution, followed by the Wilson-Hilferty transformation.
    """
    n = length(value).cast("double")
    k = length(alphabet).cast("double")
    sum_squares = aggregate(
        split(alphabet, ""),
        lit(0.0),
        lambda acc, symbol: acc + F.pow(n - length(replace(value, symbol)), 2),
    )
    variance = 2 * (k - 1) * (1 - 1 / n)
    third_moment = 4 * (k - 1) * (n - 1) * (k + 2 * n - 6) / (n * n)
    skewness = third_moment / F.pow(variance, 1.5)
    standardised = (k / n * sum_squares - n - (k - 1)) / sqrt(variance)
    return 6 / skewness * (cbrt(1 + skewness * standardised / 2) - 1) + skewness / 6


def _runs_z(value: Column, encoding: Column) -> Column:
    """Return the runs test z-score for the number of transitions between character classes."""
    n, p_same = length(value), encoding["pairs"]
    transitions = regexp_count(value, lit(_CLASS_RUN_PATTERN)) - 1
    variance = (n - 1) * p_same * (1 - p_same) + 2 * (n - 2) * (
        encoding["triples"] - p_same * p_same
    )
    return (transitions - (n - 1) * (1 - p_same)) / sqrt(variance)


def _serial_correlation_z(value: Column, encoding: Column) -> Column:
    """Return the z-score for the lag-1 autocorrelation of the characters' alphabet positions."""

    def accumulate_chunk(state: Column, chunk: Column) -> Column:
        """Fold a chunk into the state: the running sum of products and the previous position."""
        codes = call_function(
            "translate", chunk, encoding["alphabet"], encoding["places"]
        )
        return aggregate(
            transform(split(codes, ""), lambda char: (F.ascii(char) - _MIDDLE) / 2),
            state,
            lambda acc, position: array(acc[0] + acc[1] * position, position),
        )

    k = length(encoding["alphabet"])
    chunks = regexp_extract_all(value, lit(_CHUNK_PATTERN), 0)
    sum_products = aggregate(chunks, array(lit(0.0), lit(0.0)), accumulate_chunk)[0]
    return sum_products / ((k * k - 1) / 12) / sqrt(length(value) - 1)


def _letter_bias_z(value: Column) -> Column:
    """Return the z-score for the bias towards lowercase and common letters typical of words."""
    n_letters, n_lower, n_common = (
        regexp_count(value, lit(pattern))
        for pattern in ("[A-Za-z]", "[a-z]", "(?i)[acdehilnorstu]")
    )
    return (n_lower + n_common - n_letters) / sqrt(greatest(n_letters, lit(1)) / 2)


def with_p_value(df: DataFrame) -> DataFrame:
    """Add ``p_value`` from the ``value`` and ``encoding`` columns; null if the encoding is null.

    The chi-squared, runs and serial correlation tests are combined using Fisher's method. They have
    low power on short camelCase identifiers, so strings without digits are also tested for letter
    bias and get twice the smaller of the two p-values (Bonferroni correction).
    """
    value = col("value")
    encoding = col("encoding")
    z_scores = {
        "uniformity": _uniformity_z(value, encoding["alphabet"]),
        "runs": F.abs(_runs_z(value, encoding)),
        "serial": F.abs(_serial_correlation_z(value, encoding)),
    }
    # The runs and serial tests are two-sided, so each of their tail probabilities is doubled.
    p_product = 4 * math.prod(_normal_tail(col(name)) for name in z_scores)
    fisher_p = expr("exp(-surprise) * (1 + surprise + surprise * surprise / 2)")
    bonferroni_p = least(
        2 * fisher_p, 2 * _normal_tail(_letter_bias_z(value)), lit(1.0)
    )
    has_no_digits = encoding.isNotNull() & ~value.rlike("[0-9]")
    return (
        df.withColumns(
            {name: when(encoding.isNotNull(), z) for name, z in z_scores.items()}
        )
        .withColumn("surprise", -log(p_product + 1e-300))
        .withColumn("p_value", when(has_no_digits, bonferroni_p).otherwise(fisher_p))
        .drop("surprise", *z_scores)
    )


def with_patterned_flag(df: DataFrame, strata: Sequence[str], fdr: float) -> DataFrame:
    """Add ``patterned``, which flags a ``value`` as non-random based on its ``p_value``.

    The Benjamini-Hochberg procedure is applied to the distinct values in each stratum to control
    the false discovery rate at ``fdr``. It only needs a histogram of about 600 rows per stratum.
    The caller must keep the number of strata small.
    """
    bin_index = ceil(log10(greatest("p_value", lit(_MIN_P_VALUE))) * _GRID_STEPS)
    binned_df = df.withColumn("grade", F.pow(10.0, bin_index / _GRID_STEPS))
    window = Window.partitionBy(*strata)
    cumulative_share = F.sum("values").over(window.orderBy("grade")) / F.sum(
        "values"
    ).over(window)
    cutoffs = (
        binned_df.groupBy(*strata, "grade")
        .agg(count_distinct(xxhash64("value")).alias("values"))
        .withColumn("share", cumulative_share)
        .filter(col("grade") <= fdr * col("share"))
        .groupBy(*strata)
        .agg(F.max("grade").alias("cutoff"))
    )
    return (
        binned_df.join(broadcast(cutoffs), list(strata), "left")
        .withColumn("patterned", expr("coalesce(grade <= cutoff, false)"))
        .drop("grade", "cutoff")
    )
