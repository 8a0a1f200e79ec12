"""Language identification by Bayesian fusion of text, markup, URL and host evidence.

A document's posterior over languages is the product of four factors: the text likelihood under
byte-trigram models, the odds for the language declared in the markup, the odds for the language of
the URL's country-code TLD, and a host prior. The prior is learned from the host's other documents
and smoothed hierarchically towards the priors of its parent domains.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    greatest,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from gridtally.llm.numerics import softmax
from gridtally.llm.tasks import (
    Batches,
    as_bytes,
    lists,
    map_text_shards,
    records,
    sum_over_partitions,
    with_struct_fields,
)
from gridtally.llm.text import LOWER_CASE, concat_bytes, shards
from gridtally.operators.joins import lookup_join
from gridtally.sources.workspace import materialize
from gridtally.task_size import limit_arrow_batch_size

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Country-code TLDs, keyed by the country's predominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 16
_SPACE = ord(" ")
_LETTERS = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in LOWER_CASE
)

# A host's prior is smoothed towards the domains formed by its last three, two and one labels.
_DOMAIN_LEVELS = (1, 2, 3)

# A text is out of distribution if, for every language, its mean trigram log-likelihood is below
# the expected value by this many standard deviations plus this many standard errors. The standard
# error term avoids rejecting short texts.
_FOREIGN_DEVIATIONS = 2
_FOREIGN_ERRORS = 3

# Identifiers, numbers, URLs and email addresses carry no language signal.
_NON_PROSE_PATTERN = re.compile(rb"(?<![!-~])[!-~]*?[0-9@/=_][!-~]*")

_TEXT_EVIDENCE_SCHEMA = "has_letters boolean, likelihoods array<double>"

_HOST_PATTERN = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*[^/?#:.])"
_DECLARED_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]+)"""
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)


@dataclass(frozen=True)
class EvidenceWeights:
    """Weights for each source of evidence.

    The odds multiply the probability of the language indicated by the markup or country-code TLD.
    A parent domain's prior has a pseudo-count of ``smoothing`` documents. Predictions below
    ``min_confidence`` are rejected.
    """

    declared_odds: float = 20.0
    suffix_odds: float = 4.0
    smoothing: float = 4.0
    min_confidence: float = 0.5


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centred on each letter byte, and per-text bounds."""
    data, bounds = concat_bytes(texts)
    padded = np.insert(
        np.frombuffer(data.translate(_LETTERS), np.uint8), bounds, _SPACE
    )
    padded_u32 = padded.astype(np.uint32)
    codes = padded_u32[:-2] << 16 | padded_u32[1:-1] << 8 | padded_u32[2:]
    letter_idx = np.flatnonzero(padded[1:-1] != _SPACE)
    hashes = codes[letter_idx] * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    return hashes.astype(np.intp), np.searchsorted(
        letter_idx, bounds + np.arange(len(bounds))
    )


class TrigramProfiles:
    """Per-language trigram frequencies, plus a uniform profile for unknown languages.

    Each profile is interpolated with the all-language average and the uniform distribution, so
    that a quotation, a name or a stray symbol cannot rule a language out.
    """

    def __init__(self, doc_counts: dict[str, int], counts: np.ndarray) -> None:
        self.languages = [*doc_counts, UNDETERMINED]
        prior_counts = (
            np.array([*doc_counts.values(), 0]) + 0.01 * sum(doc_counts.values()) + 1
        )
        self.prior = (prior_counts / prior_counts.sum()).tolist()
        uniform = np.full(1 << _BUCKET_BITS, 0.5**_BUCKET_BITS)
        probs = (counts + uniform) / (counts.sum(axis=1, keepdims=True) + 1)
        smoothed = (
            0.85 * probs + 0.1 * probs.sum(axis=0) / max(len(probs), 1) + 0.05 * uniform
        )
        self._logs = np.log(np.vstack((smoothed, uniform))).astype(np.float32)

        # Leave-one-out scoring: exclude each trigram's own occurrence to simulate unseen text.
        totals = counts.sum(axis=1, keepdims=True)
        loo_scores = np.log(
            smoothed - (counts > 0) * (0.85 + 0.1 / max(len(probs), 1)) / (totals + 1)
        )
        self._usual = (probs * loo_scores).sum(axis=1, keepdims=True)
        self._spread = np.sqrt(
            (probs * np.square(loo_scores - self._usual)).sum(axis=1, keepdims=True)
        )

    def _scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihood under each profile, and its trigram count."""
        trigrams, bounds = _hash_trigrams(texts)
        has_letters = np.diff(bounds) > 0
        scores = np.zeros((len(self.languages), len(texts)))
        for sums, log_probs in zip(scores, self._logs):
            starts = bounds[:-1][has_letters]
            sums[has_letters] = np.add.reduceat(
                log_probs[trigrams], starts, dtype=np.float64
            )
        return scores, np.diff(bounds)

    def _fits_none(self, scores: np.ndarray, n_trigrams: np.ndarray) -> np.ndarray:
        tolerance = _FOREIGN_DEVIATIONS * n_trigrams + _FOREIGN_ERRORS * np.sqrt(
            3 * n_trigrams
        )
        return (scores[:-1] < self._usual * n_trigrams - self._spread * tolerance).all(
            axis=0
        )

    def _foreign(
        self, texts: pa.Array, scores: np.ndarray, n_trigrams: np.ndarray
    ) -> np.ndarray:
        """Return the indices of texts that fit no language, even with non-prose tokens removed."""
        outliers = np.flatnonzero(self._fits_none(scores, n_trigrams))
        if not len(outliers):
            return outliers
        prose = [
            _NON_PROSE_PATTERN.sub(b" ", text)
            for text in texts.take(outliers).to_pylist()
        ]
        return outliers[self._fits_none(*self._scores(pa.array(prose, texts.type)))]

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Return normalized likelihoods per text, adjusted for each letter being in 3 trigrams."""
        scores, n_trigrams = self._scores(texts)
        likelihoods = softmax(scores / 3).T
        likelihoods[self._foreign(texts, scores, n_trigrams)] = np.eye(len(scores))[-1]
        return records(
            has_letters=n_trigrams > 0,
            likelihoods=lists(
                likelihoods.ravel(), np.arange(len(texts) + 1) * len(scores)
            ),
        )


def _language_code(name: str) -> Column:
    """Extract the primary subtag from a language tag such as ``en-GB``."""
    return regexp_extract(lower(col(name).cast("string")), r"^\s*([^-_\s]*)", 1)


def fit_profiles(examples: DataFrame) -> TrigramProfiles:
    """Fit a trigram profile per ``lang`` from ``text``. Unlabelled rows are ignored."""
    labelled = examples.select(
        as_bytes().alias("text"), _language_code("lang").alias("lang")
    )
    labelled = labelled.filter(~col("lang").isin("", UNDETERMINED))
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the examples are in over {MAX_LANGUAGES} languages")
    n_cells = len(doc_counts) << _BUCKET_BITS

    def count_trigrams(batches: Batches) -> np.ndarray:
        counts = np.zeros(n_cells, np.int64)
        for shard in (shard for batch in batches for shard in shards(batch)):
            trigrams, bounds = _hash_trigrams(shard.column(0))
            trigrams += np.repeat(
                shard.column(1).to_numpy() << _BUCKET_BITS, np.diff(bounds)
            )
            np.add.at(counts, trigrams, 1)
        return counts

    lang_idx = array_position(lit([*doc_counts, UNDETERMINED]), col("lang")) - 1
    with limit_arrow_batch_size(examples.sparkSession):
        counts = sum_over_partitions(
            labelled.select("text", lang_idx), count_trigrams, n_cells, np.int64
        )
    return TrigramProfiles(
        doc_counts, counts.reshape(len(doc_counts), 1 << _BUCKET_BITS)
    )


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Add a page's visible ``text``, ``host`` and ``declared_lang``, from ``url`` and ``html``."""
    return pages.withColumns(
        {
            "text": regexp_replace("html", _MARKUP_PATTERN, " "),
            "host": nullif(
                regexp_extract(lower(trim("url")), _HOST_PATTERN, 1), lit("")
            ),
            "declared_lang": nullif(
                regexp_extract("html", _DECLARED_LANG_PATTERN, 1), lit("")
            ),
        }
    )


def _multiply_elementwise(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _normalize_weights(weights: Column) -> Column:
    """Scale the weights to sum to 1."""
    return aggregate(
        weights,
        lit(0.0),
        lambda total, weight: total + weight,
        lambda total: transform(weights, lambda weight: weight / total),
    )


def _smoothed_prior(
    votes: Column, own_votes: Column, parent: Column, trust: EvidenceWeights
) -> Column:
    """Compute a leave-one-out prior from a group's votes, smoothed towards the parent prior."""
    loo_votes = zip_with(
        votes, own_votes, lambda total, own: greatest(total - own, lit(0.0))
    )
    return _normalize_weights(
        zip_with(loo_votes, parent, lambda n, p: n + trust.smoothing * p)
    )


def _host_priors(
    evidence: DataFrame, profiles: TrigramProfiles, trust: EvidenceWeights
) -> DataFrame:
    """Return each host's summed document ``votes`` and the prior ``inherited`` from other hosts.

    Each host gets one vote at the domain levels, so a large host cannot dominate its domain.
    """

    def sum_elementwise(name: str) -> Column:
        return array(*(F.sum(col(name)[i]) for i in range(len(profiles.languages))))

    hosts = materialize(
        evidence.filter("has_letters AND host IS NOT NULL")
        .groupBy("host")
        .agg(sum_elementwise("vote").alias("votes"))
        .withColumn("share", _normalize_weights(col("votes")))
        .withColumns(
            {f"name_{n}": substring_index("host", ".", -n) for n in _DOMAIN_LEVELS}
        ),
        "hosts",
    )
    priors = hosts.withColumn("inherited", lit(profiles.prior))
    for n in _DOMAIN_LEVELS:
        domain_votes = hosts.groupBy(f"name_{n}").agg(
            sum_elementwise("share").alias(f"votes_{n}")
        )
        priors = lookup_join(priors, domain_votes, f"name_{n}")
    votes_by_level = [*(col(f"votes_{n}") for n in _DOMAIN_LEVELS), col("share")]
    for parent_votes, child_votes in zip(votes_by_level, votes_by_level[1:]):
        child_prior = _smoothed_prior(
            parent_votes, child_votes, col("inherited"), trust
        )
        priors = priors.withColumn("inherited", child_prior)
    return priors.select("host", "votes", "inherited")


def identify_languages(
    docs: DataFrame,
    profiles: TrigramProfiles,
    trust: EvidenceWeights = EvidenceWeights(),
) -> DataFrame:
    """Replace each row's ``text`` with ``language``, its posterior ``confidence`` and ``accepted``.

    ``docs`` must also have ``host`` and ``declared_lang``; null or unknown values are ignored. Text
    that has no letters or fits no profile is labelled ``und`` and is not accepted. Ties are broken
    alphabetically. Texts are scored in full, and only the evidence is shuffled. Duplicate rows are
    preserved and each contributes a vote. Empty input yields empty output, and output columns
    overwrite input columns of the same name.
    """
    languages = lit(profiles.languages)

    def build_odds(language: Column, odds: float) -> Column:
        return transform(
            languages, lambda name: when(name == language, odds).otherwise(1.0)
        )

    lang_by_tld = {tld: lang for lang, tlds in COUNTRY_SUFFIXES.items() for tld in tlds}
    tld_map = map_from_arrays(lit(list(lang_by_tld)), lit(list(lang_by_tld.values())))
    tld_lang = try_element_at(tld_map, regexp_extract("host", r"\.([^.]+)$", 1))
    declared_odds = build_odds(col("declared"), trust.declared_odds)
    features = docs.select(
        struct("*").dropFields("text").alias("document"),
        "text",
        lower(col("host").cast("string")).alias("host"),
        _language_code("declared_lang").alias("declared"),
    )
    with limit_arrow_batch_size(docs.sparkSession):
        evidence = materialize(
            with_struct_fields(
                features, map_text_shards(profiles.evidence, _TEXT_EVIDENCE_SCHEMA)
            )
            .withColumn(
                "vote",
                _normalize_weights(
                    _multiply_elementwise(col("likelihoods"), declared_odds)
                ),
            )
            .select("document", "host", "has_letters", "vote"),
            "language-evidence",
        )

    host_prior = _smoothed_prior(col("votes"), col("vote"), col("inherited"), trust)
    prior = _multiply_elementwise(
        coalesce(host_prior, lit(profiles.prior)),
        build_odds(tld_lang, trust.suffix_odds),
    )
    argmax = array_position("posterior", array_max("posterior")).cast("int")
    language = when(col("has_letters"), element_at(languages, argmax)).otherwise(
        UNDETERMINED
    )
    confidence = when(col("has_letters"), F.round(array_max("posterior"), 9)).otherwise(
        0.0
    )
    replaced_cols = ("text", "language", "confidence", "accepted")
    passthrough_cols = (
        name for name in docs.columns if name.lower() not in replaced_cols
    )
    accepted = (col("language") != UNDETERMINED) & (
        col("confidence") >= trust.min_confidence
    )
    return (
        lookup_join(evidence, _host_priors(evidence, profiles, trust), "host")
        .withColumn(
            "posterior", _normalize_weights(_multiply_elementwise(col("vote"), prior))
        )
        .select(
            *(col("document")[name].alias(name) for name in passthrough_cols),
            language.alias("language"),
            confidence.alias("confidence"),
        )
        .withColumn("accepted", accepted)
    )


def keep_identified(
    docs: DataFrame, trust: EvidenceWeights = EvidenceWeights()
) -> DataFrame:
    """Drop documents that are not confidently identified as one of the corpus's languages.

    Profiles are fitted on the ``lang`` column, which also serves as the declared language, and
    ``source`` is used as the host. Retained rows are unchanged. If no row has a ``lang``, no
    profiles can be fitted and all rows are returned.
    """
    profiles = fit_profiles(docs)
    if profiles.languages == [UNDETERMINED]:
        return docs
    join_key = struct("doc_id", xxhash64("text", "lang", "source").alias("content"))
    features = docs.select(
        join_key.alias("identity"),
        "text",
        col("source").alias("host"),
        col("lang").alias("declared_lang"),
    )
    scored = identify_languages(features, profiles, trust)
    rejected = materialize(
        scored.filter("NOT accepted").select("identity").distinct(), "rejected"
    )
    return docs.join(rejected, join_key == rejected["identity"], "left_anti")
