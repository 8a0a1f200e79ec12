"""Queries that run the corpus operators on full tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from gridtally.llm.decontamination import find_contamination
from gridtally.llm.language_id import (
    fit_profiles,
    identify_languages,
    extract_page_evidence,
)
from gridtally.llm.language_model import fit_language_model, score_likelihood
from gridtally.llm.mixing import mix_sources
from gridtally.llm.near_duplicates import near_duplicate_groups
from gridtally.llm.neighbours import build_index, nearest_neighbours
from gridtally.llm.quality import fit_quality_model, score_quality
from gridtally.llm.secret_scan import RANDOM, find_secrets
from gridtally.llm.token_counts import count_tokens

QUALITY_THRESHOLD = 0.7
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
N_NEIGHBOURS = 20
QUERY_STRIDE = 20


def statement(name: str) -> str:
    """Load the brute-force DuckDB SQL used to independently verify a result on small tables."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by CRC32 of the id, reproducible in any tool. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out the labels of 25% of the documents."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on 80% of the documents."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _in_fold(1, 5))
    return score_likelihood(docs, fit_language_model(docs.filter("NOT held_out")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap, with a count and digest of the matched items."""
    overlap_df = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return near_duplicate_groups(_read_texts(spark, data_dir))


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count every document's tokens, by default with the tokenizer in ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return count_tokens(_read_texts(spark, data_dir), path).select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widenings"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave all documents in a training order that keeps each source at its target weight."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page and document.

    Each row has either a ``page_id`` or a ``doc_id``. Document labels are only used to train the
    text profiles, not as evidence when classifying their own rows.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = extract_page_evidence(read_table(spark, data_dir, "pages"))
    combined_df = docs.selectExpr("doc_id", "text", "source AS host").unionByName(
        pages.select("page_id", "text", "host", "declared_lang"),
        allowMissingColumns=True,
    )
    return identify_languages(combined_df, fit_profiles(docs)).select(
        "doc_id",
        "page_id",
        "host",
        "declared_lang",
        "language",
        "confidence",
        "accepted",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets, with a count per kind and a digest of the pattern matches."""

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda span: span["kind"] == kind)
        return size(matches).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    pattern_matches = F.filter("secrets", lambda span: span["kind"] != RANDOM)
    return find_secrets(_read_texts(spark, data_dir), with_leads=True).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of every 20th one."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(build_index(vectors), queries, N_NEIGHBOURS)
