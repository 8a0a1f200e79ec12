"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage is materialized as Parquet in shared storage, so losing an executor only reruns tasks
from the current stage. All stages except the last preserve their input columns, including extra
columns with arbitrary names.

Every stage processes the full text, accepts nulls in any column, and returns empty output for
empty input. Duplicate rows are processed identically until near-deduplication keeps one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gridtally.llm.decontamination import batch_bytes_for, decontaminate
from gridtally.llm.language_id import keep_identified
from gridtally.llm.mixing import mix_sources
from gridtally.llm.near_duplicates import drop_near_duplicates
from gridtally.llm.queries import read_table
from gridtally.llm.secret_scan import redact_secrets
from gridtally.sources.workspace import materialize
from gridtally.task_size import limit_arrow_batch_size


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as a corpus language. Drop null and empty texts."""
    return keep_identified(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (the lowest id) per near-duplicate cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest. Keep null texts.

    Matching is evaluated lazily on write, so this stage materializes its own output while the
    Arrow batch size limit is in effect.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    with limit_arrow_batch_size(spark, batch_bytes_for(benchmark)):
        return materialize(
            _recompute_char_counts(decontaminate(docs, benchmark)), "decontamination"
        )


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder. No rows are dropped, and null texts remain null."""
    return _recompute_char_counts(redact_secrets(docs))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all documents into blocks and interleave them to match each source's target weight."""
    return _recompute_char_counts(mix_sources(docs))


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Read the result in ``slot, offset`` order."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage(spark, docs, sf_dir)
        if stage is not decontamination:
            docs = materialize(docs, name)
    return docs
