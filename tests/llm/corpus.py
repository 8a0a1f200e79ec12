"""Builders for small test corpora. All languages, words and documents are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": ("th", "er", "on", "ing", "and", "ea", "ly", "st", "wh", "ed"),
    "de": ("sch", "ung", "ein", "ü", "ber", "keit", "pf", "ach", "zu", "ß"),
    "fr": ("eau", "é", "que", "ment", "oi", "è", "aux", "ç", "vi", "elle"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "A a\u00a0b É é",
    "nul\0 😀 ",
    "?! ...",
    "x",
)

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_words(seed: int, num_words: int, language: str = "en") -> list[str]:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int = 60, language: str = "en") -> str:
    return " ".join(generate_words(seed, num_words, language))


def document(doc_id: int | None, text: str | None, lang="en", source="web") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_document_rows(texts: Iterable[str | None]) -> list[dict]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


def create_documents_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)).coalesce(
        2
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own columns, plus one whose name needs quoting."""
    return df.withColumns(dict.fromkeys(("odd.name", *names), lit("extra")))


def to_binary_array(texts: Iterable[str | None]) -> pa.Array:
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def write_tables(data_dir: Path, docs: Sequence[dict] = (), **tables: pa.Table) -> str:
    """Write the tables as Parquet in the layout the queries expect and return the directory path."""
    for name, table in {
        "documents": pa.Table.from_pylist(docs, DOCUMENT_SCHEMA),
        **tables,
    }.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
