"""Check queries with exact results against brute-force SQL on provided and edge-case datasets."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from gridtally.llm import queries
from tests.comparison import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    make_document_rows,
    generate_text,
    write_tables,
)

QUERIES_BY_STATEMENT = {
    "benchmark_contamination": queries.benchmark_contamination,
    "duplicate_groups": queries.duplicate_groups,
    "unigram_scores": lambda *args: queries.likelihood_scores(*args).drop("score"),
}


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    near_duplicates = [
        generate_text(1),
        generate_text(1).upper(),
        f"{generate_text(1)} again",
        f"{generate_text(2)}, {generate_text(3, 14)}",
    ]
    docs = make_document_rows([*EDGE_CASE_TEXTS, *near_duplicates])
    docs += [
        docs[-1],
        document(None, generate_text(1)),
        document(-7, generate_text(1, 55), None, None),
    ]
    items = [*EDGE_CASE_TEXTS, generate_text(3, 20), generate_text(3, 4)]
    benchmark = pa.table({"item_id": range(1, len(items) + 1), "text": items})
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("odd"), docs, benchmark=benchmark
    )
    return {"delivered": f"{data_root}/sf0.01", "odd": edge_case_dir}


@pytest.mark.parametrize("data", ["delivered", "odd"])
@pytest.mark.parametrize("name", QUERIES_BY_STATEMENT)
def test_query_matches_reference_sql(spark, folders, name, data):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{folders[data]}/{table}.parquet").create_view(table)
    expected = connection.sql(queries.statement(name)).to_arrow_table()
    assert_same_table(
        QUERIES_BY_STATEMENT[name](spark, folders[data]).toArrow(), expected
    )
