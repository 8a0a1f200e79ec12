"""Check secret spans against Python regexes, and randomness tests on random and non-random strings.

All credentials in this file are fake; most come from a seeded random generator.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from string import ascii_letters

import numpy as np
import pytest
from pyspark.sql.functions import col

from gridtally.llm import queries, randomness, secret_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    document,
    create_documents_df,
    make_document_rows,
    generate_text,
    with_extra_columns,
    write_tables,
)

KEYWORD_PATTERN = "(?ai:password|passwd|secret|token|api_?key)"
PATTERNS = {
    "assign": (KEYWORD_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}

TEXT_FRAGMENTS = (
    *(
        "PassWord",
        "token",
        "api_key",
        "apikey",
        "to\u212aen",
        "=",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
    ),
    *(
        "abcde",
        "x",
        "é",
        "😀",
        "AKIA",
        "MADEUP00",
        "MADEUP0",
        "0123456789ab",
        "0123456789a",
    ),
)
NON_SECRET_STRINGS = (
    "Windows10ProfessionalEdition2024",
    "org/docs/2024/getting-started/index",
    "test_case_number_0001_expected_output",
    "einschreibungsbestaetigung2024",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "a1a1a1a1a1a1a1a1a1a1a1z1z1z1",
    "4417744280351547441774428",
    "AbstractSingletonProxyFactoryBean",
)


def generate_random_key(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices("".join(randomness.ENCODINGS[encoding]), k=length))


def base_spans(text: str | None) -> list[str]:
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_pattern_spans_match_python_regex(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(rng.sample(TEXT_FRAGMENTS, 8), k=60)) for _ in range(900)
    ]
    texts += ["token=token: abcdefg", *EDGE_CASE_TEXTS]
    texts += [generate_text(1, 100_000) + " é token = 'made-up' " * 3000]
    rows = collect_by_doc_id(
        queries.secret_findings(
            spark, write_tables(tmp_path, make_document_rows(texts))
        )
    )

    for doc_id, expected in enumerate(map(base_spans, texts)):
        counts = [sum(span.startswith(kind) for span in expected) for kind in PATTERNS]
        digest = hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert rows[doc_id][:5] == (doc_id, *counts, digest)
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", rows[doc_id].spans) == expected
        )
    assert np.sum([row[1:4] for row in rows.values()], axis=0).min() > 20


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [f"😀 Token = '{'0f' * 12}' passwd=short"]
    (row,) = queries.secret_findings(
        spark, write_tables(tmp_path, make_document_rows(texts))
    ).collect()
    spans = "assign:2:35,hex:11:35"
    assert row[1:6] == (1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)


def test_detects_random_keys_and_ignores_ordinary_strings(spark):
    rng = random.Random(1)
    keys = [
        generate_random_key(rng, encoding, n)
        for encoding in randomness.ENCODINGS
        for n in range(32, 72)
    ]
    texts = [f"é ({value}) b" for value in (*NON_SECRET_STRINGS, *keys)]
    rows = collect_by_doc_id(
        secret_scan.find_secrets(create_documents_df(spark, make_document_rows(texts)))
    )

    assert all(
        span.kind == "hex"
        for n in range(len(NON_SECRET_STRINGS))
        for span in rows[n].secrets
    )
    detected = [
        [span[1:] for span in rows[n].secrets].count((3, 3 + len(key))) == 1
        for n, key in enumerate(keys, len(NON_SECRET_STRINGS))
    ]
    assert np.mean(detected) > 0.98


@pytest.mark.parametrize("encoding", ["base62", "base64", "base64_url"])
def test_key_embedded_in_path_produces_one_span(spark, encoding):
    rng = random.Random(5)
    templates = (
        "é https://example.com/api-keys/{}",
        "/run/my_app/{}== b",
        "a_b/{}-old/c+d",
    )
    cases = [
        (template, generate_random_key(rng, encoding, 40))
        for template in templates * 40
    ]
    texts = [template.format(key) for template, key in cases]
    rows = collect_by_doc_id(
        secret_scan.find_secrets(create_documents_df(spark, make_document_rows(texts)))
    )
    covered = [
        [
            span.start <= template.index("{") <= span.end - len(key)
            for span in rows[n].secrets
        ]
        for n, (template, key) in enumerate(cases)
    ]
    assert covered.count([True]) > 0.98 * len(cases)


def test_redacts_keys_inside_repetitive_path(spark):
    rng = random.Random(6)
    path = "/assets/releases/latest" * 8
    first_key, second_key = (generate_random_key(rng, "base62", 40) for _ in range(2))
    docs = create_documents_df(
        spark, make_document_rows([f"😀 {path}/{first_key}{path}/{second_key}== b"])
    )
    assert (
        secret_scan.redact_secrets(docs).first().text
        == f"😀 {path}/[SECRET]{path}/[SECRET] b"
    )


def test_detects_alphabetic_keys_and_ignores_identifiers(spark):
    rng = random.Random(7)
    keys = ["".join(rng.choices(ascii_letters, k=n)) for n in (20, 24, 40) * 40]
    identifiers = [
        "getUserAccountByName",
        "Getting-Started-With-Spark",
        "Einschreibungsbestaetigung",
    ]
    rows = collect_by_doc_id(
        secret_scan.find_secrets(
            create_documents_df(spark, make_document_rows([*keys, *identifiers]))
        )
    )
    detected = [
        rows[n].secrets == [("random", 0, len(key))] for n, key in enumerate(keys)
    ]
    assert sum(detected) > 0.98 * len(keys)
    assert not any(rows[len(keys) + n].secrets for n in range(len(identifiers)))


def test_p_values_of_random_strings_are_nearly_uniform(spark):
    rng = random.Random(2)
    lengths = [20, 40, 200] * 150
    keys = [
        (generate_random_key(rng, encoding, n),)
        for encoding in ("hex", "base32", "base62")
        for n in lengths
    ]
    keys_df = spark.createDataFrame(keys, "value string")
    keys_df = keys_df.withColumn("encoding", randomness.infer_encoding(col("value")))
    p_values = np.array(
        [row.p_value for row in randomness.with_p_value(keys_df).collect()]
    )
    for alpha, tolerance in ((0.01, 0.012), (0.1, 0.03), (0.5, 0.05)):
        assert abs((p_values <= alpha).mean() - alpha) < tolerance


def test_serial_correlation_covers_all_chunks_of_long_string(spark):
    rng, expected = random.Random(4), {}
    for encoding, length in (
        ("hex", 4096),
        ("base32", 4097),
        ("base62", 500),
        ("base64", 30_000),
    ):
        key = generate_random_key(rng, encoding, length)
        alphabet = "".join(randomness.ENCODINGS[encoding])
        centred_indices = (
            np.array([*map(alphabet.index, key)]) - (len(alphabet) - 1) / 2
        )
        std_dev = np.arange(len(alphabet)).var() * np.sqrt(len(key) - 1)
        expected[key] = centred_indices[1:] @ centred_indices[:-1] / std_dev
    keys_df = spark.createDataFrame(zip(expected), "value string")
    value_col = col("value")
    result_df = keys_df.select(
        value_col,
        randomness._serial_correlation_z(
            value_col, randomness.infer_encoding(value_col)
        ),
    )
    assert dict(result_df.collect()) == pytest.approx(expected)


def test_step_up_cutoff_is_computed_per_stratum_from_distinct_values(spark):
    p_values = {"mostly": [0.03, 0.03, 0.03, 0.5], "rarely": [0.001, 0.03, 0.6, 0.9]}
    rows = [
        (stratum, str(n), p)
        for stratum in p_values
        for n, p in enumerate(p_values[stratum])
    ]
    rows += [rows[5]] * 50
    p_values_df = spark.createDataFrame(
        rows, "stratum string, value string, p_value double"
    )
    flagged_df = randomness.with_patterned_flag(p_values_df, ["stratum"], 0.05).where(
        "patterned"
    )
    actual = {(row.stratum, row.p_value) for row in flagged_df.collect()}
    assert actual == {("mostly", 0.03), ("rarely", 0.001)}


def test_redaction_merges_overlapping_spans_and_preserves_edge_case_rows(spark):
    key = generate_random_key(random.Random(3), "base64", 43)
    expected_by_input = {
        f"😀 token = \"{'0f' * 20}\", and {key}= too": '😀 token = "[SECRET]", and [SECRET] too',
        "secret: made-up": "secret: [SECRET]",
        generate_text(1): generate_text(1),
        None: None,
    }
    rows = [
        document(doc_id, text) for text in expected_by_input for doc_id in (1, 1, None)
    ]
    docs = with_extra_columns(
        create_documents_df(spark, rows), "secrets", "value", "start", "detector"
    )
    redacted_df = secret_scan.redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert Counter(row.text for row in redacted_df.collect()) == dict.fromkeys(
        expected_by_input.values(), 3
    )
    assert secret_scan.find_secrets(create_documents_df(spark, [])).collect() == []


def test_scan_plan_contains_no_python_udfs(spark, monkeypatch, capsys):
    original_materialize = secret_scan.materialize

    def explain_and_materialize(df, name):
        df.explain()
        return original_materialize(df, name)

    monkeypatch.setattr(secret_scan, "materialize", explain_and_materialize)
    secret_scan.redact_secrets(
        create_documents_df(spark, make_document_rows(NON_SECRET_STRINGS))
    ).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
