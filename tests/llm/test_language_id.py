"""Test held-out language ID accuracy and the effect of each signal. All hosts are fictional."""

from __future__ import annotations

import pyarrow as pa
import pytest

from gridtally.llm import queries
from gridtally.llm.language_id import fit_profiles, identify_languages, keep_identified
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    document,
    create_documents_df,
    make_document_rows,
    generate_text,
    with_extra_columns,
    write_tables,
)

# A word that is equally frequent in every language.
NEUTRAL_WORD = "okay"
LANGUAGES = list(SYLLABLES)
TRAINING_DOCS = [
    document(
        n,
        generate_text(n, 400, lang).encode()[:1500].decode(errors="ignore")
        + f" {NEUTRAL_WORD}",
        lang,
    )
    for n, lang in enumerate(LANGUAGES * 20)
]
LANGUAGE_HINTS_SCHEMA = "doc_id long, text string, host string, declared_lang string"


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_profiles(create_documents_df(spark, TRAINING_DOCS))


def test_identifies_held_out_pages_from_visible_text(spark, tmp_path):
    def make_page_html(n: int) -> str:
        noise = f"<script>var a = '</p> {generate_text(n, 300)}';</script><!-- {generate_text(n, 300)} -->"
        return f"<html class=a LANG='en-US'>{noise}<p>{generate_text(1000 + n, 12, LANGUAGES[n % 3])}&nbsp;"

    urls = [f"HTTPS://name@Site{n % 7}.example:8080/a.b?c" for n in range(90)]
    markup = [*map(make_page_html, range(90)), None, "<"]
    pages = {"page_id": range(92), "url": [*urls, None, ""], "html": markup}
    result_df = queries.corpus_languages(
        spark, write_tables(tmp_path, TRAINING_DOCS, pages=pa.table(pages))
    )
    predictions = {(row.doc_id, row.page_id): row for row in result_df.collect()}

    assert [predictions[None, n].language for n in range(92)] == [
        *LANGUAGES * 30,
        "und",
        "und",
    ]
    assert (predictions[None, 1].host, predictions[None, 1].declared_lang) == (
        "site1.example",
        "en",
    )
    assert [predictions[n, None].language for n in range(60)] == LANGUAGES * 20


def test_metadata_determines_language_only_when_text_is_ambiguous(spark, profiles):
    cases = {
        (NEUTRAL_WORD, None, "FR-ca"): "fr",
        (NEUTRAL_WORD, "made-up.de", None): "de",
        (NEUTRAL_WORD, "news.journal.example", None): "fr",
        (NEUTRAL_WORD, "unseen.journal.example", None): "fr",
        (NEUTRAL_WORD, "unseen.other.example", None): "en",
        (generate_text(1, 40, "de"), "news.journal.example", "fr"): "de",
        (
            generate_text(1, 3000) + " " + generate_text(2, 300_000, "de"),
            None,
            None,
        ): "de",
        ("совсем другой выдуманный язык", "news.journal.example", "fr"): "und",
        ("12 + 30 = 42", None, "en"): "und",
        (None, None, None): "und",
    }
    rows = [(n, *signals) for n, signals in enumerate(cases)] + [
        (20, NEUTRAL_WORD, None, "xx")
    ]
    rows += [
        (None, generate_text(n, 30, "fr"), "news.journal.example", None)
        for n in range(20)
    ]
    rows += [
        (None, generate_text(n, 30, "fr"), f"desk{n}.journal.example", None)
        for n in range(10)
    ]
    rows += [(None, generate_text(n, 30), f"site{n}.example", None) for n in range(50)]
    docs = with_extra_columns(
        spark.createDataFrame(rows, LANGUAGE_HINTS_SCHEMA),
        "Language",
        "votes",
        "document",
    )
    result_df = identify_languages(docs, profiles)

    predictions = collect_by_doc_id(result_df)
    assert [predictions[n].language for n in range(len(cases))] == list(cases.values())
    assert [predictions[n].accepted for n in range(len(cases))] == [True] * 7 + [
        False
    ] * 3
    assert not predictions[20].accepted and predictions[20].confidence < 0.5
    assert result_df.count() == len(rows) and predictions[0].votes == "extra"


def test_unseen_language_in_same_script_is_undetermined(spark, data_root):
    # The sentences and the key are synthetic test data.
    unseen_language_texts = [
        "Il consiglio comunale ha approvato ieri sera il nuovo progetto per la biblioteca.",
        "A câmara municipal aprovou ontem à noite o novo projeto para a biblioteca da cidade.",
        "De gemeenteraad heeft gisteravond het nieuwe plan voor de bibliotheek goedgekeurd.",
    ]
    corpus = queries.read_table(spark, f"{data_root}/sf0.01", "documents")
    text_with_key = (
        f"{corpus.filter('n_chars > 500').first().text[:60]} {'x7Qz0kVj9' * 12}"
    )
    extra_docs = spark.createDataFrame(
        enumerate([*unseen_language_texts, text_with_key], -4),
        "doc_id long, text string",
    )
    docs = corpus.selectExpr(
        "doc_id", "text", "source AS host", "lang AS declared_lang"
    )
    docs = docs.union(extra_docs.selectExpr("*", "'made-up.example'", "'es'"))
    rejected = (
        identify_languages(docs, fit_profiles(corpus)).filter("NOT accepted").collect()
    )
    assert {row.doc_id: row.language for row in rejected} == dict.fromkeys(
        (-4, -3, -2), "und"
    )


def test_document_is_excluded_from_its_own_host_prior(spark, profiles):
    rows = [(0, NEUTRAL_WORD, "alone.example", "de"), (1, NEUTRAL_WORD, None, "de")]
    predictions = collect_by_doc_id(
        identify_languages(spark.createDataFrame(rows, LANGUAGE_HINTS_SCHEMA), profiles)
    )
    assert predictions[0].confidence == pytest.approx(predictions[1].confidence)


def test_keep_identified_drops_only_rejected_rows(spark):
    unlabelled = document(None, generate_text(99, 30, "de"), None, None)
    rows = [
        *TRAINING_DOCS,
        unlabelled,
        unlabelled,
        document(None, "404"),
        document(70, None),
    ]
    docs = with_extra_columns(
        create_documents_df(spark, rows), "accepted", "identity", "host"
    )
    accepted_df = keep_identified(docs)
    assert accepted_df.columns == docs.columns
    assert sorted(row.text for row in accepted_df.collect()) == sorted(
        row["text"] for row in rows[:-2]
    )


def test_rejects_no_rows_for_unlabelled_or_empty_input(spark, profiles):
    unlabelled = [row | {"lang": None} for row in make_document_rows(["a b", None])]
    assert keep_identified(create_documents_df(spark, unlabelled)).count() == 2
    assert keep_identified(create_documents_df(spark, [])).count() == 0
    assert (
        identify_languages(
            spark.createDataFrame([], LANGUAGE_HINTS_SCHEMA), profiles
        ).collect()
        == []
    )
