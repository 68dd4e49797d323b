"""Tests for language identification and its fallback to weaker signals, using synthetic sites."""

import pytest

from tests.comparing import rows
from tests.llm.corpus import SYLLABLES, generate_text, table, with_conflicting_columns
from tillbook.llm import queries
from tillbook.llm.language import fit_language_model, identify_languages


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (0, generate_text(0, 3_000, lang), f"{lang.upper()}-XX") for lang in SYLLABLES
    ]
    invalid_rows = [(1, None, "en"), (2, "text", None), (3, "text", "?")]
    return fit_language_model(table(spark, "documents", labelled_rows + invalid_rows))


def make_page(text: str, declared_lang: str = "") -> str:
    return f"<html lang='{declared_lang}'><nav>{generate_text(1, 300, 'es')}</nav><p>{text}"


def test_signal_precedence_is_text_declaration_host_site_then_tld(spark, model):
    crawl = [
        (f"http://site{n}.com/", make_page(generate_text(n, 40), "en"))
        for n in range(60)
    ]
    crawl += [
        ("http://www.seite.org/", make_page(generate_text(n, 40, "de"), "de"))
        for n in range(8)
    ]
    crawl += [
        ("http://es.seite.org/", make_page(generate_text(n, 40, "es")))
        for n in range(6)
    ]
    expected_langs = {
        ("http://www.seite.org/", make_page(generate_text(99, 40, "fr"), "en")): "fr",
        (
            "http://new.info/",
            "<meta http-equiv=Content-Language content='de-AT'><p>42",
        ): "de",
        ("http://es.seite.org/", make_page("42")): "es",
        ("http://new.seite.org/", make_page("42")): "de",
        ("http://NEW.FR:8080/", make_page("42")): "fr",
        ("http://new.com/", make_page("42")): "en",
    }
    pages = table(
        spark, "pages", [(n, *page) for n, page in enumerate([*expected_langs, *crawl])]
    )
    predictions = (
        identify_languages(pages, model)
        .orderBy("page_id")
        .limit(len(expected_langs))
        .collect()
    )
    assert [row.lang for row in predictions] == list(expected_langs.values())
    assert predictions[0].confidence > 0.99 > predictions[3].confidence


def test_corpus_predictions_match_declared_languages(spark, medium_dir):
    predictions_pdf = queries.page_languages(spark, medium_dir).toPandas()
    assert (predictions_pdf.text_lang == predictions_pdf.declared_lang).mean() > 0.97
    assert (predictions_pdf.lang == predictions_pdf.declared_lang).mean() > 0.98


def test_handles_edge_case_rows(spark, model):
    long_page = make_page(generate_text(1, 50_000, "fr"))
    records = [
        (1, None, None),
        (2, "no address", ""),
        *[(None, "http://a.example", long_page)] * 2,
    ]
    pages = with_conflicting_columns(
        table(spark, "pages", records), "host votes lang declared read"
    )
    predictions_df = (
        identify_languages(pages, model).orderBy("page_id").select("lang", "text_lang")
    )
    assert rows(predictions_df) == [
        ("fr", "fr"),
        ("fr", "fr"),
        ("fr", None),
        ("fr", None),
    ]

    null_page_df = table(spark, "pages", records[:1])
    assert rows(
        identify_languages(null_page_df, model).select("lang", "confidence")
    ) == [("de", 0.25)]
    assert identify_languages(pages.limit(0), model).count() == 0
    untrained_model = fit_language_model(table(spark, "documents", []))
    assert identify_languages(null_page_df, untrained_model).first().lang == "und"
