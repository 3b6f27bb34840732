"""Tests for Bayesian language identification and trigram model accuracy on held-out documents."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, crc32

from smeltery.llm import web
from smeltery.llm.language import EvidenceColumns, identify_language
from smeltery.llm.trigrams import TrigramModel
from tests.llm.support import assert_clashing_columns_kept, table, with_clashing_columns
from tests.support import records

ENGLISH = "the weather was nothing that they thought worth watching " * 5
GERMAN = "die übrigen mädchen zeichnen schöne bücher für euch " * 5


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (None, "en"),
        ("", "de"),
        ("unlabelled", None),
    ]
    return TrigramModel.fit(table(spark, examples, "text string, lang string"))


def predict_languages(spark, model, pages):
    pages_df = table(
        spark,
        [(i, *page) for i, page in enumerate(pages)],
        "n int, url string, html string",
    )
    results = records(
        identify_language(
            with_clashing_columns(pages_df), model, EvidenceColumns.of_pages()
        )
    )
    if results:
        assert_clashing_columns_kept(results)
    return [
        (row["language"], row["confidence"], row["accepted"])
        for row in sorted(results, key=lambda row: row["n"])
    ]


def test_lang_attribute_and_tld_multiply_odds_for_pages_without_text(spark, model):
    german_html = '<html lang="de-AT"></html>'
    english_html = "<HTML class=x LANG=EN>123"
    pages = [
        (None, None),
        ("http://a.com", german_html),
        ("http://b.uk/de", ""),
        ("c.de", german_html),
        ("//d.de:80/", english_html),
    ]
    expected_odds = [("de", 1), ("de", 20), ("en", 5), ("de", 100), ("en", 4)]
    assert predict_languages(spark, model, pages) == [
        (lang, round(odds / (odds + 1), 6), False) for lang, odds in expected_odds
    ]


def test_priors_are_smoothed_across_host_domain_and_global_levels(spark, model):
    text_pages = [("http://a.site.com/", GERMAN)] * 6 + [
        ("http://b.site.com/", ENGLISH)
    ] * 2
    text_pages += [("http://x.org", ENGLISH)] * 10
    empty_pages = [
        (f"http://{host}/", None) for host in ("a.site.com", "new.site.com", "new.net")
    ]
    global_prior = (6 + 1) / (18 + 2)
    host_prior = (6 + 5 * (0 + 5 * global_prior) / (2 + 5)) / (6 + 5)
    domain_prior = (6 + 5 * global_prior) / (8 + 5)
    expected = [
        ("de", round(host_prior, 6), False),
        ("de", round(domain_prior, 6), False),
        ("en", 1 - global_prior, False),
    ]
    assert predict_languages(spark, model, text_pages + empty_pages)[-3:] == expected


def test_full_visible_text_is_scored_and_outweighs_other_evidence(spark, model):
    hidden_text = GERMAN * 9
    misleading_html = f"<html lang=de><script>{hidden_text}</script><!-- {hidden_text} --><p>{ENGLISH.upper()}</p><style>{hidden_text}"
    pages = [("http://a.de", GERMAN)] * 20 + [
        ("http://a.de", html)
        for html in (misleading_html, GERMAN * 900 + ENGLISH * 3000)
    ]
    actual = predict_languages(
        spark,
        model,
        [*pages, ("http://a.de", "это совсем другой язык"), (None, ENGLISH)],
    )
    assert actual == [("de", 1, True)] * 20 + [("en", 1, True)] * 2 + [
        ("und", 0, False),
        ("en", 1, True),
    ]


def test_handles_empty_input_and_empty_training_set(spark, model):
    untrained_model = TrigramModel.fit(table(spark, [], "text string, lang string"))
    assert predict_languages(spark, model, []) == []
    assert predict_languages(spark, untrained_model, [("http://a.de", GERMAN)]) == [
        ("und", 0, False)
    ]


def test_accuracy_on_held_out_documents(spark, test_data):
    corpus_df = spark.read.parquet(str(test_data / "sf0.01" / "documents.parquet"))
    is_held_out = crc32(col("text").cast("binary")) % 3 == 0
    trained_model = TrigramModel.fit(corpus_df.filter(~is_held_out))
    results = records(
        identify_language(
            corpus_df.filter(is_held_out), trained_model, EvidenceColumns.of_documents()
        )
    )
    assert (
        sum(row["accepted"] and row["language"] == row["lang"] for row in results)
        >= 0.98 * len(results)
        > 200
    )


def test_extracts_host_domain_and_suffix_from_url(spark):
    expected = {
        "HTTPS://user:pw@Blog.Example.CO.UK:8080/a.b?c#d": (
            "blog.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        "http://a.b.example.com./": ("a.b.example.com", "example.com", "com"),
        "example.de/path": ("example.de", "example.de", "de"),
        "intranet": ("intranet", "intranet", None),
        "file:///tmp/a.b": (None, None, None),
        "": (None, None, None),
    }
    host = web.host_of(col("url"))
    parsed_df = table(spark, zip(expected), "url string").select(
        "url", host, web.domain_of(host), web.suffix_of(host)
    )
    assert {url: tuple(parts) for url, *parts in parsed_df.collect()} == expected
