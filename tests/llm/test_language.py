"""Tests for language identification. The pages and URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from ratehouse.llm import language, queries
from ratehouse.llm.frames import read_table
from ratehouse.llm.language import identify_languages, train_language_model
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_tuples

ENGLISH = "the weather is rather nice this week"
GERMAN = "das Wetter ist diese Woche recht schön"
EVIDENCE_SCHEMA = "doc_id bigint, text string, declared string, host string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (f"{ENGLISH} taxi", "en-GB"),
        (f"{GERMAN} taxi", "DE"),
        ("x", None),
        (None, "en"),
    ]
    return train_language_model(spark.createDataFrame(rows, "text string, lang string"))


def predict_languages(spark, model, background_rows, test_rows):
    rows = [(-1, *row) for row in background_rows] + [
        (n, *row) for n, row in enumerate(test_rows)
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(spark.createDataFrame(rows, EVIDENCE_SCHEMA)), model
    )
    assert predictions_df.count() == len(rows)
    return [
        row[1] for row in collect_sorted_tuples(predictions_df.where("doc_id >= 0"))
    ]


def test_classifies_held_out_documents_from_text_alone(spark, larger_sample_dir):
    docs_df = read_table(spark, larger_sample_dir, "documents")
    trained_model = train_language_model(docs_df.where(~queries.in_fold(0)))
    held_out_df = docs_df.where(queries.in_fold(0))
    signals_df = held_out_df.withColumns({"declared": lit(None), "host": lit(None)})
    predictions = (
        identify_languages(signals_df, trained_model)
        .join(held_out_df, "doc_id")
        .toPandas()
    )
    assert (predictions["language"] == predictions["lang"]).mean() > 0.97


def test_sample_page_languages_match_their_urls(spark, sample_dir):
    pages_df = read_table(spark, sample_dir, "pages")
    predictions = (
        queries.page_languages(spark, sample_dir).join(pages_df, "page_id").collect()
    )
    assert len(predictions) == pages_df.count() and all(
        f"/{row.language}/" in row.url for row in predictions
    )


def test_ambiguous_texts_use_host_domain_and_suffix_priors(spark, small_tasks, model):
    background_rows = [(GERMAN, None, f"site{n}.example.de") for n in range(40)]
    background_rows += [(ENGLISH, None, "en.example.de")] * 30 + [
        (GERMAN, None, "a.amt.com")
    ] * 30
    background_rows += [(ENGLISH, None, f"site{n}.com") for n in range(100)]
    hosts = ["en.example.de", "b.amt.com", "new.de", "new.com", None]
    test_rows = [("taxi", None, host) for host in hosts] + [
        (GERMAN, None, "en.example.de")
    ]
    assert predict_languages(spark, model, background_rows, test_rows) == [
        "en",
        "de",
        "de",
        "en",
        "en",
        "de",
    ]


def test_weights_declared_language_by_observed_accuracy(spark, model):
    test_rows = [("taxi", "en-US", None), (GERMAN, "en", None), (None, "de", None)]
    reliable_rows = [(ENGLISH, "en", None)] * 50 + [(GERMAN, "de", None)] * 100
    unreliable_rows = [(text, "en", None) for text, _, _ in reliable_rows]
    assert predict_languages(spark, model, reliable_rows, test_rows) == [
        "en",
        "de",
        "de",
    ]
    assert predict_languages(spark, model, unreliable_rows, test_rows) == [
        "de",
        "de",
        "de",
    ]


def test_extracts_language_signals_from_html_and_url(spark):
    pages = [
        (
            "HTTP://u:p@WWW.Example.co.uk:80/a",
            "<html xml:lang='de-AT'><nav>up</nav>a&amp;b<!-- c",
        ),
        (
            "//example.fr?x",
            '<meta content="fr" http-equiv=Content-Language>ad<main>text</main>',
        ),
        ("no address", "<script>var lang = '</p>'</script><p lang=es>plain"),
        (None, None),
    ]
    signals = language.extract_language_signals(
        spark.createDataFrame(pages, ["url", "html"])
    ).collect()
    assert [(row.host, row.declared, (row.text or "").split()) for row in signals] == [
        ("www.example.co.uk", "de", ["a", "b"]),
        ("example.fr", "fr", ["text"]),
        (None, None, ["plain"]),
        (None, None, []),
    ]


def test_filtering_drops_unknown_scripts_and_texts_without_letters(spark, model):
    texts = [
        ENGLISH * 20_000,
        GERMAN,
        "погода на этой неделе хорошая",
        "12 34 !",
        "",
        None,
    ]
    rows = [(n, text, "en", None) for n, text in enumerate(texts)]
    rows += [(None, GERMAN, None, None), (None, "5", None, None), rows[1]]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, EVIDENCE_SCHEMA))
    hints = {"declared": col("declared"), "host": col("host")}
    filtered_df = language.filter_by_language(docs_df, model, **hints)
    assert filtered_df.columns == docs_df.columns and collect_sorted_tuples(
        filtered_df, "doc_id"
    ) == [(0,), (1,), (1,), (None,)]
    english_df = language.filter_by_language(docs_df, model, wanted=["en"], **hints)
    assert collect_sorted_tuples(english_df, "doc_id") == [(0,)]


def test_handles_empty_tables(spark):
    empty_model = train_language_model(
        spark.createDataFrame([], "text string, lang string")
    )
    assert predict_languages(spark, empty_model, [], [(ENGLISH, "en", None)]) == [
        language.UNDETERMINED
    ]
    assert predict_languages(spark, empty_model, [], []) == []
