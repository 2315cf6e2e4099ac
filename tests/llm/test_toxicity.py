"""Tests for toxicity scoring. The insults and their obfuscations are synthetic test data."""

import math
import os

import pyarrow as pa
import pytest

from ratehouse.llm import queries, toxicity
from ratehouse.llm.frames import read_table
from ratehouse.llm.toxicity import Lexicon, LexiconMatcher
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import collect_sorted_tuples

LEXICON = Lexicon(
    {"idiot": 6, "loser": 6, "trash": 6, "stupid*": 6, "shut up": 6, "silly": 1}
)


def score(text):
    return LexiconMatcher(LEXICON).scores(pa.array([text.encode()]))[0].as_py()


@pytest.mark.parametrize(
    "text",
    [
        "You IDIOT!",
        "1d10t",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id​iót",
        "lo$er",
        "10ser$$$",
        "such 5tup1dity",
        "shut\n  up",
        "the trash can is for trash",
    ],
)
def test_detects_obfuscated_terms(text):
    assert score(text) > 0.5


@pytest.mark.parametrize(
    "text",
    [
        "",
        "closer idiom",
        "an idiot-proof TRASH  can",
        "keep it simple, stupid",
        "silly",
    ],
)
def test_benign_texts_score_below_threshold(text):
    assert score(text) < 0.5


def test_score_increases_with_matches_and_is_normalized_by_length():
    text = "idiot " * 4 + "loser " + "word " * 2_995
    assert score(text) == pytest.approx(1 / (1 + math.exp(4 - (6 * 2 + 6) / 2)))
    assert score("word " * 200_000 + "idiot") > score("word " * 200_000)


def test_learned_lexicon_generalizes_to_held_out_data(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).where("held_out")
    held_out = scores.join(read_table(spark, data_dir, "labels"), "doc_id").toPandas()
    positive_rate_by_label = held_out.groupby("toxic")["predicted"].mean()
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01


def test_learned_lexicon_separates_toxic_terms_from_cooccurring_words(spark):
    rows = [
        (n, generate_text(n, 40, 300) + f" dolt{'ish' * (n % 3)}" * (n < 40))
        for n in range(300)
    ]
    rows += [(300 + n, "a dolt met a zebra") for n in range(50)] + [
        (400, None),
        (401, ""),
    ]
    label_rows = [(n, int("dolt" in (text or ""))) for n, text in rows] + [
        (0, 1),
        (1, None),
        (None, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    lexicon = toxicity.learn_lexicon(create_documents_df(spark, rows), labels)
    texts = [*EDGE_CASE_TEXTS, "a zebra", generate_text(999, 40, 300), "what d0ltery"]
    corpus = create_documents_df(spark, [*enumerate(texts), (None, "one"), (4, "one")])
    non_toxic_df = toxicity.drop_toxic(
        corpus.withColumnRenamed("node", "score"), lexicon
    )
    assert collect_sorted_tuples(non_toxic_df) == collect_sorted_tuples(
        corpus.where("text IS DISTINCT FROM 'what d0ltery'")
    )


def test_lexicon_learned_without_labels_flags_nothing(spark):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    lexicon = toxicity.learn_lexicon(
        create_documents_df(spark, []), labels, exceptions=[]
    )
    assert (
        toxicity.score_toxicity(create_documents_df(spark, [(1, "idiot")]), lexicon)
        .first()
        .score
        < 0.5
    )
    assert toxicity.score_toxicity(create_documents_df(spark, []), lexicon).isEmpty()
