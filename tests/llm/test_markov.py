"""Tests for the hidden Markov model, using brute-force path enumeration and held-out documents."""

import dataclasses
import itertools
import math

import numpy as np
import pytest

from ratehouse.llm import markov, plain_sql, queries
from ratehouse.llm.arrays import sizes_to_offsets
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_same_table, run_sql, collect_sorted_tuples

SEQUENCES = [[0], [1, 2, 0, 3, 3], [3, 1], [2, 2, 2, 1], [3, 1]]


@pytest.fixture
def chain():
    dirichlet = np.random.default_rng(1).dirichlet
    return markov.HmmParameters(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3).T
    )


def enumerate_state_paths(hmm, symbols):
    for path in itertools.product(range(3), repeat=len(symbols)):
        transition_prob = math.prod(
            hmm.transition[step] for step in zip(path, path[1:])
        )
        yield path, hmm.start[path[0]] * transition_prob * hmm.emission[
            symbols, path
        ].prod()


def test_forward_algorithm_matches_sum_over_all_paths(chain):
    actual = chain.log10_likelihoods(
        np.concatenate(SEQUENCES), sizes_to_offsets([*map(len, SEQUENCES)])
    )
    expected = [
        sum(prob for _, prob in enumerate_state_paths(chain, symbols))
        for symbols in SEQUENCES
    ]
    np.testing.assert_allclose(actual, np.log10(expected))


def test_expected_counts_are_summed_over_paths_and_partitions(spark, chain):
    expected = np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        likelihood = sum(prob for _, prob in enumerate_state_paths(chain, symbols))
        for path, prob in enumerate_state_paths(chain, symbols):
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(expected, (rows, path + path), prob / likelihood)
    rows = [(np.array(symbols, np.uint16).tobytes(),) for symbols in SEQUENCES]
    sequences_df = spark.createDataFrame(rows, "symbols binary").repartition(2)
    np.testing.assert_allclose(
        markov.compute_expected_counts(sequences_df, chain, 8), expected, rtol=1e-5
    )
    emission_counts = markov.compute_expected_counts(sequences_df, chain, 2)[4:].sum(
        axis=1
    )
    np.testing.assert_allclose(
        emission_counts, np.bincount(np.concatenate(SEQUENCES)), rtol=1e-5
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = queries.markov_scores(spark, sample_dir).toArrow()
    assert_same_table(
        scores.drop("score"), run_sql(sample_dir, plain_sql.UNIGRAM_SCORES)
    )
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert (held_out["score"] > held_out["base_score"]).mean() > 0.8


def test_learns_word_order(spark):
    train_df = create_documents_df(
        spark, [(n, "red green blue " * (5 + n % 30)) for n in range(900)]
    )
    model = markov.train_markov_model(train_df, states=8, iterations=15)
    test_df = create_documents_df(
        spark, [(0, "red green blue " * 5), (1, "blue green red " * 5)]
    )
    (_, in_order_score), (_, reversed_score) = collect_sorted_tuples(
        markov.score_documents(test_df, model), "doc_id", "score"
    )
    assert in_order_score > reversed_score + 3


def test_edge_case_scores_are_independent_of_broadcast_vocabulary_size(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        *2 * [(50, generate_text(1, 30_000, 900))],
    ]
    docs_df = create_documents_df(spark, rows)
    model = markov.train_markov_model(docs_df, states=2, iterations=1, own_symbols=4)
    vocab = model.vocabulary
    truncated_vocab = dataclasses.replace(
        vocab, words=vocab.words[:4], counts=vocab.counts[:4]
    )
    scores_df = markov.score_documents(docs_df, model)
    joined_scores_df = markov.score_documents(
        docs_df, dataclasses.replace(model, vocabulary=truncated_vocab)
    )
    assert_same_table(joined_scores_df.toArrow(), scores_df.toArrow())
    lengths = sorted(len((text or "").encode().split()) + 1 for _, text in rows)
    assert collect_sorted_tuples(scores_df, "n_tokens", "n_known") == list(
        zip(lengths, lengths)
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_tuples(scores_df, "score")
    )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = markov.train_markov_model(create_documents_df(spark, []), iterations=1)
    assert markov.score_documents(create_documents_df(spark, []), model).isEmpty()
    scores = markov.score_documents(
        create_documents_df(spark, [(1, "a b")]), model
    ).first()
    assert scores[:4] == (1, 3, 0, 0.0) and scores.score < 0
