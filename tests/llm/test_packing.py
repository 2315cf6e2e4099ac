"""Tests for length bucketing and batch packing. Bucket limits are checked by exhaustive search."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import expr

from ratehouse.llm import queries
from ratehouse.llm.packing import (
    fill_batches,
    compute_optimal_bucket_limits,
    plan_batches,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_tuples


def create_lengths_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, n_tokens int")
    )


def assert_well_formed(plan, token_budget):
    assert (plan["n_tokens"] <= plan["padded_length"]).all()
    batches = plan.groupby("batch_id").agg(
        rows=("slot", "size"), last=("slot", "max"), width=("padded_length", "max")
    )
    assert list(batches.index) == list(range(len(batches)))
    assert not plan.duplicated(["batch_id", "slot"]).any()
    assert (batches["rows"] == batches["last"] + 1).all()
    assert (plan.groupby("batch_id")["padded_length"].nunique() == 1).all()
    assert (batches["rows"] * batches["width"] <= token_budget).all()
    assert batches[(batches["rows"] + 1) * batches["width"] <= token_budget][
        "width"
    ].is_unique


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("buckets", [1, 3, 5, 20])
def test_bucket_limits_minimize_padding(seed, buckets):
    rng = np.random.default_rng(seed)
    lengths = np.sort(rng.choice(np.arange(1, 200), 12, replace=False))
    counts = rng.integers(1, 1_000, 12)

    def count_padded_tokens(limits):
        return counts @ np.array(limits)[np.searchsorted(limits, lengths)]

    candidates = itertools.combinations(lengths[:-1], min(buckets, 12) - 1)
    limits = compute_optimal_bucket_limits(lengths, counts, buckets)
    assert len(limits) <= buckets
    assert count_padded_tokens(limits) == min(
        count_padded_tokens([*candidate, lengths[-1]]) for candidate in candidates
    )


def test_packs_sample_documents_with_little_padding(spark, sample_dir):
    plan = queries.length_bucket_batches(spark, sample_dir).toPandas()
    assert_well_formed(plan, 65_536)
    stored_counts = collect_sorted_tuples(
        queries.token_file_contents(spark, sample_dir), "doc_id", "n_tokens"
    )
    assert list(plan.groupby("doc_id")["n_tokens"].sum().items()) == stored_counts
    assert plan["n_tokens"].sum() > 0.88 * plan["padded_length"].sum()


def test_packs_each_token_exactly_once_with_skewed_lengths(spark):
    rows = [(n, 7 if n % 2 else n % 50 + 1) for n in range(300)]
    rows += [
        (300, 1_000),
        (301, 5),
        (301, 5),
        (None, 3),
        (302, 0),
        (303, None),
        (304, -1),
    ]
    lengths_df = create_lengths_df(spark, rows)
    plan_df = plan_batches(lengths_df, max_length=32, buckets=4, token_budget=100)
    assert_well_formed(plan_df.toPandas(), 100)
    assert collect_sorted_tuples(plan_df) == collect_sorted_tuples(
        plan_batches(lengths_df.repartition(5), 32, 4, 100)
    )

    actual = []
    tokens_df = lengths_df.withColumn("ids", expr("sequence(1, n_tokens)"))
    for batch in fill_batches(plan_df, tokens_df).collect():
        assert len({len(ids) for ids in batch.input_ids}) == 1
        for doc_id, length, ids in zip(batch.doc_ids, batch.lengths, batch.input_ids):
            assert not any(ids[length:])
            actual += [(doc_id, token) for token in ids[:length]]
    expected = [
        (doc_id, token + 1) for doc_id, size in rows for token in range(size or 0)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_handles_empty_input(spark):
    assert plan_batches(create_lengths_df(spark, [])).isEmpty()
