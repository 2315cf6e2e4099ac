"""Tests for top-k search against brute-force scoring of all rows."""

import math

import numpy as np
import pytest

from ratehouse.llm import plain_sql, queries
from ratehouse.llm.impact_search import Shard, build_index, search
from tests.llm.corpus import vectors
from tests.support import assert_same_table, run_sql, collect_sorted_tuples


def brute_force_top_k(rows, query_ids, k):
    quantized = [(n, [math.floor(1024 * x) for x in vector]) for n, vector, _ in rows]
    for query_id, query in (row for row in quantized if row[0] in query_ids):
        scores = [
            (sum(map(int.__mul__, query, v)), n) for n, v in quantized if n != query_id
        ]
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), n) for score, n in scores
        )
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        )


def select_queries(df, query_ids):
    return df.filter(df.vec_id.isin(query_ids)).withColumnRenamed("vec_id", "query_id")


def test_matches_sql_on_sample_vectors(spark, sample_dir):
    actual = queries.top_inner_products(spark, sample_dir).toArrow()
    assert_same_table(actual, run_sql(sample_dir, plain_sql.TOP_INNER_PRODUCTS))


@pytest.mark.parametrize("k", [1, 10])
def test_handles_ties_duplicates_and_edge_cases_across_shards(spark, k):
    points = np.random.default_rng(1).normal(size=(3_000, 12)).round(1)
    points[::3], points[1], points[2] = points[0], 0, -np.abs(points[2])
    rows = [(n, point, 0) for n, point in enumerate(points.tolist())]
    rows += [
        (3_000, [], 0),
        (3_001, [5.0], 0),
        (3_002, [1e30] * 3, 0),
        (3_003, [-3e9] * 20, 0),
    ]
    rows += 2 * [(3_004, rows[5][1], 0)]
    invalid_rows = [
        (4_000, None, 0),
        (4_001, [None], 0),
        (4_002, [math.nan], 0),
        (None, [9.0], 0),
    ]
    vectors_df = vectors(spark, rows + invalid_rows)
    query_ids = [*range(20), *range(3_000, 3_004), 4_000, 4_002]
    results_df = search(
        build_index(vectors_df, shard_size=1_100),
        select_queries(vectors_df, query_ids),
        k,
        block_size=10,
    )
    assert collect_sorted_tuples(results_df) == list(
        brute_force_top_k(rows, query_ids, k)
    )


def test_query_terminates_early_without_missing_top_k():
    points = np.floor(np.random.default_rng(2).standard_t(2, size=(8_000, 32)) * 20)
    shard = Shard.of(np.arange(8_000), points)
    query = points[0]
    candidates, postings_read = shard.possible_members(query, 5, np.arange(8_000))
    assert set(np.argsort(points @ query)[-5:]) <= set(candidates)
    assert len(candidates) <= 160 and postings_read < 0.25 * len(shard.postings)


@pytest.mark.parametrize("bits, size", [(7, 1), (15, 2), (31, 4), (100, 8)])
def test_shard_serialization_uses_narrowest_lossless_dtype(bits, size):
    points = np.zeros((100, 1_000))
    for excess in [1, 0]:
        points[:2, 0] = np.array([1.0, -1.0]) * (2.0**bits - 1 + excess)
        serialized = Shard.of(np.arange(100), points).to_bytes()
        np.testing.assert_array_equal(
            Shard.from_bytes(serialized).vectors, points, strict=True
        )
    assert len(serialized) // points.size == size


def test_handles_fewer_than_k_rows(spark):
    vectors_df = vectors(spark, [(1, [1.0], 0), (2, [-1.0], None)])
    assert collect_sorted_tuples(
        search(build_index(vectors_df), select_queries(vectors_df, [1]))
    ) == [(1, 1, 2, -(1024**2))]
    assert (
        search(
            build_index(vectors_df), select_queries(vectors_df, [1]), skip_own=False
        ).count()
        == 2
    )
    assert search(build_index(vectors_df), select_queries(vectors_df, [])).isEmpty()
    assert search(
        build_index(vectors(spark, [])), select_queries(vectors_df, [1])
    ).isEmpty()
