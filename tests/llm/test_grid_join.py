"""Tests for the embedding similarity join against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from ratehouse.llm import grid_join, plain_sql, queries
from ratehouse.session import GROUP_ROWS_SETTING
from tests.llm.corpus import find_connected_components, vectors
from tests.support import assert_same_table, run_sql, collect_sorted_tuples


def clustered(count, dimensions, noise):
    """Generate clustered vectors and random labels. A third of the vectors are identical."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(25, dimensions))[rng.integers(25, size=count)]
    points += noise * rng.normal(size=points.shape)
    points[::3] = points[0]
    return points, rng.integers(2, size=count)


def test_matches_sql_with_invalid_vectors(spark, tmp_path):
    points, labels = clustered(300, 16, 0.3)
    rows = [
        (n, point.tolist(), int(label))
        for n, (point, label) in enumerate(zip(points, labels))
    ]
    first_vector = rows[0][1]
    invalid_vectors = [
        None,
        [0.0] * 16,
        *([value, *first_vector[1:]] for value in [None, math.nan, math.inf]),
    ]
    rows += [(300 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(400, first_vector, None), (401, first_vector, None)]
    pq.write_table(vectors(spark, rows).toArrow(), tmp_path / "embeddings.parquet")
    actual = queries.near_duplicate_embeddings(spark, str(tmp_path)).toArrow()
    assert_same_table(actual, run_sql(tmp_path, plain_sql.COSINE_COMPONENTS))


@pytest.mark.parametrize("width, cosine, block_size", [(3, 0.999, 7), (24, 0.93, 600)])
def test_finds_each_similar_pair_exactly_once(
    spark, setting, width, cosine, block_size
):
    setting(GROUP_ROWS_SETTING, 250)
    points, labels = clustered(2_000, width, 0.28)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= cosine) & (labels == labels[:, None])
    np.fill_diagonal(adjacency, False)
    component_ids = find_connected_components(
        range(2_000), np.argwhere(np.triu(adjacency)).tolist()
    )
    rows = list(zip(range(2_000), points.tolist(), labels.tolist()))
    groups_df = grid_join.group_similar_embeddings(
        vectors(spark, rows), cosine, block_size=block_size
    )
    assert collect_sorted_tuples(groups_df) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]


def test_prunes_distant_intervals(spark):
    points = np.linspace(0, 1, 8_192)[:, None]
    full_range = slice(0, 8_192)
    assert (
        len(
            list(
                grid_join.find_candidate_interval_pairs(
                    points, 0.01, full_range, full_range
                )
            )
        )
        == 32 + 31
    )
    rows = [(n, n // 20, [n * 1.0]) for n in range(40)]
    blocks_df = spark.createDataFrame(
        rows, "block bigint, group int, point array<double>"
    )
    expected_pairs = [
        (a, b) for a in range(40) for b in [a, a + 1] if a // 20 == b // 20
    ]
    assert (
        collect_sorted_tuples(
            grid_join.find_candidate_block_pairs(blocks_df, 1.5, axes=1)
        )
        == expected_pairs
    )


def test_handles_edge_case_dimensions_magnitudes_and_ids(spark):
    rows = [
        (1, [1e300, 1e300], 0),
        (2, [1e-300, 1e-300], 0),
        (3, [1.0, 1.0, 0.0], 0),
        (4, [], 0),
    ]
    rows += [(None, [1.0, 1.0], 0), (5, [-1.0], 0), (5, [-1.0], 0)]
    assert collect_sorted_tuples(
        grid_join.group_similar_embeddings(vectors(spark, rows))
    ) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
        *2 * [(5, 1, 5, True)],
        (None, 0, None, True),
    ]


def test_counts_links_separately_for_vectors_sharing_an_id(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (1, [-1.0, 0.0], 0)]
    rows += [(2, [1.0, 0.1], 0), (3, [0.1, 1.0], 0), (4, [0.2, 1.0], 0)]
    groups_df = grid_join.group_similar_embeddings(vectors(spark, rows))
    assert collect_sorted_tuples(groups_df, "vec_id", "n_links") == [
        (1, 0),
        (1, 1),
        (1, 2),
        (2, 1),
        (3, 2),
        (4, 2),
    ]
    assert set(collect_sorted_tuples(groups_df, "component_id")) == {(1,)}


def test_handles_empty_input(spark):
    assert grid_join.group_similar_embeddings(vectors(spark, [])).isEmpty()
