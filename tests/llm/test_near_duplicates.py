"""Tests for near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import itertools
import random

import numpy as np
import pytest

from ratehouse.llm import near_duplicates, plain_sql, queries
from ratehouse.llm.frames import text_bytes
from ratehouse.llm.minhash import SignatureScheme, compute_minhash_sketch
from ratehouse.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ratehouse.session import GROUP_ROWS_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    find_connected_components,
    generate_text,
)
from tests.support import assert_same_table, run_sql, collect_sorted_tuples


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def brute_force_near_duplicates(texts, shingle_size, threshold_percent):
    shingles = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    component_ids = find_connected_components(range(len(shingles)), edges)
    return [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]


def test_matches_sql_on_sample_documents(spark, sample_dir):
    groups = queries.near_duplicate_documents(spark, sample_dir).toArrow()
    assert_same_table(groups, run_sql(sample_dir, plain_sql.SHINGLE_COMPONENTS))


@pytest.mark.parametrize(
    "width, percent, size, waste",
    [(3, 85, 8, 0), (3, 85, 16, 10**6), (5, 80, 1_024, 8)],
)
def test_matches_brute_force_on_dense_clusters_and_chains(
    spark, setting, monkeypatch, width, percent, size, waste
):
    setting(GROUP_ROWS_SETTING, 8 * size)
    monkeypatch.setattr(near_duplicates, "_TOLERATED_WASTE", waste)
    rng = random.Random(2)
    original = generate_text(1, 120)
    edit_chain = [generate_text(2, 120)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *(apply_random_edits(original, rng.randint(1, 4), rng) for _ in range(150)),
        *(f"{generate_text(3, 80)} {generate_text(n, n % 20)}" for n in range(60)),
        *[generate_text(4, 50)] * 100,
        *(apply_random_edits(generate_text(5, 40_000), 200 * n, rng) for n in range(2)),
    ]
    rng.shuffle(texts)
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    groups_df = find_near_duplicate_groups(
        docs_df, width, percent / 100, block_size=size
    )
    assert collect_sorted_tuples(groups_df) == brute_force_near_duplicates(
        texts, width, percent
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [[f"{prefix}{n}" for n in range(102)] for prefix in "ab"]
    texts = [
        " ".join(part) for part in [words[0], words[0][:87], words[1], words[1][:86]]
    ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, list(enumerate(texts))), 3, 0.85
    )
    assert collect_sorted_tuples(groups_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_signatures_within_max_distance_share_a_join_key(spark, errors):
    scheme = SignatureScheme(chunks=2, width=4, errors=errors)
    signatures = itertools.product([0, 1], repeat=8)
    rows = [(n, list(bits), sum(bits)) for n, bits in enumerate(signatures)]
    keys_df = scheme.keyed(
        spark.createDataFrame(rows, "n int, signature array<smallint>, ones int")
    )
    matched_df = keys_df.join(keys_df.filter("ones = 0").select("key"), "key")
    assert {n for n, _, distance in rows if distance <= scheme.max_distance} <= {
        r.n for r in matched_df.collect()
    }


def test_signature_symbols_match_independently_with_jaccard_probability(spark):
    scheme = SignatureScheme.for_similarity(0.8)
    texts = [
        " ".join(f"{n}-{w}" for w in range(size))
        for n in range(600)
        for size in [100, 80]
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    sketches = collect_sorted_tuples(
        docs_df.select(
            "doc_id", compute_minhash_sketch(text_bytes(), 1, scheme)["signature"]
        )
    )
    signatures = np.array([signature for _, signature in sketches])
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * scheme.symbols, rel=0.05)
    assert distances.var() == pytest.approx(0.16 * scheme.symbols, rel=0.2)
    assert distances.max() <= scheme.max_distance and scheme.miss_rate(0.8) <= 1e-6


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 60)
    rows = [
        (1, text),
        (1, text),
        (2, text.upper()),
        (None, text),
        (3, None),
        (4, None),
        (5, ""),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (None,),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
