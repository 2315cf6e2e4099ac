"""Tests for repeated substring removal against a brute-force sliding-window reference."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratehouse.llm import queries, suffix_runs
from ratehouse.llm.arrays import sizes_to_offsets
from ratehouse.llm.repeats import drop_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_sample_texts,
)
from tests.support import get_executed_plan, collect_sorted_tuples


def brute_force_remove_repeats(texts, window):
    """Yield the repeated spans and the remaining bytes of each text."""
    seen = set()
    for data in ((text or "").encode() for text in texts):
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                repeat_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        yield spans, bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )


def assert_matches_brute_force(spark, texts, window, **options):
    result_df = remove_repeats(
        create_documents_df(spark, list(enumerate(texts, -3))), window, **options
    )
    actual = [
        row[1:]
        for row in collect_sorted_tuples(result_df, "doc_id", "spans", "kept_bytes")
    ]
    assert actual == list(brute_force_remove_repeats(texts, window))


def front_coded(runs):
    strings = [string for run in runs for string in sorted(run)]
    entries = np.zeros(len(strings), suffix_runs.ENTRY_DTYPE)
    entries["length"] = [len(string) for string in strings]
    right = np.array([list(string.ljust(64, b"\0")) for string in strings], np.uint8)
    suffixes = suffix_runs.Suffixes(entries, right, right[:, :0])
    return strings, suffixes.front_coded(sizes_to_offsets([len(run) for run in runs]))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=6).map(str.encode), min_size=1), min_size=1
    )
)
def test_loser_tree_merge_returns_sorted_order_and_common_prefix_lengths(runs):
    strings, encoded_runs = front_coded(runs)
    order, prefix_lengths = encoded_runs.merge()
    merged = [strings[index] for index in order]
    assert merged == sorted(strings)
    assert list(prefix_lengths) == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]
    assert [
        bytes(row[: len(s)]) for row, s in zip(encoded_runs.decoded().right, strings)
    ] == strings


def test_merge_does_not_recompare_known_prefix_bytes(monkeypatch):
    rng = random.Random(1)
    match_lengths = []
    common_prefix = suffix_runs._common_prefix
    runs = [
        [b"p" * 50 + bytes(rng.choices(b"ab", k=9)) for _ in range(40)]
        for _ in range(7)
    ]
    _, encoded_runs = front_coded(runs)

    def common_prefix_spy(left, right):
        match_lengths.append(common_prefix(left, right))
        return match_lengths[-1]

    monkeypatch.setattr(suffix_runs, "_common_prefix", common_prefix_spy)
    _, prefix_lengths = encoded_runs.merge()
    assert (
        sum(match_lengths)
        == prefix_lengths.sum() - encoded_runs.entries["shared"].sum()
    )


def test_repeated_passages_matches_brute_force_on_sample_documents(spark, sample_dir):
    ids, texts = zip(*sorted(load_sample_texts(sample_dir).items()))
    expected = []
    for doc_id, text, (spans, kept_bytes) in zip(
        ids, texts, brute_force_remove_repeats(texts, 100)
    ):
        size = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((doc_id, size, size - len(kept_bytes), len(spans), digest))
    result_df = queries.repeated_passages(spark, sample_dir)
    assert collect_sorted_tuples(result_df) == expected
    assert get_executed_plan(result_df).count("ReusedExchange") == 2


@pytest.mark.parametrize(
    "window, crowd", [(8, 3), (21, 2), (21, 10**6), (100, 4), (100, 10**6)]
)
def test_removes_overlapping_periodic_and_high_frequency_repeats(spark, window, crowd):
    rng = random.Random(window)
    line = generate_text(1, 30)
    source = "".join(rng.choices("ab\0é", k=600))
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 500,
        "ab" * 300,
        "\0" * 150,
        "q" * window,
        "q" * (window - 1),
    ]
    for n in range(120):
        starts = rng.choices(range(600), k=3)
        texts.append(
            "".join(
                source[start : start + rng.randrange(2 * window)] for start in starts
            )
        )
        texts.append(
            generate_text(n, n % 9) + line[n % 5 : 60 + n] + generate_text(-n, n % 7)
        )
    assert_matches_brute_force(spark, texts, window, part_bytes=2_000, crowd=crowd)


def test_removes_repeats_from_very_long_texts(spark):
    long_text = generate_text(1, 40_000)
    assert_matches_brute_force(
        spark, [long_text, "z" * 150_000, long_text[70_000:] + long_text[:1_000]], 100
    )


def test_drop_repeats_returns_valid_utf8_and_preserves_other_columns(spark):
    passage = generate_text(1, 40)
    rows = [
        (None, f"x{passage}"),
        (1, f"{passage}é"),
        (1, f"{passage}é"),
        (2, f"{passage}è!"),
    ]
    corpus = create_documents_df(spark, [*rows, (3, None), (4, "")]).withColumnRenamed(
        "node", "spans"
    )
    deduplicated_df = drop_repeats(corpus)
    assert deduplicated_df.columns == corpus.columns and set(
        collect_sorted_tuples(deduplicated_df, "spans")
    ) == {("node",)}
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        rows[1],
        (2, "!"),
        (3, None),
        (4, ""),
        (None, "x"),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()
