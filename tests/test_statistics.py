"""Test reports and estimates that have no SQL equivalent against exact computations."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import product

import pytest

from ratehouse.analytics import conversion, distributions
from ratehouse.models.pairs import build_pair_histories
from ratehouse.quality import coverage, plausibility
from ratehouse.schemas import RATES
from ratehouse.sources.inputs import read_rates
from tests.awkward import EDGE_CASE_RATES
from tests.support import day, create_df, collect_sorted_tuples


def sigma_clip(rates):
    retained, iterations = rates, 0
    while True:
        mean, threshold = statistics.mean(retained), 3.5 * statistics.pstdev(retained)
        inliers = [rate for rate in retained if abs(rate - mean) <= threshold]
        if inliers == retained:
            return (
                len(rates),
                len(retained),
                iterations,
                pytest.approx(mean),
                min(retained),
                max(retained),
            )
        retained, iterations = inliers, iterations + 1


def test_removes_outliers_until_convergence(spark):
    rng = random.Random(2)
    series = {
        "equal": [0.1] * 30,
        "huge": [1e300] * 30 + [1e305],
        "layered": [1.0] * 40 + [10.0**n for n in range(1, 40)],
        "noisy": [rng.lognormvariate(0, 1) for _ in range(400)],
        "single": [2.0],
    }
    rows = [
        (day(n), "AAA", target, rate)
        for target, rates in series.items()
        for n, rate in enumerate(rates + EDGE_CASE_RATES)
    ]
    stats_df = distributions.compute_trimmed_stats(
        build_pair_histories(create_df(spark, RATES, rows + rows))
    )
    assert collect_sorted_tuples(stats_df) == [
        ("AAA", target, *sigma_clip(rates)) for target, rates in series.items()
    ]
    assert sigma_clip(series["layered"])[2] == 39


def test_percentile_rank_error_is_within_half_a_percent(spark, larger_sample_dir):
    edge_case_df = create_df(
        spark, RATES, [(day(0), "AAA", "ODD", rate) for rate in EDGE_CASE_RATES]
    )
    rates_df = read_rates(spark, larger_sample_dir).union(edge_case_df).repartition(16)
    sorted_rates = defaultdict(list)
    for target, rate in (
        rates_df.orderBy("rate").select("target_currency", "rate").collect()
    ):
        if math.isfinite(rate):
            sorted_rates[target].append(rate)

    estimates = collect_sorted_tuples(distributions.compute_rate_percentiles(rates_df))
    assert [row[:2] for row in estimates] == list(
        product(sorted(sorted_rates), [1, 25, 50, 75, 99])
    )
    for target, percentile, count, rate in estimates:
        min_rank = bisect_left(sorted_rates[target], rate) + 1
        max_rank = bisect_right(sorted_rates[target], rate)
        tolerance = 0.005 * count + 1
        assert count == len(sorted_rates[target]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark, larger_sample_dir
):
    ambiguous_rows = [
        (day(-4000), *pair, math.nan)
        for pair in [("A", "BC"), ("AB", "C"), ("ABC", "")]
    ]
    rates_df = read_rates(spark, larger_sample_dir).union(
        create_df(spark, RATES, ambiguous_rows)
    )
    keys_by_period = defaultdict(list)
    for date, base, target, _ in rates_df.collect():
        for period in [str(date)[:7], str(date)[:4], "all"]:
            keys_by_period[period].append((target, base, date))

    estimates = collect_sorted_tuples(coverage.estimate_distinct_counts(rates_df))
    assert [row[0] for row in estimates] == sorted(keys_by_period)
    assert estimates[0][1:] == (3, 3, 3, 3)
    for period, row_count, *approx_counts in estimates:
        exact_counts = [
            len({key[:prefix_len] for key in keys_by_period[period]})
            for prefix_len in [1, 2, 3]
        ]
        assert row_count == len(keys_by_period[period])
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)
    estimates_with_duplicates = collect_sorted_tuples(
        coverage.estimate_distinct_counts(rates_df.union(rates_df).repartition(5))
    )
    assert [row[2:] for row in estimates_with_duplicates] == [
        row[2:] for row in estimates
    ]


def test_suggests_corrections_for_misspelled_codes(spark):
    codes = ["ＡＡＡ", " bbb (old)", "", "12", "AAA\n", "ﬁx"]
    rows = [(day(0), "AAA", code, 1.0) for code in codes] + [
        (day(3), "ＡＡＡ", "ＡＡＡ", 1.0)
    ]
    assert collect_sorted_tuples(
        plausibility.misspelled_codes(create_df(spark, RATES, rows))
    ) == [
        ("", 1, day(0), day(0), None, False),
        (" bbb (old)", 1, day(0), day(0), "BBB", False),
        ("12", 1, day(0), day(0), None, False),
        ("AAA\n", 1, day(0), day(0), "AAA", True),
        ("ﬁx", 1, day(0), day(0), "FIX", False),
        ("ＡＡＡ", 2, day(0), day(3), "AAA", True),
    ]


def test_classifies_spikes_and_ignores_level_shifts(spark):
    rates = [4.0] * 30 + [8.0] * 10
    rates[3], rates[10], rates[17] = 400.0, 0.25, 1.7
    rows = [(day(n), "AAA", "BBB", rate) for n, rate in enumerate(rates)]
    spikes_df = plausibility.detect_spikes(
        build_pair_histories(create_df(spark, RATES, rows))
    )
    assert collect_sorted_tuples(
        plausibility.with_repairs(spikes_df), "date", "cause", "repaired_rate"
    ) == [
        (day(3), "decimal_slip", 4.0),
        (day(10), "inverted", 4.0),
        (day(17), "unexplained", None),
    ]


def test_converts_amounts_using_as_of_rate(spark, small_tasks):
    quotes = [
        (1, "QZD", 2.0),
        (1, "QZD", 9.0),
        (2, "QZD", 0.0),
        (2, "BBB", 7.0),
        (5, "QZD", 3.0),
    ]
    rates_df = create_df(
        spark, RATES, [(day(n), "AAA", *quote) for n, *quote in quotes]
    )
    schema = {"date": "date", "currency": "string", "amount": "double"}
    expected = [
        (day(0), "AAA", 10.0, None, None),
        *[(day(1), "AAA", 10.0, day(1), 20.0)] * 9,
        (day(4), "AAA", -1.0, day(1), -2.0),
        (day(4), "BBB", 10.0, None, None),
        (day(900), "AAA", 10.0, day(5), 30.0),
        (None, "AAA", 10.0, None, None),
    ]
    amounts_df = create_df(spark, schema, [row[:3] for row in expected])
    assert (
        collect_sorted_tuples(conversion.convert_amounts(amounts_df, rates_df))
        == expected
    )
