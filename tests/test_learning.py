"""Tests for the ML models against NumPy references, held-out dates and injected events."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import GroupedData

from ratehouse.learning import factors, forecast, neighbours, queries, regimes
from ratehouse.learning.kinds import FEATURES
from ratehouse.learning.profiles import build_change_profiles
from ratehouse.models.pairs import build_weekday_histories
from ratehouse.models.plain_sql import WEEKDAY_HISTORY_CTES
from ratehouse.schemas import PAIR_KEY, RATES
from ratehouse.sources.inputs import read_rates
from tests.support import create_df, run_sql, collect_sorted_tuples, write_inputs

WEEKDAYS = list(pd.bdate_range("2023-01-02", periods=400).date)
TEST_FROM = datetime.date(2024, 7, 1)


def make_quotes(base, target, rates):
    return [(date, base, target, float(rate)) for date, rate in zip(WEEKDAYS, rates)]


def generate_random_walk(seed, volatility=0.004, length=len(WEEKDAYS)):
    return np.exp(np.random.default_rng(seed).normal(0, volatility, length).cumsum())


def compute_clipped_changes(data_dir):
    """Return clipped rate changes, pivoted to one row per pair and one column per date."""
    changes = run_sql(data_dir, f"WITH {WEEKDAY_HISTORY_CTES} FROM changes").to_pandas()
    return changes.pivot(index=PAIR_KEY, columns="date", values="clipped").sort_index()


def compute_normalized_profiles(data_dir):
    changes = compute_clipped_changes(data_dir).dropna(axis=1, how="all").fillna(0)
    nonzero_profiles = changes[(changes != 0).any(axis=1)]
    return nonzero_profiles.div(np.linalg.norm(nonzero_profiles, axis=1), axis=0)


def load_change_profiles(spark, data_dir):
    return build_change_profiles(build_weekday_histories(read_rates(spark, data_dir)))


def to_pandas_by_pair(df):
    return df.toPandas().set_index(PAIR_KEY).sort_index()


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def trial(warehouse, monkeypatch):
    """Patch the queries to write to the test warehouse, and return it."""
    monkeypatch.setattr(queries, "trial_warehouse", lambda _: warehouse)
    return warehouse


def compute_top_k_precision(neighbours_df, data_dir, tolerance):
    profiles = compute_normalized_profiles(data_dir)
    cosine_matrix = profiles.values @ profiles.values.T
    np.fill_diagonal(cosine_matrix, -np.inf)
    kth_similarity = np.sort(cosine_matrix, axis=1)[:, -5]
    rows = collect_sorted_tuples(neighbours_df)
    query_indices = [profiles.index.get_loc(row[:2]) for row in rows]
    neighbour_indices = [profiles.index.get_loc(row[3:5]) for row in rows]
    similarity = np.array([row[5] for row in rows])
    assert [row[2] for row in rows] == [1, 2, 3, 4, 5] * len(profiles)
    assert len(set(zip(query_indices, neighbour_indices))) == len(rows)
    assert (np.diff(similarity.reshape(-1, 5)) <= 0).all()
    np.testing.assert_allclose(
        similarity, cosine_matrix[query_indices, neighbour_indices], atol=1e-12
    )
    return np.mean(similarity >= kth_similarity[query_indices] - tolerance)


def test_approximate_neighbour_search_meets_precision_target(spark, data_dir):
    assert (
        compute_top_k_precision(queries.similar_pairs(spark, data_dir), data_dir, 0.05)
        >= 0.9
    )


def test_failed_audit_retains_matches_and_probes_new_cells(
    spark, larger_sample_dir, monkeypatch
):
    probes_by_round = []
    original_search = neighbours._NeighbourSearch._meet_in_cells

    def record_probes(search, probes_df, *args):
        probes_by_round.append(collect_sorted_tuples(probes_df, "id", "other"))
        return original_search(search, probes_df, *args)

    monkeypatch.setattr(neighbours, "GOOD_SHARE", 2)
    monkeypatch.setattr(neighbours._NeighbourSearch, "_meet_in_cells", record_probes)
    neighbours_df = neighbours.find_nearest_neighbours(
        load_change_profiles(spark, larger_sample_dir), tile_rows=64
    )
    assert len(probes_by_round) > 1 and len(set().union(*probes_by_round)) == sum(
        map(len, probes_by_round)
    )
    assert compute_top_k_precision(neighbours_df, larger_sample_dir, 1e-9) == 1


def test_neighbour_search_handles_many_identical_profiles(spark, small_tasks, tmp_path):
    rows = []
    for n in range(600):
        distinct_rates = generate_random_walk(n % 20, length=30) * generate_random_walk(
            n + 20, 0.002, 30
        )
        rows += make_quotes(
            "AAA",
            str(n),
            generate_random_walk(0, length=30) if n % 3 == 0 else distinct_rates,
        )
    data_dir = write_inputs(tmp_path, exchange_rates=rows)
    neighbours_df = neighbours.find_nearest_neighbours(
        load_change_profiles(spark, data_dir), tile_rows=16
    )
    assert compute_top_k_precision(neighbours_df, data_dir, 0.05) >= 0.9


def test_neighbour_search_shuffles_only_sketches_to_cells(spark, tmp_path, monkeypatch):
    rows = []
    has_weights = []
    original_apply = GroupedData.applyInArrow
    for n in range(150):
        rows += make_quotes(
            f"B{n % 10}",
            str(n),
            generate_random_walk(n % 10, length=30)
            * generate_random_walk(n + 10, 0.002, 30),
        )
    data_dir = write_inputs(tmp_path, exchange_rates=rows)

    def record_apply_call(grouped, *args):
        has_weights.append("weights" in grouped._df.columns)
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_apply_call)
    # The broadcast limit is so low that the cell leaders also need a cell-based search.
    neighbours_df = neighbours.find_nearest_neighbours(
        load_change_profiles(spark, data_dir), tile_rows=2
    )
    assert len(has_weights) > 2 and has_weights == [False] * (len(has_weights) - 1) + [
        True
    ]
    assert compute_top_k_precision(neighbours_df, data_dir, 1e-9) == 1


def test_factors_explain_nearly_as_much_variance_as_rank_three_svd(
    spark, data_dir, trial
):
    loadings = to_pandas_by_pair(queries.common_factors(spark, data_dir))
    series = trial.read(factors.FACTOR_SERIES).toPandas().set_index("date")
    profiles = compute_normalized_profiles(data_dir)
    expected = profiles[series.index].values @ series.values
    np.testing.assert_allclose(series.values.T @ series.values, np.eye(3), atol=1e-12)
    np.testing.assert_allclose(loadings[factors.LOADINGS], expected, atol=1e-12)
    np.testing.assert_allclose(
        loadings["explained"], (expected**2).sum(axis=1), atol=1e-12
    )
    assert (np.diff((expected**2).sum(axis=0)) <= 0).all()
    assert (
        loadings["explained"].sum()
        >= 0.999 * (np.linalg.svdvals(profiles)[:3] ** 2).sum()
    )


def validate_features(result, data_dir):
    changes = compute_clipped_changes(data_dir)
    changes = changes[changes.count(axis=1) >= 20]
    totals = [
        changes.abs().sum(axis=1),
        (changes == 0).sum(axis=1),
        (changes > 0).sum(axis=1),
    ]
    features = np.column_stack([total / changes.count(axis=1) for total in totals])
    assert list(result.index) == list(changes.index)
    np.testing.assert_allclose(result[FEATURES], features)
    return features


def test_clusters_converge_with_low_inertia(spark, data_dir):
    result = to_pandas_by_pair(queries.behaviour_clusters(spark, data_dir))
    features = validate_features(result, data_dir)
    labels = result["cluster_id"].values
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= 0.25 * (points**2).sum()


def test_scores_are_mahalanobis_distances(spark, data_dir):
    result = to_pandas_by_pair(queries.unusual_pair_scores(spark, data_dir))
    features = validate_features(result, data_dir)
    centred = features - features.mean(axis=0)
    squared_distances = (
        centred @ np.linalg.inv(np.cov(features.T, bias=True)) * centred
    ).sum(axis=1)
    np.testing.assert_allclose(result["score"], np.sqrt(squared_distances))


@pytest.mark.parametrize("pairs", [0, 1, 3])
def test_models_handle_too_few_pairs(spark, tmp_path, pairs):
    rows = [
        row
        for n in range(pairs)
        for row in make_quotes("AAA", str(n), generate_random_walk(n).round(2))
    ]
    data_dir = write_inputs(tmp_path, exchange_rates=rows)
    assert queries.similar_pairs(spark, data_dir).count() == pairs * (pairs - 1)
    explained = [
        row.explained for row in queries.common_factors(spark, data_dir).collect()
    ]
    assert explained == pytest.approx([1] * pairs)
    assert (
        len(
            set(
                collect_sorted_tuples(
                    queries.behaviour_clusters(spark, data_dir), "cluster_id"
                )
            )
        )
        == pairs
    )
    assert (
        collect_sorted_tuples(queries.unusual_pair_scores(spark, data_dir), "score")
        == [(None,)] * pairs
    )
    assert queries.next_move_forecast(spark, data_dir).count() == 10 * pairs
    assert queries.regime_changes(spark, data_dir).isEmpty()


def test_forecast_bands_meet_holdout_coverage_and_beat_constant_baseline(
    spark, larger_sample_dir, trial
):
    def compute_mean_interval_score(change, low, high):
        return np.mean(
            high - low + 20 * np.maximum(0, np.maximum(low - change, change - high))
        )

    changes = compute_clipped_changes(larger_sample_dir)
    is_test = changes.columns >= TEST_FROM
    has_forecast = changes.notna() & (changes.notna().cumsum(axis=1) > 20)
    baseline_half_width = np.nanquantile(changes.loc[:, ~is_test].abs(), 0.9)

    bands_df = queries.next_move_forecast(spark, larger_sample_dir)
    change, low, high = (
        bands_df.select("change", "low_change", "high_change").toPandas().values.T
    )
    coverage = np.mean((low <= change) & (change <= high))
    loss = compute_mean_interval_score(change, low, high)
    assert (
        len(change) == has_forecast.loc[:, is_test].values.sum() and (low <= high).all()
    )
    assert coverage >= 0.85
    assert loss <= 0.95 * compute_mean_interval_score(
        change, -baseline_half_width, baseline_half_width
    )
    (scores,) = collect_sorted_tuples(trial.read(forecast.FORECAST_SCORES))
    assert scores == pytest.approx((len(change), coverage, loss))


def test_forecast_bands_have_no_lookahead_bias(spark):
    def forecast_through_day_350(rates):
        histories = build_weekday_histories(
            create_df(spark, RATES, make_quotes("AAA", "BBB", rates))
        )
        bands_df = forecast.forecast_bands(histories, WEEKDAYS[300])
        return collect_sorted_tuples(
            bands_df.where(bands_df.date <= WEEKDAYS[350]),
            "date",
            "low_change",
            "high_change",
        )

    altered_rates = np.concatenate(
        [generate_random_walk(1)[:350], generate_random_walk(2, 0.03, 50)]
    )
    assert forecast_through_day_350(
        generate_random_walk(1)
    ) == forecast_through_day_350(altered_rates)


def test_detects_injected_regime_changes_and_ignores_spikes(spark):
    def make_level_shift(start_index, factor):
        return np.where(np.arange(len(WEEKDAYS)) < start_index, 1, factor)

    # Units of each currency per unit of AAA.
    rates_by_currency = {
        "AAA": np.ones(len(WEEKDAYS)),
        "CALM": generate_random_walk(1),
        "WILD": generate_random_walk(2, 0.02),
        "FELL": generate_random_walk(3) * make_level_shift(100, 1.5),
        "DIPPED": generate_random_walk(8)
        * make_level_shift(100, 1.4)
        * make_level_shift(130, 1 / 1.4),
        "ZEROS": generate_random_walk(4) * make_level_shift(150, 0.001),
        "FREED": np.concatenate(
            [np.ones(200), 1.01 * generate_random_walk(5, length=200)]
        ),
        "TIED": generate_random_walk(6, 0.01)[
            np.minimum(np.arange(len(WEEKDAYS)), 249)
        ],
        "SLIPPED": generate_random_walk(7)
        * make_level_shift(120, 10)
        * make_level_shift(121, 0.1)
        * make_level_shift(300, 2)
        * make_level_shift(304, 0.5),
    }
    pairs = [("AAA", code) for code in rates_by_currency] + [
        ("FELL", "CALM"),
        ("FELL", "SLIPPED"),
    ]
    rates_by_currency["EARLIER"] = (
        rates_by_currency["FELL"] * generate_random_walk(9) * make_level_shift(96, 1.3)
    )
    pairs.append(("FELL", "EARLIER"))
    rows = [
        row
        for base, target in pairs
        for row in make_quotes(
            base, target, rates_by_currency[target] / rates_by_currency[base]
        )
    ]
    rows += [(WEEKDAYS[50], "AAA", "CALM", math.nan), (WEEKDAYS[0], "ONE", "ROW", 1.0)]
    regime_changes_df = regimes.detect_regime_changes(
        build_weekday_histories(create_df(spark, RATES, rows))
    )
    assert collect_sorted_tuples(regime_changes_df) == [
        ("EARLIER", WEEKDAYS[96], "devaluation", pytest.approx(1.3, rel=0.02), 1),
        ("FELL", WEEKDAYS[100], "devaluation", pytest.approx(1.5, rel=0.02), 3),
        ("FREED", WEEKDAYS[200], "peg_broken", None, 1),
        ("TIED", WEEKDAYS[250], "peg_started", None, 1),
        ("ZEROS", WEEKDAYS[150], "redenomination", pytest.approx(0.001, rel=0.02), 1),
    ]


def test_regime_detection_accounts_for_gap_length(spark):
    rows = []
    for code, factor in {"DRIFTED": 1.25, "FELL": 3}.items():
        quotes = make_quotes(
            "AAA", code, generate_random_walk(1, 0.008) * np.repeat([1, factor], 200)
        )
        rows += quotes[:170] + quotes[200:]
    regime_changes_df = regimes.detect_regime_changes(
        build_weekday_histories(create_df(spark, RATES, rows))
    )
    assert collect_sorted_tuples(regime_changes_df, "currency", "date") == [
        ("FELL", WEEKDAYS[200])
    ]
