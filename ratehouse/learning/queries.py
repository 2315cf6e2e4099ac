"""Queries that fit machine learning models to the weekday rates in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from ratehouse.functions.dates import parse_date
from ratehouse.learning import factors, forecast, kinds, neighbours, regimes
from ratehouse.learning.profiles import build_change_profiles
from ratehouse.models.pairs import build_weekday_histories
from ratehouse.sources.inputs import read_rates
from ratehouse.sources.trials import trial_warehouse


def similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's five nearest neighbours by similarity of rate changes."""
    return neighbours.find_nearest_neighbours(
        build_change_profiles(_read_weekday_histories(spark, data_dir))
    )


def common_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three common factor series to a trial warehouse and return each pair's loadings."""
    model = factors.fit_factors(
        build_change_profiles(_read_weekday_histories(spark, data_dir))
    )
    trial_warehouse(spark).replace(factors.FACTOR_SERIES, model.series)
    return model.loadings


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the pairs into five clusters by their movement features."""
    return kinds.with_clusters(
        kinds.build_movement_features(_read_weekday_histories(spark, data_dir))
    )


def unusual_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's anomaly score relative to all pairs."""
    return kinds.with_anomaly_score(
        kinds.build_movement_features(_read_weekday_histories(spark, data_dir))
    )


def next_move_forecast(
    spark: SparkSession, data_dir: str, test_from: str = "2024-07-01"
) -> DataFrame:
    """Return 90% prediction intervals from ``test_from`` on, and report their coverage and loss."""
    bands = forecast.forecast_bands(
        _read_weekday_histories(spark, data_dir), parse_date(test_from)
    )
    forecast.report_scores(trial_warehouse(spark), bands)
    return bands


def regime_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each currency's devaluations, revaluations, redenominations and peg changes."""
    return regimes.detect_regime_changes(_read_weekday_histories(spark, data_dir))


def _read_weekday_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_weekday_histories(read_rates(spark, data_dir))
