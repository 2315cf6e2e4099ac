"""Analytics queries over the rates table in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from ratehouse.analytics import behaviour, conversion, distributions, routes, series
from ratehouse.models.pairs import (
    build_pair_histories,
    build_weekday_histories,
    with_changes,
)
from ratehouse.sources.inputs import read_rates


def daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's change from its previous rate."""
    return with_changes(build_pair_histories(read_rates(spark, data_dir)))


def calendar_week_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's rolling average over seven calendar days (the mart uses seven rows)."""
    return series.with_week_average(build_pair_histories(read_rates(spark, data_dir)))


def calendar_filled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each pair's rates to cover every calendar day."""
    return series.forward_fill_calendar(
        build_pair_histories(read_rates(spark, data_dir))
    )


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's OHLC candles by week, month, quarter and year."""
    return series.compute_candles(build_pair_histories(read_rates(spark, data_dir)))


def smoothed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's exponentially weighted moving average."""
    return series.with_ewma(build_pair_histories(read_rates(spark, data_dir)))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's volatility over a rolling window of 20 weekday changes."""
    return series.compute_rolling_volatility(
        build_weekday_histories(read_rates(spark, data_dir))
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's maximum drawdown and recovery date."""
    return series.compute_max_drawdowns(
        build_pair_histories(read_rates(spark, data_dir))
    )


def yearly_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-linear trend per pair and year, returning the growth factor and R-squared."""
    return series.fit_yearly_trends(build_pair_histories(read_rates(spark, data_dir)))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five currencies that moved most against each base in each month."""
    return behaviour.get_top_monthly_movers(
        build_pair_histories(read_rates(spark, data_dir))
    )


def behaviour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and size of each pair's weekday changes, ranked within its base."""
    return behaviour.compute_movement_stats(
        build_weekday_histories(read_rates(spark, data_dir))
    )


def peg_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods where a pair's rate is constant for at least 20 weekday observations."""
    return behaviour.detect_pegs(build_weekday_histories(read_rates(spark, data_dir)))


def benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's beta and correlation, using the reporting currency as the benchmark."""
    return behaviour.compute_betas(read_rates(spark, data_dir))


def base_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each base currency's strength index against all of its targets."""
    return behaviour.compute_strength_index(read_rates(spark, data_dir))


def change_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of weekday changes for each target currency."""
    return distributions.compute_change_histogram(
        build_weekday_histories(read_rates(spark, data_dir))
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each target currency's rates."""
    return distributions.compute_rate_percentiles(read_rates(spark, data_dir))


def robust_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's mean, minimum and maximum rate, excluding outliers."""
    return distributions.compute_trimmed_stats(
        build_pair_histories(read_rates(spark, data_dir))
    )


def rebased_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase quotes from all base currencies to the reporting currency."""
    return conversion.rebase(read_rates(spark, data_dir))


def conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each reachable currency against the reporting currency using the shortest route."""
    return routes.shortest_routes(read_rates(spark, data_dir))


def currency_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each month's currency graph."""
    return routes.monthly_networks(read_rates(spark, data_dir))
