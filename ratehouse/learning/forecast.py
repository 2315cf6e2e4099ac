"""Prediction intervals for each currency pair's next rate change.

Each interval is centred on the pair's drift and scaled by its recent volatility. The lower and
upper multipliers are quantiles of the standardised training residuals, pooled across all pairs.
"""

import datetime
import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    percentile_approx,
    try_divide,
)

from ratehouse.functions.numbers import clip
from ratehouse.models.pairs import (
    MAX_MODELLED_CHANGE,
    pair_date_window,
    compute_clipped_changes,
)
from ratehouse.schemas import RATE_KEY
from ratehouse.sources.scratch import materialize
from ratehouse.sources.tables import Table
from ratehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

COVERAGE = 0.9

FORECAST_SCORES = Table(
    "forecast_scores",
    {"changes": "bigint", "coverage": "double", "mean_loss": "double"},
)

_RECENT_MOVES = 20
_LONG_RUN_MOVES = 120
_RECENT_WEIGHT = 0.6

# Fallback when nothing can be fitted: a normal 90% interval, in mean absolute deviations.
_NORMAL_BAND_MULTIPLIER = 2.06


def forecast_bands(histories: DataFrame, test_from: datetime.date) -> DataFrame:
    """Return changes from ``test_from`` on, with prediction intervals based on earlier dates."""
    features = materialize(_with_trailing_features(compute_clipped_changes(histories)))
    is_test = col("date") >= test_from
    residual = try_divide(col("change") - col("drift"), "size")
    percentiles = [(1 - COVERAGE) / 2, (1 + COVERAGE) / 2]
    multipliers = (
        features.filter(~is_test)
        .agg(percentile_approx(residual, percentiles, 1000))
        .first()[0]
    )
    low, high = (
        clip(col("drift") + col("size") * multiplier, MAX_MODELLED_CHANGE)
        for multiplier in multipliers
        or [-_NORMAL_BAND_MULTIPLIER, _NORMAL_BAND_MULTIPLIER]
    )
    return features.filter(is_test).select(
        *RATE_KEY, "change", low.alias("low_change"), high.alias("high_change")
    )


def score_bands(bands: DataFrame) -> DataFrame:
    """Compute the empirical coverage and the mean interval score (lower is better)."""
    change = col("change")
    low = col("low_change")
    high = col("high_change")
    exceedance = greatest(low - change, change - high, lit(0.0))
    return bands.agg(
        count("*").alias("changes"),
        avg(change.between(low, high).cast("double")).alias("coverage"),
        avg(high - low + exceedance * (2 / (1 - COVERAGE))).alias("mean_loss"),
    )


def report_scores(warehouse: Warehouse, bands: DataFrame) -> None:
    """Write the forecast scores to `FORECAST_SCORES` and log them."""
    warehouse.replace(FORECAST_SCORES, score_bands(bands), gather=False)
    log.info(
        "Forecast on the test dates: %s",
        warehouse.read(FORECAST_SCORES).first().asDict(),
    )


def _with_trailing_features(changes: DataFrame) -> DataFrame:
    """Add trailing ``drift`` and volatility (``size``), dropping rows with too little history."""
    preceding_window = pair_date_window().rowsBetween(Window.unboundedPreceding, -1)
    running_totals = changes.withColumns(
        {
            "seen": count("*").over(preceding_window),
            "net": F.sum("change").over(preceding_window),
            "gross": F.sum(F.abs("change")).over(preceding_window),
        }
    )

    def rolling_mean(total_col: str, periods: int) -> Column:
        rolling_sum = col(total_col) - coalesce(
            lag(total_col, periods).over(pair_date_window()), lit(0.0)
        )
        return rolling_sum / greatest(least("seen", lit(periods)), lit(1))

    recent = rolling_mean("gross", _RECENT_MOVES)
    long_run = rolling_mean("gross", _LONG_RUN_MOVES)
    trend = rolling_mean("net", _LONG_RUN_MOVES)
    # Weight the trend by directional consistency: near 1 for a crawling peg, near 0 for noise.
    drift = coalesce(trend * try_divide(F.abs(trend), long_run), lit(0.0))
    volatility = recent * _RECENT_WEIGHT + long_run * (1 - _RECENT_WEIGHT)
    features = running_totals.select(
        *RATE_KEY, "change", "seen", drift.alias("drift"), volatility.alias("size")
    )
    return features.filter(col("seen") >= _RECENT_MOVES).drop("seen")
