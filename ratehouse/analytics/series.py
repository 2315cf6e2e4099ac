"""Time series analytics for currency pairs.

Every function takes pair histories and operates within each pair, so no extra shuffle is needed.
"""

import math

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    date_sub,
    dayofyear,
    exp,
    explode,
    inline,
    isnull,
    lead,
    lit,
    log,
    max_by,
    min_by,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    unix_date,
    var_pop,
    when,
    year,
)

from ratehouse.models.pairs import (
    pair_date_window,
    compute_changes,
    collect_in_date_order,
)
from ratehouse.schemas import PAIR_KEY, RATE_KEY, RATES

TRADING_DAYS_PER_YEAR = 252
CANDLE_GRAINS = ["week", "month", "quarter", "year"]


def with_week_average(histories: DataFrame) -> DataFrame:
    """Add the rolling mean and count of each pair's rates over the last seven calendar days."""
    week_window = (
        Window.partitionBy(*PAIR_KEY).orderBy(unix_date("date")).rangeBetween(-6, 0)
    )
    return histories.withColumns(
        {
            "week_avg": avg("rate").over(week_window),
            "days_present": count("*").over(week_window).cast("int"),
        }
    )


def forward_fill_calendar(histories: DataFrame) -> DataFrame:
    """Return one row per day in each pair's date range, forward-filling missing rates."""
    last_day = coalesce(date_sub(lead("date").over(pair_date_window()), 1), "date")
    intervals = histories.withColumn("last_day", last_day).withColumnRenamed(
        "date", "source_date"
    )
    daily_rates = intervals.withColumn(
        "date", explode(sequence("source_date", "last_day"))
    )
    is_filled = col("source_date") < col("date")
    return daily_rates.select(*RATES, "source_date", is_filled.alias("filled"))


def compute_candles(histories: DataFrame) -> DataFrame:
    """Compute each pair's open, high, low, close and mean by week, month, quarter and year.

    Rates are pre-aggregated by (week, month), then rolled up to all four grains.
    """
    week, month = (trunc("date", grain).alias(grain) for grain in ["week", "month"])
    partial_aggregates = histories.groupBy(*PAIR_KEY, week, month).agg(
        F.min("date").alias("date"),
        min_by("rate", "date").alias("open"),
        F.max("rate").alias("high"),
        F.min("rate").alias("low"),
        max_by("rate", "date").alias("close"),
        F.sum("rate").alias("total"),
        count("*").alias("days"),
    )
    periods = [
        struct(lit(grain).alias("grain"), trunc("date", grain).alias("period_start"))
        for grain in CANDLE_GRAINS
    ]
    return (
        partial_aggregates.select("*", inline(array(*periods)))
        .groupBy(*PAIR_KEY, "grain", "period_start")
        .agg(
            min_by("open", "date").alias("open_rate"),
            F.max("high").alias("high_rate"),
            F.min("low").alias("low_rate"),
            max_by("close", "date").alias("close_rate"),
            (F.sum("total") / F.sum("days")).alias("avg_rate"),
            F.sum("days").alias("days"),
        )
    )


def with_ewma(histories: DataFrame, span: int = 7) -> DataFrame:
    """Add the exponentially weighted moving average (EWMA) of each pair's full history to date.

    Uses a UDF because each value depends on the previous one, which no window function can express.
    """

    @arrow_udf("array<double>")
    def ewma_udf(rate_arrays: pa.Array) -> pa.Array:
        series = (
            pd.Series(rates.values.to_numpy(zero_copy_only=False))
            for rates in rate_arrays
        )
        means = [rates.ewm(span=span, adjust=False).mean().values for rates in series]
        return pa.array(means, pa.list_(pa.float64()), from_pandas=True)

    pair_rates = histories.groupBy(*PAIR_KEY).agg(
        collect_in_date_order("rate").alias("day")
    )
    daily_rates = pair_rates.withColumn("smoothed", ewma_udf("day.rate")).select(
        *PAIR_KEY, inline(arrays_zip("day", "smoothed"))
    )
    return daily_rates.select("day.date", *PAIR_KEY, "day.rate", "smoothed")


def compute_rolling_volatility(
    histories: DataFrame, window_size: int = 20
) -> DataFrame:
    """Compute each pair's annualised sample standard deviation over ``window_size`` changes."""
    rolling_stddev = stddev_samp("change").over(
        pair_date_window().rowsBetween(1 - window_size, 0)
    )
    volatilities = compute_changes(histories).select(
        *RATE_KEY,
        (rolling_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)).alias("volatility"),
        row_number().over(pair_date_window()).alias("moves"),
    )
    return volatilities.where(col("moves") >= window_size).drop("moves")


def compute_max_drawdowns(histories: DataFrame) -> DataFrame:
    """Compute each pair's maximum drawdown, with its peak, trough and recovery dates."""
    date, rate = col("date"), col("rate")
    cumulative_window = pair_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    trough_candidate = struct((rate / col("high")).alias("ratio"), "date", "high")
    rates_with_trough = histories.withColumn(
        "high", F.max("rate").over(cumulative_window)
    ).withColumn("trough", F.min(trough_candidate).over(Window.partitionBy(*PAIR_KEY)))
    at_or_above_peak = rates_with_trough.where(rate >= col("trough.high"))
    has_drawdown = F.min("trough.ratio") < 1
    return at_or_above_peak.groupBy(*PAIR_KEY).agg(
        (1 - F.min("trough.ratio")).alias("drawdown"),
        when(has_drawdown, F.min(date)).alias("peak_date"),
        when(has_drawdown, F.min("trough.date")).alias("trough_date"),
        when(has_drawdown, F.min(when(date > col("trough.date"), date))).alias(
            "recovery_date"
        ),
    )


def fit_yearly_trends(histories: DataFrame, min_days: int = 20) -> DataFrame:
    """Fit a least-squares linear trend to the log rates of each pair and year."""
    points = histories.withColumns({"x": dayofyear("date") - 1, "y": log("rate")})
    fits = points.groupBy(*PAIR_KEY, year("date").alias("year")).agg(
        count("*").alias("days"),
        when(F.min("rate") == F.max("rate"), F.min("rate")).alias("level"),
        regr_intercept("y", "x").alias("intercept"),
        regr_slope("y", "x").alias("slope"),
        try_divide(covar_pop("x", "y") ** 2, var_pop("x") * var_pop("y")).alias(
            "share"
        ),
    )
    rate_varies = isnull("level")
    return fits.where(col("days") >= min_days).select(
        *PAIR_KEY,
        "year",
        "days",
        coalesce("level", exp("intercept")).alias("start_rate"),
        when(rate_varies, exp(col("slope") * 365))
        .otherwise(1.0)
        .alias("yearly_factor"),
        when(rate_varies, col("share")).alias("r_squared"),
    )
