"""Detection of persistent regime changes in each currency.

Structural breaks are first detected in each pair's history. One pair cannot show which of its
currencies caused a break, so it is attributed to the one whose other pairs broke at the same time.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_add,
    datediff,
    exp,
    explode,
    get,
    inline,
    isnull,
    lag,
    lit,
    map_from_arrays,
    min_by,
    pandas_udf,
    signum,
    struct,
    transform,
    unix_date,
    when,
)

from ratehouse.models.pairs import collect_in_date_order
from ratehouse.operators.groups import Groups
from ratehouse.schemas import PAIR_KEY
from ratehouse.sources.scratch import materialize

# A regime must persist for this many observations, about three months.
_MIN_REGIME_LENGTH = 60

# A level shift is at least 15% and 15x the median move, with 20 stable observations on each side.
_MIN_LOG_STEP = np.log(1.15)
_MIN_STEP_TO_MOVE_RATIO = 15
_LEVEL_WINDOW_SIZE = 20

# The median move is at most 0.1% when pegged, and at least five times as large when floating.
_PEG_MOVE_THRESHOLD = 0.001
_MIN_VOLATILITY_RATIO = 5

# Quotes have about five significant digits, so moves below this are rounding noise.
_ROUNDING_TOLERANCE = 5e-5

# Gaps and noise can make the same event appear on different dates in different pairs.
_EVENT_WINDOW_DAYS = 14


def detect_regime_changes(histories: DataFrame) -> DataFrame:
    """Return one row per currency regime change, dated at the new regime's first observation.

    ``kind`` is devaluation, revaluation, redenomination, peg_broken or peg_started. For the first
    three, ``factor`` is the number of units worth one unit before the change. ``pairs`` counts the
    pairs that show the change.
    """
    pairs = histories.where(col("base_currency") != col("target_currency"))
    series = pairs.groupBy(*PAIR_KEY).agg(collect_in_date_order("rate").alias("days"))
    detect_udf = pandas_udf(
        _detect_breaks_per_pair, "array<struct<at: int, kind: string, step: double>>"
    )
    pair_summaries = materialize(
        series.withColumn(
            "found", detect_udf("days.rate", transform("days.date", unix_date))
        ).select(
            *PAIR_KEY,
            array_min("days.date").alias("first_date"),
            array_max("days.date").alias("last_date"),
            transform(
                "found",
                lambda change: change.withField(
                    "date", get("days", change["at"])["date"]
                ),
            ).alias("breaks"),
        )
    )
    return _merge_breaks_into_events(_attribute_breaks(pair_summaries))


def _attribute_breaks(pair_summaries: DataFrame) -> DataFrame:
    """Attribute each break to the base or target currency, negating ``step`` for the base."""
    breaks = pair_summaries.select(*PAIR_KEY, inline("breaks"))
    support = _compute_break_support(pair_summaries, breaks)
    for side in [Groups(breaks, [currency, "date"]) for currency in PAIR_KEY]:
        breaks = side.join(
            breaks, support.toDF(*side.keys, f"for_{side.keys[0]}"), "inner"
        )
    # Tie-breaker: a currency is more likely to lose value or drop zeros than the reverse.
    base_wins_tie = coalesce((col("step") < 0) != _is_redenomination(), lit(False))
    direction = _break_direction()
    support_diff = (
        col("for_base_currency")[-direction] - col("for_target_currency")[direction]
    )
    is_base = (support_diff > 0) | ((support_diff == 0) & base_wins_tie)
    currency = when(is_base, col("base_currency")).otherwise(col("target_currency"))
    return breaks.select(
        currency.alias("currency"),
        "date",
        "kind",
        when(is_base, -col("step")).otherwise(col("step")).alias("step"),
    )


def _compute_break_support(pair_summaries: DataFrame, breaks: DataFrame) -> DataFrame:
    """Count pairs with a nearby break minus those without, per currency, date and direction."""
    currency = explode(array(*PAIR_KEY))
    direction_by_currency = create_map(
        "base_currency", -_break_direction(), "target_currency", _break_direction()
    )
    timeline = (
        breaks.select(explode(direction_by_currency), "date", lit(0))
        .union(pair_summaries.select(currency, lit(None), "first_date", lit(1)))
        .union(
            pair_summaries.select(
                currency, lit(None), date_add("last_date", 1), lit(-1)
            )
        )
        .toDF("currency", "direction", "date", "listed")
    )
    directions = {-1: "down", 0: "peg", 1: "up"}
    counts = [
        count_if(col("direction") == sign).alias(name)
        for sign, name in directions.items()
    ]
    daily_counts = timeline.groupBy("currency", "date").agg(
        F.sum("listed").alias("listed"), *counts
    )

    running_window = Window.partitionBy("currency").orderBy(unix_date("date"))
    event_window = running_window.rangeBetween(-_EVENT_WINDOW_DAYS, _EVENT_WINDOW_DAYS)
    active_pairs = F.sum("listed").over(running_window)
    margins = array(
        *(
            2 * F.sum(name).over(event_window) - active_pairs
            for name in directions.values()
        )
    )
    return daily_counts.select(
        "currency", "date", map_from_arrays(lit(list(directions)), margins)
    )


def _merge_breaks_into_events(breaks: DataFrame) -> DataFrame:
    """Merge closely spaced breaks of the same currency and kind into one event."""
    kind = (
        when(isnull("step"), col("kind"))
        .when(_is_redenomination(), "redenomination")
        .when(col("step") > 0, "devaluation")
        .otherwise("revaluation")
    )
    daily_breaks = (
        breaks.withColumn("kind", kind)
        .groupBy("currency", "kind", "date")
        .agg(count("*").alias("pairs"), F.sum("step").alias("steps"))
    )
    date_window = Window.partitionBy("currency", "kind").orderBy("date")
    is_new_event = datediff("date", lag("date").over(date_window)) > _EVENT_WINDOW_DAYS
    return (
        daily_breaks.withColumn("apart", is_new_event)
        .withColumn("event", count_if("apart").over(date_window))
        .groupBy("currency", "kind", "event")
        .agg(
            min_by("date", struct(-col("pairs"), "date")).alias("date"),
            exp(F.sum("steps") / F.sum("pairs")).alias("factor"),
            F.sum("pairs").alias("pairs"),
        )
        .select("currency", "date", "kind", "factor", "pairs")
    )


def _break_direction() -> Column:
    """Return 1 for an upward ``step``, -1 for a downward one, and 0 for a peg change."""
    return coalesce(signum("step").cast("int"), lit(0))


def _is_redenomination() -> Column:
    """Check whether the rate ratio ``exp(step)`` is close to a power of ten other than 1."""
    log10_step = F.abs("step") / float(np.log(10))
    return (log10_step > 0.5) & (F.abs(log10_step - F.round(log10_step)) < 0.06)


def _detect_breaks_per_pair(rates: pd.Series, days: pd.Series) -> pd.Series:
    pairs = zip(rates.map(np.log), days)
    return pd.Series(
        [
            [
                *_detect_level_shifts(log_rates, epoch_days),
                *_detect_peg_changes(log_rates),
            ]
            for log_rates, epoch_days in pairs
        ]
    )


def _detect_level_shifts(log_rates: np.ndarray, days: np.ndarray) -> Iterator[dict]:
    """Yield jumps between two stable levels that are not reversed by a nearby opposite jump.

    Over a gap of n weekdays, volatility scales by sqrt(n) and drift scales by n.
    """
    log_returns = np.diff(log_rates)
    dates = days.astype("datetime64[D]")
    gaps = np.busday_count(dates[:-1], dates[1:]).clip(1)
    for i in np.flatnonzero(np.abs(log_returns) >= _MIN_LOG_STEP) + 1:
        before = log_rates[max(i - _LEVEL_WINDOW_SIZE, 0) : i]
        after = log_rates[i : i + _LEVEL_WINDOW_SIZE]
        if min(len(before), len(after)) < _LEVEL_WINDOW_SIZE // 2:
            continue
        step = log_returns[i - 1]
        deviation = abs(before[-1] - np.median(before)) + abs(
            after[0] - np.median(after)
        )
        volatility = np.median(np.abs(np.diff(before)))
        drift = abs(np.median(np.diff(before)))
        threshold = _MIN_STEP_TO_MOVE_RATIO * volatility * gaps[
            i - 1
        ] ** 0.5 + drift * (gaps[i - 1] - 1)
        relative_returns = (
            log_returns[max(i - _MIN_REGIME_LENGTH, 0) : i + _MIN_REGIME_LENGTH] / step
        )
        is_persistent = relative_returns[np.abs(relative_returns) > 0.5].sum() > 0.5
        if is_persistent and deviation < 0.6 * abs(step) and abs(step) >= threshold:
            yield {"at": i, "kind": "step", "step": step}


def _detect_peg_changes(log_rates: np.ndarray) -> Iterator[dict]:
    """Yield the volatility change points at which a peg starts or breaks."""
    abs_returns = np.abs(np.diff(log_rates)) + _ROUNDING_TOLERANCE
    window_size = _MIN_REGIME_LENGTH
    if len(abs_returns) < 2 * window_size:
        return
    contrast = np.abs(
        np.convolve(
            np.log(abs_returns), np.repeat([1, -1], window_size) / window_size, "valid"
        )
    )
    while contrast.max() >= np.log(_MIN_VOLATILITY_RATIO):
        start = contrast.argmax()
        contrast[max(start - window_size, 0) : start + window_size] = 0
        before, after = np.median(
            abs_returns[start : start + 2 * window_size].reshape(2, window_size), axis=1
        )
        low_volatility, high_volatility = sorted([before, after])
        if (
            low_volatility <= _PEG_MOVE_THRESHOLD
            and high_volatility >= _MIN_VOLATILITY_RATIO * low_volatility
        ):
            kind = "peg_broken" if before < after else "peg_started"
            yield {"at": start + window_size + 1, "kind": kind, "step": None}
