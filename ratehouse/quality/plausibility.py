"""Plausibility checks that detect outlier rates and malformed currency codes."""

import math
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    explode,
    lag,
    least,
    lit,
    log10,
    pandas_udf,
    regexp_substr,
    rint,
    sort_array,
    struct,
    try_divide,
    upper,
    when,
)

from ratehouse.analytics.conversion import get_anchor_rates
from ratehouse.functions.numbers import median_of_sorted, is_out_of_range
from ratehouse.models.pairs import (
    pair_date_window,
    lowest_rates,
    deduplicate_skewed_pairs,
    filter_valid_rates,
)
from ratehouse.operators.as_of import with_rate_as_of
from ratehouse.operators.groups import Groups
from ratehouse.operators.rows import evaluate_once
from ratehouse.schemas import PAIR_KEY, RATE_KEY, RATES, REPORTING_CURRENCY
from ratehouse.sources.scratch import materialize


def detect_jumps(
    incoming: DataFrame, rates: DataFrame, low: float = 0.9, high: float = 1.1
) -> DataFrame:
    """Compare each distinct incoming insert with its pair's last daily rate before its date."""
    ratio = col("rate") / col("as_of.rate")
    comparisons = with_rate_as_of(
        incoming, deduplicate_skewed_pairs(rates), PAIR_KEY, same_day=False
    ).select(
        "insert_id",
        col("as_of.date").alias("reference_date"),
        col("as_of.rate").alias("reference_rate"),
        ratio.alias("ratio"),
        coalesce(is_out_of_range(ratio, low, high), lit(False)).alias("suspect"),
    )
    return comparisons.distinct()


def detect_spikes(
    histories: DataFrame, radius: int = 5, low: float = 0.8, high: float = 1.25
) -> DataFrame:
    """Find rates that deviate from a centered rolling median with ``radius`` rows on each side.

    The median tracks sustained level shifts, so only isolated outliers are flagged.
    """
    flagged = mark_spikes(histories, pair_date_window(), radius, low, high)
    return flagged.where("is_spike").select(*RATES, "local_median", "ratio")


def mark_spikes(
    df: DataFrame,
    window: WindowSpec,
    radius: int = 5,
    low: float = 0.8,
    high: float = 1.25,
) -> DataFrame:
    """Add ``is_spike``, plus ``local_median`` and ``ratio``, which may be null for non-spikes.

    ``window`` defines the partitioning and ordering for the rolling median.
    """
    window_rates = array(
        *(lag("rate", offset).over(window) for offset in range(-radius, radius + 1))
    )
    # The median lies between the min and max, which rules out nearly every row without a sort.
    is_candidate = (try_divide("rate", array_min("around")) > high) | (
        try_divide("rate", array_max("around")) < low
    )
    sorted_rates = when(is_candidate, sort_array(array_compact("around")))
    return (
        evaluate_once(df.withColumn("around", window_rates), ordered=sorted_rates)
        .select(*df.columns, median_of_sorted("ordered").alias("local_median"))
        .withColumn("ratio", try_divide("rate", "local_median"))
        .withColumn(
            "is_spike", is_out_of_range(col("ratio"), low, high).eqNullSafe(True)
        )
    )


def with_repairs(spikes: DataFrame, low: float = 0.9, high: float = 1.1) -> DataFrame:
    """Add the likely ``cause`` and a ``repaired_rate`` to each row from `detect_spikes`.

    Tries both shifting the decimal point and inverting the quote. The candidate closest to the
    local median is used, provided its ratio to the median is between ``low`` and ``high``.
    """
    rate = col("rate")
    median = col("local_median")
    candidates = {
        "decimal_slip": rate * F.pow(10.0, rint(log10(median) - log10(rate))),
        "inverted": 1 / rate,
    }
    repairs = [
        struct(
            F.abs(value / median - 1), lit(cause).alias("cause"), value.alias("rate")
        )
        for cause, value in candidates.items()
    ]
    repair = when((col("best.rate") / median).between(low, high), col("best"))
    return spikes.withColumn("best", least(*repairs)).select(
        *spikes.columns,
        coalesce(repair["cause"], lit("unexplained")).alias("cause"),
        repair["rate"].alias("repaired_rate"),
    )


def inconsistent_quotes(
    rates: DataFrame,
    vehicle: str = REPORTING_CURRENCY,
    low: float = 0.999,
    high: float = 1.001,
) -> DataFrame:
    """Find daily rates that deviate from the cross rate implied by the ``vehicle`` currency.

    Few targets are quoted against ``vehicle``, so that join runs before aggregating to daily
    rates. Only skewed (date, target) keys are pre-aggregated.
    """
    base = col("base_currency")
    target = col("target_currency")
    anchors = materialize(get_anchor_rates(rates, vehicle))
    cross_rates = filter_valid_rates(rates).where(
        (base != target) & (base != vehicle) & (target != vehicle)
    )
    target_groups = Groups(cross_rates, ["date", "target_currency"])
    target_anchors = anchors.toDF("date", "target_currency", "of_target")
    joined = target_groups.join(
        target_groups.thinned(cross_rates, lowest_rates), target_anchors, "inner"
    )
    daily_rates = materialize(
        joined.groupBy(*RATE_KEY, "of_target").agg(F.min("rate").alias("rate"))
    )
    # An implied rate can only be zero through underflow; treat the ratio as infinite in that case.
    ratio = coalesce(try_divide("rate", "implied_rate"), lit(math.inf))
    return (
        Groups(daily_rates, ["date", "base_currency"])
        .join(daily_rates, anchors.toDF("date", "base_currency", "of_base"), "inner")
        .select(*RATES, (col("of_base") / col("of_target")).alias("implied_rate"))
        .withColumn("ratio", ratio)
        .where(is_out_of_range(col("ratio"), low, high))
    )


def misspelled_codes(rates: DataFrame) -> DataFrame:
    """Find codes that are not all uppercase ASCII letters and suggest a correction for each."""
    codes = materialize(
        rates.select("date", explode(array_distinct(array(*PAIR_KEY))).alias("code"))
        .groupBy("code")
        .agg(
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    is_misspelled = ~col("code").rlike(r"\A[A-Z]+\z")
    misspelled = materialize(
        codes.where(is_misspelled).withColumn("suggestion", clean_code("code"))
    )
    known_codes = codes.select(
        col("code").alias("suggestion"), lit(True).alias("known")
    )
    return (
        Groups(misspelled, ["suggestion"])
        .join(misspelled, known_codes, "left")
        .select(*codes.columns, "suggestion", col("known").isNotNull().alias("known"))
    )


def clean_code(column: str) -> Column:
    """Apply Unicode NFKC normalization to a currency code column and extract its `first_word`."""
    return first_word(pandas_udf(_normalize_nfkc, "string")(column))


def first_word(text: Column | str) -> Column:
    """Return the first sequence of ASCII letters in uppercase, or null if there is none."""
    return upper(regexp_substr(text, lit("[A-Za-z]+")))


def _normalize_nfkc(codes: pd.Series) -> pd.Series:
    return codes.map(lambda code: unicodedata.normalize("NFKC", code))
