"""Cleaned rate history for each currency pair, used as input to the reports and analyses.

The rates table has no unique key, but a pair's history has at most one row per calendar day. This
bound keeps per-pair windows and arrays safe regardless of table size or skew.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, sort_array, struct

from ratehouse.functions.dates import is_weekday
from ratehouse.functions.numbers import clip, is_finite
from ratehouse.operators.groups import Groups
from ratehouse.operators.rows import limit_split_size
from ratehouse.schemas import PAIR_KEY, RATE_KEY, RATES

# Clip rate changes to this magnitude so that a few bad quotes cannot dominate the models.
MAX_MODELLED_CHANGE = 0.05


def filter_valid_rates(rates: DataFrame) -> DataFrame:
    """Return the rows with a finite, positive rate."""
    return rates.filter((col("rate") > 0) & is_finite("rate")).select(*RATES)


def lowest_rates(rates: DataFrame) -> DataFrame:
    """Deduplicate by date and pair, keeping the minimum rate."""
    return rates.groupBy(*RATE_KEY).agg(F.min("rate").alias("rate"))


def get_daily_rates(rates: DataFrame) -> DataFrame:
    """Return the minimum valid rate for each date and pair."""
    return lowest_rates(filter_valid_rates(rates))


def deduplicate_skewed_pairs(
    rates: DataFrame, pair_groups: Groups | None = None
) -> DataFrame:
    """Return the valid rows, reducing pairs that are too large for one task to their daily rates.

    Pass ``pair_groups`` to reuse precomputed group sizes and avoid a scan.
    """
    return (pair_groups or Groups(rates, PAIR_KEY)).thinned(
        filter_valid_rates(rates), lowest_rates
    )


def build_pair_histories(
    rates: DataFrame, pair_groups: Groups | None = None
) -> DataFrame:
    """Return `get_daily_rates` rows partitioned by pair, so later per-pair steps avoid a shuffle."""
    pair_groups = pair_groups or Groups(rates, PAIR_KEY)
    limit_split_size(rates.sparkSession, pair_groups.size)
    return lowest_rates(
        pair_groups.spread(
            deduplicate_skewed_pairs(rates, pair_groups).repartition(*PAIR_KEY)
        )
    )


def build_weekday_histories(
    rates: DataFrame, pair_groups: Groups | None = None
) -> DataFrame:
    """Return `build_pair_histories` without weekends, when daily loads only repeat Friday's rates."""
    return build_pair_histories(rates, pair_groups).filter(is_weekday("date"))


def pair_date_window() -> WindowSpec:
    """Return a window partitioned by pair and ordered by ascending date."""
    return Window.partitionBy(*PAIR_KEY).orderBy("date")


def collect_in_date_order(value_col: str) -> Column:
    """Aggregate a pair's rows into an array of (date, ``value_col``) structs, earliest first."""
    return sort_array(collect_list(struct("date", value_col)))


def with_changes(histories: DataFrame) -> DataFrame:
    """Add ``previous_date``, ``previous_rate`` and the relative ``change`` from the previous rate."""
    lag_columns = {
        f"previous_{name}": lag(name).over(pair_date_window())
        for name in ["date", "rate"]
    }
    change = col("rate") / col("previous_rate") - 1
    return histories.withColumns(lag_columns).withColumn("change", change)


def compute_changes(histories: DataFrame) -> DataFrame:
    """Apply `with_changes` and drop each pair's first row, which has no previous rate."""
    return with_changes(histories).filter(col("previous_rate").isNotNull())


def compute_clipped_changes(histories: DataFrame) -> DataFrame:
    """Apply `compute_changes` and clip ``change`` to +/- `MAX_MODELLED_CHANGE`."""
    return compute_changes(histories).withColumn(
        "change", clip("change", MAX_MODELLED_CHANGE)
    )
