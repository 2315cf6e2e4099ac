"""Datasets for the dashboard's two tiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, count, desc, lit

from ratehouse.models.marts import CURRENCY_MART, DAILY_MART
from ratehouse.operators.groups import Groups
from ratehouse.sources.warehouse import Warehouse


def distribution_tile(warehouse: Warehouse) -> DataFrame:
    """Compute `currency_distribution` using only the stored currency mart."""
    return currency_distribution(warehouse.read(CURRENCY_MART))


def evolution_tile(warehouse: Warehouse, in_full: bool = False) -> DataFrame:
    """Compute `rate_evolution` using only the stored daily mart, with predicate pushdown.

    Set ``in_full`` if the whole tile will be read: the mart is then sized first to keep tasks small.
    """
    daily_df = warehouse.read(DAILY_MART)
    if in_full:
        return Groups(daily_df, ["date", "target_currency"]).aggregated(
            daily_df, rate_evolution
        )
    return rate_evolution(daily_df)


def currency_distribution(currency_mart: DataFrame) -> DataFrame:
    """Return each currency's record count, share of all records and rank by record count.

    Ranks and the total are computed over distinct record counts rather than currencies. For a
    table of n rows, the distinct counts sum to at most n, so there are fewer than sqrt(2 n) of
    them, which is small enough to broadcast.
    """
    counts_df = currency_mart.select("target_currency", "total_records")
    rank_window = Window.orderBy(desc("total_records"))
    preceding_window = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    record_count = col("total_records")
    rank_lookup_df = (
        counts_df.groupBy("total_records")
        .count()
        .select(
            "total_records",
            (record_count / F.sum(record_count * col("count")).over(full_window)).alias(
                "share"
            ),
            (coalesce(F.sum("count").over(preceding_window), lit(0)) + 1).alias(
                "size_rank"
            ),
        )
    )
    ranked_df = counts_df.join(broadcast(rank_lookup_df), "total_records")
    return ranked_df.select(*counts_df.columns, "share", "size_rank")


def rate_evolution(daily_mart: DataFrame) -> DataFrame:
    """Return the mean rate, mean rolling average and row count per date and target currency."""
    return daily_mart.groupBy("date", "target_currency").agg(
        avg("rate").alias("rate"),
        avg("rate_7day_avg").alias("rate_7day_avg"),
        count("*").alias("mart_rows"),
    )
