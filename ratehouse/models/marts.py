"""DataFrame transformations for the staging model and the two marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc

from ratehouse.functions.numbers import min_or_nan
from ratehouse.operators.groups import Groups
from ratehouse.operators.rows import top_n_per_key
from ratehouse.schemas import RATES
from ratehouse.sources.tables import Table

ROLLING_WINDOW_ROWS = 7

# Break ties on date by base currency and rate, so rolling averages are deterministic.
MART_ORDER = ["date", "base_currency", "rate"]

STAGING_COLUMNS = [
    f"CAST({name} AS {data_type}) AS {name}" for name, data_type in RATES.items()
]

DAILY_MART = Table(
    "exchange_rates_daily",
    {**RATES, "rate_7day_avg": "double"},
    dated_by="date",
    clustered_by=["target_currency"],
)
CURRENCY_MART = Table(
    "exchange_rates_by_currency",
    {
        "target_currency": "string",
        "avg_rate": "double",
        "min_rate": "double",
        "max_rate": "double",
        "total_records": "bigint",
    },
    clustered_by=["target_currency"],
)


def stage_rates(rates: DataFrame) -> DataFrame:
    """Cast the four columns of the rates table to their declared types, without cleaning."""
    return rates.selectExpr(*STAGING_COLUMNS)


def with_rolling_average(
    rates: DataFrame, target_groups: Groups | None = None
) -> DataFrame:
    """Add ``rate_7day_avg``, the mean of the current and up to six preceding rows per target currency.

    The window is row-based: date gaps widen its time span, duplicates narrow it, and it mixes base
    currencies. Pass ``target_groups`` to reuse group sizes that have already been computed.
    """
    preceding_rows = ROLLING_WINDOW_ROWS - 1
    return (target_groups or Groups(rates, ["target_currency"])).with_trailing(
        rates,
        MART_ORDER,
        preceding_rows,
        rate_7day_avg=lambda window: avg("rate").over(
            window.rowsBetween(-preceding_rows, 0)
        ),
    )


def get_latest_rows(rates: DataFrame, n: int) -> DataFrame:
    """Return the last ``n`` rows per target currency in mart order; ``place`` 1 is the latest."""
    return top_n_per_key(
        rates, ["target_currency"], [desc(name) for name in MART_ORDER], n
    )


def compute_currency_stats(rates: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum rate and the row count per target currency."""
    return rates.groupBy("target_currency").agg(
        avg("rate").alias("avg_rate"),
        min_or_nan("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        count("*").alias("total_records"),
    )


def combined_stats(stats: DataFrame) -> DataFrame:
    """Merge partial `compute_currency_stats` aggregates computed over disjoint sets of rows."""
    total_records = F.sum("total_records")
    return stats.groupBy("target_currency").agg(
        (F.sum(col("avg_rate") * col("total_records")) / total_records).alias(
            "avg_rate"
        ),
        min_or_nan("min_rate").alias("min_rate"),
        F.max("max_rate").alias("max_rate"),
        total_records.alias("total_records"),
    )
