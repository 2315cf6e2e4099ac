"""Queries that run each stream into a trial warehouse until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from ratehouse.sources.inputs import read_rates, stream_input
from ratehouse.sources.trials import trial_warehouse
from ratehouse.streaming import boards, loads, totals


def stream_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates from the latest valid response per feed and date."""
    warehouse = trial_warehouse(spark)
    responses = stream_input(spark, data_dir, "daily_payloads")
    loads.start_daily_load(warehouse, responses).awaitTermination()
    return warehouse.read(loads.FEED_RATES)


def stream_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first insert sent for each date and target currency not in the rates table."""
    warehouse = trial_warehouse(spark)
    inserts = stream_input(spark, data_dir, "rate_inserts")
    loads.start_new_keys(
        warehouse, inserts, read_rates(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(loads.NEW_KEYS).drop("sent_at")


def stream_currency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency mart computed over the rates table and all inserts."""
    warehouse = trial_warehouse(spark)
    inserts = stream_input(spark, data_dir, "rate_inserts")
    totals.start_currency_stats(
        warehouse, inserts, read_rates(spark, data_dir)
    ).awaitTermination()
    return totals.read_totals(warehouse, totals.LIVE_CURRENCY_MART)


def stream_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's latest seven-row average over the rates table and all inserts."""
    warehouse = trial_warehouse(spark)
    inserts = stream_input(spark, data_dir, "rate_inserts")
    boards.start_rolling_average(
        warehouse, inserts, read_rates(spark, data_dir)
    ).awaitTermination()
    return boards.read_board(warehouse, boards.ROLLING_BOARD)


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's latest inserted rate and its relative change from the previous date."""
    warehouse = trial_warehouse(spark)
    inserts = stream_input(spark, data_dir, "rate_inserts")
    boards.start_latest_rates(warehouse, inserts).awaitTermination()
    return boards.read_board(warehouse, boards.LATEST_BOARD)


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of deliveries and of distinct, incomplete and late inserts."""
    warehouse = trial_warehouse(spark)
    inserts = stream_input(spark, data_dir, "rate_inserts")
    totals.start_hourly_intake(warehouse, inserts).awaitTermination()
    return totals.read_totals(warehouse, totals.HOURLY_INTAKE)
