"""Run the scheduled jobs on a directory of input tables, writing to a trial warehouse."""

from pyspark.sql import DataFrame, SparkSession

from ratehouse.functions.dates import is_in_dates
from ratehouse.ingest.payloads import decode_range_requests, explode_range_days
from ratehouse.models.marts import DAILY_MART
from ratehouse.operators.rows import collect_distinct_dates, filter_to_matching_dates
from ratehouse.plans import backfill, daily
from ratehouse.sources.inputs import read_documents, read_rates
from ratehouse.sources.scratch import materialize
from ratehouse.sources.trials import trial_warehouse, trial_warehouse_with_rates
from ratehouse.sources.warehouse import Warehouse


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for all pending dates on a copy of the rates table; return the mart."""
    warehouse = trial_warehouse_with_rates(spark, data_dir)
    daily.run_daily(warehouse, read_documents(spark, data_dir, "daily_payloads"))
    return warehouse.read(DAILY_MART)


def daily_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart by loading the first half of the dates, then all; return the table."""
    responses = read_documents(spark, data_dir, "daily_payloads")
    dates = collect_distinct_dates(responses, "ds")
    warehouse = trial_warehouse(spark)
    daily.load_new_responses(
        warehouse, responses.filter(is_in_dates("ds", dates[: len(dates) // 2]))
    )
    reopened_warehouse = Warehouse(spark, warehouse.root, warehouse.database)
    daily.load_new_responses(reopened_warehouse, responses)
    return reopened_warehouse.read(daily.RATES_BY_RESPONSE)


def backfill_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all pending backfills on a copy of the rates table; return the appended rows."""
    warehouse = trial_warehouse_with_rates(spark, data_dir)
    return backfill.run_backfill(
        warehouse, read_documents(spark, data_dir, "range_payloads")
    ).rows


def backfill_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics that each pending backfill would report."""
    return backfill.plan_backfill(
        *_read_requests_and_stored_rates(spark, data_dir)
    ).metrics


def backfill_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes that pending backfills would drop due to a key collision with another base."""
    return backfill.find_key_collisions(
        *_read_requests_and_stored_rates(spark, data_dir)
    )


def _read_requests_and_stored_rates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    requests = read_documents(spark, data_dir, "range_payloads")
    decoded = materialize(decode_range_requests(requests).drop("body"))
    return decoded, filter_to_matching_dates(
        read_rates(spark, data_dir), explode_range_days(decoded)
    )
