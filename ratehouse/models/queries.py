"""Queries that build the models from a directory of input tables, writing to a trial warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, zeroifnull

from ratehouse.ingest.inserts import append_new, deduplicate_valid_inserts
from ratehouse.models import build, checks, dashboard, marts, refresh
from ratehouse.models.marts import CURRENCY_MART, DAILY_MART
from ratehouse.operators.ordering import sort_balanced
from ratehouse.operators.rows import broadcast_if_small
from ratehouse.schemas import RATES
from ratehouse.sources.inputs import input_identifier, read_input, read_rates
from ratehouse.sources.scratch import materialize
from ratehouse.sources.tables import RATES_TABLE, rates_table
from ratehouse.sources.trials import trial_warehouse, trial_warehouse_with_rates


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staging view on the rates table and read it."""
    source = input_identifier(spark, data_dir, "exchange_rates")
    return build.create_staging_view(trial_warehouse(spark), source)


def daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart and return it sorted by date, descending."""
    warehouse = trial_warehouse(spark)
    build.build_daily_mart(warehouse, marts.stage_rates(read_rates(spark, data_dir)))
    return sort_balanced(warehouse.read(DAILY_MART), [desc("date")])


def by_currency_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the by-currency mart and return it sorted by average rate, descending."""
    warehouse = trial_warehouse(spark)
    build.build_currency_mart(warehouse, marts.stage_rates(read_rates(spark, data_dir)))
    return sort_balanced(warehouse.read(CURRENCY_MART), [desc("avg_rate")])


def model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and join the by-currency mart to per-currency daily mart aggregates."""
    warehouse = trial_warehouse(spark)
    build.build_models(warehouse, input_identifier(spark, data_dir, "exchange_rates"))
    daily_stats = (
        warehouse.read(DAILY_MART)
        .groupBy("target_currency")
        .agg(
            count("*").alias("daily_rows"), avg("rate_7day_avg").alias("mean_7day_avg")
        )
    )
    return warehouse.read(CURRENCY_MART).join(daily_stats, "target_currency")


def check_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models, then run null checks on them, the rates table and the pending inserts."""
    warehouse = trial_warehouse(spark)
    build.build_models(warehouse, input_identifier(spark, data_dir, "exchange_rates"))
    return checks.run_checks(warehouse, read_input(spark, data_dir, "rate_inserts"))


def stored_model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, backfill the inserts, and report which currencies are stale or missing."""
    warehouse = trial_warehouse_with_rates(spark, data_dir)
    build.build_models(warehouse)
    append_new(warehouse, _read_pending_rates(spark, data_dir))
    return checks.check_stored_models(warehouse)


def incremental_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart, append the inserts, and refresh only the affected date range."""
    rates = read_rates(spark, data_dir)
    warehouse = trial_warehouse(spark)
    build.build_daily_mart(warehouse, rates)
    new_rates = materialize(_read_pending_rates(spark, data_dir))
    return refresh.refresh_daily_mart(
        warehouse, rates.unionByName(new_rates), new_rates
    )


def dashboard_currency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of records across target currencies."""
    return dashboard.currency_distribution(
        marts.compute_currency_stats(read_rates(spark, data_dir))
    )


def dashboard_rate_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's rate and rolling average over time."""
    return dashboard.rate_evolution(
        marts.with_rolling_average(read_rates(spark, data_dir))
    )


def warehouse_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inserts, build the marts, and join both dashboard tiles using only the marts."""
    warehouse = trial_warehouse_with_rates(spark, data_dir)
    warehouse.append(RATES_TABLE, _read_pending_rates(spark, data_dir))
    build.build_models(warehouse)
    evolution = dashboard.evolution_tile(warehouse, in_full=True)
    distribution = broadcast_if_small(dashboard.distribution_tile(warehouse))
    return evolution.join(distribution, "target_currency").select(
        "date",
        "target_currency",
        "mart_rows",
        "rate",
        "rate_7day_avg",
        "total_records",
        "share",
    )


def warehouse_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, build and read via three warehouses sharing only a root; summarize each relation."""
    incoming_table = rates_table("incoming_rates")
    writer = trial_warehouse_with_rates(spark, data_dir)
    writer.append(incoming_table, _read_pending_rates(spark, data_dir))
    build.build_models(trial_warehouse(spark, writer.root), incoming_table.name)
    reader = trial_warehouse(spark, writer.root)
    names = [
        table.name for table in [RATES_TABLE, incoming_table, DAILY_MART, CURRENCY_MART]
    ]
    summaries = [
        _summarize_relation(name, reader.named(name))
        for name in [*names, build.STAGING_VIEW]
    ]
    return reduce(DataFrame.union, summaries)


def _summarize_relation(name: str, rows: DataFrame) -> DataFrame:
    date = col("date") if "date" in rows.columns else lit(None).cast("date")
    currency_stats = rows.groupBy("target_currency").agg(
        count("*").alias("n"), F.max(date).alias("on")
    )
    return currency_stats.select(
        lit(name).alias("relation"),
        zeroifnull(F.sum("n")).alias("row_count"),
        count("target_currency").alias("currencies"),
        F.max("on").alias("last_date"),
        lit(",".join(sorted(rows.columns))).alias("column_names"),
    )


def _read_pending_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_valid_inserts(
        read_input(spark, data_dir, "rate_inserts")
    ).select(*RATES)
