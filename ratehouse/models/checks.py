"""Data quality checks for the stored models: null values and missing or stale currencies."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, zeroifnull

from ratehouse.models.build import STAGING_VIEW
from ratehouse.models.marts import CURRENCY_MART, DAILY_MART
from ratehouse.schemas import RATES
from ratehouse.sources.scratch import materialize
from ratehouse.sources.tables import RATES_TABLE, Table
from ratehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PENDING_INSERTS = "rate_inserts"
STATUS_CURRENT = "current"

_METRIC_COLUMNS = ["table_rows", "daily_rows", "total_records", "null_values", "listed"]

CHECK_RESULTS = Table(
    "check_results",
    {
        "relation": "string",
        "column_name": "string",
        "row_count": "bigint",
        "null_count": "bigint",
        "passed": "boolean",
    },
)


class CheckFailed(RuntimeError):
    """Raised when the rates table or a model contains nulls."""


def compute_null_counts(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and null counts for every column, scanning each relation once."""
    return reduce(
        DataFrame.union, (_count_nulls(*relation) for relation in relations.items())
    )


def run_checks(
    warehouse: Warehouse, pending_inserts: DataFrame | None = None
) -> DataFrame:
    """Check the built models and their source table, then store and return the results.

    Raises `CheckFailed` if any of them contains a null. Nulls in ``pending_inserts`` are only
    reported, since those rows have not been written to the table yet.
    """
    relations = _read_stored_relations(warehouse)
    if pending_inserts is not None:
        relations[PENDING_INSERTS] = pending_inserts.select(*RATES)
    warehouse.replace(CHECK_RESULTS, compute_null_counts(relations))
    results_df = warehouse.read(CHECK_RESULTS)
    _raise_on_nulls(results_df)
    return results_df


def check_stored_models(warehouse: Warehouse) -> DataFrame:
    """Run read-only checks on a warehouse and return the result of `compute_currency_status`.

    Raises `CheckFailed` on any null. Missing or stale currencies in the marts are only reported.
    """
    relations = _read_stored_relations(warehouse)
    table_dfs = [
        relations[table.name] for table in [RATES_TABLE, DAILY_MART, CURRENCY_MART]
    ]
    status_df = materialize(compute_currency_status(*table_dfs))
    null_count, outdated_count = status_df.agg(
        F.sum("null_values"), count_if(col("status") != STATUS_CURRENT)
    ).first()
    if null_count:
        _raise_on_nulls(compute_null_counts(relations))
    if outdated_count:
        log.warning(
            "The marts are behind for %d currencies; build them again", outdated_count
        )
    return status_df


def compute_currency_status(
    rates: DataFrame, daily_mart: DataFrame, currency_mart: DataFrame
) -> DataFrame:
    """Return each target currency's source and mart row counts, null count and freshness status.

    ``status`` is "missing" if either mart lacks the currency, "current" if all three row counts
    match, and "stale" otherwise. ``stale_from`` is the earliest date on which the row counts of
    the rates table and the daily mart differ.
    """

    def add_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
        null_count = sum(isnull(column).cast("int") for column in df.columns)
        defaults = dict.fromkeys(_METRIC_COLUMNS, lit(0))
        return df.withColumns(defaults | metrics | {"null_values": null_count})

    one = lit(1)
    metric_dfs = [
        add_metrics(rates, table_rows=one),
        add_metrics(daily_mart, daily_rows=one),
        add_metrics(
            currency_mart, total_records=zeroifnull("total_records"), listed=one
        ),
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    metric_sums = [F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    table_rows = col("table_rows")
    daily_rows = col("daily_rows")
    status = (
        when((daily_rows == 0) | (col("listed") == 0), "missing")
        .when(
            (table_rows == daily_rows) & (table_rows == col("total_records")),
            STATUS_CURRENT,
        )
        .otherwise("stale")
    )
    return (
        combined_df.groupBy("target_currency", "date")
        .agg(*metric_sums)
        .groupBy("target_currency")
        .agg(
            *metric_sums,
            F.min(when(table_rows != daily_rows, col("date"))).alias("stale_from"),
        )
        .withColumn("status", status)
        .drop("listed")
    )


def _read_stored_relations(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the marts and rates table. If the staging view exists, add it and use its source table."""
    tables = [RATES_TABLE, DAILY_MART, CURRENCY_MART]
    relations = {table.name: warehouse.read(table) for table in tables}
    if source_table := warehouse.source_of(STAGING_VIEW):
        relations[RATES_TABLE.name] = warehouse.named(source_table).select(*RATES)
        relations[STAGING_VIEW] = warehouse.named(STAGING_VIEW)
    return relations


def _raise_on_nulls(results: DataFrame) -> None:
    failures = []
    for check in results.filter(~col("passed")).collect():
        message = f"{check.relation}.{check.column_name} has {check.null_count} nulls"
        log.warning(message)
        if check.relation != PENDING_INSERTS:
            failures.append(message)
    if failures:
        raise CheckFailed("; ".join(sorted(failures)))


def _count_nulls(relation_name: str, df: DataFrame) -> DataFrame:
    null_counts = [count_if(isnull(column)).alias(column) for column in df.columns]
    counts_df = df.agg(count("*").alias("row_count"), *null_counts)
    return counts_df.unpivot(
        "row_count", df.columns, "column_name", "null_count"
    ).select(
        lit(relation_name).alias("relation"),
        "column_name",
        "row_count",
        "null_count",
        (col("null_count") == 0).alias("passed"),
    )
