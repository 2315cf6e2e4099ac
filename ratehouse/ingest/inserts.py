"""Load flattened rows into the rates table by batch append, insert-if-absent or upsert."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, isnull, lit, when

from ratehouse.functions.numbers import is_finite
from ratehouse.operators.groups import Groups
from ratehouse.operators.rows import last_row_per_key
from ratehouse.schemas import LOAD_KEY, RATE_KEY, RATES
from ratehouse.sources.scratch import materialize
from ratehouse.sources.tables import RATES_TABLE, Table
from ratehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SEND_ORDER = ["sent_at", "insert_id"]

_NULL_COUNTS = {
    "null_dates": "date",
    "null_bases": "base_currency",
    "null_targets": "target_currency",
    "null_rates": "rate",
}

REJECTED_BATCHES = Table(
    "refused_batches", dict.fromkeys(["batch_id", "row_count", *_NULL_COUNTS], "bigint")
)


def filter_valid_inserts(inserts: DataFrame) -> DataFrame:
    """Keep rows with non-null key columns and a finite rate."""
    return inserts.dropna(subset=RATE_KEY).filter(is_finite("rate"))


def deduplicate_valid_inserts(inserts: DataFrame) -> DataFrame:
    """Return one valid row per ``insert_id``. Duplicate deliveries match in every column."""
    return filter_valid_inserts(inserts).select("insert_id", *RATES).distinct()


def append_complete_batches(warehouse: Warehouse, inserts: DataFrame) -> DataFrame:
    """Append batches with no nulls in required columns, and reject the other batches in full.

    Returns one row per batch. Rejected batches are also recorded in `REJECTED_BATCHES`.
    """
    deduplicated = inserts.select("insert_id", "batch_id", *RATES).distinct()
    null_counts = [
        count_if(isnull(column)).alias(name) for name, column in _NULL_COUNTS.items()
    ]
    report = materialize(
        deduplicated.groupBy("batch_id")
        .agg(F.count("*").alias("row_count"), *null_counts)
        .withColumn("accepted", greatest(*_NULL_COUNTS) == 0)
        .withColumn(
            "rows_appended", when(col("accepted"), col("row_count")).otherwise(0)
        )
    )
    rejected = report.filter(~col("accepted"))
    warehouse.append(
        RATES_TABLE, Groups(inserts, ["batch_id"]).join(deduplicated, rejected, "anti")
    )
    if count := warehouse.append_missing(REJECTED_BATCHES, rejected, ["batch_id"]):
        log.error(
            "Refused %d batches; see %s", count, warehouse.identifier(REJECTED_BATCHES)
        )
    return report


def get_existing_keys(stored: DataFrame, key: Sequence[str] = LOAD_KEY) -> DataFrame:
    """Return the distinct keys in ``stored``."""
    return stored.select(*key).distinct()


def exclude_existing_keys(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str] = LOAD_KEY
) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored``, without deduplicating them."""
    new_rows = Groups(incoming, key).join(
        incoming, get_existing_keys(stored, key), "anti"
    )
    return new_rows.select(*incoming.columns)


def append_new(
    warehouse: Warehouse, incoming: DataFrame, key: Sequence[str] = LOAD_KEY
) -> DataFrame:
    """Append and return the rows whose key is not yet in the rates table.

    The key must include the date, since only the partitions for the incoming dates are read.
    """
    stored = warehouse.read_dates_of(RATES_TABLE, incoming)
    new_rows = materialize(exclude_existing_keys(incoming, stored, key))
    if not new_rows.isEmpty():
        warehouse.append(RATES_TABLE, new_rows)
    return new_rows


def upsert(warehouse: Warehouse, inserts: DataFrame) -> DataFrame:
    """Upsert the latest insert per date and currency pair, replacing all stored rows for that key.

    Returns the applied inserts with their ``origin``: updated or inserted. Partitions without
    inserts are untouched, and rerunning completes an interrupted merge.
    """
    candidates = filter_valid_inserts(inserts).select(*SEND_ORDER, *RATES)
    stored = warehouse.read_dates_of(RATES_TABLE, candidates)
    existing_keys = get_existing_keys(stored, RATE_KEY).withColumn(
        "origin", lit("updated")
    )
    latest_inserts = materialize(
        last_row_per_key(candidates, RATE_KEY, SEND_ORDER)
        .join(existing_keys, RATE_KEY, "left")
        .select(*RATES, coalesce("origin", lit("inserted")).alias("origin"))
    )
    warehouse.merge(RATES_TABLE, latest_inserts.drop("origin"), _replace_rows_by_key)
    return latest_inserts


def with_merge_action(rates: DataFrame, winners: DataFrame) -> DataFrame:
    """Mark each row of a merged table as updated, inserted or kept by an `upsert`."""
    with_origin = Groups(rates, RATE_KEY).join(rates, winners.drop("rate"), "left")
    return with_origin.fillna({"origin": "kept"})


def _replace_rows_by_key(stored: DataFrame, winners: DataFrame) -> DataFrame:
    return Groups(stored, RATE_KEY).join(stored, winners, "anti").unionByName(winners)
