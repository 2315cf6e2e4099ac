"""Running totals over the insert stream, deduplicated so that each insert is counted once.

A ledger table records the batch in which each insert was first seen. Duplicates have the same
``sent_at``, so a batch reads only the ledger partitions for its own dates. Each total stores the ID
of the last batch applied to it, which makes batch replays idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, greatest, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from ratehouse.functions.dates import hour_start
from ratehouse.ingest.inserts import filter_valid_inserts
from ratehouse.models.marts import CURRENCY_MART, combined_stats, compute_currency_stats
from ratehouse.operators.rows import cached
from ratehouse.schemas import RATES
from ratehouse.sources.tables import Table
from ratehouse.sources.warehouse import Warehouse
from ratehouse.streaming.runner import (
    STATE_BUCKETS,
    has_started,
    start_table_stream,
    upsert_summary,
)

_INTAKE_COUNTS = ["deliveries", "inserts", "incomplete", "late"]

LIVE_CURRENCY_MART = Table(
    f"{CURRENCY_MART.name}_live",
    {**CURRENCY_MART.columns, "last_batch": "bigint"},
    clustered_by=["target_currency"],
    buckets=STATE_BUCKETS,
)
HOURLY_INTAKE = Table(
    "hourly_intake",
    {
        "hour_start": "timestamp_ntz",
        **dict.fromkeys([*_INTAKE_COUNTS, "last_batch"], "bigint"),
    },
    clustered_by=["hour_start"],
    buckets=STATE_BUCKETS,
)


def start_currency_stats(
    warehouse: Warehouse, inserts: DataFrame, rates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain `LIVE_CURRENCY_MART` over ``rates`` and all inserts so far.

    ``rates`` is aggregated only once, on the first run.
    """
    if not has_started(warehouse, LIVE_CURRENCY_MART):
        seed_df = compute_currency_stats(rates).withColumn("last_batch", lit(-1))
        warehouse.replace(LIVE_CURRENCY_MART, seed_df)
    stream_df = filter_valid_inserts(inserts).select(
        "insert_id", "sent_at", "target_currency", "rate"
    )
    return _start_totals_stream(
        warehouse,
        LIVE_CURRENCY_MART,
        stream_df,
        _compute_new_insert_stats,
        combined_stats,
        every,
    )


def start_hourly_intake(
    warehouse: Warehouse, inserts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count each hour's deliveries and distinct, incomplete and late inserts in `HOURLY_INTAKE`."""
    stream_df = inserts.select(
        "insert_id",
        "sent_at",
        greatest(*map(isnull, RATES)).alias("incomplete"),
        (datediff(col("sent_at").cast("date"), "date") > 1).alias("late"),
    )
    return _start_totals_stream(
        warehouse,
        HOURLY_INTAKE,
        stream_df,
        _compute_hourly_counts,
        _merge_hourly_counts,
        every,
    )


def read_totals(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a totals table without the ``last_batch`` state column."""
    return warehouse.read(table).drop("last_batch")


def _start_totals_stream(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    merge_totals_fn: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Start a stream that merges each batch's totals into ``table``.

    ``aggregate_fn`` receives deduplicated inserts with ``copies`` and ``is_new`` columns.
    """
    columns = {"insert_id": "bigint", "sent_on": "date", "first_batch": "bigint"}
    ledger = Table(
        f"{table.name}_ledger", columns, dated_by="sent_on", clustered_by=["insert_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_batch(existing_df: DataFrame, totals_df: DataFrame) -> DataFrame:
            applied_df = existing_df.filter(col("last_batch") == batch_id)
            pending_df = totals_df.join(applied_df, list(table.clustered_by), "anti")
            merged_df = merge_totals_fn(
                existing_df.drop("last_batch").unionByName(pending_df)
            )
            return merged_df.withColumn("last_batch", lit(batch_id))

        deduped_df = batch_df.groupBy(*batch_df.columns).agg(count("*").alias("copies"))
        seen_df = warehouse.read_dates_of(ledger, batch_df).drop("sent_on")
        is_new = isnull("first_batch") | (col("first_batch") == batch_id)
        with cached(deduped_df.join(seen_df, "insert_id", "left")) as inserts:
            batch_totals_df = aggregate_fn(inserts.withColumn("is_new", is_new))
            upsert_summary(warehouse, table, batch_totals_df, merge_batch)
            unseen_df = inserts.filter(isnull("first_batch"))
            warehouse.append(ledger, unseen_df.withColumn("first_batch", lit(batch_id)))

    with_date_df = stream_df.withColumn("sent_on", col("sent_at").cast("date"))
    return start_table_stream(warehouse, table, with_date_df, process_batch, every)


def _compute_new_insert_stats(inserts: DataFrame) -> DataFrame:
    return compute_currency_stats(inserts.filter("is_new"))


def _compute_hourly_counts(inserts: DataFrame) -> DataFrame:
    is_new = col("is_new")
    return inserts.groupBy(hour_start(col("sent_at")).alias("hour_start")).agg(
        F.sum("copies").alias("deliveries"),
        count_if(is_new).alias("inserts"),
        count_if(is_new & col("incomplete")).alias("incomplete"),
        count_if(is_new & col("late")).alias("late"),
    )


def _merge_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in _INTAKE_COUNTS)
    )
