"""Helpers for running streams that store their checkpoints and output in a warehouse.

Late data must never be dropped, so no watermark could evict entries from Spark's state store, and
custom stateful operators would process all rows of a hot key in one task. These streams keep their
state in warehouse tables instead. On restart Spark replays the last uncommitted batch, and every
sink is idempotent, which gives exactly-once semantics.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ratehouse.sources import files
from ratehouse.sources.tables import Table
from ratehouse.sources.warehouse import Combine, Warehouse

# A batch rewrites only the buckets that contain its keys.
STATE_BUCKETS = 64


def has_started(warehouse: Warehouse, table: Table) -> bool:
    """Return whether a checkpoint exists for the stream that maintains ``table``."""
    return files.exists(warehouse.spark, _checkpoint_path(warehouse, table))


def start_table_stream(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start or resume the stream that updates ``table`` through ``process_batch``.

    With a ``trigger_interval`` such as "5 minutes", the query runs indefinitely. Otherwise it
    processes all available files and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.queryName(f"{warehouse.database}.{table.name}")
        .option("checkpointLocation", _checkpoint_path(warehouse, table))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def upsert_summary(
    warehouse: Warehouse, table: Table, batch_df: DataFrame, merge_fn: Combine
) -> None:
    """Upsert a batch into a table with one row per clustering key, leaving other keys unchanged."""
    keys = list(table.clustered_by)
    batch_keys_df = batch_df.select(*keys).distinct()

    def merge_affected_keys(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        merged_df = merge_fn(existing_df.join(batch_keys_df, keys, "semi"), updates_df)
        return existing_df.join(batch_keys_df, keys, "anti").unionByName(merged_df)

    warehouse.merge(table, batch_df, merge_affected_keys)


def _checkpoint_path(warehouse: Warehouse, table: Table) -> str:
    return f"{warehouse.root}/checkpoints/{table.name}"
