"""Distributed sorting, row numbering and prefix sums for data too large for a single task.

The sorted rows are range-partitioned into slices. Each slice is processed independently, and a
summary with one row per slice and group supplies the offset from earlier slices. Callers pass at
most one group per task, so the summary is small enough to broadcast at any table size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from ratehouse.operators.rows import Order, estimate_task_count
from ratehouse.session import get_shuffle_partitions
from ratehouse.sources.scratch import checkpoint, materialize


def sort_balanced(rows: DataFrame, order: Order) -> DataFrame:
    """Sort globally, keeping partitions balanced even when many rows share a sort key."""
    return _with_source_partition_id(rows).orderBy(*order, "_reader").drop("_reader")


def repartition_by_balanced_range(
    rows: DataFrame, order: Order, row_count: int = 0
) -> DataFrame:
    """Range-partition rows into partitions of similar row counts, even when sort keys are tied.

    The partition count is explicit because AQE coalesces by bytes, and duplicates compress to
    almost nothing. It scales with ``row_count`` when the caller provides one.
    """
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession),
        estimate_task_count(rows.sparkSession, row_count),
    )
    return (
        _with_source_partition_id(rows)
        .repartitionByRange(num_partitions, *order, "_reader")
        .drop("_reader")
    )


def number_rows(rows: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Sort globally and add a 1-based row number."""
    return _number_slices(checkpoint(_sort_into_slices(rows, order)), [], output_col)


def number_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_col: str,
    row_count: int = 0,
) -> DataFrame:
    """Add a 1-based row number within each of a few large groups."""
    return _number_slices(
        materialize(_sort_into_slices(rows, [*keys, *order], row_count)),
        keys,
        output_col,
    )


def with_large_group_prefix_sums(
    rows: DataFrame, keys: Sequence[str], order: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add `exclusive_prefix_sum` to the rows of a few large groups."""
    slice_keys = [*keys, "_slice"]
    sliced = materialize(_sort_into_slices(rows, [*keys, *order]))
    slice_totals = sliced.groupBy(*slice_keys).agg(F.sum(value_col).alias(value_col))
    offsets = slice_totals.select(
        *slice_keys, exclusive_prefix_sum(value_col, keys, ["_slice"]).alias("_carried")
    )
    prefix_sum = col("_carried") + exclusive_prefix_sum(value_col, slice_keys, order)
    return broadcast_join_summary(sliced, offsets, slice_keys).select(
        *rows.columns, prefix_sum.alias(output_col)
    )


def exclusive_prefix_sum(value_col: str, keys: Sequence[str], order: Order) -> Column:
    """Return the sum of ``value_col`` over the group's preceding rows (0 for the first row)."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(window), lit(0))


def broadcast_join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join a summary with one row per large group or slice. The join is null-safe."""
    keyed_summary = summary.withColumn("_key", struct(*keys)).drop(*keys)
    return rows.join(broadcast(keyed_summary), struct(*keys) == col("_key")).drop(
        "_key"
    )


def _with_source_partition_id(rows: DataFrame) -> DataFrame:
    """Add the source partition ID as a tiebreaker for equal rows.

    Unlike a random salt, this sends each row to the same partition when a task is retried.
    """
    return rows.withColumn("_reader", spark_partition_id())


def _sort_into_slices(rows: DataFrame, order: Order, row_count: int = 0) -> DataFrame:
    """Range-partition rows into sorted slices, with consecutive ``_place`` values in each.

    The range boundaries are nondeterministic, so materialize the result before reading it twice.
    """
    position_columns = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return (
        repartition_by_balanced_range(rows, order, row_count)
        .sortWithinPartitions(*order)
        .withColumns(position_columns)
    )


def _number_slices(
    sliced: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    slice_stats = sliced.groupBy(*slice_keys).agg(
        count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    offset = exclusive_prefix_sum("_rows", keys, ["_slice"]) - col("_first") + 1
    return (
        broadcast_join_summary(
            sliced, slice_stats.select(*slice_keys, offset.alias("_shift")), slice_keys
        )
        .withColumn(output_col, col("_place") + col("_shift"))
        .drop("_slice", "_place", "_shift")
    )
