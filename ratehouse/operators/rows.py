"""Helpers for selecting, caching and repartitioning rows."""

import datetime
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, max_by, min_by, struct

from ratehouse.functions.dates import is_in_dates
from ratehouse.session import (
    SPLIT_BYTES_SETTING,
    set_default_conf,
    get_shuffle_partitions,
    task_rows,
)

Order = Sequence[Column | str]

# Narrow rows use over ten times their Parquet size in memory during a shuffle.
_SORTED_SPLIT_BYTES = 16 * 1024**2


def evaluate_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it. It does not
    inline through a generator, so the columns are produced by a single-row generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for ``row_count`` rows, in full waves, or 0 if one wave is enough."""
    tasks_per_wave = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    num_waves = math.ceil(row_count / task_rows(spark) / tasks_per_wave)
    return num_waves * tasks_per_wave if num_waves > 1 else 0


def repartition_for_size(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys`` if needed, scaling the partition count with ``row_count``.

    AQE coalesces the partitions of a window or an aggregate, but never splits them.
    """
    num_partitions = estimate_task_count(rows.sparkSession, row_count)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def limit_split_size(spark: SparkSession, row_count: int) -> None:
    """Reduce the input split size if shuffling ``row_count`` rows requires a map-side sort.

    Up to the bypass merge threshold, rows are streamed to partitions; above it, a task buffers all
    its input. Files are split only when a job runs, so the smaller size stays set on the session.
    An explicitly configured split size is not overridden.
    """
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if estimate_task_count(spark, row_count) > bypass_threshold:
        set_default_conf(spark, SPLIT_BYTES_SETTING, _SORTED_SPLIT_BYTES)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it fits in one task. Triggers a count."""
    return (
        broadcast(lookup)
        if lookup.count() <= task_rows(lookup.sparkSession)
        else lookup
    )


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, **agg_exprs: Column
) -> DataFrame:
    """Return the first row per key by ``order``, with optional aggregates over the key's rows."""
    return _select_row_per_key(rows, keys, order, min_by, agg_exprs)


def last_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, **agg_exprs: Column
) -> DataFrame:
    """Return the last row per key by ``order``, with optional aggregates over the key's rows."""
    return _select_row_per_key(rows, keys, order, max_by, agg_exprs)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    select_fn: Callable,
    agg_exprs: dict[str, Column],
) -> DataFrame:
    # Use an aggregate rather than a window so that each task shuffles only one row per key.
    values = struct(*(name for name in rows.columns if name not in keys))
    selected = rows.groupBy(*keys).agg(
        select_fn(values, struct(*order)).alias("_row"),
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )
    return selected.select(*keys, "_row.*", *agg_exprs)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``place``.

    Spark applies the limit within each task before the shuffle, so skewed keys are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def collect_distinct_dates(
    rows: DataFrame, date_col: Column | str = "date"
) -> list[datetime.date]:
    """Collect the sorted, distinct non-null dates. Their cardinality is low at any table size."""
    dates = rows.select(date_col).dropna().distinct()
    return sorted(row[0] for row in dates.collect())


def filter_to_matching_dates(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Keep rows whose ``date`` occurs in ``other``. Unlike a semi join, this prunes the scan."""
    return rows.filter(is_in_dates("date", collect_distinct_dates(other)))
