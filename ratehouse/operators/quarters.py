"""Trailing windows whose output can be written to date partitions without another shuffle.

Partitioning a window by key puts every date in every task, so all rows would need another shuffle
before the write. Here each task processes one calendar quarter for many keys instead. Only the
first rows of each key's quarter depend on earlier quarters, so only those need a second pass.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, isnull, lead, row_number, struct, trunc, when

from ratehouse.operators.groups import Groups, sample_for_size_estimate
from ratehouse.operators.rows import Order, cached, estimate_task_count


class QuarterlyGroups(Groups):
    """`Groups` for time series whose trailing windows are ordered by ``date`` first.

    If ``keeps_dates_together`` is true, the output of `with_trailing` needs no repartitioning by
    date. It is false if the table fits in one wave of tasks or a key is oversized on a single date.
    """

    def __init__(self, size_source: DataFrame, keys: Sequence[str]):
        with cached(
            sample_for_size_estimate(size_source.select(*keys, "date"))
        ) as sample:
            super().__init__(sample, keys, is_sampled=True)
            self._tasks = estimate_task_count(size_source.sparkSession, self.size)
            self.keeps_dates_together = (
                self._tasks > 0
                and Groups(sample, [*keys, "date"], is_sampled=True).split(sample)[1]
                is None
            )

    def settled(self, rows: DataFrame) -> DataFrame:
        """Materialize like `Groups.settled`, except in the quarterly plan, which has no skew split."""
        return rows if self.keeps_dates_together else super().settled(rows)

    def with_trailing(
        self,
        rows: DataFrame,
        order: Order,
        lookback: int,
        **columns: Callable[[WindowSpec], Column]
    ) -> DataFrame:
        """Add window columns over at most ``lookback`` preceding rows. Split skewed keys by day."""
        if not self.keeps_dates_together:
            return super().with_trailing(rows, order, lookback, **columns)

        def build_window_columns(window: WindowSpec) -> dict[str, Column]:
            return {name: window_fn(window) for name, window_fn in columns.items()}

        bucket_columns = {"_quarter": trunc("date", "quarter")}
        bucket_keys = ["_quarter", *self.keys]
        if self._is_oversized is not None:
            bucket_columns["_day"] = when(self._is_oversized, col("date"))
            bucket_keys.append("_day")
        bucketed = rows.withColumns(bucket_columns).select(
            *bucket_columns, *rows.columns
        )
        # Each task writes one file per date in its quarter, so give it twice the usual row count.
        bucketed = bucketed.repartitionByRange(self._tasks // 2, *bucket_keys)
        bucket_window = Window.partitionBy(*bucket_keys).orderBy(*order)
        numbered = bucketed.withColumn("_number", row_number().over(bucket_window))
        is_head = col("_number") <= lookback
        interior_rows = numbered.withColumns(
            build_window_columns(bucket_window)
        ).filter(~is_head)

        is_tail = isnull(lead(struct("date"), lookback).over(bucket_window))
        boundary_rows = numbered.withColumn("_is_tail", is_tail).filter(
            is_head | col("_is_tail")
        )
        key_window = Window.partitionBy(*self.keys).orderBy(*order, "_number")
        head_rows = (
            self.spread(boundary_rows)
            .withColumns(build_window_columns(key_window))
            .filter(is_head)
        )
        rebalanced = head_rows.select(*rows.columns, *columns).hint("rebalance", "date")
        return interior_rows.select(*rebalanced.columns).union(rebalanced)
