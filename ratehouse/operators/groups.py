"""Skew-aware windows and joins.

A window sends each group to one task, and adaptive query execution (AQE) splits neither windows
nor joins against an aggregate. `Groups` detects the few skewed keys that exceed one task's share
of the rows and uses a separate plan for them. All other keys use the standard window or join.
"""

import datetime
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    grouping_id,
    isnull,
    sequence,
    xxhash64,
)

from ratehouse.functions.dates import is_in_dates
from ratehouse.operators.ordering import (
    number_large_groups,
    with_large_group_prefix_sums,
    exclusive_prefix_sum,
    broadcast_join_summary,
)
from ratehouse.operators.rows import (
    Order,
    cached,
    repartition_for_size,
    estimate_task_count,
)
from ratehouse.session import get_group_row_limit, get_shuffle_partitions
from ratehouse.sources.scratch import materialize

# Expected number of sampled rows for a group at the size limit.
_SAMPLE_ROWS_PER_GROUP = 200

# Maximum number of skewed keys inlined in a plan, unless the shuffle partition count is higher.
_MAX_LISTED_KEYS = 1000

# An aggregation whose grouping columns include the `Groups` keys.
Aggregate = Callable[[DataFrame], DataFrame]


class Groups:
    """Skew-aware operations on rows grouped by ``keys``, using group sizes from ``size_source``.

    ``size_source`` is scanned on construction. It can be the rows to be processed, or any
    table that is cheaper to read and whose groups are at least as large. Sizes only affect the
    plan: every operation returns the same rows regardless of which keys count as oversized.
    ``size`` is the estimated row count of ``size_source``, or 0 if it fits in a single task.
    """

    def __init__(
        self, size_source: DataFrame, keys: Sequence[str], *, is_sampled: bool = False
    ):
        self.keys = list(keys)
        sample = (
            size_source
            if is_sampled
            else sample_for_size_estimate(size_source.select(*keys))
        )
        self.size, self._task_rows, oversized = _find_oversized_groups(
            sample, self.keys
        )
        self._oversized_rows = int(sum(group["_size"] for group in oversized))
        self._is_oversized = (
            _is_in_groups(oversized, sample, self.keys) if oversized else None
        )

    @classmethod
    def by_each(
        cls, size_source: DataFrame, *key_lists: Sequence[str]
    ) -> list["Groups"]:
        """Create one `Groups` per key list from a single scan."""
        columns = dict.fromkeys(key for keys in key_lists for key in keys)
        with cached(sample_for_size_estimate(size_source.select(*columns))) as sample:
            return [cls(sample, keys, is_sampled=True) for keys in key_lists]

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows of regular groups and of oversized groups (None if there are none)."""
        if self._is_oversized is None:
            return rows, None
        return rows.filter(~self._is_oversized.eqNullSafe(True)), rows.filter(
            self._is_oversized
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition rows of regular groups by key, if needed to keep task sizes bounded."""
        return repartition_for_size(rows, self.keys, self.size)

    def thinned(self, rows: DataFrame, aggregate: Aggregate) -> DataFrame:
        """Pre-aggregate oversized groups with ``aggregate``, leaving other rows unchanged."""
        regular, oversized = self.split(rows)
        return (
            regular if oversized is None else regular.unionByName(aggregate(oversized))
        )

    def aggregated(self, rows: DataFrame, aggregate: Aggregate) -> DataFrame:
        """Apply ``aggregate`` where most groups are too small to benefit from map-side aggregation.

        Without repartitioning first, a scan task would hold an entry for nearly every input row.
        """
        if not estimate_task_count(rows.sparkSession, self.size):
            return aggregate(rows)
        regular, oversized = self.split(rows)
        result = aggregate(self.spread(regular))
        return result if oversized is None else result.unionByName(aggregate(oversized))

    def settled(self, rows: DataFrame) -> DataFrame:
        """Materialize an intermediate result if the next operation would read it twice."""
        return rows if self._is_oversized is None else materialize(rows)

    def join(
        self, rows: DataFrame, lookup: DataFrame, how: str, spread: bool = False
    ) -> DataFrame:
        """Run an inner, left, semi or anti join with ``lookup``, which must have one row per key.

        Set ``spread`` to repartition both sides first when the lookup is too large to broadcast.
        """
        regular, oversized = self.split(rows)
        regular_lookup, oversized_lookup = self.split(lookup)
        if spread:
            regular = self.spread(regular)
            regular_lookup = self.spread(regular_lookup)
        joined = regular.join(regular_lookup, self.keys, how)
        if oversized is None:
            return joined
        return joined.unionByName(
            oversized.join(broadcast(oversized_lookup), self.keys, how)
        )

    def with_totals(
        self, rows: DataFrame, aggregate: Aggregate | None = None, **agg_exprs: Column
    ) -> DataFrame:
        """Add group-level aggregates to each row, after applying ``aggregate`` if it is given.

        For regular groups, ``aggregate`` and ``agg_exprs`` share a single shuffle.
        """
        regular, oversized = self.split(rows)
        if aggregate is not None:
            regular = aggregate(regular.repartition(*self.keys))
            oversized = None if oversized is None else aggregate(oversized)
        window = Window.partitionBy(*self.keys)
        result = regular.withColumns(
            {name: expr.over(window) for name, expr in agg_exprs.items()}
        )
        if oversized is None:
            return result
        aliased_exprs = [expr.alias(name) for name, expr in agg_exprs.items()]
        summary = oversized.groupBy(*self.keys).agg(*aliased_exprs)
        return result.unionByName(broadcast_join_summary(oversized, summary, self.keys))

    def with_number(self, rows: DataFrame, order: Order, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        regular, oversized = self.split(rows)
        row_number = F.row_number().over(Window.partitionBy(*self.keys).orderBy(*order))
        result = self.spread(regular).withColumn(output_col, row_number.cast("bigint"))
        if oversized is None:
            return result
        return result.unionByName(self._number_oversized(oversized, order, output_col))

    def with_total_before(
        self, rows: DataFrame, order: Order, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the exclusive prefix sum of ``value_col`` within each group (0 for the first row)."""
        regular, oversized = self.split(rows)
        result = regular.withColumn(
            output_col, exclusive_prefix_sum(value_col, self.keys, order)
        )
        if oversized is None:
            return result
        return result.unionByName(
            with_large_group_prefix_sums(
                oversized, self.keys, order, value_col, output_col
            )
        )

    def with_trailing(
        self,
        rows: DataFrame,
        order: Order,
        lookback: int,
        **columns: Callable[[WindowSpec], Column],
    ) -> DataFrame:
        """Add window columns that use at most ``lookback`` preceding rows.

        An oversized group is split into blocks of consecutive rows. Each block overlaps the
        previous one by ``lookback`` rows, so the results match a window over the whole group.
        """
        regular, oversized = self.split(rows)
        if oversized is None:
            window = Window.partitionBy(*self.keys).orderBy(*order)
            window_columns = {
                name: window_fn(window) for name, window_fn in columns.items()
            }
            return self.spread(rows).withColumns(window_columns)
        block_size = max(self._task_rows // 4, lookback, 1)
        primary_block = F.expr(f"(_number - 1) div {block_size}")
        last_block = F.expr(f"(_number - 1 + {lookback}) div {block_size}")
        blocks = (
            self._number_oversized(oversized, order, "_number")
            .withColumn("_block", explode(sequence(primary_block, last_block)))
            .unionByName(regular, allowMissingColumns=True)
        )
        window = Window.partitionBy(*self.keys, "_block").orderBy(*order, "_number")
        return (
            repartition_for_size(blocks, [*self.keys, "_block"], self.size)
            .withColumns(
                {name: window_fn(window) for name, window_fn in columns.items()}
            )
            .filter(col("_block").eqNullSafe(primary_block))
            .drop("_block", "_number")
        )

    def with_rank(self, rows: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add each row's rank within its group by ``value_col`` descending, with nulls last."""
        regular, oversized = self.split(rows)
        rank = F.rank().over(Window.partitionBy(*self.keys).orderBy(desc(value_col)))
        result = regular.withColumn(output_col, rank.cast("bigint"))
        if oversized is None:
            return result
        numbered = number_large_groups(
            oversized, self.keys, [desc(value_col)], "_number"
        )
        tie_groups = Groups(numbered, [*self.keys, value_col])
        ranked = tie_groups.with_totals(numbered, **{output_col: F.min("_number")})
        return result.unionByName(ranked.drop("_number"))

    def median(self, rows: DataFrame, value_col: str) -> DataFrame:
        """Return each group's ``size`` and the exact ``median`` of the non-null ``value_col``."""
        values = rows.select(*self.keys, value_col)
        regular, oversized = self.split(values)
        window = Window.partitionBy(*self.keys)
        row_number = F.row_number().over(window.orderBy(value_col))
        window_columns = {"_number": row_number, "size": count("*").over(window)}
        numbered = self.spread(regular).withColumns(window_columns)
        if oversized is not None:
            numbered_oversized = self._number_oversized(
                oversized, [value_col], "_number"
            )
            sizes = numbered_oversized.groupBy(*self.keys).agg(count("*").alias("size"))
            numbered = numbered.unionByName(
                broadcast_join_summary(numbered_oversized, sizes, self.keys)
            )
        middle_rows = numbered.filter(
            (col("_number") * 2.0 - col("size")).between(0, 2)
        )
        if oversized is not None:
            middle_rows = self.spread(middle_rows)
        return middle_rows.groupBy(*self.keys, "size").agg(
            avg(value_col).alias("median")
        )

    def _number_oversized(
        self, oversized: DataFrame, order: Order, output_col: str
    ) -> DataFrame:
        return number_large_groups(
            oversized, self.keys, order, output_col, self._oversized_rows
        )


def get_max_group_size(rows: DataFrame, keys: Sequence[str]) -> int:
    """Return the exact row count of the largest group, or 0 for empty input."""
    return rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def sample_for_size_estimate(rows: DataFrame) -> DataFrame:
    """Return the sample that `Groups` uses to estimate group sizes."""
    return rows.sample(_sample_fraction(rows.sparkSession), seed=0)


def _sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLE_ROWS_PER_GROUP / get_group_row_limit(spark))


def _find_oversized_groups(
    sample: DataFrame, keys: list[str]
) -> tuple[int, int, list[Row]]:
    """Return the estimated row count, the per-task row threshold, and the groups that exceed it.

    The sample is used only for this estimate, never to compute results. At most one key per
    task can exceed an even share of the rows, which bounds the data collected or broadcast.
    """
    spark = sample.sparkSession
    group_row_limit = get_group_row_limit(spark)
    num_partitions = get_shuffle_partitions(spark)
    sizes = sample.groupingSets([keys, []], *keys).agg(
        (count("*") / _sample_fraction(spark)).alias("_size"),
        grouping_id().alias("_level"),
    )
    candidates = sizes.filter(col("_size") > group_row_limit).withColumn(
        "_hash", _key_hash(sample, keys)
    )
    top_sizes = candidates.orderBy(desc("_level"), desc("_size")).take(
        max(num_partitions, _MAX_LISTED_KEYS) + 1
    )
    if not top_sizes:
        return 0, group_row_limit, []
    grand_total, *largest_groups = top_sizes
    row_count = int(grand_total["_size"])
    threshold = max(
        group_row_limit,
        row_count // max(num_partitions, estimate_task_count(spark, row_count)),
    )
    return (
        row_count,
        threshold,
        [group for group in largest_groups if group["_size"] > threshold],
    )


def _is_in_groups(groups: list[Row], sample: DataFrame, keys: list[str]) -> Column:
    # The hash filter selects the keys. The per-column IN filters let the scan skip row groups.
    column_filters = [
        _null_safe_isin(key, {group[key] for group in groups}) for key in keys
    ]
    hash_filter = _key_hash(sample, keys).isin([group["_hash"] for group in groups])
    return reduce(operator.and_, [*column_filters, hash_filter])


def _key_hash(sample: DataFrame, keys: list[str]) -> Column:
    return xxhash64(*(col(key).cast(sample.schema[key].dataType) for key in keys))


def _null_safe_isin(column: str, values: set) -> Column:
    non_null = sorted(values - {None})
    are_dates = all(type(value) is datetime.date for value in non_null)
    in_filter = (
        is_in_dates(column, non_null) if are_dates else col(column).isin(non_null)
    )
    return in_filter | isnull(column) if None in values else in_filter
