"""Incremental refresh of the daily mart, without rebuilding unaffected history."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_sub, greatest, input_file_name, lit

from ratehouse.functions.dates import date_literal
from ratehouse.models.marts import (
    ROLLING_WINDOW_ROWS,
    DAILY_MART,
    get_latest_rows,
    with_rolling_average,
)
from ratehouse.operators.groups import Groups
from ratehouse.operators.quarters import QuarterlyGroups
from ratehouse.operators.rows import broadcast_if_small
from ratehouse.session import task_rows
from ratehouse.sources.scratch import materialize
from ratehouse.sources.warehouse import Warehouse, collect_partition_values

_TARGET_KEY = ["target_currency"]

# Successive lookback ranges, in days, for finding a currency's earlier rows. The last is unbounded.
_LOOK_BACK_DAYS = [14, 120, None]

# Files count as small when one task's target row count spans more than this many files.
_MAX_FILES_PER_TASK = 200


def refresh_daily_mart(
    warehouse: Warehouse, rates: DataFrame, new_rates: DataFrame
) -> DataFrame:
    """Incrementally refresh the stored mart for ``new_rates`` and return the recomputed rows.

    Each affected target currency is recomputed from its earliest new date onward. The source is
    ``rates``, which must already include ``new_rates``, so the refresh is idempotent. Only the
    affected date partitions are overwritten, and the result is read back from the mart.
    """
    if not warehouse.exists(DAILY_MART):
        raise RuntimeError(
            f"{DAILY_MART.name} has to be built before it can be refreshed"
        )
    start_dates = broadcast_if_small(
        materialize(new_rates.groupBy(*_TARGET_KEY).agg(F.min("date").alias("since")))
    )
    is_affected = col("date") >= col("since")
    recent_rates = rates.filter(
        col("date") >= date_literal(start_dates.agg(F.min("since")).first()[0])
    )
    groups = QuarterlyGroups(recent_rates, _TARGET_KEY)
    affected = groups.join(recent_rates, start_dates, "inner").filter(is_affected)

    if partition_dates := collect_partition_values(DAILY_MART, affected):
        rows = reduce(
            DataFrame.unionByName, _read_lookback_rows(rates, start_dates), affected
        )
        recomputed = with_rolling_average(groups.settled(rows), groups).filter(
            is_affected
        )
        existing = warehouse.read(DAILY_MART, partition_dates)
        unaffected = groups.join(existing, start_dates, "left").filter(
            ~is_affected.eqNullSafe(True)
        )
        needs_shuffle = not (
            groups.keeps_dates_together and _can_skip_shuffle(existing, start_dates)
        )
        warehouse.replace(
            DAILY_MART,
            unaffected.unionByName(recomputed),
            needs_shuffle,
            partition_dates,
        )
    refreshed = groups.join(
        warehouse.read(DAILY_MART, partition_dates), start_dates, "inner"
    )
    return refreshed.filter(is_affected).select(*DAILY_MART.columns)


def _can_skip_shuffle(existing: DataFrame, start_dates: DataFrame) -> bool:
    """Return whether unaffected rows can be rewritten without a shuffle.

    Skipping the shuffle adds files on every refresh, so they are compacted once they become small.
    """
    target_task_rows = task_rows(existing.sparkSession)
    if start_dates.count() > target_task_rows:
        return False
    rows_per_file = (
        existing.select(input_file_name().alias("file")).groupBy("file").count()
    )
    avg_file_rows = rows_per_file.agg(avg("count")).first()[0]
    return (
        avg_file_rows is None or avg_file_rows >= target_task_rows / _MAX_FILES_PER_TASK
    )


def _read_lookback_rows(rates: DataFrame, start_dates: DataFrame) -> list[DataFrame]:
    """Return DataFrames that include the six rows before each target currency's ``since`` date.

    The lookback is widened only for currencies with too few rows in the more recent range.
    """
    required_rows = ROLLING_WINDOW_ROWS - 1
    batches = []
    pending = start_dates.withColumn("before", col("since"))
    for days in _LOOK_BACK_DAYS:
        start = date_sub("since", days) if days else lit(None).cast("date")
        pending = pending.withColumn(
            "start", greatest(start, lit("0001-01-01").cast("date"))
        )
        scan_start, scan_end = pending.agg(F.min("start"), F.max("before")).first()
        if scan_end is None:
            break
        date = col("date")
        scanned = rates.filter(
            (date >= date_literal(scan_start)) & (date < date_literal(scan_end))
        )
        joined = Groups(scanned, _TARGET_KEY).join(scanned, pending, "inner")
        in_range = joined.filter((date >= col("start")) & (date < col("before")))
        latest_rows = materialize(
            get_latest_rows(in_range.drop("start", "before"), required_rows)
        )
        batches.append(latest_rows.drop("place"))
        pending = pending.join(
            latest_rows.filter(col("place") == required_rows), _TARGET_KEY, "anti"
        )
        pending = pending.withColumn("before", col("start"))
    return batches
