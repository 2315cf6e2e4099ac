"""Coverage reports for the rates table: duplicates, gaps, freshness and distinct counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    date_format,
    datediff,
    desc,
    explode,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from ratehouse.functions.dates import is_weekday
from ratehouse.models.pairs import pair_date_window, build_pair_histories, with_changes
from ratehouse.operators.groups import Groups
from ratehouse.schemas import PAIR_KEY, RATE_KEY, RATES
from ratehouse.sources.scratch import materialize
from ratehouse.sources.tables import RATES_TABLE
from ratehouse.sources.warehouse import Warehouse

# A sketch keeps 2**14 hashes: counts are exact up to that, with a 0.8% standard error above it.
_SKETCH_BITS = 14

# Merge the scan tasks' sketches in two stages so that no single task receives them all.
_MERGE_GROUPS_PER_MONTH = 256


def get_distinct_rows(rates: DataFrame) -> DataFrame:
    """Return distinct rows with their ``copies`` count and the number of distinct rates per key."""

    def count_copies(df: DataFrame) -> DataFrame:
        return df.groupBy(*RATES).agg(count("*").alias("copies"))

    return Groups(rates, RATE_KEY).with_totals(
        rates, count_copies, rates_for_key=count("*")
    )


def deduplicate(warehouse: Warehouse, rates: DataFrame) -> DataFrame:
    """Overwrite the rates table with the result of `get_distinct_rows` and return those rows."""
    distinct_rows = materialize(get_distinct_rows(rates))
    warehouse.replace(RATES_TABLE, distinct_rows)
    return distinct_rows


def find_gaps(rates: DataFrame) -> DataFrame:
    """Find the ranges of expected dates missing between each pair's first and last row.

    A date is expected if it is a weekday with at least one row in the table.
    """
    pair_dates = Groups(rates, PAIR_KEY).thinned(
        rates.select(*RATE_KEY), DataFrame.distinct
    )
    # The calendar has one narrow row per date, so it is safe to broadcast at any table size.
    pair_dates = pair_dates.repartition(*PAIR_KEY).join(
        broadcast(_build_expected_calendar(rates)), "date"
    )

    # A weekend row can start or end a pair's date range, but it does not split a gap.
    is_boundary = isnull(lag("date").over(pair_date_window())) | isnull(
        lead("date").over(pair_date_window())
    )
    observed_dates = pair_dates.withColumn("is_end", is_boundary).filter(
        is_weekday("date") | col("is_end")
    )
    return observed_dates.select(
        *PAIR_KEY,
        lag("next_expected").over(pair_date_window()).alias("gap_start"),
        col("last_expected").alias("gap_end"),
        (col("before") - lag("through").over(pair_date_window())).alias("missing_days"),
    ).filter(col("missing_days") > 0)


def compute_backfill_ranges(gaps: DataFrame, merge_within_days: int = 7) -> DataFrame:
    """Merge the gaps from `find_gaps` into date ranges to request for each base currency.

    One request fetches every target of a base, so gaps that overlap, or start at most
    ``merge_within_days`` after another ends, are merged into one range.
    """
    gaps_by_start = gaps.groupBy("base_currency", "gap_start").agg(
        F.max("gap_end").alias("gap_end"),
        count("*").alias("gaps"),
        F.sum("missing_days").alias("missing_rates"),
    )
    base_window = Window.partitionBy("base_currency").orderBy("gap_start")
    covered_through = F.max("gap_end").over(
        base_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        gaps_by_start.withColumn(
            "is_apart", datediff("gap_start", covered_through) > merge_within_days
        )
        .withColumn("range", count_if("is_apart").over(base_window))
        .groupBy("base_currency", "range")
        .agg(
            F.min("gap_start").alias("start_date"),
            F.max("gap_end").alias("end_date"),
            F.sum("gaps").alias("gaps"),
            F.sum("missing_rates").alias("missing_rates"),
        )
        .drop("range")
    )


def compute_freshness(rates: DataFrame) -> DataFrame:
    """Return each pair's latest rate, lag behind the table's max date, and last change date."""
    rate_changed = ~col("rate").eqNullSafe(col("previous_rate"))
    histories = with_changes(build_pair_histories(rates))
    latest = histories.groupBy(*PAIR_KEY).agg(
        F.max("date").alias("last_date"),
        max_by("rate", "date").alias("rate"),
        F.max(when(rate_changed, col("date"))).alias("unchanged_since"),
    )
    days_behind = datediff(rates.agg(F.max("date")).scalar(), "last_date")
    return latest.select(
        *PAIR_KEY,
        "last_date",
        "rate",
        days_behind.alias("days_behind"),
        "unchanged_since",
    )


def estimate_distinct_counts(rates: DataFrame) -> DataFrame:
    """Count rows and estimate distinct targets, pairs and keys by month, by year and overall.

    Monthly sketches are built in one pass and unioned for longer periods. Theta sketches depend
    only on the set of values, so duplicates and row order do not affect the estimates.
    """
    columns_by_metric = {
        "targets": ["target_currency"],
        "pairs": PAIR_KEY,
        "rate_keys": RATE_KEY,
    }
    sketches = [
        theta_sketch_agg(xxhash64(*columns), _SKETCH_BITS).alias(name)
        for name, columns in columns_by_metric.items()
    ]
    salt = pmod(spark_partition_id(), lit(_MERGE_GROUPS_PER_MONTH))
    salted = rates.withColumns({"month": trunc("date", "month"), "share": salt})
    monthly = salted.groupBy("month", "share").agg(
        count("*").alias("row_count"), *sketches
    )
    periods = [
        date_format("month", "yyyy-MM"),
        date_format("month", "yyyy"),
        lit("all"),
    ]
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in columns_by_metric
    ]
    return (
        monthly.withColumn("period", explode(array(*periods)))
        .groupBy("period")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def _build_expected_calendar(rates: DataFrame) -> DataFrame:
    """Return each date with running counts of expected dates and the previous and next one."""
    expected_date = when(is_weekday("date"), col("date"))
    date_window = Window.orderBy("date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = Window.orderBy(desc("date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    dates = rates.select("date").distinct()
    return dates.select(
        "date",
        count(expected_date).over(preceding_window).alias("before"),
        count(expected_date).over(date_window).alias("through"),
        F.max(expected_date).over(preceding_window).alias("last_expected"),
        F.min(expected_date).over(following_window).alias("next_expected"),
    )
