"""An as-of join built from a union, a window and an equi-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    desc_nulls_last,
    isnull,
    last,
    struct,
    when,
)

from ratehouse.operators.groups import Groups


def with_rate_as_of(
    rows: DataFrame, rates: DataFrame, keys: Sequence[str], same_day: bool
) -> DataFrame:
    """Add an ``as_of`` struct with the key's latest earlier date and the lowest rate on that date.

    If ``same_day`` is true, the row's own date also matches. ``rates`` must have no skewed keys.
    ``rows`` may be skewed, because only its distinct key and date pairs enter the window.
    """
    join_keys = [*keys, "date"]
    lookup_dates = rows.select(*join_keys).distinct()
    timeline = rates.select(*join_keys, "rate").unionByName(
        lookup_dates, allowMissingColumns=True
    )
    rate_order = desc_nulls_last("rate") if same_day else desc_nulls_first("rate")
    window = (
        Window.partitionBy(*keys)
        .orderBy("date", rate_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    observation = when(col("rate").isNotNull(), struct("date", "rate"))
    forward_filled = timeline.withColumn(
        "as_of", last(observation, ignorenulls=True).over(window)
    )
    return Groups(rows, join_keys).join(
        rows, forward_filled.filter(isnull("rate")).drop("rate"), "left"
    )
