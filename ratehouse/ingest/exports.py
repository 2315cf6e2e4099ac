"""Export rates as JSON documents or a numbered extract, or rewrite them in a clustered layout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    map_from_entries,
    sort_array,
    struct,
    to_json,
)

from ratehouse.functions.dates import date_literal, parse_date_range
from ratehouse.functions.numbers import is_finite
from ratehouse.models.pairs import lowest_rates
from ratehouse.operators.groups import Groups
from ratehouse.operators.ordering import repartition_by_balanced_range, number_rows
from ratehouse.schemas import RATES
from ratehouse.sources.scratch import materialize
from ratehouse.sources.tables import RATES_TABLE
from ratehouse.sources.warehouse import Warehouse


def build_daily_documents(rates: DataFrame) -> DataFrame:
    """Build one JSON ``body`` per date and base currency in the daily API response format.

    JSON has no NaN or infinity and allows one value per key, so each target gets its minimum
    finite rate. Heavily duplicated groups are pre-aggregated, so no task receives much more data
    than its documents contain.
    """
    key = ["date", "base_currency"]
    finite_rates = Groups(rates, key).thinned(
        rates.filter(is_finite("rate")).select(*RATES), lowest_rates
    )
    min_rates = lowest_rates(finite_rates.repartition(*key))
    entries = sort_array(collect_list(struct("target_currency", "rate")))
    document = struct(
        col("base_currency").alias("base"),
        "date",
        map_from_entries(entries).alias("rates"),
    )
    return min_rates.groupBy(*key).agg(
        count("*").alias("quotes"), to_json(document).alias("body")
    )


def export_daily_documents(rates: DataFrame, path: str) -> DataFrame:
    """Write `build_daily_documents` output to a new folder as JSON Lines, partitioned by date."""
    documents = materialize(build_daily_documents(rates))
    partitioned = repartition_by_balanced_range(documents, ["date", "base_currency"])
    partitioned.select("date", "body").write.partitionBy("date").text(path)
    return documents


def filter_date_range(
    rates: DataFrame, start: str, end: str | None = None
) -> DataFrame:
    """Keep rows from ``start`` through ``end`` (default: today). Invalid bounds raise eagerly."""
    return rates.filter(
        col("date").between(*map(date_literal, parse_date_range(start, end)))
    )


def build_numbered_extract(
    rates: DataFrame, start: str, end: str | None = None
) -> DataFrame:
    """Return the rows in an inclusive date range, numbered newest first in ``row_no``."""
    sort_order = [desc("date"), "target_currency", "base_currency", "rate"]
    selected = filter_date_range(rates, start, end).select(*RATES)
    return number_rows(selected, sort_order, "row_no").select("row_no", *RATES)


def rewrite_clustered(warehouse: Warehouse, rates: DataFrame) -> int:
    """Overwrite the rates table with ``rates`` so each file holds a contiguous currency range.

    Range partitioning splits a large date partition into files with separate currency ranges, so
    a query for one currency can skip the other files using their statistics.
    """
    partitioned = repartition_by_balanced_range(
        rates, ["date", "target_currency", "base_currency"], rates.count()
    )
    return warehouse.replace(RATES_TABLE, partitioned, gather=False)


def summarize_partitions(rates: DataFrame) -> DataFrame:
    """Return the row count and the count and range of target currencies for each date."""
    key = ["date", "target_currency"]
    return (
        Groups(rates, key)
        .aggregated(rates, lambda df: df.groupBy(*key).count())
        .groupBy("date")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("currencies"),
            F.min("target_currency").alias("first_currency"),
            F.max("target_currency").alias("last_currency"),
        )
    )
