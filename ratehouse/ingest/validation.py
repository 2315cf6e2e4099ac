"""Validation summaries for API responses, and quarantine tables for the invalid ones."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, size, when

from ratehouse.ingest.payloads import is_ok
from ratehouse.schemas import DAILY_PAYLOADS, RANGE_PAYLOADS
from ratehouse.sources.tables import Table
from ratehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DAILY_QUARANTINE = Table(
    "daily_quarantine", {**DAILY_PAYLOADS, "verdict": "string"}, dated_by="ds"
)
RANGE_QUARANTINE = Table(
    "range_quarantine",
    {**RANGE_PAYLOADS, "verdict": "string", "fetched_on": "date"},
    dated_by="fetched_on",
)


def summarize_daily_validation(decoded: DataFrame) -> DataFrame:
    """Return each daily response's validation result and, if valid, its quote count."""
    quote_count = when(is_ok(), size("rates").cast("bigint"))
    return decoded.select(
        "fetch_id", "feed_id", "ds", "verdict", quote_count.alias("quotes")
    )


def summarize_range_validation(decoded: DataFrame) -> DataFrame:
    """Return each request's validation result and, if valid, total and out-of-range quote counts."""
    out_of_range_days = F.filter(
        "days", lambda day: ~day["date"].between(col("start_date"), col("end_date"))
    )
    return decoded.select(
        "fetch_id",
        "start_date",
        "end_date",
        "verdict",
        when(is_ok(), _count_quotes(col("days"))).alias("quotes"),
        when(is_ok(), _count_quotes(out_of_range_days)).alias("quotes_outside"),
    )


def quarantine(warehouse: Warehouse, table: Table, decoded: DataFrame) -> int:
    """Append invalid responses, with their body and ``verdict``, to the quarantine table.

    Skips responses that are already quarantined and returns the number of rows added.
    """
    with_fetch_date = decoded.withColumn("fetched_on", col("fetched_at").cast("date"))
    quarantined_count = warehouse.append_missing(
        table, with_fetch_date.filter(~is_ok()), ["fetch_id"]
    )
    if quarantined_count:
        log.warning(
            "Refused %d answers; see %s", quarantined_count, warehouse.identifier(table)
        )
    return quarantined_count


def _count_quotes(days: Column) -> Column:
    return aggregate(
        days, lit(0).cast("bigint"), lambda acc, day: acc + size(day["rates"])
    )
