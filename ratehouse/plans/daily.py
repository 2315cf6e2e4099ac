"""Daily job that loads API responses, rebuilds the marts and runs data quality checks."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratehouse.functions.dates import date_literal, parse_date
from ratehouse.ingest.landing import build_daily_objects, land_objects
from ratehouse.ingest.payloads import extract_daily_quotes, decode_daily_responses
from ratehouse.ingest.validation import DAILY_QUARANTINE, quarantine
from ratehouse.models.build import build_models
from ratehouse.models.checks import run_checks
from ratehouse.operators.rows import cached
from ratehouse.schemas import RATES
from ratehouse.sources.tables import RATES_TABLE, Table
from ratehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RATES_BY_RESPONSE = Table(
    "rates_by_answer",
    {"fetch_id": "bigint", **RATES},
    required=["fetch_id", *RATES],
    dated_by="date",
    clustered_by=["fetch_id"],
)


@dataclass(frozen=True)
class DailyRunResult:
    """Counts from a daily run. Rejected responses are stored in the quarantine table."""

    answers_refused: int
    rows_appended: int


def run_daily(
    warehouse: Warehouse, responses: DataFrame, ds: str | None = None
) -> DailyRunResult:
    """Land and load responses for logical date ``ds`` (default: all), then build and check models.

    Not idempotent: rows are appended without checking the table, so rerunning a date duplicates
    its rows. Use `load_new_responses` for an idempotent load.
    """
    if ds is not None:
        responses = responses.filter(col("ds") == date_literal(parse_date(ds)))
    with cached(decode_daily_responses(responses)) as decoded:
        land_objects(warehouse, build_daily_objects(decoded))
        result = DailyRunResult(
            answers_refused=quarantine(warehouse, DAILY_QUARANTINE, decoded),
            rows_appended=warehouse.append(RATES_TABLE, extract_daily_quotes(decoded)),
        )
    log.info("Appended %d rows", result.rows_appended)
    build_models(warehouse)
    run_checks(warehouse)
    return result


def load_new_responses(warehouse: Warehouse, responses: DataFrame) -> int:
    """Append valid responses not yet in `RATES_BY_RESPONSE` and return the appended row count.

    The table is its own checkpoint, so there is no separate state to fall out of sync. All rows
    of a response share a task, date and clustering key, so they are written to one file. Each
    response is therefore loaded atomically, even if the job fails mid-commit.
    """
    loaded = warehouse.read_dates_of(
        RATES_BY_RESPONSE, responses.withColumnRenamed("ds", "date")
    )
    pending = responses.join(loaded.select("fetch_id").distinct(), "fetch_id", "anti")
    return warehouse.append(
        RATES_BY_RESPONSE,
        extract_daily_quotes(decode_daily_responses(pending), "fetch_id"),
    )
