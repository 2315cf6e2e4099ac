"""Backfill job that inserts the (date, target) keys missing from the rates table.

Requests are applied as if run sequentially in fetch order, each seeing the earlier inserts.
This needs no loop: each missing key is assigned to the first request that quotes it.
"""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    isnull,
    lit,
    size,
)

from ratehouse.functions.dates import date_literal, parse_date_range
from ratehouse.ingest.inserts import get_existing_keys
from ratehouse.ingest.landing import FETCH_ORDER, land_objects, build_range_objects
from ratehouse.ingest.payloads import (
    decode_range_requests,
    is_ok,
    explode_range_days,
    extract_range_quotes,
    with_date_bounds,
)
from ratehouse.ingest.validation import RANGE_QUARANTINE, quarantine
from ratehouse.operators.groups import Groups
from ratehouse.operators.rows import cached, first_row_per_key
from ratehouse.schemas import LOAD_KEY, RATE_KEY, RATES
from ratehouse.sources.scratch import materialize
from ratehouse.sources.tables import RATES_TABLE, Table
from ratehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_METRIC_COLUMNS = ["rows_built", "existing_keys", "rows_inserted"]

BACKFILL_LOG = Table(
    "backfill_log",
    {"run_at": "timestamp", **dict.fromkeys(["fetch_id", *_METRIC_COLUMNS], "bigint")},
)


@dataclass(frozen=True)
class Backfill:
    """The ``rows`` to insert, tagged with their ``fetch_id``, and per-request ``metrics``."""

    rows: DataFrame
    metrics: DataFrame


def plan_backfill(decoded: DataFrame, stored_rates: DataFrame) -> Backfill:
    """Compute the rows that decoded requests would add to ``stored_rates``, without appending.

    ``stored_rates`` is read eagerly, so the plan does not change after its rows are appended.
    """
    first_quotes = first_row_per_key(
        extract_range_quotes(decoded, *FETCH_ORDER), LOAD_KEY, FETCH_ORDER
    )
    with cached(get_existing_keys(stored_rates)) as existing_keys:
        new_rows = materialize(
            first_quotes.join(existing_keys, LOAD_KEY, "anti").select(
                *RATES, "fetch_id"
            )
        )
        # One row per date, so the result is small enough to collect and later broadcast.
        initial_counts = (
            existing_keys.groupBy("date").agg(count("*").alias("at_start")).toArrow()
        )
    return Backfill(
        new_rows,
        _compute_metrics(
            decoded, decoded.sparkSession.createDataFrame(initial_counts), new_rows
        ),
    )


def run_backfill(
    warehouse: Warehouse,
    requests: DataFrame,
    start: str | None = None,
    end: str | None = None,
) -> Backfill:
    """Land and load the requests for the range ``start`` to ``end`` (default: today).

    Loads all requests if no range is given. A rerun completes an interrupted run without
    duplicating rates. Metrics are appended to `BACKFILL_LOG`. The marts are not rebuilt.
    """
    with cached(
        decode_range_requests(_filter_requests_by_range(requests, start, end))
    ) as decoded:
        land_objects(warehouse, build_range_objects(decoded))
        quarantine(warehouse, RANGE_QUARANTINE, decoded)
        stored_rates = warehouse.read_dates_of(RATES_TABLE, explode_range_days(decoded))
        plan = plan_backfill(decoded, stored_rates)
        if not plan.rows.isEmpty():
            warehouse.append(RATES_TABLE, plan.rows)
        return Backfill(plan.rows, _log_metrics(warehouse, plan.metrics))


def find_key_collisions(decoded: DataFrame, stored_rates: DataFrame) -> DataFrame:
    """Find quotes whose date and target are already stored, but only for other base currencies.

    A backfill drops these new quotes because its load key does not include the base currency.
    """
    quoted_keys = extract_range_quotes(decoded).select(
        *RATE_KEY, lit(False).alias("stored")
    )
    all_keys = quoted_keys.unionByName(
        stored_rates.select(*RATE_KEY, lit(True).alias("stored"))
    )

    def aggregate_by_rate_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*RATE_KEY).agg(
            count_if(~col("stored")).alias("requests"),
            bool_or("stored").alias("stored"),
        )

    key_counts = Groups(all_keys, LOAD_KEY).with_totals(
        all_keys, aggregate_by_rate_key, stored_bases=count_if("stored")
    )
    collisions = key_counts.filter(~col("stored") & (col("stored_bases") > 0))
    return collisions.select(*RATE_KEY, "stored_bases", "requests")


def _filter_requests_by_range(
    requests: DataFrame, start: str | None, end: str | None
) -> DataFrame:
    if start is None:
        if end is not None:
            raise ValueError("An end needs a start")
        return requests
    start_date, end_date = map(date_literal, parse_date_range(start, end))
    matches_end = col("end_date") == end_date
    if end is None:
        matches_end |= isnull("end_arg")
    return with_date_bounds(requests).filter(
        (col("start_date") == start_date) & matches_end
    )


def _log_metrics(warehouse: Warehouse, metrics: DataFrame) -> DataFrame:
    """Write the metrics directly to `BACKFILL_LOG` and read back this run's rows."""
    observation = Observation()
    run_at = lit(datetime.datetime.now(datetime.timezone.utc))
    observed = metrics.observe(
        observation, *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )
    if warehouse.append(BACKFILL_LOG, observed.withColumn("run_at", run_at)):
        log.info(
            "Backfilled %s; see %s", observation.get, warehouse.identifier(BACKFILL_LOG)
        )
    else:
        log.warning("No valid request was waiting")
    return warehouse.read(BACKFILL_LOG).filter(col("run_at") == run_at).drop("run_at")


def _compute_metrics(
    decoded: DataFrame, initial_counts: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """For each request, count rows built, keys already present on its dates, and rows inserted."""
    built_counts = (
        explode_range_days(decoded, *FETCH_ORDER)
        .select(*FETCH_ORDER, "date", size("rates").alias("rows_built"))
        .filter(col("rows_built") > 0)
    )
    inserted_counts = new_rows.groupBy("fetch_id", "date").agg(
        count("*").alias("rows_inserted")
    )
    daily_counts = built_counts.join(inserted_counts, ["fetch_id", "date"], "left")
    daily_counts = daily_counts.join(broadcast(initial_counts), "date", "left").fillna(
        0
    )
    totals = (
        Groups(built_counts, ["date"])
        .with_total_before(daily_counts, FETCH_ORDER, "rows_inserted", "added")
        .withColumn("existing_keys", col("at_start") + col("added"))
        .groupBy("fetch_id")
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
    )
    return (
        decoded.filter(is_ok())
        .select("fetch_id")
        .join(totals, "fetch_id", "left")
        .fillna(0)
    )
