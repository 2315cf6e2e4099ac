"""Streaming loads. All state is kept in tables, and a batch rewrites only its date partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ratehouse.ingest.inserts import SEND_ORDER, filter_valid_inserts, get_existing_keys
from ratehouse.ingest.landing import FETCH_ORDER
from ratehouse.ingest.payloads import decode_daily_responses, explode_rates, is_ok
from ratehouse.ingest.validation import DAILY_QUARANTINE, quarantine
from ratehouse.operators.rows import (
    cached,
    first_row_per_key,
    last_row_per_key,
    filter_to_matching_dates,
)
from ratehouse.schemas import LOAD_KEY, RATES
from ratehouse.sources.tables import Table
from ratehouse.sources.warehouse import Warehouse, collect_partition_values
from ratehouse.streaming.runner import start_table_stream

_FEED_DAY_KEY = ["feed_id", "date"]

# Responses with no quotes are stored too, so they supersede older responses that arrive late.
FEED_RESPONSES = Table(
    "feed_answers",
    {
        "feed_id": "bigint",
        "date": "date",
        "fetched_at": "timestamp_ntz",
        "fetch_id": "bigint",
        "base_currency": "string",
        "rates": "map<string, double>",
    },
    required=[*_FEED_DAY_KEY, *FETCH_ORDER],
    dated_by="date",
    clustered_by=["feed_id"],
)
FEED_RATES = Table(
    "feed_rates",
    {"feed_id": "bigint", **RATES, "fetch_id": "bigint"},
    required=["feed_id", *RATES, "fetch_id"],
    dated_by="date",
    clustered_by=["target_currency"],
)
NEW_KEYS = Table(
    "new_keys",
    {"insert_id": "bigint", **RATES, "sent_at": "timestamp_ntz"},
    required=RATES,
    dated_by="date",
    clustered_by=["target_currency"],
)


def start_daily_load(
    warehouse: Warehouse, answers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid response per feed and date, and write its rates to `FEED_RATES`."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(decode_daily_responses(batch_df)) as decoded_df:
            quarantine(warehouse, DAILY_QUARANTINE, decoded_df)
            valid_df = decoded_df.filter(is_ok()).withColumnRenamed("ds", "date")
            responses_df = valid_df.select(*FEED_RESPONSES.columns)
            warehouse.merge(FEED_RESPONSES, responses_df, _upsert_latest_responses)
            affected_dates = collect_partition_values(FEED_RESPONSES, responses_df)
        rates_df = warehouse.read(FEED_RESPONSES, affected_dates).select(
            "*", explode_rates()
        )
        warehouse.replace(FEED_RATES, rates_df, partitions=affected_dates)

    return start_table_stream(warehouse, FEED_RATES, answers, process_batch, every)


def start_new_keys(
    warehouse: Warehouse, inserts: DataFrame, rates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `NEW_KEYS`: the first insert sent per date and target currency not in ``rates``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        existing_keys_df = get_existing_keys(filter_to_matching_dates(rates, batch_df))
        with cached(
            first_row_per_key(batch_df, LOAD_KEY, SEND_ORDER).join(
                existing_keys_df, LOAD_KEY, "anti"
            )
        ) as new_df:
            warehouse.merge(NEW_KEYS, new_df, _keep_first_inserts)

    return start_table_stream(
        warehouse,
        NEW_KEYS,
        filter_valid_inserts(inserts).select(*NEW_KEYS.columns),
        process_batch,
        every,
    )


def _upsert_latest_responses(stored: DataFrame, answers: DataFrame) -> DataFrame:
    return last_row_per_key(stored.unionByName(answers), _FEED_DAY_KEY, FETCH_ORDER)


def _keep_first_inserts(stored: DataFrame, inserts: DataFrame) -> DataFrame:
    return first_row_per_key(stored.unionByName(inserts), LOAD_KEY, SEND_ORDER)
