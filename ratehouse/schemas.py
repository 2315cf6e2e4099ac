"""Schemas for the input tables and API responses, and the key columns of the rates table."""

from collections.abc import Mapping

PAIR_KEY = ["base_currency", "target_currency"]
RATE_KEY = ["date", *PAIR_KEY]

# Key that deduplicating loads use to detect existing rows. It excludes the base currency.
LOAD_KEY = ["date", "target_currency"]

# The currency that most others are quoted against and that reports are denominated in.
REPORTING_CURRENCY = "QZD"

RATES = {
    "date": "date",
    "base_currency": "string",
    "target_currency": "string",
    "rate": "double",
}

DAILY_PAYLOADS = {
    "fetch_id": "bigint",
    "feed_id": "bigint",
    "ds": "date",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

RANGE_PAYLOADS = {
    "fetch_id": "bigint",
    "feed_id": "bigint",
    "start_arg": "string",
    "end_arg": "string",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

LAKE_OBJECTS = {
    "version_id": "bigint",
    "feed_id": "bigint",
    "object_key": "string",
    "written_at": "timestamp_ntz",
    "content_type": "string",
    "body": "string",
}

RATE_INSERTS = {
    "insert_id": "bigint",
    "batch_id": "bigint",
    "sent_at": "timestamp_ntz",
    **RATES,
}

CSV_FILES = {
    "file_id": "bigint",
    "file_name": "string",
    "uploaded_at": "timestamp_ntz",
    "content": "string",
}

INPUTS = {
    "exchange_rates": RATES,
    "daily_payloads": DAILY_PAYLOADS,
    "range_payloads": RANGE_PAYLOADS,
    "lake_objects": LAKE_OBJECTS,
    "rate_inserts": RATE_INSERTS,
    "csv_files": CSV_FILES,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string for Spark readers and CREATE TABLE statements."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
