"""Ingestion jobs that read a directory of input tables and write to a trial warehouse."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from ratehouse.ingest import (
    exports,
    history,
    inserts,
    lake,
    landing,
    payloads,
    uploads,
    validation,
)
from ratehouse.ingest.retention import expire_versions
from ratehouse.operators.rows import cached, filter_to_matching_dates
from ratehouse.schemas import RATES
from ratehouse.sources.inputs import read_documents, read_input, read_rates
from ratehouse.sources.scratch import materialize
from ratehouse.sources.tables import RATES_TABLE
from ratehouse.sources.trials import (
    trial_folder,
    trial_warehouse,
    trial_warehouse_with_rates,
)


def daily_payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every daily response and quarantine the invalid ones."""
    responses = read_documents(spark, data_dir, "daily_payloads")
    warehouse = trial_warehouse(spark)
    with cached(payloads.decode_daily_responses(responses)) as decoded:
        validation.quarantine(warehouse, validation.DAILY_QUARANTINE, decoded)
        return materialize(validation.summarize_daily_validation(decoded))


def range_payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every backfill request and quarantine the invalid ones."""
    requests = read_documents(spark, data_dir, "range_payloads")
    warehouse = trial_warehouse(spark)
    with cached(payloads.decode_range_requests(requests)) as decoded:
        validation.quarantine(warehouse, validation.RANGE_QUARANTINE, decoded)
        return materialize(validation.summarize_range_validation(decoded))


def daily_payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid daily responses into rate rows without loading them."""
    responses = read_documents(spark, data_dir, "daily_payloads")
    return payloads.extract_daily_quotes(
        payloads.decode_daily_responses(responses), "fetch_id"
    )


def range_payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid backfill responses into rate rows without loading them."""
    requests = read_documents(spark, data_dir, "range_payloads")
    return payloads.extract_range_quotes(
        payloads.decode_range_requests(requests), "fetch_id"
    )


def raw_daily_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the daily responses in a copy of the raw zone and list the objects written."""
    warehouse = trial_warehouse(spark)
    landing.import_versions(warehouse, read_input(spark, data_dir, "lake_objects"))
    responses = read_documents(spark, data_dir, "daily_payloads")
    with cached(payloads.decode_daily_responses(responses)) as decoded:
        return landing.land_objects_with_summary(
            warehouse, landing.build_daily_objects(decoded)
        )


def raw_range_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the backfill responses in an empty raw zone and list the objects written."""
    requests = read_documents(spark, data_dir, "range_payloads")
    warehouse = trial_warehouse(spark)
    with cached(payloads.decode_range_requests(requests)) as decoded:
        return landing.land_objects_with_summary(
            warehouse, landing.build_range_objects(decoded)
        ).drop("replaced")


def required_columns_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the complete insert batches to an empty rates table and report on every batch."""
    pending_inserts = read_input(spark, data_dir, "rate_inserts")
    return inserts.append_complete_batches(trial_warehouse(spark), pending_inserts)


def existing_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates table's existing (date, target currency) keys for the incoming dates."""
    incoming = inserts.filter_valid_inserts(read_input(spark, data_dir, "rate_inserts"))
    return inserts.get_existing_keys(
        filter_to_matching_dates(read_rates(spark, data_dir), incoming)
    )


def deduplicated_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append inserts with a new (date, target currency) key to a copy of the rates table."""
    warehouse = trial_warehouse_with_rates(spark, data_dir)
    incoming = inserts.filter_valid_inserts(read_input(spark, data_dir, "rate_inserts"))
    return inserts.append_new(warehouse, incoming.select("insert_id", *RATES))


def rate_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into a copy of the rates table and return it with each row's merge action."""
    warehouse = trial_warehouse_with_rates(spark, data_dir)
    upserted = inserts.upsert(warehouse, read_input(spark, data_dir, "rate_inserts"))
    return inserts.with_merge_action(warehouse.read(RATES_TABLE), upserted)


def rate_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rate history table."""
    warehouse = trial_warehouse(spark)
    versions = history.build_rate_history(read_input(spark, data_dir, "rate_inserts"))
    warehouse.replace(history.RATE_HISTORY, versions)
    return warehouse.read(history.RATE_HISTORY)


def csv_autodetect_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded CSV files with schema inference and return the inferred columns."""
    files = read_documents(spark, data_dir, "csv_files")
    return uploads.load_with_inferred_schemas(trial_warehouse(spark), files)


def csv_rate_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the valid uploaded rate files into an empty rates table."""
    files = read_documents(spark, data_dir, "csv_files")
    return uploads.import_rate_files(trial_warehouse(spark), files)


def lake_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a rates table from the raw zone."""
    versions = read_input(spark, data_dir, "lake_objects")
    return lake.replay(trial_warehouse(spark), versions)


def lake_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes in the raw zone that have no match in the rates table."""
    versions = read_input(spark, data_dir, "lake_objects")
    return lake.find_unmatched_quotes(versions, read_rates(spark, data_dir))


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed's raw zone."""
    return lake.build_inventory(read_input(spark, data_dir, "lake_objects"))


def lake_rate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rates that changed between versions of a daily object."""
    return lake.find_rate_revisions(read_documents(spark, data_dir, "lake_objects"))


def lake_retention(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-10-01"
) -> DataFrame:
    """Delete expired versions from a copy of the raw zone and return every version's status."""
    warehouse = trial_warehouse(spark)
    landing.import_versions(warehouse, read_input(spark, data_dir, "lake_objects"))
    statuses = expire_versions(
        warehouse, datetime.datetime.fromisoformat(cutoff)
    ).statuses
    return statuses.select(
        "version_id", *landing.OBJECT_KEY_COLUMNS, "bytes", "superseded_at", "status"
    )


def daily_payload_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rates table as daily JSON documents and return them."""
    return exports.export_daily_documents(
        read_rates(spark, data_dir), trial_folder(spark)
    )


def date_range_export(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-1-5",
    end: str | None = "2024-09-30",
) -> DataFrame:
    """Extract an inclusive date range, newest first. An ``end`` of None means today."""
    return exports.build_numbered_extract(read_rates(spark, data_dir), start, end)


def partitioned_clustered_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rates partitioned by date and clustered by currency, and list the partitions."""
    warehouse = trial_warehouse(spark)
    exports.rewrite_clustered(warehouse, read_rates(spark, data_dir))
    return exports.summarize_partitions(warehouse.read(RATES_TABLE))
