"""Run the data quality reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from ratehouse.ingest.inserts import filter_valid_inserts
from ratehouse.ingest.payloads import decode_daily_responses
from ratehouse.models.pairs import build_pair_histories
from ratehouse.quality import cleaning, coverage, fetches, plausibility
from ratehouse.sources.inputs import read_documents, read_input, read_rates
from ratehouse.sources.trials import trial_warehouse


def table_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated rates to a trial warehouse and report conflicting rates per key."""
    return coverage.deduplicate(trial_warehouse(spark), read_rates(spark, data_dir))


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing publication dates to backfill for each pair."""
    return coverage.find_gaps(read_rates(spark, data_dir))


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to request for each base currency to fill all gaps."""
    return coverage.compute_backfill_ranges(
        coverage.find_gaps(read_rates(spark, data_dir))
    )


def latest_rates_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's latest rate and its freshness."""
    return coverage.compute_freshness(read_rates(spark, data_dir))


def approx_table_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct target currencies, pairs and keys by month, by year and overall."""
    return coverage.estimate_distinct_counts(read_rates(spark, data_dir))


def daily_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feeds whose fetch succeeded, recovered or failed on each logical date."""
    return fetches.summarize_fetch_health(
        decode_daily_responses(read_documents(spark, data_dir, "daily_payloads"))
    )


def carried_forward_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily responses that a backfill would load under a different date."""
    responses = read_documents(spark, data_dir, "daily_payloads")
    return fetches.find_carried_forward_responses(decode_daily_responses(responses))


def incoming_jump_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pending inserts that differ by more than 10% from their pair's previous stored rate."""
    incoming = filter_valid_inserts(read_input(spark, data_dir, "rate_inserts"))
    return plausibility.detect_jumps(incoming, read_rates(spark, data_dir))


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated outliers, such as misplaced decimal points and inverted quotes."""
    return plausibility.detect_spikes(build_pair_histories(read_rates(spark, data_dir)))


def spike_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely cause and a suggested correction for each spike."""
    return plausibility.with_repairs(rate_spikes(spark, data_dir))


def triangular_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes that differ by more than 0.1% from the rate implied by the vehicle currency."""
    return plausibility.inconsistent_quotes(read_rates(spark, data_dir))


def currency_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled codes that split one currency across several keys in the marts."""
    return plausibility.misspelled_codes(read_rates(spark, data_dir))


def clean_rates_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a clean rates table and its marts in a trial warehouse; return each row's outcome."""
    return cleaning.publish_clean_rates(
        trial_warehouse(spark), read_rates(spark, data_dir)
    )
