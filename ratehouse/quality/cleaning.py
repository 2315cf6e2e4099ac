"""Clean the rates table: normalize codes, deduplicate by date and pair, and remove spikes."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    struct,
    when,
)

from ratehouse.functions.numbers import is_finite
from ratehouse.models.build import build_models
from ratehouse.operators.groups import Groups
from ratehouse.quality.plausibility import clean_code, first_word, mark_spikes
from ratehouse.schemas import PAIR_KEY, RATE_KEY, RATES
from ratehouse.sources.scratch import materialize
from ratehouse.sources.tables import Table, rates_table
from ratehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

OUTCOME_KEPT = "kept"

# Valid rows are deduplicated per date and pair, keeping the first row in this order.
_DEDUP_KEY = [*RATE_KEY, "outcome"]
_DEDUP_ORDER = ["rate", "original"]

CLEAN_RATES = rates_table("clean_rates")
RATE_QUARANTINE = Table(
    "rate_quarantine",
    {**RATES, "outcome": "string"},
    dated_by="date",
    clustered_by=["target_currency"],
)


def classify_rates(rates: DataFrame) -> DataFrame:
    """Return every row with normalized codes, its ``original`` pair and an ``outcome``.

    The first matching outcome applies: bad_code, bad_rate, surplus (duplicate date and pair),
    spike, kept. Deduplication keeps the lowest rate, breaking ties by ascending original codes.
    """
    rejection_reason = when(isnull(PAIR_KEY[0]) | isnull(PAIR_KEY[1]), "bad_code").when(
        ~(is_finite("rate") & (col("rate") > 0)), "bad_rate"
    )
    normalized = _with_clean_codes(rates).withColumn("outcome", rejection_reason)
    pair_groups = Groups(normalized, PAIR_KEY)
    regular_rows, skewed_rows = pair_groups.split(normalized)
    if skewed_rows is None:
        return _classify_by_pair(regular_rows, pair_groups)
    # Deduplicate skewed pairs first, so only one row per date reaches the shuffle by pair.
    skewed_rows = materialize(skewed_rows)
    ranked = Groups(skewed_rows, _DEDUP_KEY).with_number(
        skewed_rows, _DEDUP_ORDER, "place"
    )
    flagged = materialize(_mark_duplicates(ranked, col("place")).drop("place"))
    classified = _classify_by_pair(
        regular_rows.unionByName(flagged.filter(isnull("outcome"))), pair_groups
    )
    return classified.unionByName(flagged.filter(isnotnull("outcome")))


def publish_clean_rates(warehouse: Warehouse, rates: DataFrame) -> DataFrame:
    """Overwrite `CLEAN_RATES` and `RATE_QUARANTINE`, then build the models from the clean rates.

    Quarantined rows keep their original codes. Returns all rows with clean codes and outcomes.
    """
    classified = materialize(classify_rates(rates))
    is_kept = col("outcome") == OUTCOME_KEPT
    kept_count = warehouse.replace(CLEAN_RATES, classified.filter(is_kept))
    rejected = classified.filter(~is_kept).select(
        "date", "original.*", "rate", "outcome"
    )
    log.info(
        "Kept %d rows and quarantined %d",
        kept_count,
        warehouse.replace(RATE_QUARANTINE, rejected),
    )
    build_models(warehouse, CLEAN_RATES.name)
    return classified.drop("original")


def _classify_by_pair(normalized: DataFrame, pair_groups: Groups) -> DataFrame:
    """Assign each row an ``outcome`` in one shuffle, shuffling ``original`` only if it differs."""
    pair = struct(*PAIR_KEY)
    original = when(col("original") != pair, col("original")).alias("original")
    partitioned = pair_groups.spread(
        normalized.select(original, "outcome", *RATES).repartition(*PAIR_KEY)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_DEDUP_KEY).orderBy(*_DEDUP_ORDER)
    )
    duplicates_flagged = _mark_duplicates(
        partitioned.withColumn("original", coalesce("original", pair)), row_number
    )
    spikes_flagged = mark_spikes(
        duplicates_flagged, Window.partitionBy(*PAIR_KEY, "outcome").orderBy("date")
    )
    spike_outcome = when(col("is_spike") & isnotnull("date"), "spike")
    outcome = coalesce("outcome", spike_outcome, lit(OUTCOME_KEPT))
    return spikes_flagged.select(*RATES, outcome.alias("outcome"), "original")


def _mark_duplicates(df: DataFrame, row_number: Column) -> DataFrame:
    return df.withColumn(
        "outcome", coalesce("outcome", when(row_number > 1, "surplus"))
    )


def _with_clean_codes(rates: DataFrame) -> DataFrame:
    """Normalize currency codes. ASCII is already NFKC, so only non-ASCII rows need the UDF."""
    df = rates.select(*RATES, struct(*PAIR_KEY).alias("original"))
    is_ascii = length(concat(*PAIR_KEY)).eqNullSafe(octet_length(concat(*PAIR_KEY)))
    ascii_rows = df.filter(is_ascii).withColumns(
        {column: first_word(column) for column in PAIR_KEY}
    )
    return ascii_rows.union(
        df.filter(~is_ascii).withColumns(
            {column: clean_code(column) for column in PAIR_KEY}
        )
    )
